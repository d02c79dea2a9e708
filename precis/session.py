"""Session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a batch job wants on any cluster: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
# Broadcasts are decided only from measured sizes: planning-time estimates of
# text columns count each string as a few bytes and would broadcast the large
# side of a join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 << 20),
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins whose every partition has a small build side run as hash joins
    # instead of sorting both sides on string keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(64 << 20),
    # Joins reuse data already partitioned by some of their keys (sentences of a
    # document by its id) instead of shuffling it again by all of them.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Sketch aggregates hold many groups in memory before they fall back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    "spark.sql.session.timeZone": "UTC",
    # Batch jobs run without the web UI; stage and task times are in the event log.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "precis", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stage outputs and streaming state go below it, so
    every executor (and a restarted job) can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root (nothing is created yet)."""
    return f"{shared_root(spark)}/precis/{name}-{uuid.uuid4().hex}"


def store_table(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder below the shared root and read it back."""
    path = fresh_folder(spark, name)
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write finished, as Spark's ``_SUCCESS`` file in them shows."""
    fs, p = _fs(spark, f"{pattern}/_SUCCESS")
    return sorted(str(status.getPath().getParent().toString()) for status in fs.globStatus(p) or [])


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder; on HDFS-like file systems this is atomic."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file whole or not at all; fails if it exists.

    The text goes to a temporary name first and is then renamed, so a job
    killed while writing leaves no half-written marker behind.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"marker already exists: {path}")
    temporary = f"{path.rsplit('/', 1)[0]}/_writing-{uuid.uuid4().hex}"
    stream = fs.create(_fs(spark, temporary)[1], False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename(spark, temporary, path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
