"""A summaries table kept current by merging batches of documents.

State per document key (the exact id string): the greatest text received so
far and the summary of that text (NULL when the text yields none). A batch
replaces a key's state only when its text is greater in code-point order, so
applying a batch twice changes nothing and the order of equal texts does not
matter. After all batches the published rows equal summarizing the greatest
text of every key at once.

Layout: the state is split into hash buckets of the key. A merge rewrites
only the buckets its batch touches, into a new version folder, and then
commits a manifest naming the current folder of every bucket; untouched
buckets keep pointing at the folders of earlier versions. Readers take the
newest committed manifest, so a merge that stops half-way leaves the previous
version in force, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.numbers import parse_long
from precis.operators import summarize as S
from precis.session import fresh_folder, list_folder, read_marker, write_marker

STATE_COLUMNS = ["doc_key", "text", "doc_id", "summary"]
STATE_SCHEMA = "doc_key string, text string, doc_id bigint, summary string"
# Buckets of a new table unless its first merge names another number. A merge
# rewrites whole buckets, so a table should have several times as many buckets as
# a usual batch has documents, as long as they stay megabytes large.
BUCKETS = 64
_VERSION_WIDTH = 8


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _committed_versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(
        int(name[len("_v") : -len(".committed")])
        for name in list_folder(spark, table)
        if name.startswith("_v") and name.endswith(".committed")
    )


def _manifest(spark: SparkSession, table: str) -> tuple[int, int | None, dict[int, str]]:
    """The newest committed version, the table's number of buckets and its bucket-to-folder map."""
    versions = _committed_versions(spark, table)
    if not versions:
        return 0, None, {}
    text = read_marker(spark, f"{table}/_v{versions[-1]:0{_VERSION_WIDTH}d}.committed") or ""
    buckets, *rest = text.splitlines()
    folders = dict(line.split("\t", 1) for line in rest)
    return versions[-1], int(buckets), {int(bucket): folder for bucket, folder in folders.items()}


def _read_buckets(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*[f"{table}/{folder}" for folder in folders])


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed state ``(doc_key, text, doc_id, summary)``; empty before the first merge."""
    _, _, folders = _manifest(spark, table)
    return _read_buckets(spark, table, sorted(folders.values()))


def published_summaries(spark: SparkSession, table: str) -> DataFrame:
    """``(doc_key, doc_id, summary)`` for keys whose greatest text yields a summary."""
    return current_state(spark, table).filter(F.col("summary").isNotNull()).select("doc_key", "doc_id", "summary")


def merge_batch(
    spark: SparkSession, table: str, batch_records: DataFrame, weights: DataFrame, buckets: int = BUCKETS
) -> bool:
    """Merge one batch of records ``(doc_id, text)`` into the summaries table.

    ``weights`` must hold one weight per (doc_id, term). Ids that are not
    64-bit integers are left out. Returns True when a new version was
    committed, False when the batch changed nothing. ``buckets`` applies to the
    first merge only; the table keeps that number.
    """
    version, stored_buckets, folders = _manifest(spark, table)
    buckets = stored_buckets or buckets
    batch = (
        S.resolve_duplicate_keys(batch_records.select("doc_id", "text").filter(parse_long("doc_id").isNotNull()))
        .select(F.col("doc_id").alias("doc_key"), F.col("text").alias("new_text"))
        .withColumn("bucket", _bucket(F.col("doc_key"), buckets))
    )
    touched = [row["bucket"] for row in batch.select("bucket").distinct().collect()]
    state = _read_buckets(spark, table, sorted(folders[b] for b in touched if b in folders))
    winners = (
        batch.join(state.select("doc_key", "text"), "doc_key", "left")
        .filter(F.col("text").isNull() | (F.col("new_text") > F.col("text")))
        .select("doc_key", F.col("new_text").alias("text"))
    )
    if winners.isEmpty():
        return False
    summaries = S.summarize_documents(winners.select(F.col("doc_key").alias("doc_id"), "text"), weights)
    changed = winners.join(summaries.withColumnRenamed("doc_id", "doc_key"), "doc_key", "left").select(
        "doc_key", "text", parse_long("doc_key").alias("doc_id"), "summary"
    )
    kept = state.join(changed.select("doc_key"), "doc_key", "left_anti")
    new_version = version + 1
    folder = f"v{new_version:0{_VERSION_WIDTH}d}-{uuid.uuid4().hex}"
    rewritten = kept.select(*STATE_COLUMNS).unionByName(changed.select(*STATE_COLUMNS))
    rewritten.withColumn("bucket", _bucket(F.col("doc_key"), buckets)).write.mode("errorifexists").partitionBy(
        "bucket"
    ).parquet(f"{table}/{folder}")
    written = {
        int(name.split("=", 1)[1]) for name in list_folder(spark, f"{table}/{folder}") if name.startswith("bucket=")
    }
    for bucket in written:
        folders[bucket] = f"{folder}/bucket={bucket}"
    manifest = f"{buckets}\n" + "".join(f"{bucket}\t{path}\n" for bucket, path in sorted(folders.items()))
    write_marker(spark, f"{table}/_v{new_version:0{_VERSION_WIDTH}d}.committed", manifest)
    return True


def merge_batches_by_day(
    spark: SparkSession, table: str, records: DataFrame, weights: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Merge records into the table one batch per calendar day of ``modified_at``, in day order.

    The records are stored by day once, and so are the weights, so a merge
    reads its own day only. Only the list of days is brought to the driver.
    Returns the published summaries.
    """
    by_day, stored_weights = fresh_folder(spark, "records-by-day"), fresh_folder(spark, "merge-weights")
    records.select("doc_id", "text", F.to_date("modified_at").alias("day")).write.partitionBy("day").parquet(by_day)
    weights.write.parquet(stored_weights)
    days = sorted(name for name in list_folder(spark, by_day) if name.startswith("day="))
    for day in days:
        batch = spark.read.schema("doc_id string, text string").parquet(f"{by_day}/{day}")
        merge_batch(spark, table, batch, spark.read.parquet(stored_weights), buckets)
    return published_summaries(spark, table)
