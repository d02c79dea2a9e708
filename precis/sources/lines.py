"""Line tables: raw text lines keyed by the file they came from and their byte offset.

A line table has at least ``path string, offset bigint, line string``. Rows equal
in ``(path, offset)`` are copies of one line (a file loaded twice), so every
reader first reduces the table to one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ("path", "offset")

REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# Largest number of files loaded more than once whose list is broadcast; beyond
# it the whole table is de-duplicated with a shuffle instead. A path takes well
# under 200 bytes, so the broadcast stays below a few hundred MB.
REPEATED_FILES_BROADCAST_LIMIT = 1_000_000


def load_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table and make sure its lines spread over the cluster.

    A small file written as one row group scans as a single task; tokenizing
    such a table would then run on one core. When the scan yields fewer
    partitions than the cluster has cores, the lines are hash-partitioned by
    their key. Large inputs already scan in many splits and are left alone.
    """
    lines = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores, *LINE_KEY)
    return lines


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line, dropping the copies a repeated load appended.

    Only the line keys are shuffled to find the files that were loaded more
    than once. Usually there are none and the lines pass through untouched;
    otherwise only the rows of those files are de-duplicated, however many
    lines they have. Text of files loaded once is never shuffled. Lines scanned
    from text files (``scan_text_lines``) have no copies.
    """
    if _is_scanned(lines):
        return lines
    repeated = lines.groupBy(*LINE_KEY).count().filter(F.col("count") > 1).select("path").distinct()
    files = [row.path for row in repeated.limit(REPEATED_FILES_BROADCAST_LIMIT + 1).collect()]
    if not files:
        return lines
    if len(files) > REPEATED_FILES_BROADCAST_LIMIT:
        return lines.dropDuplicates(list(LINE_KEY))
    again = F.broadcast(lines.sparkSession.createDataFrame([(path,) for path in files], "path string"))
    once = lines.join(again, "path", "left_anti")
    copies = lines.join(again, "path", "left_semi").dropDuplicates(list(LINE_KEY))
    return once.unionByName(copies)


def repeated_row_count(lines: DataFrame) -> DataFrame:
    """One row: how many rows repeat a line key already seen (rows beyond the first)."""
    return (
        lines.groupBy(*LINE_KEY)
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated_rows"))
    )


def invalid_bytes(text: Column | str) -> Column:
    """Number of bytes of a text that belong to no valid UTF-8 character.

    The bytes that stay when the text is made valid, without the replacement
    characters that this puts in, are the valid ones.
    """
    valid = F.make_valid_utf8(text)

    def replacements(c: Column | str) -> Column:
        without = F.octet_length(F.replace(c, F.lit(REPLACEMENT), F.lit("")))
        return F.octet_length(c) - without

    put_in = replacements(valid) - replacements(text)
    return F.when(F.is_valid_utf8(text), F.lit(0)).otherwise(F.octet_length(text) - F.octet_length(valid) + put_in)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files, read without a shuffle: ``(path, offset, line, split_start, n_bytes, invalid_bytes)``.

    ``offset`` numbers the lines of a file in order but is no byte offset: the
    start of the file split plus the line's place in it would need the bytes of
    all lines before it. ``located_lines`` works the byte offsets out for the
    lines that must report them. Lines end at
    ``\\n``; a carriage return before it stays in the line, where the corpus and
    term-table readers remove it. Bytes that are not valid UTF-8 become U+FFFD (one
    for a character cut short); ``invalid_bytes`` counts them.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("offset"),
        F.make_valid_utf8("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.octet_length("value") + F.lit(1)).alias("n_bytes"),
        invalid_bytes("value").alias("invalid_bytes"),
    )


def _is_scanned(lines: DataFrame) -> bool:
    return "split_start" in lines.columns


def located_lines(lines: DataFrame, wanted: Column) -> DataFrame:
    """``(path, offset, line)`` with byte offsets, for the lines where ``wanted`` is true.

    Line tables hold byte offsets already. For lines from ``scan_text_lines``, a line's offset is the bytes of the lines before it in its file split, plus
    the bytes of the file's earlier splits. Both are running sums: one per
    split, whose length the split size bounds, and one over the splits of a
    file. The text of lines that are not wanted is not shuffled.
    """
    if not _is_scanned(lines):
        return lines.filter(wanted).select("path", "offset", "line")
    split = ["path", "split_start"]
    narrow = lines.select(*split, "offset", "n_bytes", F.when(wanted, F.col("line")).alias("line"))
    before = Window.partitionBy(*split).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    within = narrow.withColumn("_within", F.coalesce(F.sum("n_bytes").over(before), F.lit(0)))
    starts = (
        lines.groupBy(*split)
        .agg(F.sum("n_bytes").alias("_bytes"))
        .select(*split, F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"))
    )
    return (
        within.filter(F.col("line").isNotNull())
        .join(starts, split)
        .select("path", (F.col("_start") + F.col("_within")).cast("long").alias("offset"), "line")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a line table ``(path, offset, line)`` with the byte offset of every line."""
    return located_lines(scan_text_lines(spark, path), F.lit(True))
