"""Text sinks: headerless, unquoted, tab-separated part files.

The CSV writer would quote and trim values, so rows are rendered to one string
column and written with the text writer. Doubles are rendered as Java prints
them (``0.0``, ``0.6020599913279624``, ``4.3E-4``), which reads back exactly.
Writing into an existing folder is an error (Spark's default save mode).

Tables of terms repeat their ids and terms on every line and are many times larger than
the corpus, so their part files are compressed with gzip; Spark reads them like plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.functions.numbers import java_double_text


def term_table_lines(table: DataFrame, value_col: str) -> DataFrame:
    """``line``: ``doc_id TAB term TAB value`` for each row."""
    value: Column = F.col(value_col)
    if dict(table.dtypes)[value_col] in ("double", "float"):
        value = java_double_text(value)
    else:
        value = value.cast("string")
    return table.select(F.concat_ws("\t", F.col("doc_id"), F.col("term"), value).alias("line"))


def summary_lines(summaries: DataFrame) -> DataFrame:
    """``line``: ``doc_id TAB summary``, the id in decimal without leading zeros."""
    return summaries.select(F.concat(F.col("doc_id").cast("string"), F.lit("\t"), F.col("summary")).alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Write a one-column ``line`` frame as text part files; fails if ``path`` exists."""
    lines.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path, compression=compression)


def write_term_table(table: DataFrame, path: str, value_col: str = "tfidf") -> None:
    """Write ``(doc_id, term, value)`` rows as ``id TAB term TAB value`` lines, compressed."""
    write_lines(term_table_lines(table, value_col), path, compression="gzip")


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Write ``(doc_id bigint, summary)`` rows as ``id TAB summary`` lines."""
    write_lines(summary_lines(summaries), path)


def read_summaries(spark, path: str) -> DataFrame:
    """``(doc_id bigint, summary)`` of summary text written by ``write_summaries``."""
    line, tab = F.col("line"), F.instr("line", "\t")
    return read_written_lines(spark, path).select(
        F.substring_index(line, "\t", 1).cast("long").alias("doc_id"),
        F.substring(line, tab + F.lit(1), F.char_length(line)).alias("summary"),
    )


def read_written_lines(spark, path: str) -> DataFrame:
    """The lines of written text part files, one row each, without line ends."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
