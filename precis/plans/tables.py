"""Loading the stored line tables of a corpus folder.

A corpus folder holds Parquet line tables: ``corpus_lines`` (the corpus to
weight), ``sample_lines`` (documents to summarize) and ``weight_lines``
(supplied weights), each ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precis.operators import weighting as W
from precis.session import store_table
from precis.sources.corpus import read_corpus
from precis.sources.lines import distinct_lines, load_line_table
from precis.sources.term_table import read_term_table

CORPUS = "corpus_lines"
SAMPLE = "sample_lines"
WEIGHTS = "weight_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_lines(spark: SparkSession, folder: str, name: str = CORPUS) -> DataFrame:
    """The stored rows of a line table, copies included."""
    return load_line_table(spark, table_path(folder, name))


def lines(spark: SparkSession, folder: str, name: str = CORPUS) -> DataFrame:
    """One row per line of a line table."""
    return distinct_lines(raw_lines(spark, folder, name))


def records(spark: SparkSession, folder: str, name: str = CORPUS) -> DataFrame:
    """Document records ``(path, offset, title, doc_id, text[, modified_at])`` of a corpus line table.

    Nothing is written: the plan that uses the records reads only what it needs.
    """
    table = lines(spark, folder, name)
    extra = ("modified_at",) if "modified_at" in table.columns else ()
    return read_corpus(table, extra=extra)


def stored_documents(spark: SparkSession, folder: str, name: str = CORPUS) -> DataFrame:
    """``(doc_id, text)`` of every record, parsed once and stored for plans that read the texts several times."""
    return store_table(spark, records(spark, folder, name).select("doc_id", "text"), f"{name}-documents")


def supplied_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``(path, offset, doc_id, term, tfidf)`` of the supplied weight lines."""
    return read_term_table(lines(spark, folder, WEIGHTS))
