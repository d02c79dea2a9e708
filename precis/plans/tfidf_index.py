"""The weighting job: corpus lines to stored weight files, restartable by stage.

Stages, each stored as ``id TAB term TAB value`` text like the final output:

1. ``counts``: the lines parsed once, then term counts per document, the
   record count N and the malformed lines set aside (with path and offset); the
   counts are also kept as a table with each document's largest count;
2. ``tf``: augmented term frequencies, read from that table;
3. ``weights``: tf times idf, with document frequencies counted from the stored
   term frequencies and N read from stage 1.

Every stage writes into a new attempt folder below the work folder and is
committed by a marker file named after that attempt, written only after all of
the stage's writes succeeded. The marker holds a fingerprint of the corpus
lines: a restart reuses a committed stage only when its folder is still there
and it was made from the same lines, and runs it again otherwise. Attempts
without a marker are never read. N travels with the counts, so a restart never
recounts it from partial output. The weights attempt is finally moved to the
output folder in one rename; from then on the output exists, and running the
job again is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.text import tab_fields
from precis.operators import weighting as W
from precis.session import list_folder, path_exists, read_marker, rename, write_marker
from precis.sources.corpus import MALFORMED, RECORD, classify_corpus_lines
from precis.sources.lines import distinct_lines, located_lines
from precis.sources.writers import write_lines, write_term_table

STAGES = ("counts", "tf", "weights")
COMMIT_PREFIX = "_COMMITTED-"
MADE_FROM = "_MADE_FROM"
COUNTED = "counted"  # the term counts with each document's largest one, beside their text


class StageStopped(Exception):
    """Raised when a run is asked to stop after a given stage."""


def _read_table(spark: SparkSession, path: str, value_col: str, value_type: str) -> DataFrame:
    fields = tab_fields("value")
    return spark.read.option("lineSep", "\n").text(path).select(
        F.get(fields, 0).alias("doc_id"),
        F.get(fields, 1).alias("term"),
        F.get(fields, 2).cast(value_type).alias(value_col),
    )


def lines_fingerprint(lines: DataFrame) -> str:
    """A value that changes with any line, whatever the order of the rows: their count and hash sum.

    One scan of the lines without a shuffle.
    """
    row = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "offset", "line").cast("decimal(20,0)")).alias("total"),
    ).first()
    return f"{row.n}:{row.total or 0}"


def _committed(spark: SparkSession, work_dir: str, stage: str, fingerprint: str) -> str | None:
    """The folder of a finished attempt made from the same lines, if it is still there."""
    names = list_folder(spark, f"{work_dir}/{stage}")
    for name in names:
        attempt = name.removeprefix(COMMIT_PREFIX)
        if name.startswith(COMMIT_PREFIX) and attempt in names:
            if (read_marker(spark, f"{work_dir}/{stage}/{name}") or "").strip() == fingerprint:
                return f"{work_dir}/{stage}/{attempt}"
    return None


def _commit(spark: SparkSession, work_dir: str, stage: str, attempt: str, fingerprint: str) -> str:
    write_marker(spark, f"{work_dir}/{stage}/{COMMIT_PREFIX}{attempt}", fingerprint)
    return f"{work_dir}/{stage}/{attempt}"


def _new_attempt() -> str:
    return f"attempt-{uuid.uuid4().hex}"


def _run_counts(spark: SparkSession, lines: DataFrame, work_dir: str, fingerprint: str) -> str:
    attempt = _new_attempt()
    folder = f"{work_dir}/counts/{attempt}"
    # Lines are parsed once into the attempt folder; counts, N and the
    # malformed lines are all read from there. Only malformed lines stay whole.
    needed = [c for c in lines.columns if c != "modified_at"]
    classified = classify_corpus_lines(distinct_lines(lines.select(*needed))).drop("title", "n_fields")
    classified = classified.withColumn("line", F.when(F.col("status") == MALFORMED, F.col("line")))
    classified.write.mode("errorifexists").parquet(f"{folder}/lines")
    parsed = spark.read.parquet(f"{folder}/lines")
    records = parsed.filter(F.col("status") == RECORD)
    W.term_counts(records, with_largest=True).write.mode("errorifexists").parquet(f"{folder}/{COUNTED}")
    write_term_table(spark.read.parquet(f"{folder}/{COUNTED}"), f"{folder}/counts", "freq")
    write_lines(W.document_count(records).select(F.col("n_docs").cast("string").alias("line")), f"{folder}/n_docs")
    located_lines(parsed, F.col("status") == MALFORMED).write.mode("errorifexists").parquet(f"{folder}/malformed")
    return _commit(spark, work_dir, "counts", attempt, fingerprint)


def _run_tf(spark: SparkSession, counts_dir: str, work_dir: str, fingerprint: str) -> str:
    attempt = _new_attempt()
    counts = spark.read.parquet(f"{counts_dir}/{COUNTED}")
    write_term_table(W.augmented_tf(W.max_term_frequency(counts)), f"{work_dir}/tf/{attempt}", "tf")
    return _commit(spark, work_dir, "tf", attempt, fingerprint)


def _run_weights(spark: SparkSession, counts_dir: str, tf_dir: str, work_dir: str, fingerprint: str) -> str:
    attempt = _new_attempt()
    tf = _read_table(spark, tf_dir, "tf", "double")
    n_docs = spark.read.text(f"{counts_dir}/n_docs").select(F.col("value").cast("long").alias("n_docs"))
    idf = W.inverse_document_frequency(W.attach_corpus_size(W.document_frequency(tf), n_docs))
    write_term_table(W.tfidf_weights(tf, W.shared_idf(idf)), f"{work_dir}/weights/{attempt}", "tfidf")
    write_marker(spark, f"{work_dir}/weights/{attempt}/{MADE_FROM}", fingerprint)
    return _commit(spark, work_dir, "weights", attempt, fingerprint)


def build_tfidf_index(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    work_dir: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Weight a corpus line table and store the weights as text files in ``out_dir``.

    ``lines`` is a line table ``(path, offset, line)`` (copies of a line are
    removed) or the lines of text files from ``scan_text_lines``. Stage outputs go to ``work_dir`` (default: ``out_dir`` plus
    ``._stages``). ``stop_after`` ends the run after the named stage; running
    again finishes from the committed stages, unless the lines have changed.

    Returns the stored weights ``(doc_id, term, tfidf)`` read back from
    ``out_dir``. An ``out_dir`` that exists is an error.
    """
    work_dir = work_dir or f"{out_dir}._stages"
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}")
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")

    made_from = lines_fingerprint(lines)
    counts_dir = _committed(spark, work_dir, "counts", made_from) or _run_counts(spark, lines, work_dir, made_from)
    if stop_after == "counts":
        raise StageStopped("counts")
    tf_dir = _committed(spark, work_dir, "tf", made_from) or _run_tf(spark, counts_dir, work_dir, made_from)
    if stop_after == "tf":
        raise StageStopped("tf")
    weights_dir = _committed(spark, work_dir, "weights", made_from) or _run_weights(
        spark, counts_dir, tf_dir, work_dir, made_from
    )
    if stop_after == "weights":
        raise StageStopped("weights")
    rename(spark, weights_dir, out_dir)
    return read_weights(spark, out_dir)


def is_made_from(spark: SparkSession, out_dir: str, lines: DataFrame) -> bool:
    """True when ``out_dir`` holds finished weights of exactly these lines."""
    fingerprint = read_marker(spark, f"{out_dir}/{MADE_FROM}")
    return fingerprint is not None and fingerprint.strip() == lines_fingerprint(lines)


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Weights ``(doc_id, term, tfidf)`` from stored weight files written by this job."""
    return _read_table(spark, path, "tfidf", "double")


def stage_attempts(spark: SparkSession, work_dir: str, stage: str) -> list[str]:
    """Attempt folders of a stage, committed or not (for inspection)."""
    return [name for name in list_folder(spark, f"{work_dir}/{stage}") if name.startswith("attempt-")]
