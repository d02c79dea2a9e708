"""Jobs over a corpus folder's ``corpus_lines``: parsing, weighting, ranking, audits, estimates.

Each job takes a session and the folder holding the line tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.operators import audit, estimates, phrases, ranking
from precis.plans import ingest
from precis.operators import weighting as W
from precis.plans import tables
from precis.plans.tfidf_index import build_tfidf_index as run_weighting_job
from precis.session import fresh_folder
from precis.sources import corpus as C
from precis.sources.writers import read_written_lines, write_term_table as write_table


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Document records ``(path, offset, title, doc_id, text)`` of the corpus lines; malformed lines are set aside."""
    lines = tables.lines(spark, folder)
    tables.store_table(spark, C.corpus_quarantine(lines), "malformed-corpus-lines")
    return C.read_corpus(lines)


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, offset, line)``: corpus lines with content, without a final carriage return."""
    return C.drop_blank_lines(tables.lines(spark, folder))


def drop_bodyless_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, offset, line, n_fields)``: corpus lines that have a body field; malformed lines are set aside."""
    lines = tables.lines(spark, folder)
    tables.store_table(spark, C.corpus_quarantine(lines), "malformed-corpus-lines")
    return C.drop_bodyless_records(lines)


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, offset, doc_id, seq, term)``: every token of every corpus record."""
    return W.tokenize_corpus(tables.records(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term, freq)`` over all records of each id."""
    return W.term_counts(tables.records(spark, folder))


def max_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term, freq, max_freq)``."""
    return W.max_term_frequency(W.term_counts(tables.records(spark, folder), with_largest=True))


def augmented_tf(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term, tf)`` with tf in (0.5, 1]."""
    return W.augmented_tf(W.max_term_frequency(W.term_counts(tables.records(spark, folder), with_largest=True)))


def document_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``n_docs``: corpus records with a body field."""
    return W.document_count(tables.records(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_freq)``: distinct ids per term."""
    return W.document_frequency(W.term_counts(tables.records(spark, folder)))


def attach_corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_freq, n_docs)``."""
    records = tables.records(spark, folder)
    return W.attach_corpus_size(W.document_frequency(W.term_counts(records)), W.document_count(records))


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_freq, n_docs, idf)``."""
    return W.inverse_document_frequency(attach_corpus_size(spark, folder))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term, tf, idf, tfidf)`` for every term of every corpus document."""
    return W.weigh_records(tables.records(spark, folder))


def corpus_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term, tfidf)`` of the corpus lines."""
    return W.corpus_weights(tables.records(spark, folder))


def build_tfidf_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staged weighting job into a fresh output folder; the stored weights read back."""
    out_dir = fresh_folder(spark, "weights")
    return run_weighting_job(spark, tables.raw_lines(spark, folder), out_dir)


def write_term_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus weights as ``id TAB term TAB weight`` text; the written lines read back."""
    out_dir = fresh_folder(spark, "weight-table")
    write_table(corpus_weights(spark, folder), out_dir, "tfidf")
    return read_written_lines(spark, out_dir)


def sorted_output(spark: SparkSession, folder: str) -> DataFrame:
    """``(seq, doc_id, term, tfidf)``: the corpus weights numbered by term, then id."""
    return ranking.sorted_output(corpus_weights(spark, folder))


def top_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, rank, term, tfidf)``: each document's ten keywords."""
    return ranking.top_terms_per_document(corpus_weights(spark, folder), 10)


def best_documents_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, rank, doc_id, tfidf)``: each term's ten best documents."""
    records = tables.records(spark, folder)
    counts = tables.store_table(spark, W.term_counts(records, with_largest=True), "term-counts")
    idf = W.inverse_document_frequency(W.attach_corpus_size(W.document_frequency(counts), W.document_count(records)))
    idf = tables.store_table(spark, idf.select("term", "idf"), "idf")
    return ranking.best_documents_per_term(W.augmented_tf(W.max_term_frequency(counts)), idf, 10)


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the raw corpus."""
    raw = tables.raw_lines(spark, folder)
    classified = C.classify_corpus_lines(tables.lines(spark, folder))
    records = classified.filter(F.col("status") == C.RECORD).select(*C.RECORD_COLUMNS)
    return audit.corpus_profile(raw, classified, W.term_counts(records))


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file: lines, records, blank, bodyless and malformed."""
    return audit.malformed_line_report(C.classify_corpus_lines(tables.lines(spark, folder)))


def repeated_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with more than one record: records, distinct texts, files."""
    return audit.repeated_doc_ids(tables.records(spark, folder))


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Integers spelled more than one way among the corpus ids."""
    return audit.id_collisions(tables.records(spark, folder))


def document_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: records, tokens, distinct terms, largest count, characters."""
    records = tables.records(spark, folder)
    return audit.document_profile(records, W.term_counts(records))


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_freq_est)``."""
    return estimates.approx_document_frequency(W.record_terms(tables.records(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``(vocabulary_est, ids_est)``."""
    records = tables.records(spark, folder)
    return estimates.approx_vocabulary_size(records, W.record_terms(records))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, share_est)`` for terms in about one percent of the ids or more."""
    records = tables.records(spark, folder)
    return estimates.approx_frequent_terms(records, W.record_terms(records))


def sample_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Records of about one percent of the ids, each id with all its records."""
    return estimates.sample_documents(tables.records(spark, folder).select(*C.RECORD_COLUMNS), 0.01, seed=42)


def ingest_corpus_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the corpus lines into a fresh document table and quarantine; every line with its status."""
    documents, quarantine = fresh_folder(spark, "documents"), fresh_folder(spark, "corpus-quarantine")
    ingest.ingest_corpus_lines(spark, tables.raw_lines(spark, folder), documents, quarantine)
    return ingest.read_ingested(spark, documents, quarantine, ingest.CORPUS_TABLE_COLUMNS)


def weight_drift(spark: SparkSession, folder: str, before: str = "2026-04-01 00:00:00") -> DataFrame:
    """``(term, old_doc_freq, new_doc_freq, old_idf, new_idf, drift)`` between the files modified before a time and all files."""
    records = tables.records(spark, folder)
    bound = F.lit(before).cast(records.schema["modified_at"].dataType)
    return W.weight_drift(records, F.col("modified_at") < bound)


def key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """``(first, second, freq, score)``: neighbouring words that occur together more often than by chance."""
    pairs = tables.store_table(spark, phrases.neighbouring_words(tables.records(spark, folder)), "word-pairs")
    return phrases.key_phrases(pairs)
