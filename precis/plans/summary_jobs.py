"""Summarizing jobs over a corpus folder.

``summarize_with_weights`` summarizes ``sample_lines`` with the supplied
``weight_lines``; ``summarize_corpus`` weights ``corpus_lines`` and summarizes
the same corpus with those weights; ``weight_full_summarize_sample`` weights
the full corpus and summarizes the sample. The step-by-step jobs expose each
stage of summarizing ``corpus_lines`` with its own weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precis.operators import audit
from precis.operators import summarize as S
from precis.operators import weighting as W
from precis.plans import ingest, tables, upsert
from precis.session import fresh_folder
from precis.sources.corpus import corpus_quarantine, malformed_ids
from precis.sources.term_table import classify_term_lines, read_term_table as parse_term_lines, term_quarantine
from precis.sources.writers import read_summaries, read_written_lines, write_summaries as write_summary_lines


def _weighted_corpus(spark: SparkSession, folder: str) -> tuple[DataFrame, W.CorpusWeights]:
    """Resolved corpus documents ``(doc_id, text, records)`` and the corpus weights, sharing one read of the records."""
    records = tables.stored_documents(spark, folder)
    return S.resolve_duplicate_keys(records), W.weigh_corpus(records)


def _corpus_documents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Resolved corpus documents and the table of the corpus weights."""
    documents, weights = _weighted_corpus(spark, folder)
    return documents, weights.table().select("doc_id", "term", "tfidf")


def _set_aside(spark: SparkSession, folder: str, name: str) -> None:
    """Store the malformed lines of a corpus table and the lines whose id is not an integer."""
    lines = tables.lines(spark, folder, name)
    tables.store_table(spark, corpus_quarantine(lines), f"malformed-{name}")
    tables.store_table(spark, malformed_ids(lines), f"malformed-ids-{name}")


def _written(spark: SparkSession, summaries: DataFrame) -> DataFrame:
    """Summaries written as ``id TAB summary`` text and read back."""
    out_dir = fresh_folder(spark, "summaries")
    write_summary_lines(summaries, out_dir)
    return read_summaries(spark, out_dir)


def read_term_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, offset, doc_id, term, tfidf)``: parsed supplied weight lines; malformed lines are set aside."""
    lines = tables.lines(spark, folder, tables.WEIGHTS)
    tables.store_table(spark, term_quarantine(lines), "malformed-weight-lines")
    return parse_term_lines(lines)


def weight_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the supplied weight lines."""
    return audit.weight_table_audit(classify_term_lines(tables.lines(spark, folder, tables.WEIGHTS)))


def documents_without_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, records)``: sample ids that no supplied weight refers to."""
    return audit.documents_without_weights(tables.records(spark, folder, tables.SAMPLE), tables.supplied_weights(spark, folder))


def orphan_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, weights)``: supplied weight ids that are no sample id."""
    return audit.orphan_weights(tables.records(spark, folder, tables.SAMPLE), tables.supplied_weights(spark, folder))


def join_documents_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term, tfidf)``: each sample id with its resolved supplied weights."""
    doc_ids = tables.records(spark, folder, tables.SAMPLE).select("doc_id").distinct()
    return S.join_documents_weights(doc_ids, S.resolve_duplicate_weights(tables.supplied_weights(spark, folder)))


def resolve_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text, records)``: the greatest body of each corpus id."""
    return S.resolve_duplicate_keys(tables.records(spark, folder).select("doc_id", "text"))


def cut_body_at_tab(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text)``: resolved corpus bodies cut before the first tab."""
    return S.cut_body_at_tab(resolve_duplicate_keys(spark, folder)).select("doc_id", "text")


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, sentence)``: every piece of every cut corpus body."""
    return S.split_sentences(cut_body_at_tab(spark, folder))


def drop_wordless_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, sentence)``: sentences with a token."""
    return S.drop_wordless_sentences(split_sentences(spark, folder))


def distinct_sentence_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, term)``: distinct terms of every candidate sentence."""
    return S.distinct_sentence_terms(drop_wordless_sentences(spark, folder))


def lookup_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, term, tfidf)``: sentence terms with their corpus weights or NULL."""
    return S.own_term_weights(*_weighted_corpus(spark, folder))


def top_terms_per_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, rank, term, tfidf)``: the five best weighted terms per sentence."""
    return S.top_terms_per_sentence(lookup_term_weights(spark, folder))


def sentence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, sentence, score)`` for every candidate sentence."""
    documents, weights = _weighted_corpus(spark, folder)
    return S.sentence_scores(S.candidate_sentences(documents), S.own_term_weights(documents, weights))


def dedupe_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Scored candidates with identical sentences collapsed to the last position."""
    return S.dedupe_sentences(sentence_scores(spark, folder))


def top_sentences_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, rank, pos, sentence, score)``: the three best sentences per document."""
    return S.top_sentences_per_document(dedupe_sentences(spark, folder))


def restore_sentence_order(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, ord, pos, sentence)``: chosen sentences in reading order."""
    return S.restore_sentence_order(top_sentences_per_document(spark, folder))


def assemble_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id string, summary)`` keyed by the raw id."""
    return S.assemble_summaries(top_sentences_per_document(spark, folder))


def canonical_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id bigint, summary)``: assembled summaries with integer ids; the others are set aside with their raw id."""
    summaries = tables.store_table(spark, assemble_summaries(spark, folder), "assembled-summaries")
    tables.store_table(spark, S.malformed_doc_ids(summaries), "malformed-summary-ids")
    return S.canonical_doc_ids(summaries)


def sample_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id bigint, summary)`` of the sample with the supplied weights, as a plan that writes nothing."""
    return S.summarize_records(tables.records(spark, folder, tables.SAMPLE), tables.supplied_weights(spark, folder))


def corpus_summaries(spark: SparkSession, folder: str, cut_tab: bool = True) -> DataFrame:
    """``(doc_id bigint, summary)`` of the corpus with its own weights, before they are written."""
    return S.summarize_corpus(tables.stored_documents(spark, folder), cut_tab=cut_tab)


def summarize_with_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id bigint, summary)``: sample documents summarized with the supplied weights.

    The summaries are written as text; malformed corpus lines, weight lines and ids are set aside.
    """
    _set_aside(spark, folder, tables.SAMPLE)
    tables.store_table(spark, term_quarantine(tables.lines(spark, folder, tables.WEIGHTS)), "malformed-weight-lines")
    return _written(spark, sample_summaries(spark, folder))


def summarize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id bigint, summary)``: the corpus weighted, then summarized with its own weights and written as text."""
    return _written(spark, corpus_summaries(spark, folder))


def summarize_corpus_whole_body(spark: SparkSession, folder: str) -> DataFrame:
    """As ``summarize_corpus``, but sentences come from the whole body, tabs included."""
    return _written(spark, corpus_summaries(spark, folder, cut_tab=False))


def weight_full_summarize_sample(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id bigint, summary)``: the full corpus weighted, then the sample summarized with those weights.

    The weights of every corpus document are stored, then the summaries are written as text.
    """
    weights = tables.store_table(spark, W.corpus_weights(tables.records(spark, folder)), "corpus-weights")
    sample = tables.records(spark, folder, tables.SAMPLE)
    return _written(spark, S.summarize_records(sample, weights, weights_resolved=True))


def write_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sample's summaries as ``id TAB summary`` text; the written lines read back."""
    out_dir = fresh_folder(spark, "summaries")
    write_summary_lines(sample_summaries(spark, folder), out_dir)
    return read_written_lines(spark, out_dir)


def supplied_weights_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """One supplied weight per (doc_id, term), the largest."""
    return S.resolve_duplicate_weights(parse_term_lines(tables.lines(spark, folder, tables.WEIGHTS)))


def ingest_weight_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the supplied weight lines into a fresh weight table and quarantine; every line with its status."""
    weights, quarantine = fresh_folder(spark, "weights"), fresh_folder(spark, "weight-quarantine")
    ingest.ingest_weight_lines(spark, tables.raw_lines(spark, folder, tables.WEIGHTS), weights, quarantine)
    return ingest.read_ingested_weights(spark, weights, quarantine)


def upsert_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the sample into a fresh summaries table one arrival day at a time; the published table."""
    table = fresh_folder(spark, "summaries-table")
    records = tables.records(spark, folder, tables.SAMPLE)
    return upsert.merge_batches_by_day(spark, table, records, supplied_weights_resolved(spark, folder))


def summary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, terms, covered, term_share, weight_share)`` for each summarized corpus document."""
    documents, weights = _weighted_corpus(spark, folder)
    scored = S.sentence_scores(S.candidate_sentences(documents), S.own_term_weights(documents, weights))
    chosen = tables.store_table(spark, S.top_sentences_per_document(S.dedupe_sentences(scored)), "chosen-sentences")
    return S.summary_coverage(chosen, weights.table().select("doc_id", "term", "tfidf"))


def varied_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_key, doc_id, summary)``: corpus summaries whose sentences say different things.

    Summaries under ids that are not integers are set aside.
    """
    documents, weights = _weighted_corpus(spark, folder)
    terms = tables.store_table(spark, S.own_term_weights(documents, weights), "sentence-terms")
    scored = tables.store_table(spark, S.dedupe_sentences(S.sentence_scores(S.candidate_sentences(documents), terms)), "scored-sentences")
    chosen = S.varied_sentences(scored, terms)
    summaries = tables.store_table(spark, S.assemble_summaries(chosen), "varied-summaries")
    tables.store_table(spark, S.malformed_doc_ids(summaries), "malformed-summary-ids")
    return S.keyed_summaries(summaries)
