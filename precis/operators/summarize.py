"""Extractive summaries: each document's best sentences, scored with term weights.

Per document (one body per id, the greatest text in code-point order):

1. cut the body before its first tab;
2. split it at every period-plus-space and trim each piece;
3. drop pieces without a token, keeping positions;
4. score a sentence by the sum of the weights of its five highest-weighted
   distinct terms, looked up in the same document's weights (terms without a
   weight add nothing; a sentence with none scores 0.0 and still competes);
5. collapse identical sentences to one candidate at the last position;
6. keep the three best by score, ties broken by text in UTF-16 order;
7. join them in reading order with ". " and end with ".".

Plan shape. Documents are reduced to one body per id by a partial aggregate,
so a placeholder id carried by many records costs one row per task before the
shuffle. Scoring works on ``(doc_id, pos, term)`` rows without the sentence
text and joins the scores back. Every later step groups by ``doc_id``; a
document then has one body's sentences, which bounds each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precis.functions.numbers import parse_long
from precis.functions.text import (
    cut_at_tab,
    has_token,
    sentence_pieces,
    tokens,
    trim_control,
    utf16_order_key,
)
from precis.operators.weighting import CorpusWeights, augmented_frequency, weigh_corpus

TERMS_PER_SENTENCE = 5
SENTENCES_PER_SUMMARY = 3


def resolve_duplicate_keys(records: DataFrame) -> DataFrame:
    """``(doc_id, text, records)``: one body per exact id string, the greatest text."""
    return records.groupBy("doc_id").agg(F.max("text").alias("text"), F.count(F.lit(1)).alias("records"))


def resolve_duplicate_weights(weights: DataFrame) -> DataFrame:
    """``(doc_id, term, tfidf)``: one weight per key, the largest."""
    return weights.groupBy("doc_id", "term").agg(F.max("tfidf").alias("tfidf"))


def cut_body_at_tab(documents: DataFrame) -> DataFrame:
    """Documents whose text is cut before its first tab."""
    return documents.withColumn("text", cut_at_tab("text"))


def split_sentences(documents: DataFrame) -> DataFrame:
    """``(doc_id, pos, sentence)``: trimmed pieces with their 0-based positions."""
    return documents.select("doc_id", F.posexplode(sentence_pieces("text")).alias("pos", "piece")).select(
        "doc_id", "pos", trim_control("piece").alias("sentence")
    )


def drop_wordless_sentences(sentences: DataFrame) -> DataFrame:
    """Sentences with at least one token; positions are not renumbered."""
    return sentences.filter(has_token("sentence"))


def distinct_sentence_terms(sentences: DataFrame) -> DataFrame:
    """``(doc_id, pos, term)``: each distinct term of each sentence once."""
    return sentences.select("doc_id", "pos", F.explode(F.array_distinct(tokens("sentence"))).alias("term"))


def lookup_term_weights(sentence_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Sentence terms with the weight of the same (doc_id, term), or NULL."""
    return sentence_terms.join(weights.select("doc_id", "term", "tfidf"), ["doc_id", "term"], "left").select(
        "doc_id", "pos", "term", "tfidf"
    )


def _placed_terms(text: str, cut_tab: bool) -> Column:
    """Sorted ``array<(term, pos)>``: every token of a body with the position of its sentence.

    Tokens after the cut at a tab have position -1. Sentences end at a space and the cut is a
    tab, so the tokens of the parts are the tokens of the whole body.
    """
    body = F.col(text)
    kept = cut_at_tab(body) if cut_tab else body

    def placed(words: Column, pos: Column) -> Column:
        return F.transform(words, lambda term: F.struct(term.alias("term"), pos.alias("pos")))

    terms = F.flatten(F.transform(sentence_pieces(kept), lambda piece, pos: placed(tokens(piece), pos)))
    if cut_tab:
        rest = F.substring(body, F.char_length(kept) + 2, F.char_length(body))
        terms = F.when(body.contains("\t"), F.concat(terms, placed(tokens(rest), F.lit(-1)))).otherwise(terms)
    return F.sort_array(terms)


def counted_sentence_terms(documents: DataFrame, cut_tab: bool = True) -> DataFrame:
    """``(doc_id, term, freq, max_freq, places)`` for documents whose id has a single record.

    One row per term of the body, counted inside the row, with the positions of the sentences
    that hold it.
    """
    s = F.col("_placed")
    starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i)["term"] != F.get(s, i - 1)["term"]))
    ends = F.concat(F.slice("_starts", F.lit(2), F.size("_starts")), F.array(F.size(s)))
    runs = F.zip_with("_starts", ends, lambda start, end: F.struct(start.alias("start"), (end - start).alias("freq")))
    placed = documents.select("doc_id", _placed_terms("text", cut_tab).alias("_placed")).filter(F.size("_placed") > 0)
    counted = placed.select("doc_id", "_placed", starts.alias("_starts")).select("doc_id", "_placed", runs.alias("_runs"))
    terms = F.transform(
        "_runs",
        lambda run: F.struct(
            F.get(s, run["start"])["term"].alias("term"),
            run["freq"].cast("long").alias("freq"),
            F.array_distinct(F.slice(s, run["start"] + 1, run["freq"])["pos"]).alias("places"),
        ),
    )
    largest = F.array_max(F.col("_runs")["freq"]).cast("long")
    return counted.select("doc_id", largest.alias("max_freq"), terms.alias("_terms")).select(
        "doc_id", "max_freq", F.inline_outer("_terms")
    )


def own_term_weights(documents: DataFrame, weights: CorpusWeights, cut_tab: bool = True) -> DataFrame:
    """``(doc_id, pos, term, tfidf)``: the distinct terms of every candidate sentence with their weights.

    ``documents`` are the resolved documents ``(doc_id, text, records)`` of the corpus that
    ``weights`` belong to. Where an id has a single record, its terms are counted in the row
    and only meet the idf, which is broadcast; the documents stay where they are. Only ids
    with several records are looked up in the weights by document and term.
    """
    single = counted_sentence_terms(documents.filter(F.col("records") == 1), cut_tab).join(weights.idf, "term")
    single = single.select(
        "doc_id", F.explode("places").alias("pos"), "term", (augmented_frequency() * F.col("idf")).alias("tfidf")
    ).filter(F.col("pos") >= 0)
    merged = candidate_sentences(documents.filter(F.col("records") > 1), cut_tab)
    looked_up = lookup_term_weights(distinct_sentence_terms(merged), weights.of_merged_records())
    return single.unionByName(looked_up.repartition("doc_id"))


def join_documents_weights(doc_ids: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, term, tfidf)``: each document with its weights; a document without any keeps one NULL row."""
    return doc_ids.select("doc_id").join(weights.select("doc_id", "term", "tfidf"), "doc_id", "left")


def top_terms_per_sentence(weighted_terms: DataFrame, k: int = TERMS_PER_SENTENCE) -> DataFrame:
    """``(doc_id, pos, rank, term, tfidf)``: the k best weighted terms by weight, then term."""
    order = Window.partitionBy("doc_id", "pos").orderBy(F.col("tfidf").desc(), F.col("term"))
    return (
        weighted_terms.filter(F.col("tfidf").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("doc_id", "pos", "rank", "term", "tfidf")
    )


def _top_weight_sum(k: int):
    """Sum of the k largest weights, added largest first from 0.0 (NULLs skipped)."""
    best = F.slice(F.sort_array(F.collect_list("tfidf"), asc=False), 1, k)
    return F.aggregate(best, F.lit(0.0), lambda total, x: total + x)


def sentence_scores(candidates: DataFrame, weighted_terms: DataFrame, k: int = TERMS_PER_SENTENCE) -> DataFrame:
    """``(doc_id, pos, sentence, score)`` for every candidate sentence.

    Sentences and terms are gathered in one aggregate instead of a join, so that both stay
    where they are when they come from documents that are already dealt out by id.
    """
    texts = candidates.select("doc_id", "pos", "sentence", F.lit(None).cast("double").alias("tfidf"))
    terms = weighted_terms.select("doc_id", "pos", F.lit(None).cast("string").alias("sentence"), "tfidf")
    scored = texts.unionByName(terms).groupBy("doc_id", "pos").agg(F.max("sentence").alias("sentence"), _top_weight_sum(k).alias("score"))
    return scored.filter(F.col("sentence").isNotNull())


def dedupe_sentences(scored: DataFrame) -> DataFrame:
    """Identical sentences of a document collapsed to the one at the largest position.

    Identical sentences have identical terms and so the same score; a hash
    aggregate keeps the largest position without sorting sentence texts.
    """
    return scored.groupBy("doc_id", "sentence").agg(
        F.max("pos").alias("pos"), F.max("score").alias("score")
    ).select("doc_id", "pos", "sentence", "score")


def top_sentences_per_document(scored: DataFrame, n: int = SENTENCES_PER_SUMMARY) -> DataFrame:
    """``(doc_id, rank, pos, sentence, score)``: the n best by score, then text in UTF-16 order."""
    order = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), utf16_order_key("sentence"))
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("doc_id", "rank", "pos", "sentence", "score")
    )


def restore_sentence_order(chosen: DataFrame) -> DataFrame:
    """``(doc_id, ord, pos, sentence)``: chosen sentences numbered in reading order."""
    return chosen.select(
        "doc_id", F.row_number().over(Window.partitionBy("doc_id").orderBy("pos")).alias("ord"), "pos", "sentence"
    )


def assemble_summaries(chosen: DataFrame) -> DataFrame:
    """``(doc_id, summary)``: chosen sentences in position order, each followed by ". ", final space removed."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", "sentence")))
    text = F.concat(F.array_join(F.transform(ordered, lambda s: s["sentence"]), ". "), F.lit("."))
    return chosen.groupBy("doc_id").agg(text.alias("summary"))


def canonical_doc_ids(summaries: DataFrame) -> DataFrame:
    """Summaries keyed by 64-bit integer id; ids that are not integers are left out."""
    return (
        summaries.withColumn("_id", parse_long("doc_id"))
        .filter(F.col("_id").isNotNull())
        .select(F.col("_id").alias("doc_id"), "summary")
    )


def keyed_summaries(summaries: DataFrame) -> DataFrame:
    """``(doc_key, doc_id bigint, summary)``: summaries under their exact id string, for ids that are integers."""
    return summaries.select(F.col("doc_id").alias("doc_key"), parse_long("doc_id").alias("doc_id"), "summary").filter(
        F.col("doc_id").isNotNull()
    )


def malformed_doc_ids(summaries: DataFrame) -> DataFrame:
    """Summaries whose raw id is not a 64-bit integer, set aside with the raw id."""
    return summaries.filter(parse_long("doc_id").isNull()).select("doc_id", "summary")


def candidate_sentences(documents: DataFrame, cut_tab: bool = True) -> DataFrame:
    """Candidate sentences ``(doc_id, pos, sentence)`` of one body per document."""
    docs = cut_body_at_tab(documents) if cut_tab else documents
    return drop_wordless_sentences(split_sentences(docs.select("doc_id", "text")))


def score_candidates(candidates: DataFrame, weights: DataFrame, k: int = TERMS_PER_SENTENCE) -> DataFrame:
    """Scored candidates, identical sentences collapsed."""
    weighted = lookup_term_weights(distinct_sentence_terms(candidates), weights)
    return dedupe_sentences(sentence_scores(candidates, weighted, k))


def summarize_documents(
    documents: DataFrame,
    weights: DataFrame,
    k: int = TERMS_PER_SENTENCE,
    n: int = SENTENCES_PER_SUMMARY,
    cut_tab: bool = True,
) -> DataFrame:
    """``(doc_id string, summary)`` for resolved documents ``(doc_id, text)`` and resolved weights.

    Documents must already hold one body per id and weights one value per
    (doc_id, term) (see ``resolve_duplicate_keys`` and
    ``resolve_duplicate_weights``). A document without a candidate sentence
    gives no row.
    """
    chosen = top_sentences_per_document(score_candidates(candidate_sentences(documents, cut_tab), weights, k), n)
    return assemble_summaries(chosen)


def varied_sentences(scored: DataFrame, weighted_terms: DataFrame, n: int = SENTENCES_PER_SUMMARY) -> DataFrame:
    """``(doc_id, pos, sentence)``: up to ``n`` sentences per document that say different things.

    Sentences are chosen one at a time. A sentence's score is lowered by its overlap:
    the part of its terms' weight that lies on terms of sentences already chosen. The
    highest lowered score wins, rounded to nine decimals, then the first text in UTF-16 order.
    ``scored`` holds distinct sentences (see ``dedupe_sentences``) and
    ``weighted_terms`` their terms; both are read ``n`` times, so store them first.
    Each turn is a join by document and term, however long a document is.
    """
    chosen = None
    for _ in range(n):
        left, lowered = scored, F.col("score")
        if chosen is not None:
            said = weighted_terms.join(chosen.select("doc_id", "pos"), ["doc_id", "pos"]).select("doc_id", "term").distinct()
            overlap = weighted_terms.join(said.withColumn("_said", F.lit(True)), ["doc_id", "term"], "left").groupBy("doc_id", "pos")
            shares = overlap.agg(F.sum("tfidf").alias("_all"), F.sum(F.when(F.col("_said"), F.col("tfidf"))).alias("_again"))
            left = scored.join(chosen.select("doc_id", "pos"), ["doc_id", "pos"], "left_anti").join(shares, ["doc_id", "pos"], "left")
            part = F.when(F.col("_all") > 0, F.coalesce("_again", F.lit(0.0)) / F.col("_all")).otherwise(F.lit(0.0))
            lowered = F.col("score") * (1 - part)
        order = Window.partitionBy("doc_id").orderBy(F.round(lowered, 9).desc(), utf16_order_key("sentence"))
        best = left.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).select("doc_id", "pos", "sentence")
        chosen = best if chosen is None else chosen.unionByName(best)
    return chosen


def summarize_records(
    records: DataFrame,
    weights: DataFrame,
    k: int = TERMS_PER_SENTENCE,
    n: int = SENTENCES_PER_SUMMARY,
    cut_tab: bool = True,
    weights_resolved: bool = False,
) -> DataFrame:
    """``(doc_id bigint, summary)`` from raw records and raw weights.

    Keeps the greatest body per id and, unless ``weights_resolved`` says the
    weights already hold one row per key, the largest weight per key;
    summarizes and turns the raw ids into integers (two spellings of one
    integer give two rows). Records whose id is not an integer could never
    be written, so they are left out before any work is spent on them.
    """
    integer_ids = records.select("doc_id", "text").filter(parse_long("doc_id").isNotNull())
    documents = resolve_duplicate_keys(integer_ids)
    if not weights_resolved:
        weights = resolve_duplicate_weights(weights)
    return canonical_doc_ids(summarize_documents(documents, weights, k, n, cut_tab))


def summarize_corpus(records: DataFrame, cut_tab: bool = True) -> DataFrame:
    """``(doc_id bigint, summary)``: records weighted, then summarized with their own weights (see ``summarize_records``)."""
    weights = weigh_corpus(records)
    documents = resolve_duplicate_keys(records.select("doc_id", "text").filter(parse_long("doc_id").isNotNull()))
    scored = sentence_scores(candidate_sentences(documents, cut_tab), own_term_weights(documents, weights, cut_tab))
    return canonical_doc_ids(assemble_summaries(top_sentences_per_document(dedupe_sentences(scored))))


def summary_coverage(chosen: DataFrame, weights: DataFrame) -> DataFrame:
    """How much of each summarized document its chosen sentences cover.

    ``chosen`` holds chosen sentences ``(doc_id, sentence, ...)``, which are read
    twice, and ``weights`` one weight per (doc_id, term). Per document with a summary:
    ``terms`` = its weighted terms, ``covered`` = those that occur in a chosen
    sentence, ``term_share`` = covered / terms and ``weight_share`` = the
    covered terms' share of the document's total weight (NULL when that total
    is 0). A quality signal for summaries that needs no labels.
    """
    chosen_terms = distinct_sentence_terms(chosen.withColumn("pos", F.lit(0))).select("doc_id", "term").distinct()
    flagged = weights.join(chosen_terms.withColumn("_covered", F.lit(True)), ["doc_id", "term"], "left")
    covered = F.col("_covered").isNotNull()
    per_doc = flagged.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("terms"),
        F.count(F.when(covered, F.lit(1))).alias("covered"),
        F.sum("tfidf").alias("_total"),
        F.sum(F.when(covered, F.col("tfidf")).otherwise(F.lit(0.0))).alias("_covered_weight"),
    ).join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")
    return per_doc.select(
        "doc_id",
        "terms",
        "covered",
        (F.col("covered").cast("double") / F.col("terms").cast("double")).alias("term_share"),
        F.when(F.col("_total") > 0, F.col("_covered_weight") / F.col("_total")).alias("weight_share"),
    )
