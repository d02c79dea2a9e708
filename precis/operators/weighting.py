"""TF-IDF weighting of a corpus of document records.

For records ``(doc_id, text)``:

- ``N`` is the number of records, token-free ones and every record of a
  repeated id included;
- ``freq(d, t)`` counts term ``t`` over all records whose id string is ``d``;
- ``tf = 0.5 + 0.5 * freq / max_freq(d)`` (augmented term frequency);
- ``doc_freq(t)`` is the number of distinct ids containing ``t``;
- ``idf = log10(N / doc_freq)``, unsmoothed;
- ``tfidf = tf * idf``, zero weights kept.

Plan shape. Most ids belong to one record. Its terms are counted inside the row, so
neither its text nor its counts are shuffled. Only the records of repeated ids are
counted per ``(doc_id, term)`` with a shuffle; a map-side partial aggregate keeps an
id that carries a large share of all records (a placeholder id) small. The idf side is
one row per term; it is stored and broadcast unless the vocabulary is very large.
``N`` is a one-row aggregate and is always broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.functions.text import tokens
from precis.session import store_table

# Largest number of repeated ids whose list is broadcast; beyond it all records are
# counted with a shuffle. Ids are short, so the list stays below a hundred MB.
REPEATED_IDS_BROADCAST_LIMIT = 1_000_000

# Largest vocabulary that is broadcast with its idf; a larger one is joined by term.
VOCABULARY_BROADCAST_LIMIT = 1_000_000


def tokenize_corpus(records: DataFrame) -> DataFrame:
    """One row per token occurrence: ``(path, offset, doc_id, seq, term)``.

    ``seq`` is the token's 0-based position among its record's tokens.
    """
    return records.select("path", "offset", "doc_id", F.posexplode(tokens("text")).alias("seq", "term"))


def record_terms(records: DataFrame) -> DataFrame:
    """``(doc_id, term)``: the distinct terms of every record."""
    return records.select("doc_id", F.explode(F.array_distinct(tokens("text"))).alias("term"))


def _counted_terms(sorted_tokens: str) -> Column:
    """``array<(term, freq)>`` of a sorted array column: the length of each run of equal tokens."""
    s = F.col(sorted_tokens)
    starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(s)), F.array(F.size(s)))
    runs = F.zip_with(
        starts, ends, lambda start, end: F.struct(F.get(s, start).alias("term"), (end - start).cast("long").alias("freq"))
    )
    return F.when(F.size(s) > 0, runs)


def _split_by_id(records: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """The records whose id no other record has, and the other ones; None for a part without records."""
    often = records.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    ids = often.limit(REPEATED_IDS_BROADCAST_LIMIT + 1).collect()
    if not ids:
        return records, None
    if len(ids) > REPEATED_IDS_BROADCAST_LIMIT:
        return None, records
    repeated = F.broadcast(records.sparkSession.createDataFrame(ids, often.schema))
    return records.join(repeated, "doc_id", "left_anti"), records.join(repeated, "doc_id", "left_semi")


def term_counts(records: DataFrame, with_largest: bool = False) -> DataFrame:
    """``(doc_id, term, freq)``: occurrences of each term over all records of an id.

    ``with_largest`` adds ``max_freq``, the largest count of the same document, which
    ``max_term_frequency`` then takes as it is, and ``merged``, which is false only where
    the id has a single record.
    """
    columns = ["doc_id", "term", "freq", *(["max_freq", "merged"] if with_largest else [])]
    once, repeated = _split_by_id(records.filter(F.col("doc_id").isNotNull()).select("doc_id", "text"))
    parts = []
    if once is not None:
        counted = once.select("doc_id", F.sort_array(tokens("text")).alias("_tokens")).select(
            "doc_id", _counted_terms("_tokens").alias("_terms")
        )
        if with_largest:
            largest = F.array_max(F.transform("_terms", lambda t: t["freq"]))
            counted = counted.select("doc_id", "_terms", largest.alias("max_freq"), F.lit(False).alias("merged"))
        # An inner inline would have Spark test the array in the scan as well, building it anew for every token.
        parts.append(counted.select("*", F.inline_outer("_terms")).filter(F.col("term").isNotNull()).select(*columns))
    if repeated is not None:
        counts = (
            repeated.select("doc_id", F.explode_outer(tokens("text")).alias("term"))
            .filter(F.col("term").isNotNull())
            .groupBy("doc_id", "term")
            .agg(F.count(F.lit(1)).alias("freq"))
        )
        parts.append(max_term_frequency(counts).withColumn("merged", F.lit(True)) if with_largest else counts)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def max_term_frequency(counts: DataFrame) -> DataFrame:
    """Term counts with ``max_freq``, the largest count of the same document.

    Counts that carry it already are taken as they are. Otherwise the largest counts
    are one row per id, aggregated map-side; adaptive execution broadcasts them when
    they are few and splits an id that holds many terms otherwise.
    """
    if "max_freq" not in counts.columns:
        counts = counts.join(counts.groupBy("doc_id").agg(F.max("freq").alias("max_freq")), "doc_id")
    return counts.select("doc_id", "term", "freq", "max_freq")


def augmented_frequency() -> Column:
    """``0.5 + 0.5 * freq / max_freq`` in (0.5, 1]."""
    return F.lit(0.5) + F.lit(0.5) * (F.col("freq").cast("double") / F.col("max_freq").cast("double"))


def augmented_tf(counts_with_max: DataFrame) -> DataFrame:
    """``(doc_id, term, tf)``, see ``augmented_frequency``."""
    return counts_with_max.select("doc_id", "term", augmented_frequency().alias("tf"))


def document_count(records: DataFrame) -> DataFrame:
    """One row ``n_docs``: the number of records (the N of the idf)."""
    return records.agg(F.count(F.lit(1)).alias("n_docs"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(term, doc_freq)``: distinct ids per term.

    Term counts hold one row per (doc_id, term), so a row count per term is the
    distinct count; the partial aggregate keeps common terms cheap. Any table
    with one row per (doc_id, term) will do, such as stored term frequencies.
    """
    if "freq" in counts.columns:
        # Counting documents where the term occurs keeps ``freq`` in use, so this
        # branch shares the counting shuffle with the term frequencies instead of
        # tokenizing the corpus a second time.
        occurs = F.when(F.col("freq") > 0, F.lit(1))
    else:
        occurs = F.lit(1)
    return counts.groupBy("term").agg(F.count(occurs).alias("doc_freq"))


def attach_corpus_size(doc_freq: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, doc_freq, n_docs)``: the one-row corpus size broadcast to every term."""
    return doc_freq.crossJoin(F.broadcast(n_docs.select("n_docs")))


def inverse_document_frequency(term_stats: DataFrame) -> DataFrame:
    """Adds ``idf = log10(n_docs / doc_freq)`` to ``(term, doc_freq, n_docs)``."""
    ratio = F.col("n_docs").cast("double") / F.col("doc_freq").cast("double")
    return term_stats.withColumn("idf", F.log10(ratio))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(doc_id, term, tf, idf, tfidf)``: each term frequency times its term's idf."""
    return tf.join(idf.select("term", "idf"), "term").select(
        "doc_id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def shared_idf(idf: DataFrame) -> DataFrame:
    """``(term, idf)`` stored once, and broadcast in joins unless the vocabulary is very large.

    Without this, the many rows of a join by term would be shuffled before Spark
    learns how small the vocabulary is.
    """
    stored = store_table(idf.sparkSession, idf.select("term", "idf"), "idf")
    return F.broadcast(stored) if stored.count() <= VOCABULARY_BROADCAST_LIMIT else stored


def counted_idf(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, idf)`` from term counts and the record count, see ``shared_idf``."""
    return shared_idf(inverse_document_frequency(attach_corpus_size(document_frequency(counts), n_docs)))


def weigh_counts(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Weights ``(doc_id, term, tf, idf, tfidf)`` from term counts and the record count.

    The counts are read twice, so store them first where they are costly.
    """
    return tfidf_weights(augmented_tf(max_term_frequency(counts)), counted_idf(counts, n_docs))


@dataclass(frozen=True)
class CorpusWeights:
    """The weights of a corpus: its stored term counts and the idf of every term.

    Where an id has a single record, the record's text and the idf already tell its weights.
    """

    counts: DataFrame
    idf: DataFrame

    def table(self) -> DataFrame:
        """``(doc_id, term, tf, idf, tfidf)`` of every document."""
        return tfidf_weights(augmented_tf(max_term_frequency(self.counts)), self.idf)

    def of_merged_records(self) -> DataFrame:
        """``(doc_id, term, tf, idf, tfidf)`` of the ids that several records carry."""
        return tfidf_weights(augmented_tf(max_term_frequency(self.counts.filter("merged"))), self.idf)


def weigh_corpus(records: DataFrame) -> CorpusWeights:
    """The weights of records, with the term counts stored once."""
    counts = store_table(records.sparkSession, term_counts(records, with_largest=True), "term-counts")
    return CorpusWeights(counts, counted_idf(counts, document_count(records)))


def weigh_records(records: DataFrame) -> DataFrame:
    """Weights ``(doc_id, term, tf, idf, tfidf)`` of records."""
    return weigh_corpus(records).table()


def corpus_weights(records: DataFrame) -> DataFrame:
    """``(doc_id, term, tfidf)`` for every term of every document of the records."""
    return weigh_records(records).select("doc_id", "term", "tfidf")


def weight_drift(records: DataFrame, is_old: Column) -> DataFrame:
    """How far each term's idf moves from an older part of the corpus to all of it.

    ``is_old`` marks the records of the older snapshot. Returns ``(term,
    old_doc_freq, new_doc_freq, old_idf, new_idf, drift)``; a term that the old
    snapshot lacks has ``old_doc_freq`` 0 and no old idf or drift. The texts
    are tokenized once for both snapshots.
    """
    terms = records.select("doc_id", is_old.alias("_old"), F.explode(F.array_distinct(tokens("text"))).alias("term"))
    per_term = (
        terms.groupBy("doc_id", "term").agg(F.max("_old").alias("_old"))
        .groupBy("term").agg(F.count_if("_old").alias("old_doc_freq"), F.count(F.lit(1)).alias("new_doc_freq"))
    )
    sizes = records.agg(F.count_if(is_old).cast("double").alias("_old_n"), F.count(F.lit(1)).cast("double").alias("_new_n"))
    old_idf = F.when(F.col("old_doc_freq") > 0, F.log10(F.col("_old_n") / F.col("old_doc_freq")))
    return (
        per_term.crossJoin(F.broadcast(sizes))
        .withColumns({"old_idf": old_idf, "new_idf": F.log10(F.col("_new_n") / F.col("new_doc_freq"))})
        .select("term", "old_doc_freq", "new_doc_freq", "old_idf", "new_idf", (F.col("new_idf") - F.col("old_idf")).alias("drift"))
    )
