"""The operators applied to whole tables of a folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.llm import (
    exact_duplicates,
    kd_search,
    language_id,
    main_text,
    mixing,
    multi_index,
    near_duplicates,
    ngram_scoring,
    piece_encoding,
    secret_scan,
    vectors,
)
from precis.llm.common import fold, read_table

VOCABULARY = "piece_bpe_32k.model"
MIX = {"good": 0.85, "poor": 0.10, "toxic": 0.05}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def best_matches_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector by the inner product of components in steps of 1/64."""
    table = vectors.usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    steps = table.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    found = kd_search.exact_top_k(steps, steps.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def best_matches_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 best matches of every twentieth vector by inner product."""
    table = vectors.usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding", zeros=False)
    found = multi_index.approximate_top_k(table, table.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by a model of the same pages."""
    pages = read_table(spark, folder, "pages")
    return main_text.main_texts(pages, main_text.learn(pages))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of the training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 7) == 2)
    scores = ngram_scoring.score_texts(documents, documents.where("not held_out"))
    rest = [c for c in scores.columns if c != "doc_id"]
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *rest)


def quality_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` of labelled documents: toxic, good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that give good, poor and toxic text their target parts of the corpus."""
    labels = quality_domains(read_table(spark, folder, "labels"))
    return mixing.mixing_rates(read_table(spark, folder, "documents"), labels, MIX)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of the training."""
    documents = read_table(spark, folder, "documents")
    training = documents.where(fold("doc_id", 5) != 0)
    model = language_id.learn(training, piece_encoding.read_model(vocabulary_path()))
    found = language_id.predict_languages(documents, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.secret_digests(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's encoding and of the text decoded from it."""
    model = piece_encoding.read_model(vocabulary_path())
    return piece_encoding.encoding_digests(read_table(spark, folder, "documents"), model)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one stays of all with the same text."""
    found = exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
