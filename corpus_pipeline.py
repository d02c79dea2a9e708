"""From raw documents to token ids: the stages of preparing a training corpus, one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precis.llm import language_id, mixing, near_duplicates, piece_encoding, secret_scan
from precis.llm.common import read_table, stored
from precis.llm.queries import quality_domains, vocabulary_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the corpus is labelled with."""
    model = language_id.learn(docs, piece_encoding.read_model(vocabulary_path()))
    found = language_id.predict_languages(docs, model).where(f"lang_pred != '{language_id.UNKNOWN}'")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and ``n_chars`` counted again."""
    return secret_scan.mask_secrets(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or dropped so that toxic text goes and the rest keeps its amount."""
    labels = quality_domains(read_table(spark, folder, "labels"))
    return mixing.repeat_by_rate(docs, mixing.mixing_rates(docs, labels, without=("toxic",)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return piece_encoding.encode_texts(docs, piece_encoding.read_model(vocabulary_path())).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each writes its result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
