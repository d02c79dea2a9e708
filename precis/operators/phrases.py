"""Two-word phrases: neighbouring words that occur together more often than chance allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.functions.text import sentence_pieces, tokens

LEAST_FREQUENCY = 5
LEAST_SCORE = 10.83  # a ratio this high comes about by chance once in a thousand times


def neighbouring_words(records: DataFrame) -> DataFrame:
    """``(first, second, freq)``: how often each ordered pair of words stands together within a sentence."""
    sentences = records.select(F.explode(sentence_pieces("text")).alias("sentence")).select(tokens("sentence").alias("words"))
    following = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.struct(F.get("words", i - 1).alias("first"), F.get("words", i).alias("second")))
    pairs = sentences.filter(F.size("words") > 1).select(F.explode(following).alias("pair"))
    return pairs.groupBy("pair.first", "pair.second").agg(F.count(F.lit(1)).alias("freq"))


def _share(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """``O * ln(O / E)`` of one cell of a contingency table; nothing for an empty cell."""
    return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(F.lit(0.0))


def key_phrases(pairs: DataFrame, least_frequency: int = LEAST_FREQUENCY, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(first, second, freq, score)`` of the pairs that stand together more often than their words alone explain.

    ``score`` is the log-likelihood ratio of the pair against independent words. The
    totals per word are one row each and join only the pairs that are frequent enough,
    so a word that is everywhere brings no more rows than its frequent neighbours.
    """
    as_first = pairs.groupBy("first").agg(F.sum("freq").cast("double").alias("a"))
    as_second = pairs.groupBy("second").agg(F.sum("freq").cast("double").alias("b"))
    total = pairs.agg(F.sum("freq").cast("double").alias("n"))
    frequent = pairs.filter(F.col("freq") >= least_frequency).join(as_first, "first").join(as_second, "second").crossJoin(F.broadcast(total))
    both, a, b, n = F.col("freq").cast("double"), F.col("a"), F.col("b"), F.col("n")
    score = 2 * (
        _share(both, a, b, n)
        + _share(a - both, a, n - b, n)
        + _share(b - both, n - a, b, n)
        + _share(n - a - b + both, n - a, n - b, n)
    )
    scored = frequent.filter(both * n > a * b).withColumn("score", score)
    return scored.filter(F.col("score") >= least_score).select("first", "second", "freq", "score")
