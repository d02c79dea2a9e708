"""Exact duplicates among documents, with the most frequent texts handled apart.

Every text is reduced to a digest. A Misra-Gries sketch names the digests that
many rows may share; an exact count of just those finds the row that stays of
each, and this short list is broadcast, so that the rows of a text that is
everywhere are settled where they are. Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.llm.common import stored

# White space that doesn't tell texts apart: space, tab, newline, vertical tab, form feed and carriage return.
IGNORED = " \t\n\x0b\x0c\r"

# The sketch follows so many digests at a time and misses none that takes more than
# about a two-thousandth of all rows; so many at most are broadcast, under 1 MB.
TRACKED, BROADCAST = 10_000, 5_000
SKETCHES = 64  # merged in parallel before they become one


def normalised(text: Column) -> Column:
    """A text without its white space; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _frequent(rows: DataFrame) -> DataFrame:
    """``(short)``: hashes of the digests that may be frequent, at most ``BROADCAST`` of them."""
    parts = rows.select(F.xxhash64("digest").alias("short"), (F.spark_partition_id() % SKETCHES).alias("part"))
    # A null, which matches no digest, gives a sketch even where there are no rows.
    parts = parts.union(rows.sparkSession.range(1).select(F.lit(None).cast("long"), F.lit(0)))
    sketches = parts.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(short, {TRACKED})").alias("sketch"))
    # One partition, as sketches can't be combined with what an empty one gives.
    merged = sketches.repartition(1).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    return merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {BROADCAST})")).alias("found")).select("found.item")


def _winners(rows: DataFrame) -> DataFrame:
    """``(digest, keep_id, keep_row, group_size)``: of each digest the row that stays, and the number of rows."""
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    return groups.select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` of every row of ``(doc_id, text)``.

    Texts are equal when they are the same without white space; ``digest`` is the
    SHA-256 of that form. Of equal texts, the row with the most characters stays,
    then the one with the smallest id, a null id last; of rows that agree in all of
    this exactly one is ``kept``. Null texts count as empty and are equal to each
    other. An empty table gives no rows; other columns are ignored.
    """
    rows = stored(
        documents.select(
            "doc_id",
            F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
            F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    candidates = rows.join(F.broadcast(_frequent(rows)), F.xxhash64("digest") == F.col("item"), "left_semi")
    frequent = F.broadcast(stored(_winners(candidates), "frequent-digests"))
    others = rows.join(frequent, "digest", "left_anti")
    settled = rows.join(frequent, "digest").unionByName(others.join(_winners(others), "digest"))
    return settled.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
