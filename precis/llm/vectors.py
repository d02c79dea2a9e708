"""Helpers for searches over a table of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HITS = "query_id long, id long, score double"


def usable(vectors: DataFrame, key: str, vector: str, zeros: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, vector array<double>)`` of the rows that can take part in a search, and the columns to ``keep``.

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and with ``zeros=False`` also those of only zeros. Shorter vectors are
    filled up with zeros to the longest one's length.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    if not zeros:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    length = rows.agg(F.max(F.size(vector))).first()[0] or 0
    values = F.col(vector).cast("array<double>")
    filled = F.when(F.size(vector) == length, values).otherwise(
        F.concat(values, F.array_repeat(F.lit(0.0), F.lit(length) - F.size(vector)))
    )
    return rows.select(F.col(key).cast("long").alias("id"), filled.alias("vector"), *keep)


def part_of(key: str | Column, parts: int) -> Column:
    """Part of a row when ids are dealt evenly into so many parts."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Ids, vectors and rows of a group, by id; of rows that share an id the smallest vector stays."""
    rows = rows.assign(order=rows["vector"].map(tuple)) if rows["id"].duplicated().any() else rows
    rows = rows.sort_values(["id", "order"] if "order" in rows else "id").drop_duplicates("id")
    values = np.stack(rows["vector"].to_numpy()) if len(rows) else np.zeros((0, 0))
    return rows["id"].to_numpy(np.int64), values, rows


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of every query with their ranks from 1; ties go to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)
