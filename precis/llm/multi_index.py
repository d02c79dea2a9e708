"""Approximate search for the largest inner products with an inverted multi-index.

The two halves of a vector are quantised on their own, so that ``K`` centroids a
half give ``K * K`` cells. A query walks through the cells in the order of the
summed distance of their two centroids, taken from a heap, until the cells hold
the wanted share of all vectors; all entries of those cells are then ranked by
their true inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.llm.common import stored
from precis.llm.vectors import HITS, matrix, part_of, ranked


def centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """``k`` cluster centres of the points by Lloyd's method; repeated points may leave fewer."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        near = nearest(points, centres)
        centres = np.array([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the closest centre of each point."""
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def walk(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells ``(i, j)`` visited by the sum ``left[i] + right[j]``, smallest first, until they hold ``wanted`` entries."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    visited = np.zeros(sizes.shape, bool)
    heap, seen, held = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}, 0
    while heap and held < wanted:
        _, a, b = heappop(heap)
        i, j = by_left[a], by_right[b]
        visited[i, j] = True
        held += sizes[i, j]
        for step in ((a + 1, b), (a, b + 1)):
            if step[0] < len(left) and step[1] < len(right) and step not in seen:
                seen.add(step)
                heappush(heap, (left[by_left[step[0]]] + right[by_right[step[1]]], *step))
    return visited


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    share: float = 0.75,
    cells: int = 16,
    sample: int = 16_384,
    group: int = 16_384,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for every query about the ``k`` nearest other vectors by inner product.

    ``vectors`` and ``queries`` have ``(id, vector array<double>)`` of one length.
    The centroids are fitted on about ``sample`` vectors, chosen by a hash of
    the id; every vector is indexed. A query visits cells until they hold
    ``share`` of all vectors, and at least ``k + 1``. Vectors without any
    structure need a large share for a high recall; clustered ones far less.
    Ties go to the smaller id. Rows that share an id count once.
    """
    total = vectors.count()
    drawn = vectors.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(total, 1)))
    rows = drawn.orderBy("id").collect()
    if not rows:
        rows = vectors.limit(1).collect()
    if not rows:
        return ranked(vectors.sparkSession.createDataFrame([], HITS), k).select("query_id", "rank", "id", "score")
    points = np.array([r["vector"] for r in rows])
    half = max(1, points.shape[1] // 2)
    first, second = centroids(points[:, :half], cells), centroids(points[:, half:], cells)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["vector"].to_numpy())
                yield batch.assign(i=nearest(values[:, :half], first), j=nearest(values[:, half:], second))

    index = stored(vectors.mapInPandas(assign, "id long, vector array<double>, i int, j int"), "multi-index")
    sizes = np.zeros((len(first), len(second)), np.int64)
    for r in index.groupBy("i", "j").count().collect():
        sizes[r["i"], r["j"]] = r["count"]
    wanted = max(share * total, k + 1)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, vector in zip(batch["id"], batch["vector"], strict=True):
                visited = walk(-first @ vector[:half], -second @ vector[half:], sizes, wanted)
                out += [(key, vector, i, np.flatnonzero(visited[i])) for i in np.flatnonzero(visited.any(axis=1))]
            yield pd.DataFrame(out, columns=["id", "vector", "i", "cells"])

    # The entries of one first-half centroid form a group; large groups and many queries are dealt further.
    parts = F.array(*[F.lit(max(1, -(-int(n) // group))) for n in sizes.sum(axis=1)])
    blocks = max(1, -(-queries.count() // group))
    dealt = index.withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts, F.col("i"))).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.mapInPandas(route, "id long, vector array<double>, i int, cells array<int>")
    asked = asked.withColumn("block", part_of("id", blocks)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.get(parts, F.col("i")) - 1))
    )

    def rank(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, values, rows = matrix(entries)
        own, wanted, routes = matrix(asked)
        if not len(ids) or not len(own):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        open_cells = np.zeros((len(own), len(second)), bool)
        for row, visited in zip(open_cells, routes["cells"], strict=True):
            row[visited] = True
        cell, out = rows["j"].to_numpy(), []
        for start in range(0, len(own), 512):
            part = slice(start, start + 512)
            scores = np.where(open_cells[part][:, cell], wanted[part] @ values.T, -np.inf)
            scores[own[part, None] == ids] = -np.inf
            # Products of a whole matrix may differ in the last bit: keep near ties, then sum again one by one.
            kth = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            query, found = np.nonzero((scores > -np.inf) & (scores >= (kth - 1e-9 * np.abs(kth))[:, None]))
            exact = (wanted[part][query] * values[found]).sum(axis=1)
            hits = pd.DataFrame({"query_id": own[part][query], "id": ids[found], "score": exact})
            out.append(hits.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(out)

    keys = ["i", "part", "block"]
    hits = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(rank, HITS)
    return ranked(hits, k).select("query_id", "rank", "id", "score")
