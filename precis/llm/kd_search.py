"""Exact search for the largest inner products with KD-trees.

The vectors are dealt into shards, and each shard is split at medians into a
tree whose nodes keep tight bounding boxes. A query visits the nodes best first,
by the largest inner product that a node's box allows, and stops when no box
left can beat its k-th best score. Each query first searches the shard it lives
in; the k-th score found there goes with it to all other shards, so that they
return little more than what belongs in the result.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.llm.common import stored
from precis.llm.vectors import HITS, matrix, part_of, ranked

LEAF = 512


class Tree:
    """Median splits over the points of one shard; node 0 is the root."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        todo = [(0, len(points), -1)]
        while todo:
            start, end, parent = todo.pop()
            part = points[self.order[start:end]]
            node = len(self.spans)
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            self.spans.append((start, end))
            self.children.append(None)
            if parent >= 0:
                self.children[parent] = (self.children[parent] or ()) + (node,)
            if end - start > LEAF and (high[-1] > low[-1]).any():
                middle = (end - start) // 2
                split = np.argpartition(part[:, (high[-1] - low[-1]).argmax()], middle)
                self.order[start:end] = self.order[start:end][split]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.points = np.ascontiguousarray(points[self.order])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int, least: float):
        """``(scores, ids)`` of the ``k`` best points with a score of at least ``least``, without the query's own id."""
        scores, found = np.zeros(0), np.zeros(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heappush(heap, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            leaf = self.points[start:end] @ query
            good = np.flatnonzero(leaf >= least)
            if len(good):
                near = ids[self.order[start:end][good]]
                other = near != own
                scores = np.concatenate([scores, leaf[good][other]])
                found = np.concatenate([found, near[other]])
                if len(scores) >= k:
                    best = np.lexsort((found, -scores))[:k]
                    scores, found = scores[best], found[best]
                    least = max(least, scores[-1])
        return scores, found


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard: int = 16_384, block: int = 8_192) -> DataFrame:
    """``(query_id, rank, id, score)``: for every query the ``k`` other vectors with the largest inner product.

    ``vectors`` and ``queries`` have ``(id, vector array<double>)`` of one length;
    a query leaves out the vector of its own id. Ties go to the smaller id; a
    query with fewer than ``k`` candidates gets them all. Rows that share an id
    count once, with the smallest vector. Inner products of whole numbers are
    exact below 2**53. A task holds one shard and one block of queries.
    """
    shards = max(1, -(-vectors.count() // shard))
    blocks = max(1, -(-queries.count() // block))
    points = vectors.withColumn("shard", part_of("id", shards))
    # New column identities, as the queries may come from the same table as the vectors.
    own = queries.select(F.col("id").alias("id"), F.col("vector").alias("vector"))
    asked = own.withColumn("home", part_of("id", shards)).withColumn("least", F.lit(float("-inf")))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, values, _ = matrix(points)
        own, wanted, rows = matrix(asked)
        if not len(ids) or not len(own):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        tree = Tree(values)
        bounds, parts = tree.bounds(wanted), []
        for i, least in enumerate(rows["least"]):
            scores, found = tree.search(wanted[i], bounds[i], ids, own[i], k, least)
            parts.append((np.full(len(found), own[i]), found, scores))
        query, found, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pd.DataFrame({"query_id": query, "id": found, "score": scores})

    home = stored(points.groupBy("shard").cogroup(asked.groupBy("home")).applyInPandas(search, HITS), "home-hits")
    if shards == 1:
        return ranked(home, k).select("query_id", "rank", "id", "score")
    kth = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    informed = asked.join(kth, asked.id == kth.query_id, "left").select(
        "id", "vector", "home", F.coalesce("kth", "least").alias("least"), part_of("id", blocks).alias("block")
    )
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
    left = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = informed.withColumn("shard", F.explode(others))
    away = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, HITS)
    return ranked(home.union(away), k).select("query_id", "rank", "id", "score")
