"""Hard negatives: rows of another label that score almost as well as an anchor's positives.

Anchors are joined into minimum spanning trees. Where a row's score
at an anchor is known, its score at a neighbouring anchor can differ by no more than
the distance of the two anchors times the row's norm. So the search walks along the
tree with a lower and an upper bound for every row, and scores only the rows whose
bounds reach into the range of scores that is asked for.

Rows are dealt into shards, and every block of anchors meets every shard in a task of
its own. A first pass finds the positives, a second one the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from precis.llm.common import stored
from precis.llm.vectors import matrix, part_of

TREE = 512  # anchors in one tree, and so the most bounds kept at a time
SLACK = 1e-9  # relative room for rounding in the bounds


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
    """``(node, parent, distance, depth)`` of a minimum spanning tree, parents before their children, depth first.

    The root has itself as its parent.
    """
    parent, near = np.zeros(len(points), int), np.full(len(points), np.inf)
    outside, node = np.ones(len(points), bool), 0
    children: list[list[int]] = [[] for _ in points]
    for _ in range(len(points) - 1):
        outside[node] = False
        distance = np.sqrt(np.square(points - points[node]).sum(axis=1))
        closer = outside & (distance < near)
        parent[closer], near[closer] = node, distance[closer]
        node = int(np.where(outside, near, np.inf).argmin())
        children[parent[node]].append(node)
    near[0], todo = 0.0, [(0, 0)]
    while todo:
        node, depth = todo.pop()
        yield node, int(parent[node]), float(near[node]), depth
        todo += [(child, depth + 1) for child in children[node]]


class BoundedScores:
    """Inner products of rows with anchors, known as bounds and worked out where a caller needs them."""

    def __init__(self, anchors: np.ndarray, points: np.ndarray):
        self.anchors, self.points = anchors, points
        self.norms = np.sqrt(np.square(points).sum(axis=1))

    def __iter__(self) -> Iterator[int]:
        """Visit the anchors, tree by tree; ``low`` and ``high`` then bound the current anchor's scores."""
        lengths = np.sqrt(np.square(self.anchors).sum(axis=1))
        for first in range(0, len(self.anchors), TREE):
            path: list[tuple[np.ndarray, np.ndarray]] = []
            for node, parent, distance, depth in spanning_tree(self.anchors[first : first + TREE]):
                self.anchor = first + node
                if depth == 0:
                    self.low = self.points @ self.anchors[self.anchor]
                    self.high = self.low.copy()
                else:
                    reach = self.norms * (distance + SLACK * (1 + lengths[first + parent]))
                    self.low, self.high = path[depth - 1][0] - reach, path[depth - 1][1] + reach
                yield self.anchor
                del path[depth:]
                path.append((self.low, self.high))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Exact scores of some rows at the current anchor."""
        unknown = rows[self.low[rows] < self.high[rows]]
        if 4 * len(unknown) > len(self.points):  # cheaper than picking most of the rows
            self.low = self.points @ self.anchors[self.anchor]
            self.high = self.low.copy()
        else:
            self.low[unknown] = self.high[unknown] = self.points[unknown] @ self.anchors[self.anchor]
        return self.low[rows]

    def best(self, rows: np.ndarray, k: int, least: float, most: float, ids: np.ndarray) -> np.ndarray:
        """The ``k`` best of some rows with scores from ``least`` to ``most``, best first, ties to the smaller id."""
        sure = self.low[rows][(self.low[rows] >= least) & (self.high[rows] <= most)]
        if len(sure) >= k:
            least = max(least, np.partition(sure, -k)[-k])
        rows = rows[(self.high[rows] >= least) & (self.low[rows] <= most)]
        scores = self.score(rows)
        inside = (scores >= least) & (scores <= most)
        rows, scores = rows[inside], scores[inside]
        return rows[np.lexsort((ids[rows], -scores))[:k]]


def _by_label(labels: np.ndarray) -> dict:
    """Row numbers of every label."""
    order = np.argsort(labels, kind="stable")
    values, starts = np.unique(labels[order], return_index=True)
    return dict(zip(values.tolist(), np.split(order, starts[1:]), strict=True))


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least: float = 30,
    most: float = 90,
    shard: int = 8_192,
    block: int = 8_192,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` and ``anchors`` have ``(id long, vector array<double>, label)`` with
    vectors of one length; rows without a label must have been left out. A row's score is its inner product with the
    anchor. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each of them come the ``negatives`` best rows of other labels
    that score from ``least`` to ``most`` percent of the positive's score, ranked from 1.
    Everywhere, higher scores come first and ties go to the smaller id. Fewer rows are
    returned where there are no more, and none for a positive score below zero. Rows that
    share an id count once, with the smallest vector. Scores of whole numbers are exact below 2**53.
    """
    shards = max(1, -(-vectors.count() // shard))
    blocks = max(1, -(-anchors.count() // block))
    points = stored(vectors.select("id", "vector", "label", part_of("id", shards).alias("shard")), "mined-vectors")
    asked = anchors.select("id", "vector", "label", part_of("id", blocks).alias("block"))

    def meet(asked: DataFrame, search, schema: str) -> DataFrame:
        """Run ``search`` over every block of anchors with every shard of rows."""
        left = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, schema)

    def find_positives(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, values, rows = matrix(points)
        own, wanted, anchor_rows = matrix(asked)
        found = []
        if len(ids) and len(own):
            labels, of_label, scores = anchor_rows["label"].tolist(), _by_label(rows["label"].to_numpy()), BoundedScores(wanted, values)
            for i in scores:
                same = of_label.get(labels[i], np.zeros(0, int))
                best = scores.best(same[ids[same] != own[i]], positives, -np.inf, np.inf, ids)
                found += [(own[i], ids[j], scores.low[j]) for j in best]
        return pd.DataFrame(found, columns=["anchor_id", "id", "score"])

    def find_negatives(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, values, rows = matrix(points)
        own, wanted, anchor_rows = matrix(asked)
        found = []
        if len(ids) and len(own):
            labels, all_labels, scores = anchor_rows["label"].tolist(), rows["label"].to_numpy(), BoundedScores(wanted, values)
            for i in scores:
                other = np.flatnonzero(all_labels != labels[i])
                for positive in anchor_rows["positives"].iloc[i]:
                    score = positive["score"]
                    best = scores.best(other, negatives, least * score / 100, most * score / 100, ids)
                    found += [(own[i], positive["id"], score, ids[j], scores.low[j]) for j in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])

    def first(rows: DataFrame, group: list[str], k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    near = first(meet(asked, find_positives, "anchor_id long, id long, score double"), ["anchor_id"], positives)
    chosen = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    informed = asked.join(chosen, asked.id == chosen.anchor_id).drop("anchor_id")
    schema = "anchor_id long, positive_id long, positive_score double, id long, score double"
    return first(meet(informed, find_negatives, schema), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
