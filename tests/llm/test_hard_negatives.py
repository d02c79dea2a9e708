"""Hard negatives against a plain version. All vectors are made up for the tests."""

import numpy as np
import pytest

from precis.llm.hard_negatives import BoundedScores, hard_negatives, spanning_tree
from precis.llm.vectors import usable

SCHEMA = "id long, embedding array<double>, label int, vector string, rank int"


def plain(ids, labels, points, anchors):
    found = []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = points @ points[i]
        others = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in others if labels[j] == labels[i]][:5]:
            near = [j for j in others if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found += [(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(near[:10])]
    return sorted(found)


def test_tree_spans_all_anchors_by_short_edges():
    points = np.random.default_rng(1).normal(size=(40, 3))
    edges = list(spanning_tree(points))
    assert sorted(node for node, *_ in edges) == list(range(40))
    depth = {}
    for node, parent, distance, level in edges:
        assert level == (depth[parent] + 1 if node != parent else 0)
        assert distance == pytest.approx(np.linalg.norm(points[node] - points[parent]))
        depth[node] = level
    # Every point's nearest other point is its neighbour in a minimum spanning tree.
    pairs = {frozenset(edge[:2]) for edge in edges}
    far = np.linalg.norm(points[:, None] - points, axis=2) + np.eye(40) * 99
    assert all(frozenset((i, int(far[i].argmin()))) in pairs for i in range(40))


def test_bounds_hold_at_every_anchor():
    rng = np.random.default_rng(2)
    anchors, points = rng.normal(size=(30, 4)), rng.normal(size=(200, 4))
    scores = BoundedScores(anchors, points)
    for i in scores:
        exact = points @ anchors[i]
        assert (scores.low <= exact + 1e-12).all() and (exact - 1e-12 <= scores.high).all()
        scores.score(np.arange(0, 200, 9))


@pytest.mark.parametrize("size", [60, 8_192])
def test_negatives_equal_the_plain_version(spark, size):
    rng = np.random.default_rng(3)
    centres = rng.integers(-20, 20, size=(6, 5))
    points = (centres[rng.integers(0, 6, 400)] + rng.integers(-5, 6, size=(400, 5))).astype(float)
    points[100:180] = points[100]  # ties
    labels = rng.integers(0, 3, 400)
    labels[399] = 77  # no other row of this label
    rows = [(i, p.tolist(), int(label), "other", i) for i, (p, label) in enumerate(zip(points, labels, strict=True))]
    rows += [rows[5], (900, None, 1, None, 0), (901, [1.0, None], 1, None, 0), (902, [float("nan")] * 5, 1, None, 0), (903, [], 1, None, 0)]
    table = usable(spark.createDataFrame(rows, SCHEMA), "id", "embedding", keep=("label",))
    found = hard_negatives(table, table.where("id % 10 = 9"), shard=size, block=size // 3)
    expected = plain(np.arange(400), labels, points, range(9, 400, 10))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert expected and sorted(map(tuple, found.select(columns).collect())) == expected


def test_no_vectors_give_no_negatives(spark):
    table = usable(spark.createDataFrame([], SCHEMA), "id", "embedding", keep=("label",))
    assert hard_negatives(table, table).count() == 0
