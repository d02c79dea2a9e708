"""Periodic runs against a plain version. All texts are made up for the tests."""

import random

import numpy as np

from precis.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs, run_digests


def plain_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = j + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw, most=150):
    words = []
    for _ in range(draw.randint(0, 6)):
        words += [draw.randint(0, draw.choice([1, 2, 5])) for _ in range(draw.randint(1, 7))] * draw.choice([1, 1, 2, 4, 5, 9])
    return words[:most]


def test_common_extensions_count_agreeing_words():
    draw = random.Random(1)
    words = np.array([*(repetitive(draw) or [0]), *([1, 0, 2] * 30), 9])
    agree = CommonExtensions(words)
    a, b = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]).T

    def count(i, j):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n

    assert agree(a, b).tolist() == [count(i, j) for i, j in zip(a, b, strict=True)]


def test_runs_equal_the_plain_version():
    draw = random.Random(2)
    for _ in range(300):
        texts = [repetitive(draw) for _ in range(draw.randint(1, 5))]
        words, starts = [], []
        for i, text in enumerate(texts):
            starts.append(len(words))
            words += [*text, 100 + i]
        found = find_runs(np.array(words), np.array(starts), np.array([len(t) for t in texts]))
        expected = [(start + r[0], *r[1:]) for text, start in zip(texts, starts, strict=True) for r in plain_runs(text)]
        assert [tuple(r) for r in found.tolist()] == expected


def test_texts_lose_their_repetitions(spark):
    texts = [None, "", " \n", "a", "no no no no no no, never", "x y z " * 4 + "x end", "la la " * 9, "so " * 300_000, "a b " * 3 + "a b"]
    rows = [(i, text, "other", "columns") for i, text in enumerate(texts)] + [(3, "a", None, None), (None, "b b b b b b", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    found = periodic_runs(table).collect()
    assert len(found) == len(rows)
    by_text = {r["doc_id"]: (r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found}
    assert by_text[0] == by_text[1] == by_text[2] == (0, [], "")
    assert by_text[3] == (1, [], "a")
    assert by_text[4] == (7, [], "no no no no no no, never")
    assert by_text[5] == (14, [(0, 13, 3)], "x y z end")
    assert by_text[6] == (9, [(0, 9, 1)], "la la")
    assert by_text[7] == (300_000, [(0, 300_000, 1)], "so")
    assert by_text[8] == (8, [(0, 8, 2)], "a b")
    assert by_text[None] == (6, [(0, 6, 1)], "b")
    digests = {r["doc_id"]: r for r in run_digests(table).collect()}
    assert digests[0]["start"] is None and digests[0]["runs_sha256"] == digests[4]["runs_sha256"]
    assert [digests[5][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 0, 13, 3, 4333]
    assert periodic_runs(table.limit(0)).count() == 0
