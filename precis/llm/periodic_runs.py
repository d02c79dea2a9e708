"""Passages of a text that repeat the same words over and over (periodic runs).

Whether two places of a text read alike, and for how long, is answered in
constant time. Only the suffixes at a difference cover's places are sorted: any two
places reach such ones within the same few words, which are compared one by one;
from there the answer is the least common prefix among their neighbours in sorted
order, from a sparse table.

A run of period ``q`` is then met on a grid of places ``2 * q`` apart, by comparing
each with the place ``q`` further on. Over all periods these grids shrink like a
harmonic series, so a text of ``n`` words takes about ``n * log(n)`` comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every difference modulo 13 lies between two of the cover's places.
MODULUS, COVER = 13, (0, 1, 3, 9)
REPEATS, LEAST_WORDS = 4, 6  # shortest run: so many periods, and so many words
PART = 300_000  # words looked at together
GRID = 4_000_000  # places compared at a time

RUNS = "array<struct<start: long, length: long, period: long>>"
SLOT = np.full(MODULUS, -1)
SLOT[list(COVER)] = range(len(COVER))
# Words from places of two remainders to the next pair of places that are both covered.
AHEAD = np.array(
    [[min(d for d in range(MODULUS) if {(a + d) % MODULUS, (b + d) % MODULUS} <= set(COVER)) for b in range(MODULUS)] for a in range(MODULUS)]
)


def _ranks(columns: list[np.ndarray]) -> np.ndarray:
    """Dense ranks of rows by their columns, the first one most significant."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class CommonExtensions:
    """How many words agree from two places on; every text in ``words`` must end with a word of its own."""

    def __init__(self, words: np.ndarray):
        padding = 2 * MODULUS - len(words) % MODULUS
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(padding)])
        starts = np.arange(0, len(self.words) - MODULUS, MODULUS)
        self.places = (starts[:, None] + np.array(COVER)).ravel()
        # Suffixes in order by their first 13 words, then by twice as many at a time.
        bits = int(self.words.max()).bit_length()
        columns = []
        for first in range(0, MODULUS, 63 // bits):
            packed = np.zeros(len(self.places), np.int64)
            for i in range(first, min(first + 63 // bits, MODULUS)):
                packed = packed << bits | self.words[np.minimum(self.places + i, len(self.words) - 1)]
            columns.append(packed)
        levels, step = [_ranks(columns)], len(COVER)
        while levels[-1].max() + 1 < len(self.places):
            following = np.full(len(self.places), -1)
            following[:-step] = levels[-1][step:]
            levels.append(_ranks([levels[-1], following]))
            step *= 2
        self.rank = levels.pop()
        order = np.argsort(self.rank)
        self._fill_table(order[:-1], order[1:], levels)

    def _fill_table(self, left: np.ndarray, right: np.ndarray, levels: list[np.ndarray]) -> None:
        """The sparse table over common prefixes of neighbours in sorted order."""
        common = np.zeros(len(left), np.int64)
        for level in reversed(range(len(levels))):
            same = levels[level][left] == levels[level][right]
            common[same] += MODULUS << level
            left, right = left + same * (len(COVER) << level), right + same * (len(COVER) << level)
        common += self._compare(self.places[left], self.places[right], np.full(len(left), MODULUS))
        self.least = np.zeros((max(1, len(common).bit_length()), len(common)), np.int32)
        self.least[0] = common
        for k in range(1, len(self.least)):
            half, n = 1 << k - 1, len(common) - (1 << k) + 1
            self.least[k, :n] = np.minimum(self.least[k - 1, :n], self.least[k - 1, half : half + n])

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and ``b`` on, counted one by one up to ``limit``."""
        agree, live = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(MODULUS):
            live = live[limit[live] > i]
            live = live[self.words[a[live] + i] == self.words[b[live] + i]]
            agree[live] += 1
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from places ``a`` and ``b`` on, which must differ."""
        ahead = AHEAD[a % MODULUS, b % MODULUS]
        agree = self._compare(a, b, ahead)
        on = np.flatnonzero(agree == ahead)
        pair = np.stack([a[on], b[on]]) + ahead[on]
        low, high = np.sort(self.rank[pair // MODULUS * len(COVER) + SLOT[pair % MODULUS]], axis=0)
        k = np.frexp((high - low).astype(np.float64))[1] - 1
        agree[on] += np.minimum(self.least[k, low], self.least[k, high - (1 << k)])
        return agree


def find_runs(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of all runs, in this order, of the texts at ``starts`` in ``words``.

    After each text must come a word that occurs nowhere else. A run is a stretch that
    repeats its first ``period`` words (no shorter ones) at least four times over, is
    at least six words long, and can't be extended on either side.
    """
    long = lengths >= LEAST_WORDS
    starts, lengths = starts[long], lengths[long]
    periods = lengths // REPEATS
    if not len(periods):
        return np.zeros((0, 3), np.int64)
    agree_from = CommonExtensions(words)
    text = np.repeat(np.arange(len(periods)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = -(-(lengths[text] - period) // (2 * period))
    part, found = np.cumsum(places) // GRID, []
    for chosen in np.split(np.arange(len(text)), np.flatnonzero(np.diff(part)) + 1):
        q, first = np.repeat(period[chosen], places[chosen]), np.repeat(starts[text[chosen]], places[chosen])
        nth = np.arange(len(q)) - np.repeat(np.cumsum(places[chosen]) - places[chosen], places[chosen])
        at = first + 2 * q * nth
        alike = words[at] == words[at + q]
        q, first, at = q[alike], first[alike], at[alike]
        after = agree_from(at, at + q)
        enough = after > q
        q, first, at, after = q[enough], first[enough], at[enough], after[enough]
        # A run's places on the grid all reach its end; its first one is less than a step behind its start.
        once = np.unique(np.stack([q, at + after]), axis=1, return_index=True)[1]
        q, first, at, after = q[once], first[once], at[once], after[once]
        before, most = np.zeros(len(q), np.int64), np.minimum(2 * q - 1, at - first)
        while (before < most).any():
            middle = (before + most + 1) // 2
            moved = np.flatnonzero(before < most)
            back = at[moved] - middle[moved]
            reaches = agree_from(back, back + q[moved]) >= middle[moved]
            before[moved[reaches]] = middle[moved[reaches]]
            most[moved[~reaches]] = middle[moved[~reaches]] - 1
        found.append(np.stack([at - before, before + after + q, q], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats multiples of its period.
    shortest = np.ones(len(runs), bool)
    shortest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside of repetitions, with a run's first period kept."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def scanned(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        ids = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        words = np.zeros(lengths.sum() + len(texts), np.int64)
        ends = starts + lengths
        inside = np.ones(len(words), bool)
        inside[ends] = False
        words[inside] = ids.indices.to_numpy()
        words[ends] = len(ids.dictionary) + np.arange(len(texts))
        runs = find_runs(words, starts, lengths)
        bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
        runs[:, 0] -= np.repeat(starts, np.diff(bounds))
        collapsed = [
            _collapsed(t, runs[a:b]) if b > a else b" ".join(t) for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)
        ]
        fields = [pa.array(runs[:, i]) for i in range(3)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.int64()),
                pa.array(lengths),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    for batch in batches:
        keys, texts, size = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys.append(key)
            texts.append(text.as_py().encode().split())
            size += len(texts[-1])
            if size > PART:
                yield scanned(keys, texts)
                keys, texts, size = [], [], 0
        if keys:
            yield scanned(keys, texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` of every row of ``(doc_id, text)``.

    Words are runs of anything but ASCII white space, compared exactly and numbered
    from 0. ``runs`` lists each periodic run with its first word, length and smallest
    period, by start and then period (see ``find_runs``). ``collapsed`` is the text
    with every repetition after a run's first period removed and its words joined by
    one space. A null text counts as empty: no words, no runs, an empty text. Ids may
    repeat or be null, and each row gets its own result; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_scan, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per row the number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times the
    length over the period, rounded down) describe the longest run, ties by start, then
    period; they are null without a run. ``runs_sha256`` is taken over one line
    ``start,length,period`` for each run.
    """
    found = periodic_runs(documents)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"))))
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.longest")).alias("length"),
        F.col("best.period").alias("period"),
        F.floor(-F.col("best.longest") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
