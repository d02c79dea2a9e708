"""Language-model scores from a log-frequency Bloom filter.

Counts of single tokens and of pairs over the whole training text are rounded to
steps of a logarithmic scale. The filter holds each n-gram once for every step up
to its own, so a reader finds the step by asking again and again until the answer
is no. A token's probability mixes its count after the token before with its
overall count; both come from the filter, which every task gets as a broadcast.
The filter's size follows from the number of n-grams; a corpus whose filter is too
large for one broadcast is refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.llm.common import RecentCache, stored
from precis.llm.near_duplicates import mix

END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, as a token
BASE = 1.5  # ratio between two steps of the count scale
PROBES = 4
PART = 500_000  # tokens that a task counts before it hands them on
ASKED = 100_000  # n-grams that the filter is asked for at once, and tokens of texts scored together


def token_hashes(cache: dict, text: str | None) -> np.ndarray:
    """64-bit hashes of a text's tokens and of its end.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    out[-1] = END
    return out


def word_cache() -> RecentCache:
    return RecentCache(xxhash.xxh64_intdigest, 100_000)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before; a text begins after an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def steps_of(counts: np.ndarray) -> np.ndarray:
    """Step of each count on the logarithmic scale, from 1."""
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


def count_at(step: np.ndarray) -> np.ndarray:
    """The middle of the counts at a step; 0 at step 0."""
    low = np.ceil(BASE ** (step - 1.0) - 1e-9)
    return np.where(step > 0, (low + np.maximum(low, np.ceil(BASE**step - 1e-9) - 1)) / 2, 0.0)


def slots(items: np.ndarray, step: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits that stand for n-grams at a step, in segments of ``size`` bits.

    After each of them the caller may send which n-grams still matter.
    """
    draw = mix(items + np.uint64(0xD1B54A32D192ED03 * step % 2**64))
    size = np.broadcast_to(np.asarray(size, np.uint64), items.shape)
    at, skip = draw % size, None
    for _ in range(PROBES):
        kept = yield at.astype(np.int64)
        if kept is not None:
            draw, size, at = draw[kept], size[kept], at[kept]
            skip = None if skip is None else skip[kept]
        if skip is None:
            skip = mix(draw) % size
        at = at + skip
        at -= size * (at >= size)


@dataclass
class CountFilter:
    """Segments of a Bloom filter, one after the other; an n-gram's first bits name its segment."""

    bits: np.ndarray
    starts: np.ndarray
    shift: int

    def counts(self, items: np.ndarray) -> np.ndarray:
        """Approximate count of each n-gram: ask for step 1, 2, ... until the filter says no."""
        if len(items) > ASKED:
            return np.concatenate([self.counts(items[i : i + ASKED]) for i in range(0, len(items), ASKED)])
        segment = (items >> np.uint64(self.shift)).astype(np.int64) if self.shift < 64 else np.zeros(len(items), np.int64)
        start, size = self.starts[segment], self.starts[segment + 1] - self.starts[segment]
        found = np.zeros(len(items), np.int64)
        live, step = np.flatnonzero(size > 0), 0
        while len(live):
            step += 1
            places = slots(items[live], step, size[live])
            slot = next(places)
            for probe in range(PROBES):
                at = slot + start[live]
                yes = (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                live = live[yes]
                if probe < PROBES - 1:
                    slot = places.send(yes)
            found[live] = step
        return count_at(found)


def _partial_counts(shift: int):
    """Count n-grams within a task; rows ``(kind, segment, items, counts)`` of packed integers."""

    def pack(parts: list[np.ndarray], kind: int) -> Iterator[dict]:
        items, counts = np.unique(np.concatenate(parts), return_counts=True)
        segment = items >> np.uint64(shift) if shift < 64 else np.zeros(len(items), np.uint64)
        edges = np.flatnonzero(np.diff(segment, prepend=segment[:1] + np.uint64(1)))
        for a, b in zip(edges, [*edges[1:], len(items)], strict=True):
            yield {
                "kind": kind,
                "segment": int(segment[a]),
                "items": items[a:b].tobytes(),
                "counts": counts[a:b].astype(np.uint32).tobytes(),
            }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, tokens, pairs, size = word_cache(), [], [], 0
        schema = pa.schema([("kind", pa.int32()), ("segment", pa.int32()), ("items", pa.binary()), ("counts", pa.binary())])
        for batch in batches:
            for text in batch.column(0):
                tokens.append(token_hashes(cache, text.as_py()))
                pairs.append(pair_hashes(tokens[-1]))
                size += len(tokens[-1])
                if size >= PART:
                    yield pa.RecordBatch.from_pylist([*pack(tokens, 1), *pack(pairs, 2)], schema)
                    tokens, pairs, size = [], [], 0
        if tokens:
            yield pa.RecordBatch.from_pylist([*pack(tokens, 1), *pack(pairs, 2)], schema)

    return run


def merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items of packed partial counts, and their sums."""
    items = np.frombuffer(b"".join(rows["items"]), np.uint64)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint32)
    order = np.argsort(items)
    items, counts = items[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    return items[first], np.add.reduceat(counts.astype(np.int64), first)


def ngram_counts(texts: DataFrame, per_segment: int = 1_000_000) -> tuple[DataFrame, int]:
    """Exact counts ``(kind, segment, items, counts)`` as packed integers, and the segments' bit shift.

    ``kind`` is 1 for tokens and 2 for pairs. The number of segments follows
    from the length of all texts, so that a task merges a bounded part.
    """
    length = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    shift = 64 - max(0, int(np.ceil(np.log2(length / 6 / per_segment))) if length / 6 > per_segment else 0)
    partial = texts.select("text").mapInArrow(_partial_counts(shift), "kind int, segment int, items binary, counts binary")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        items, counts = merged(rows)
        row = rows.iloc[0]
        return pd.DataFrame([{"kind": row["kind"], "segment": row["segment"], "items": items.tobytes(), "counts": counts.tobytes()}])

    full = partial.groupBy("kind", "segment").applyInPandas(merge, "kind int, segment int, items binary, counts binary")
    return stored(full, "ngram-counts"), shift


def build_filter(counts: DataFrame, shift: int, bits: float = 8.0, limit: int = 1 << 31) -> CountFilter:
    """A filter over all n-grams of ``counts`` with ``bits`` bits an entry.

    Raises a ``ValueError`` if that takes more than ``limit`` bytes: with fewer bits
    an entry the filter would say yes to nearly everything. The default limit
    holds about 2.1 billion entries of 8 bits.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(steps_of(np.frombuffer(x.as_py(), np.int64)).sum()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["entries"])

    total = counts.select("counts").mapInArrow(entries, "entries long").agg(F.sum("entries")).first()[0] or 0
    if total * bits > limit * 8:
        raise ValueError(f"{total} filter entries of {bits} bits need {total * bits / 8:.0f} bytes; the limit is {limit}")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        steps = [steps_of(np.frombuffer(x, np.int64)) for x in rows["counts"]]
        items = [np.frombuffer(x, np.uint64) for x in rows["items"]]
        size = -(-int(bits * sum(s.sum() for s in steps)) // 8) * 8 + 64
        field = np.zeros(size, bool)
        for own, upto in zip(items, steps, strict=True):
            step = 1
            while len(own):
                for slot in slots(own, step, size):
                    field[slot] = True
                step += 1
                own, upto = own[upto >= step], upto[upto >= step]
        return pd.DataFrame([{"segment": rows["segment"].iloc[0], "bits": np.packbits(field, bitorder="little").tobytes()}])

    segments = stored(counts.groupBy("segment").applyInPandas(fill, "segment int, bits binary"), "filter-segments")
    lengths = np.zeros(1 << (64 - shift), np.int64)
    for segment, length in segments.select("segment", F.octet_length("bits")).collect():
        lengths[segment] = length
    starts = np.concatenate([[0], np.cumsum(lengths)])
    # Segments arrive a few at a time, so that the driver holds the filter once.
    joined = np.zeros(starts[-1], np.uint8)
    for segment, part in segments.toLocalIterator():
        joined[starts[segment] : starts[segment + 1]] = np.frombuffer(part, np.uint8)
    return CountFilter(joined, starts * 8, shift)


def score_texts(documents: DataFrame, training: DataFrame, strength: float = 20.0, frequent: int = 500_000) -> DataFrame:
    """Per row of ``documents`` its log10 probability under a model of the texts of ``training``.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single tokens with one added to each exact
    count) and ``score``. For ``score`` a token's count after the token before is
    mixed with ``strength`` counts spread by the overall counts. A null text
    counts as empty and has only its end. Exact counts of up to ``frequent``
    common tokens go to all tasks; those of the rest are joined.
    """
    spark = documents.sparkSession
    counts, shift = ngram_counts(training)
    single = counts.where("kind = 1")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, number in zip(*batch.columns, strict=True):
                arrays = [np.frombuffer(items.as_py(), np.int64), np.frombuffer(number.as_py(), np.int64)]
                for start in range(0, len(arrays[0]), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(a[start : start + 100_000]) for a in arrays], ["item", "count"])

    known = single.select("items", "counts").mapInArrow(tokens, "item long, count long")
    by_size = known.groupBy(F.floor(F.log2("count")).alias("size")).agg(F.count("*").alias("n"), F.sum("count").alias("sum"))
    sizes = sorted(by_size.collect(), key=lambda r: -r["size"])
    total, distinct = sum(r["sum"] for r in sizes), sum(r["n"] for r in sizes)
    held, least = 0, 1 << 62
    for r in sizes:
        held += r["n"]
        if held > frequent:
            break
        least = 2 ** r["size"]
    common = known.where(F.col("count") >= least).toArrow().sort_by("item")
    common_items, common_counts = common["item"].to_numpy(), common["count"].to_numpy().astype(np.float64)
    shared = spark.sparkContext.broadcast((build_filter(counts, shift), common_items, np.log10(common_counts + 1)))
    floor = float(np.log10(total + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, items, logs = shared.value
        cache = word_cache()
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [token_hashes(cache, x.as_py()) for x in part.column(1)]
                starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
                flat, pairs = np.concatenate(texts), np.concatenate([pair_hashes(x) for x in texts])
                distinct_items, back = np.unique(flat, return_inverse=True)
                signed = distinct_items.view(np.int64)
                at = np.minimum(np.searchsorted(items, signed), max(0, len(items) - 1))
                hit = items[at] == signed if len(items) else np.zeros(len(signed), bool)
                exact = np.where(hit, logs[at], 0.0) if len(items) else np.zeros(len(signed))
                overall = model.counts(distinct_items)[back]
                before = np.concatenate([[0.0], overall[:-1]])
                before[starts[:-1]] = model.counts(np.array([END]))[0]
                after = np.minimum(model.counts(pairs), np.minimum(before, overall))
                chance = (after + strength * (overall + 1) / (total + distinct + 1)) / (before + strength)
                rare = ~hit[back]
                rare_at = np.concatenate([[0], np.cumsum(rare)])[starts].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(starts), pa.int64()),
                        pa.array(np.add.reduceat(hit[back].astype(np.int64), starts[:-1])),
                        pa.array(np.add.reduceat(exact[back], starts[:-1])),
                        pa.array(np.add.reduceat(np.log10(chance), starts[:-1])),
                        pa.ListArray.from_arrays(rare_at, flat[rare].view(np.int64)),
                    ],
                    ["doc_id", "n_tokens", "known", "logs", "score", "rare"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_tokens long, known long, logs double, score double, rare array<long>"
    scored = stored(
        documents.select("doc_id", "text").mapInArrow(run, shape).withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare = scored.select("row", F.explode("rare").alias("item")).groupBy("row", "item").agg(F.count("*").alias("times"))
    found = rare.join(known.where(F.col("count") < least), "item")
    sums = found.groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs")
    )
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        "score",
    )
