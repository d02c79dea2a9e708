"""Near-duplicate documents by weighted minwise hashing (ProbMinHash).

Five-word shingles with their counts are a document's weighted set. Every
shingle sends a Poisson stream of arrivals, at a rate equal to its weight, into
random slots of the signature; each slot keeps the shingle that came first. Two
documents agree in a slot with a probability equal to their probability Jaccard
similarity. A stream ends as soon as it is later than every slot's first
arrival. Slots are grouped into bands; documents that share a band are
candidates, and the exact Jaccard similarity of their shingles decides. As that
does not look at counts, a document that repeats shingles gets a second signature
in which all weights are 1.

Within a bucket of candidates all are first compared with the bucket's first and
last document, which joins most of a large group at little cost. Documents whose
buckets still hold several classes are then finished exactly: similar ones must
share one of their rarest shingles, so a join on those finds every pair that is
left. A short sketch of each set tells how much two sets differ at least, which
spares most comparisons in families of texts that are almost similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precis.llm.common import RecentCache, stored

# 24 bands of 6 slots find a pair of similarity 0.8 with probability 0.9993, one of 0.35 with 0.04.
SLOTS, ROWS = 144, 6
WORDS = 5
SKETCH = 8  # 64-bit numbers of a set's sketch
PART = 400_000  # shingles signed at once in a task
LISTED = 1_000_000  # ids broadcast at most, about 30 MB


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, given the words' hashes; one for a shorter text."""
    if not len(words):
        return words
    if len(words) < WORDS:
        words = np.concatenate([words, np.zeros(WORDS - len(words), np.uint64)])
    out = np.zeros(len(words) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        out = mix(out + words[i : len(words) - WORDS + 1 + i])
    return out


def prob_min_hash(items: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures ``(n, slots)`` of ``n`` weighted sets; item ``i`` belongs to set ``owners[i]``."""
    first = np.full(n * slots, np.inf)
    winner = np.zeros(n * slots, np.uint64)
    live, time, turn = np.arange(len(items)), np.zeros(len(items)), 0
    while len(live):
        turn += 1
        draw = mix(items[live] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) / 2**53) / weights[live]
        slot = owners[live] * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = items[live[won]]
        keep = time < first.reshape(n, slots).max(axis=1)[owners[live]]
        live, time = live[keep], time[keep]
    return winner.reshape(n, slots)


def band_keys(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` slots."""
    n, slots = signatures.shape
    bands = signatures.reshape(n, slots // rows, rows)
    keys = np.broadcast_to(np.arange(slots // rows, dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys + bands[:, :, i])
    return keys.view(np.int64)


def parities(items: np.ndarray) -> np.ndarray:
    """A set's sketch: for each of its bits, whether an odd number of items falls there.

    Where two sketches differ, the sets differ in at least one item of that bit.
    """
    bits = np.bincount((mix(items.astype(np.uint64)) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def _bands(sets: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """Band keys of weighted sets, one row each."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return band_keys(prob_min_hash(np.concatenate(sets), np.concatenate(weights), owners, len(sets)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = RecentCache(lambda word: xxhash.xxh64_intdigest(word.encode("utf-8", "replace")), 200_000)

    def signed(rows: list) -> pa.RecordBatch:
        keys, contents, sets, counts = zip(*rows, strict=True)
        bands = list(_bands(sets, counts))
        repeating = [i for i, c in enumerate(counts) if c.max() > 1]
        if repeating:
            plain = _bands([sets[i] for i in repeating], [np.ones(len(sets[i])) for i in repeating])
            for i, more in zip(repeating, plain, strict=True):
                bands[i] = np.concatenate([bands[i], more])
        band_ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
        # 32 bits tell the shingles of two documents apart well enough to count common ones.
        short = [np.unique(s.astype(np.uint32)).view(np.int32) for s in sets]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in short])]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.int64()),
                pa.array(contents, pa.binary()),
                pa.ListArray.from_arrays(band_ends, np.concatenate(bands)),
                pa.ListArray.from_arrays(ends, np.concatenate(short)),
                pa.array(np.diff(ends), pa.int32()),
                pa.array([parities(x.view(np.uint32)) for x in short], pa.list_(pa.int64())),
            ],
            ["id", "content", "bands", "shingles", "size", "sketch"],
        )

    for batch in batches:
        rows, size = [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = text.as_py().lower().split()
            if not words:
                continue
            words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            items, counts = np.unique(shingle_hashes(words), return_counts=True)
            rows.append((key, xxhash.xxh3_128_digest(words.tobytes()), items, counts))
            size += len(items)
            if size > PART:
                yield signed(rows)
                rows, size = [], 0
        if rows:
            yield signed(rows)


def classes_of(links: DataFrame) -> DataFrame:
    """``(id, class)`` of every id in the undirected links ``(a, b)``: the smallest id it is connected with.

    Each round gives every id the smallest class among its neighbours' and then
    the class of that class, so the rounds grow with the logarithm of the
    longest path; only counts reach the driver.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("class")), "classes")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("class").alias("near"))
        lower = labels.join(near, labels.id == near.a).select("id", F.col("class").alias("was"), F.least("class", "near").alias("class"))
        jump = labels.select(F.col("id").alias("class"), F.col("class").alias("further"))
        following = stored(
            lower.join(jump, "class", "left").select("id", "was", F.least("class", "further").alias("class")), "classes"
        )
        labels = following.select("id", "class")
        if following.where("class != was").isEmpty():
            return labels


def _sets_of(ids: DataFrame, signed: DataFrame) -> DataFrame:
    """``(id, size, shingles, sketch)`` of the documents in ``ids``.

    A list of ids that is short enough goes to every task, which saves shuffling the
    sets of all other documents; a longer one is joined.
    """
    wanted = stored(ids.select("id").distinct(), "wanted-ids")
    short = wanted.count() <= LISTED
    return signed.select("id", "size", "shingles", "sketch").join(F.broadcast(wanted) if short else wanted, "id", "left_semi")


def _similar(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets have at least the given Jaccard similarity."""
    # Sets whose sizes differ too much cannot be similar; only the other pairs take a set along.
    sizes = signed.select("id", "size")
    sized = pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    near = sized.where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")).select("a", "b").distinct()
    near = stored(near, "pairs")
    sets = _sets_of(near.select(F.explode(F.array("a", "b")).alias("id")), signed).select("id", "shingles")
    left = near.join(sets, near.a == sets.id).select("a", "b", F.col("shingles").alias("left"))
    both = left.join(sets, left.b == sets.id)
    common = F.size(F.array_intersect("left", "shingles"))
    jaccard = common / (F.size("left") + F.size("shingles") - common)
    return both.where(jaccard >= similarity).select("a", "b")


def _stars(rows: DataFrame, bucket: list[str]) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of each id with the first and the last one of its buckets.

    ``rows`` holds the ids with their classes so far; ids of one class are not paired.
    """
    member = F.struct("id", "class")
    ends = rows.groupBy(*bucket).agg(
        F.min(member).alias("low"), F.max(member).alias("high"), F.min("class").alias("least"), F.max("class").alias("most")
    )
    ends = ends.where("least != most").select(*(F.col(name).alias(f"of_{name}") for name in bucket), "low", "high")
    same = F.lit(True)
    for name in bucket:
        same &= F.col(name) == F.col(f"of_{name}")
    joined = rows.join(ends, same & ((F.col("class") != F.col("low.class")) | (F.col("class") != F.col("high.class"))))
    pairs = joined.select("id", "class", F.explode(F.array("low", "high")).alias("end")).where("class != end.class")
    return pairs.select(F.least("id", "end.id").alias("a"), F.greatest("id", "end.id").alias("b")).distinct()


def _mixed(rows: DataFrame, bucket: list[str]) -> DataFrame:
    """The rows in buckets that hold more than one class."""
    ends = rows.groupBy(*bucket).agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return rows.join(ends.select(*bucket), bucket)


def _rare_pairs(held: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``(a, b)`` of different classes that can have the given similarity, and some others.

    ``held`` has ``(id, class, members, size, shingles, sketch)``. Put the shingles in one
    order, rare ones first. What two documents have before their first common
    shingle is not common, and similar documents have little of that: each at most
    ``1 - similarity`` of its size, both together a smaller part of both sizes.
    So one of the two has the shingle among its very first, where a text that
    many share doesn't reach unless they are similar.
    """
    own = held.select("id", "class", "members", "size", F.explode("shingles").alias("shingle"))
    spread = own.groupBy("shingle").agg(F.count("*").alias("documents"), F.min("class").alias("low"), F.max("class").alias("high"))
    # Shingles of a single class come before all others and pair nobody.
    shared = own.join(spread.where("low != high").select("shingle", "documents"), "shingle")
    common_first = Window.partitionBy("id").orderBy(F.desc("documents"), F.desc("shingle"))
    ranked = shared.withColumn("before", F.col("size") - F.row_number().over(common_first))
    part = (1 - similarity) / (1 + similarity)
    early = stored(
        ranked.where(F.col("before") <= (1 - similarity) * F.col("size") + 1e-6).select(
            "shingle", "id", "class", "members", "size", (F.col("before") - part * F.col("size") - 1e-6).alias("excess")
        ).join(held.select("id", "sketch"), "id"),
        "rare-shingles",
    )
    # A pair of two classes has a member outside the shingle's largest class, so that one never meets itself.
    largest = early.groupBy("shingle").agg(
        F.max(F.struct("members", "class")).alias("largest"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    sided = early.join(largest.where("low != high").select("shingle", F.col("largest.class").alias("largest")), "shingle")
    inside = F.col("class") == F.col("largest")
    first = sided.where("excess <= 0").select(
        "shingle",
        inside.alias("side"),
        F.col("id").alias("a"),
        F.col("class").alias("class_a"),
        F.col("size").alias("size_a"),
        F.col("excess").alias("excess_a"),
        F.col("sketch").alias("sketch_a"),
    )
    sides = F.when(inside, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    other = sided.select("shingle", F.explode(sides).alias("side"), "id", "class", "size", "excess", "sketch")
    fits = (F.col("class") != F.col("class_a")) & (F.col("excess") + F.col("excess_a") <= 0)
    fits &= F.least("size", "size_a") >= similarity * F.greatest("size", "size_a")
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_a")[i])) for i in range(SKETCH))
    fits &= differing <= part * (F.col("size") + F.col("size_a")) + 1e-6
    met = first.join(other, (first["shingle"] == other["shingle"]) & (first["side"] == other["side"]) & fits)
    return met.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, class_id)`` of every row; ``class_id`` is the smallest ``doc_id`` of the class.

    Documents are in one class if a chain of pairs connects them whose five-word
    shingles have a Jaccard similarity of at least ``similarity``. Words are
    runs of anything but white space, in lower case; a text of fewer than five
    words is one shingle. A text that is null or has no word is in a class of
    its own. Rows that share an id share the smallest of their classes; other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    worded = rows.where("id is not null and text is not null")
    signed = stored(
        worded.mapInArrow(_sign, "id long, content binary, bands array<long>, shingles array<int>, size int, sketch array<long>"), "signatures"
    )
    # Copies: one document stands for all that have the same words.
    content = signed.select("id", "content")
    firsts = content.groupBy("content").agg(F.min("id").alias("first"))
    copies = stored(content.join(firsts, "content").select("id", "first").distinct(), "copies")
    stands = copies.where("id = first").select("id").distinct()
    bands = stored(signed.join(stands, "id").select("id", F.explode("bands").alias("band")).distinct(), "bands")

    stars = _stars(bands.withColumn("class", F.col("id")), ["band"])
    links = stored(_similar(stars, signed, similarity), "similar")
    labels = classes_of(links)

    # Buckets that still hold several classes: find every other similar pair, by the rarest shingles.
    labelled = bands.join(labels, "id", "left").select("band", "id", F.coalesce("class", "id").alias("class"))
    held = stored(_mixed(labelled, ["band"]).select("id", "class").distinct(), "held")
    members = held.groupBy("class").agg(F.count("*").alias("members"))
    sets = held.join(members, "class").join(_sets_of(held, signed).dropDuplicates(["id"]), "id")
    last = stored(_similar(_rare_pairs(sets, similarity), signed, similarity), "similar")
    if not last.isEmpty():
        labels = classes_of(links.union(last))

    members = copies.join(labels, F.col("first") == labels.id, "left").select(
        copies["id"].alias("doc_id"), F.coalesce("class", "first").alias("class_id")
    )
    members = members.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))  # ids may repeat
    rest = rows.select(F.col("id").alias("doc_id")).join(members, "doc_id", "left")
    return rest.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
