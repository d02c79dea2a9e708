"""Encoding text into the pieces of a public merge-type vocabulary, and decoding it.

A merge-type encoder joins the best-scored adjacent pair again and again. The
same result is found here from left to right: take the longest piece that
starts at a position (all occurrences come from one Aho-Corasick pass), keep it
only if it can stand next to the piece before it, else try a shorter one, and
step back when none fits. Two pieces can stand side by side exactly when merging
their joined text gives those two pieces again. A correct prefix has only one
encoding, so a position from which the search had to step back is never a piece
boundary; a bitfield remembers those positions and bounds the search.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.llm.common import RecentCache

SPACE = "▁"  # the vocabulary writes a space as this character


class PieceCodec:
    """Encoder and decoder for one vocabulary file, given as bytes."""

    def __init__(self, model: bytes, cache_size: int = 200_000):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.output: list[bytes] = []
        self.byte_ids = [0] * 256
        self.matcher = ahocorasick.Automaton()
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.output.append(b" \xe2\x81\x87 " if vocabulary.is_unknown(i) else b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = vocabulary.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
        self.pieces = {i: piece for piece, i in self.ids.items()}
        # What stands at the left and right edge of a piece while it is merged, in order.
        self.left_edge: dict[int, list[tuple[float, str]]] = {}
        self.right_edge: dict[int, list[tuple[float, str]]] = {}
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            parts = [piece] if len(piece) == 1 else self.merge(piece, 2)
            if len(parts) == 2 and parts[0] + parts[1] == piece:
                left, right = self.ids[parts[0]], self.ids[parts[1]]
                self.left_edge[i] = [*self.left_edge[left], (self.scores[piece], piece)]
                self.right_edge[i] = [*self.right_edge[right], (self.scores[piece], piece)]
            elif len(parts) == 1:
                self.left_edge[i] = self.right_edge[i] = [(0.0, piece)]
            else:
                continue  # merging never produces this piece, so no encoding has it
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        # For each piece its length and the next shorter piece with which it begins.
        self.lengths = {i: len(piece) for i, piece in self.pieces.items()}
        self.reach = max(self.lengths.values(), default=1)
        self.shorter = {
            i: next((self.ids[p] for n in range(len(piece) - 1, 0, -1) if (p := piece[:n]) in self.matcher), -1)
            for i, piece in self.pieces.items()
        }
        self.single = {piece for piece in self.ids if len(piece) == 1}
        self.chunks = re.compile(self._cuts()).findall
        self.fits = RecentCache(self._fits, cache_size)
        self.known = RecentCache(self._chunk, cache_size)

    def _cuts(self) -> str:
        """Pattern of chunks whose borders no piece crosses, so that each is encoded on its own."""
        if any(map(re.compile(rf"(?s)[^{SPACE}]{SPACE}|.\n|\n.").search, self.ids)):
            return r"(?s).+"
        apart = set()  # characters that count with marks and digits although they pass for letters
        for _ in range(3):
            odd = re.escape("".join(sorted(apart)))
            letter, other = rf"[^\W\d_{odd}]", rf"[^{SPACE}\n\w]|[\d_{odd}]"
            crossing = re.compile(f"({letter})(?:{other})|(?:{other})({letter})")
            found = {c for piece in self.ids for pair in crossing.findall(piece) for c in pair if c}
            if not found:
                return rf"{SPACE}*{letter}+|{SPACE}*(?:{other})+|{SPACE}+|\n"
            apart |= found
        return rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"

    def merge(self, text: str, stop: int = 1) -> list[str]:
        """Parts of a short text after merging, best score first, then leftmost, down to ``stop`` parts."""
        parts, scores = list(text), self.scores
        while len(parts) > stop:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Merge both pieces again side by side: does any merge cross their border?

        Only what stands at the border matters. The next merge is the best-scored
        of three: across the border, at the left piece's edge, at the right one's;
        of equal ones the leftmost.
        """
        lefts, rights, scores = self.right_edge[pair[0]], self.left_edge[pair[1]], self.scores
        i = j = 0
        while True:
            across = scores.get(lefts[i][1] + rights[j][1])
            left = lefts[i + 1][0] if i + 1 < len(lefts) else None
            right = rights[j + 1][0] if j + 1 < len(rights) else None
            if across is not None and (left is None or across > left) and (right is None or across >= right):
                return False
            if left is None and right is None:
                return True
            if right is None or left is not None and left >= right:
                i += 1
            else:
                j += 1

    def _search(self, text: str) -> list[int]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest, shorter, lengths, fits = self.matcher.iter_long, self.shorter, self.lengths, self.fits
        reach = self.reach
        size, at, last = len(text), 0, -1
        failed = bytearray(size // 8 + 1)  # a bit for each position that is no piece boundary
        out: list[int] = []
        piece = next(longest(text[:reach]))[1]
        while True:
            while piece >= 0:
                end = at + lengths[piece]
                if not failed[end >> 3] >> (end & 7) & 1 and (last < 0 or fits[last, piece]):
                    break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                last = piece
                at += lengths[piece]
                if at == size:
                    return out
                piece = next(longest(text[at : at + reach]))[1]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= lengths[piece]
                last = out[-1] if out else -1

    def _chunk(self, text: str) -> bytes:
        """Ids of a chunk as 32-bit integers; characters outside the vocabulary become bytes."""
        if self.single.issuperset(text):
            return array("i", self._search(text)).tobytes()
        ids: list[int] = []
        for known, run in groupby(text, self.single.__contains__):
            part = "".join(run)
            ids += self._search(part) if known else [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: bytes) -> str:
        """Text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.output.__getitem__, array("i", ids)))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def read_model(path: str) -> bytes:
    """The bytes of a vocabulary file; a few hundred kB, sent to the tasks as they are."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids array<int>, decoded string)`` of every row.

    ``ids`` are the pieces of the whole text without begin or end marks, and
    ``decoded`` is the text read back from them. A null text counts as empty
    and has no ids. Rows are independent: repeated rows give repeated results,
    other columns are ignored, and an empty table gives an empty table.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(t) for t in part.column(1).to_pylist()]
                offsets = [0]
                for x in ids:
                    offsets.append(offsets[-1] + len(x) // 4)
                values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                decoded = pa.array([codec.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["key", "ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def ids_digest(ids: str) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ",").cast("binary"), 256)


def encoding_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids and the digests of the ids and of the decoded text."""
    encoded = encode_texts(documents, model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
