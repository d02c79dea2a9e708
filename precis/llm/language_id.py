"""Language of a text by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum, over all ways to cut it into pieces, of the
product of their probabilities; a forward pass over the word's positions gives
it without listing the cuts. The piece probabilities are fitted on labelled texts
by expectation maximisation over the same sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
MARK = "▁"  # stands before the first letter of a word
STRANGE = "\x01"  # stands for letters that the vocabulary lacks
WORD = re.compile(r"[^\W\d_]{1,40}")  # longer runs of letters are scored in stretches of 40
KEPT_WORDS = 200_000  # words whose probabilities a task keeps


def word_pieces(model: bytes) -> list[str]:
    """The vocabulary's pieces that consist of letters, in lower case, with their word marks."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    return sorted({MARK, STRANGE} | {p for p in pieces if re.fullmatch(f"{MARK}?[^\\W\\d_]+", p)})


class Lattice:
    """All places where pieces occur in a list of words, ready for passes over the segmentations."""

    def __init__(self, matcher: ahocorasick.Automaton, known: re.Pattern, words: list[str]):
        text = "\n".join([MARK + known.sub(STRANGE, word) for word in words]) + "\n"
        found = np.fromiter((end << 24 | match for end, match in matcher.iter(text)), np.int64)
        sizes = np.array([len(word) + 2 for word in words], np.int64)
        self.begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.finish = self.begin + sizes - 1
        self.size = len(text) + 1
        end = (found >> 24) + 1
        depth = end - np.repeat(self.begin, sizes)[end - 1]
        order = np.argsort(depth, kind="stable")  # by position in the word, then by position in the text
        self.end, found = end[order], found[order]
        self.start = self.end - (found & 63)
        self.piece = found >> 6 & (1 << 18) - 1
        self.steps = np.searchsorted(depth[order], np.arange(1, sizes.max(initial=1) + 1))

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """For each position and language, the summed probability of all cuts up to there."""
        total = np.zeros((self.size, probabilities.shape[1]))
        total[self.begin] = 1
        for a, b in zip(self.steps[:-1], self.steps[1:], strict=True):
            if a < b:
                part = total[self.start[a:b]] * probabilities[self.piece[a:b]]
                ends, first = np.unique(self.end[a:b], return_index=True)
                total[ends] = np.add.reduceat(part, first)
        return total

    def expected(self, probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece in words that occur ``counts`` times in each language."""
        before = self.forward(probabilities)
        after = np.zeros_like(before)
        after[self.finish] = counts / np.maximum(before[self.finish], 1e-300)
        uses = np.zeros_like(probabilities)
        columns = np.arange(probabilities.shape[1])

        def spread(rows: np.ndarray) -> np.ndarray:
            return (rows[:, None] * len(columns) + columns).ravel()

        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1], strict=True):
            part = after[self.end[a:b]] * probabilities[self.piece[a:b]]
            np.add.at(uses.ravel(), spread(self.piece[a:b]), (part * before[self.start[a:b]]).ravel())
            np.add.at(after.ravel(), spread(self.start[a:b]), part.ravel())
        return uses


@dataclass
class LanguageModel:
    """Piece probabilities ``(piece, language)`` over a vocabulary."""

    pieces: list[str]
    languages: list[str]
    probabilities: np.ndarray

    def __post_init__(self) -> None:
        self.matcher = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            self.matcher.add_word(piece, i << 6 | len(piece))
        self.matcher.make_automaton()
        self.known = re.compile(f"[^{''.join(p for p in self.pieces if len(p) == 1)}]")

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(self.matcher, self.known, words)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "languages": self.languages, "probabilities": self.probabilities}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()


def learn(documents: DataFrame, model: bytes, texts: int = 1000, words: int = 20_000, rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities on the labelled rows ``(doc_id, text, lang)``.

    About ``texts`` rows a language, chosen by a hash of the id, and their
    ``words`` most frequent words are used; both bound what reaches the driver.
    """
    rows = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(found)
    pieces = word_pieces(model)
    out = LanguageModel(pieces, languages, np.full((len(pieces), len(languages)), 1.0 / len(pieces)))
    if not languages:
        return out
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts / found[lang]))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,40})"))
    counts = drawn.select("lang", F.explode(letters).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= words).select("lang", "word", "count").collect()
    column = {lang: i for i, lang in enumerate(languages)}
    index: dict[str, int] = {}
    for r in top:
        index.setdefault(r["word"], len(index))
    table = np.zeros((len(index), len(languages)))
    for r in top:
        table[index[r["word"]], column[r["lang"]]] = r["count"]
    lattice = out.lattice(list(index))
    for _ in range(rounds):
        uses = lattice.expected(out.probabilities, table) + 0.01
        out.probabilities = uses / uses.sum(axis=0)
    return out


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row from its whole text alone.

    ``lang_pred`` is the learned language under which the text is most probable
    and ``score`` its share of the probability, from 0 to 1. A text that is null
    or has no letter gets ``und`` and 0, as do all texts if no language was
    learned. Ties go to the first language by name. Repeated rows give repeated
    results; other columns are ignored.
    """
    languages = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [WORD.findall(t.lower()) if t else [] for t in part.column(1).to_pylist()]
                if len(index) > KEPT_WORDS:
                    index, scores = {}, scores[:0]
                new = list({word for words in texts for word in words if word not in index})
                for i in range(0, len(new), 20_000):
                    words = new[i : i + 20_000]
                    lattice = model.lattice(words)
                    total = lattice.forward(model.probabilities)[lattice.finish]
                    index.update(zip(words, range(len(scores), len(scores) + len(words)), strict=True))
                    scores = np.concatenate([scores, np.log(np.maximum(total, 1e-300))])
                names, shares = [], []
                for words in texts:
                    # Signs such as a raised two pass for letters in the pattern, but are none.
                    if not languages or not any(letter.isalpha() for word in words for letter in word):
                        names.append(UNKNOWN)
                        shares.append(0.0)
                        continue
                    total = scores[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    names.append(languages[best])
                    shares.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")

