"""Hand-derived cases: weights, tokens, records and summaries of small corpora."""

import math

import pytest

from conftest import lines_frame
from precis.functions.text import tokens
from precis.operators import summarize as S
from precis.operators import weighting as W
from precis.sources.corpus import classify_corpus_lines, read_corpus

# A made-up corpus: blank line, token-free body, bodyless record, final periods.
SMALL_CORPUS = [
    "Fruit<====>1<====>Apple apple banana. The cherry.",
    "Market<====>2<====>The banana date",
    "",
    "Marks<====>3<====>!!! ???",
    "Weather<====>4<====>The rain. Wind and snow fall on cold hills. Sun. Fog lifts slowly. Ice melts.",
    "Empty<====>5<====>",
]


def _weights(spark, lines):
    records = read_corpus(lines_frame(spark, lines))
    return records, {(r.doc_id, r.term): r.tfidf for r in W.corpus_weights(records).collect()}


def test_small_corpus_weights(spark):
    records, weights = _weights(spark, SMALL_CORPUS)
    assert W.document_count(records).collect()[0].n_docs == 4
    assert len(weights) == 22
    log4 = math.log10(4)
    assert weights[("1", "apple")] == pytest.approx(log4)
    assert weights[("1", "banana")] == pytest.approx(0.75 * math.log10(2))
    assert weights[("1", "the")] == pytest.approx(0.75 * math.log10(4 / 3))
    assert weights[("2", "date")] == pytest.approx(log4)
    assert weights[("4", "wind")] == pytest.approx(log4)
    assert not any(doc == "3" for doc, _ in weights)


def test_small_corpus_summaries(spark):
    records, _ = _weights(spark, SMALL_CORPUS)
    summaries = S.summarize_records(records, W.corpus_weights(records), weights_resolved=True)
    assert dict(summaries.collect()) == {
        1: "Apple apple banana. The cherry..",
        2: "The banana date.",
        4: "Wind and snow fall on cold hills. Fog lifts slowly. Ice melts..",
    }


@pytest.mark.parametrize(
    "line, status, text",
    [
        ("t<====>1<====>a b", "record", "a b"),
        ("<====>1<====>a", "record", "a"),
        ("t<====>1<====> ", "record", " "),
        ("t<====>1<====>a<====>b", "record", "a"),
        ("t<====>1<====><====>b", "record", ""),
        ("t<====><====>a", "record", "a"),
        ("", "blank", None),
        (" \t ", "blank", None),
        ("t<====>1", "bodyless", None),
        ("t<====>1<====>", "bodyless", None),
        ("t<====>1<====><====>", "bodyless", None),
        ("plain", "malformed", None),
        ("t<====>", "malformed", None),
        ("t<====>1<====>a b\r", "record", "a b"),
        (" ", "malformed", None),
    ],
)
def test_record_classification(spark, line, status, text):
    row = classify_corpus_lines(lines_frame(spark, [line])).collect()[0]
    assert row.status == status
    assert row.text == text


def test_bodyless_field_counts(spark):
    rows = classify_corpus_lines(lines_frame(spark, ["t<====>7<====>", "t<====>7<====><====>x"])).collect()
    assert [r.n_fields for r in rows] == [2, 4]


@pytest.mark.parametrize(
    "text, terms",
    [
        ("Don't STOP-me, U.S.A. 3.14", ["dont", "stopme", "usa", "314"]),
        ("café über ñ", ["caf", "ber"]),
        ("a\tb\nc\rd\fe", ["a", "b", "c", "d", "e"]),
        ("a\x0bb c\xa0d", ["ab", "cd"]),
        ("\N{KELVIN SIGN}elvin İs", ["elvin", "s"]),
        ("snake_case --- !!!", ["snakecase"]),
        ("null NaN", ["null", "nan"]),
        ("", []),
        ("emoji \U0001F600x", ["emoji", "x"]),
    ],
)
def test_tokens(spark, text, terms):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(tokens("text").alias("t")).collect()[0].t == terms


# Made-up per-document weights shared by every body below.
SUPPLIED = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "f": 6, "p": 1, "q": 1, "r": 1, "x": 20.5, "y": 30, "z": 40}

SUPPLIED_CASES = [
    ("a. b. c. d", "b. c. d."),
    ("a a a a a. b. c. d", "b. c. d."),
    ("a b c d e f. x. y. z", "x. y. z."),
    ("p q r. b. y. z", "p q r. y. z."),
    ("d. b. c. d", "b. c. d."),
    ("r. q. p. a", "q. p. a."),
    ("unknown. a", "unknown. a."),
    ("a. b.", "a. b.."),
    ("a. b\tz. y", "a. b."),
    ("a. ???. b. ", "a. b."),
    ("a! b? c.d", "a! b? c.d."),
    ("???", None),
]


def test_summaries_with_supplied_weights(spark):
    docs = [(str(i + 1), body) for i, (body, _) in enumerate(SUPPLIED_CASES)]
    weights = [(doc_id, term, float(w)) for doc_id, _ in docs for term, w in SUPPLIED.items()]
    weights.append(("999", "a", 1.0))
    # A document without weights falls back to the smallest texts.
    docs.append(("100", "d. c. b. a. Z"))
    records = spark.createDataFrame(docs, "doc_id string, text string")
    w = spark.createDataFrame(weights, "doc_id string, term string, tfidf double")
    result = dict(S.summarize_records(records, w).collect())
    for i, (_, expected) in enumerate(SUPPLIED_CASES):
        assert result.get(i + 1) == expected, SUPPLIED_CASES[i]
    assert result[100] == "b. a. Z."
    assert 999 not in result


def test_corpus_edge_cases(spark):
    records = spark.createDataFrame(
        [("p", 0, "t", "1", "a b"), ("p", 1, "t", "1", "a c"), ("p", 2, "t", "2", "c")],
        "path string, offset bigint, title string, doc_id string, text string",
    )
    assert W.document_count(records).collect()[0].n_docs == 3
    counts = {(r.doc_id, r.term): r.freq for r in W.term_counts(records).collect()}
    assert counts[("1", "a")] == 2
    weights = {(r.doc_id, r.term): r.tfidf for r in W.corpus_weights(records).collect()}
    assert weights[("1", "a")] == pytest.approx(math.log10(3))
    summaries = dict(S.summarize_records(records, W.corpus_weights(records), weights_resolved=True).collect())
    assert summaries[1] == "a c."

    single = spark.createDataFrame([("p", 0, "t", "1", "d. c. b. a")], records.schema)
    assert {r.tfidf for r in W.corpus_weights(single).collect()} == {0.0}
    assert dict(S.summarize_records(single, W.corpus_weights(single), weights_resolved=True).collect()) == {
        1: "c. b. a."
    }

    empty = spark.createDataFrame([], records.schema)
    assert W.document_count(empty).collect()[0].n_docs == 0
    assert W.corpus_weights(empty).count() == 0


def test_id_spellings(spark):
    # Made-up ids: padded, plain, non-integer, overflowing, signed.
    summaries = spark.createDataFrame(
        [("007", "s"), ("7", "s"), ("x", "s"), ("2147483648", "s"), ("99999999999999999999", "s"), ("+5", "s"), (" 5", "s")],
        "doc_id string, summary string",
    )
    ids = sorted(r.doc_id for r in S.canonical_doc_ids(summaries).collect())
    assert ids == [5, 7, 7, 2147483648]
    assert sorted(r.doc_id for r in S.malformed_doc_ids(summaries).collect()) == [" 5", "99999999999999999999", "x"]


def test_ties_by_utf16_order(spark):
    docs = spark.createDataFrame([("1", "\ue000. \U0001F600. a. b")], "doc_id string, text string")
    no_weights = spark.createDataFrame([], "doc_id string, term string, tfidf double")
    candidates = S.candidate_sentences(docs)
    assert candidates.count() == 2
    # Only sentences with ASCII letters or digits are candidates; among equal scores UTF-16 order
    # decides, so a private-use character (U+E000) sorts after one outside the Basic Multilingual Plane.
    scored = spark.createDataFrame(
        [("1", 0, "\ue000x", 0.0), ("1", 1, "\U0001F600x", 0.0), ("1", 2, "Zx", 0.0), ("1", 3, "ax", 0.0)],
        "doc_id string, pos int, sentence string, score double",
    )
    ranked = [r.sentence for r in S.top_sentences_per_document(scored, 4).orderBy("rank").collect()]
    assert ranked == ["Zx", "ax", "\U0001F600x", "\ue000x"]
    assert S.summarize_documents(docs, no_weights).collect()[0].summary == "a. b."


def test_strict_reading_fails_on_malformed_lines(spark):
    good = lines_frame(spark, ["t<====>1<====>a", "", "t<====>2"])
    assert read_corpus(good, strict=True).count() == 1
    bad = lines_frame(spark, ["t<====>1<====>a", "no delimiter"])
    with pytest.raises(Exception, match="malformed corpus line"):
        read_corpus(bad, strict=True).collect()
    assert read_corpus(bad).count() == 1
