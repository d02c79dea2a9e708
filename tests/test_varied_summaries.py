"""Varied summaries against a plain version, on the dirty table folder and on made-up sentences."""

import re
from collections import defaultdict

from conftest import data_dir
from precis.operators import summarize as S
from precis.plans import summary_jobs


def terms_of(sentence):
    kept = re.sub(r"[^A-Za-z0-9 \t\n\r\f]", "", sentence).lower()
    return set(re.split(r"[ \t\n\r\f]+", kept)) - {""}


def plain_choice(sentences, weights):
    """Positions of up to three chosen sentences; ``sentences`` maps a position to text and score."""
    chosen, said = [], set()
    while len(chosen) < 3 and len(chosen) < len(sentences):
        ranked = []
        for pos, (text, score) in sentences.items():
            if pos not in chosen:
                own = terms_of(text)
                total = sum(weights.get(t, 0.0) for t in own)
                overlap = sum(weights.get(t, 0.0) for t in own & said) / total if total else 0.0
                ranked.append((-round(score * (1 - overlap), 9), text.encode("utf-16-be"), pos))
        chosen.append(min(ranked)[2])
        said |= terms_of(sentences[chosen[-1]][0])
    return sorted(chosen)


def test_choice_equals_the_plain_version(spark):
    folder = data_dir("odd")
    documents, weights = summary_jobs._corpus_documents(spark, folder)
    scored, own = defaultdict(dict), defaultdict(dict)
    for r in S.score_candidates(S.candidate_sentences(documents), weights).collect():
        scored[r["doc_id"]][r["pos"]] = (r["sentence"], r["score"])
    for r in weights.collect():
        own[r["doc_id"]][r["term"]] = r["tfidf"]
    expected = {}
    for doc_id, sentences in scored.items():
        if re.fullmatch(r"[+-]?[0-9]+", doc_id):
            expected[doc_id] = ". ".join(sentences[pos][0] for pos in plain_choice(sentences, own[doc_id])) + "."
    found = summary_jobs.varied_summaries(spark, folder).collect()
    assert len(found) == len(expected) > 1000
    assert {r["doc_key"]: r["summary"] for r in found} == expected
    assert all(int(r["doc_key"]) == r["doc_id"] for r in found)


def test_a_repeated_statement_gives_way(spark):
    scored = spark.createDataFrame(
        [("1", 0, "big red fox", 9.0), ("1", 1, "red fox big", 9.0), ("1", 2, "small dog", 4.0), ("1", 3, "old", 0.0)],
        "doc_id string, pos int, sentence string, score double",
    )
    weights = {"big": 3.0, "red": 3.0, "fox": 3.0, "small": 2.0, "dog": 2.0, "old": 0.0}
    rows = [("1", r["pos"], term, weights[term]) for r in scored.collect() for term in r["sentence"].split()]
    terms = spark.createDataFrame(rows, "doc_id string, pos int, term string, tfidf double")
    assert sorted(r["pos"] for r in S.varied_sentences(scored, terms).collect()) == [0, 2, 3]
