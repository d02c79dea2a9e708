"""A placeholder id carrying a third of all records: exact results, pre-aggregated plans."""

from collections import Counter

from pyspark.sql import functions as F

from precis.functions.text import tokens
from precis.operators import summarize as S
from precis.operators import weighting as W


def _records(spark, n=3000):
    # Made-up records: every third one carries the placeholder id "1".
    rows = []
    for i in range(n):
        doc_id = "1" if i % 3 == 0 else str(1000 + i % 700)
        text = f"word{i % 17} common. extra{i % 5} word{i % 11}. tail{i}"
        rows.append(("p", i, "t", doc_id, text))
    return spark.createDataFrame(rows, "path string, offset bigint, title string, doc_id string, text string"), rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_id_counts_match_brute_force(spark):
    records, rows = _records(spark)
    expected = Counter()
    for _, _, _, doc_id, text in rows:
        for term in text.lower().replace(".", "").split():
            expected[(doc_id, term)] += 1
    counts = W.term_counts(records)
    assert {(r.doc_id, r.term): r.freq for r in counts.collect()} == dict(expected)
    plan = _plan(counts)
    assert "partial_count" in plan and plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_hot_id_keeps_one_greatest_body(spark):
    records, rows = _records(spark)
    resolved = S.resolve_duplicate_keys(records.select("doc_id", "text"))
    hot = resolved.filter(F.col("doc_id") == "1").collect()
    assert len(hot) == 1
    assert hot[0].text == max(text for _, _, _, doc_id, text in rows if doc_id == "1")
    assert hot[0].records == 1000
    assert "partial_max" in _plan(resolved)


def test_hot_id_document_frequency_counts_it_once(spark):
    records, _ = _records(spark)
    df = {r.term: r.doc_freq for r in W.document_frequency(W.term_counts(records)).collect()}
    ids = records.select("doc_id").distinct().count()
    assert df["common"] == ids
    n_tokens = records.select(F.sum(F.size(tokens("text")))).collect()[0][0]
    assert W.term_counts(records).agg(F.sum("freq")).collect()[0][0] == n_tokens


def test_ids_of_one_record_are_counted_without_a_shuffle(spark):
    # Made-up records, each with its own id; the last one has no token.
    texts = ["b a b. A-b c", "c", "!!! ..."]
    records = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "doc_id string, text string")
    counts = W.max_term_frequency(W.term_counts(records, with_largest=True))
    assert "Exchange" not in _plan(counts)
    assert sorted(map(tuple, counts.collect())) == [("0", "a", 1, 2), ("0", "ab", 1, 2), ("0", "b", 2, 2), ("0", "c", 1, 2), ("1", "c", 1, 1)]
