"""A corpus summarized with its own weights: the same rows as a look-up by document and term, without moving its terms."""

from pyspark.sql import functions as F

from precis.operators import summarize as S
from precis.operators import weighting as W
from precis.plans import summary_jobs


def test_own_weights_equal_a_look_up_by_document_and_term(spark):
    # Made-up records: text after a tab counts for the weights only; id "7" has two records.
    rows = [
        ("1", "Red fox. Red, red hen. . Blue\tfox fox owl. red"),
        ("2", "\x01owl\x0b owl. éè. Hen a.b. owl. "),
        ("3", "... é"),
        ("4", ""),
        ("5", "\tfox"),
        ("7", "fox owl. hen"),
        ("7", "fox. red red red"),
        ("", "hen"),
    ]
    records = spark.createDataFrame(rows, "doc_id string, text string")
    documents, weights = S.resolve_duplicate_keys(records), W.weigh_corpus(records)
    table = W.corpus_weights(records)
    for cut_tab in (True, False):
        terms = S.distinct_sentence_terms(S.candidate_sentences(documents, cut_tab))
        expected = sorted(map(tuple, S.lookup_term_weights(terms, table).collect()))
        assert expected and sorted(map(tuple, S.own_term_weights(documents, weights, cut_tab).collect())) == expected


def test_sentences_are_scored_where_their_document_is(spark, tmp_path):
    # Made-up corpus lines, one record each.
    lines = [("f", i, f"t<====>{i}<====>word{i} common. other word{i % 3}. tail", None) for i in range(30)]
    spark.createDataFrame(lines, "path string, offset bigint, line string, modified_at timestamp").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    scored = summary_jobs.sentence_scores(spark, str(tmp_path))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan and not any("Exchange hashpartitioning(doc_id" in x and ", pos#" in x for x in plan.splitlines())
    assert scored.count() == 90 and scored.filter(F.col("score") > 0).count() == 60  # "tail" is in every document
