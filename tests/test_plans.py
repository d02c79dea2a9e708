"""Plan shape: no window without a partition key over data, no Python on the data path."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from precis.operators import summarize
from precis.plans import corpus_jobs, summary_jobs


def _unpartitioned_windows(df):
    """Window operators fed by a single-partition exchange (every row in one task)."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found = []
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            below = next((later for later in lines[i + 1 :] if "Exchange" in later), "")
            if "SinglePartition" in below:
                found.append(line)
    return found


def test_detects_an_unpartitioned_window(spark):
    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(df)


@pytest.mark.parametrize(
    "job",
    [
        summary_jobs.corpus_summaries,
        summary_jobs.sample_summaries,
        corpus_jobs.tfidf_weights,
        corpus_jobs.top_terms_per_document,
        corpus_jobs.best_documents_per_term,
        summary_jobs.top_terms_per_sentence,
        summary_jobs.restore_sentence_order,
    ],
)
def test_windows_are_partitioned_and_plans_stay_in_the_jvm(spark, job):
    df = job(spark, data_dir("sf0.001"))
    assert not _unpartitioned_windows(df)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_coverage_moves_the_weights_once(spark):
    weights = spark.createDataFrame([("1", "red", 0.5), ("1", "fox", 0.1), ("2", "owl", 0.3)], "doc_id string, term string, tfidf double")
    chosen = spark.createDataFrame([("1", "Red hen")], "doc_id string, sentence string")
    coverage = summarize.summary_coverage(chosen, weights)
    assert [tuple(r)[:4] for r in coverage.collect()] == [("1", 2, 1, 0.5)]
    plan = coverage._jdf.queryExecution().optimizedPlan().toString()
    # Documents without a summary are left out after their terms are counted, when one row each is left.
    assert plan.index("LeftSemi") < plan.index("LeftOuter") and plan.index("LeftSemi") < plan.index("Aggregate")
