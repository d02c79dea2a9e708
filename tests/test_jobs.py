"""Restarts, merges, estimates, samples and laws of the weighting."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, lines_frame
from precis.operators import summarize as S
from precis.operators import weighting as W
from precis.plans import corpus_jobs, summary_jobs, tables, upsert
from precis.plans.tfidf_index import StageStopped, build_tfidf_index, stage_attempts
from precis.session import fresh_folder, list_folder, rename, shared_root, write_marker
from precis.sources.corpus import corpus_quarantine
from precis.sources.writers import read_summaries

# A made-up corpus with a repeated id, a padded id, a non-integer id and broken lines.
CORPUS = [
    "T<====>1<====>alpha beta. gamma alpha. delta",
    "T<====>1<====>beta beta",
    "T<====>2<====>alpha epsilon. zeta",
    "T<====>007<====>zeta eta. theta",
    "T<====>x<====>",
    "broken line",
    "",
]


def _weights(df):
    return sorted((r.doc_id, r.term, round(r.tfidf, 12)) for r in df.collect())


@pytest.mark.parametrize("stop", ["counts", "tf", "weights"])
def test_weighting_resumes_after_a_stop(spark, stop):
    lines = lines_frame(spark, CORPUS)
    expected = _weights(W.corpus_weights(tables.read_corpus(lines)))
    out = fresh_folder(spark, "test-resume")
    with pytest.raises(StageStopped):
        build_tfidf_index(spark, lines, out, stop_after=stop)
    # A stray, uncommitted attempt, as a job killed inside a stage would leave.
    write_marker(spark, f"{out}._stages/tf/attempt-stray/part-00000", "1\tbogus\t0.9\n")
    assert _weights(build_tfidf_index(spark, lines, out)) == expected
    with pytest.raises(FileExistsError):
        build_tfidf_index(spark, lines, out)
    assert len([a for a in stage_attempts(spark, f"{out}._stages", "counts")]) == 1


def test_largest_counts_are_kept_with_the_counts(spark):
    out = fresh_folder(spark, "test-counted")
    build_tfidf_index(spark, lines_frame(spark, CORPUS), out)
    counted = spark.read.parquet(*[f"{out}._stages/counts/{a}/counted" for a in stage_attempts(spark, f"{out}._stages", "counts")])
    found = {(r.doc_id, r.term): (r.freq, r.max_freq) for r in counted.collect()}
    assert found[("1", "beta")] == (3, 3) and found[("1", "delta")] == (1, 3) and found[("007", "eta")] == (1, 1)


def test_stages_of_a_changed_corpus_are_not_reused(spark):
    out = fresh_folder(spark, "test-changed")
    with pytest.raises(StageStopped):
        build_tfidf_index(spark, lines_frame(spark, CORPUS), out, stop_after="tf")
    changed = lines_frame(spark, [*CORPUS[:2], "T<====>2<====>omega"])
    expected = _weights(W.corpus_weights(tables.read_corpus(changed)))
    assert _weights(build_tfidf_index(spark, changed, out)) == expected


def test_a_lost_output_is_built_again(spark):
    lines = lines_frame(spark, CORPUS)
    out = fresh_folder(spark, "test-lost")
    expected = _weights(build_tfidf_index(spark, lines, out))
    rename(spark, out, f"{out}-elsewhere")
    assert _weights(build_tfidf_index(spark, lines, out)) == expected


def test_a_tab_in_an_id_sets_the_line_aside(spark):
    lines = lines_frame(spark, ["t<====>a\tb<====>x z", "t<====>1<====>x\ty", "t\tu<====>2<====>x"])
    out = fresh_folder(spark, "test-tab")
    found = build_tfidf_index(spark, lines, out)
    assert sorted((r.doc_id, r.term) for r in found.collect()) == [("1", "x"), ("1", "y"), ("2", "x")]
    assert [r.offset for r in corpus_quarantine(lines).collect()] == [0]


def test_weighting_refuses_an_existing_output(spark):
    lines = lines_frame(spark, CORPUS)
    out = fresh_folder(spark, "test-exists")
    write_marker(spark, f"{out}/something", "x")
    with pytest.raises(FileExistsError):
        build_tfidf_index(spark, lines, out)


def test_merge_is_idempotent_and_keeps_greatest_text(spark):
    weights = spark.createDataFrame([("1", "b", 2.0), ("1", "c", 1.0)], "doc_id string, term string, tfidf double")
    table = fresh_folder(spark, "test-upsert")
    first = spark.createDataFrame([("1", "b. a"), ("2", "x y")], "doc_id string, text string")
    second = spark.createDataFrame([("1", "a. c"), ("2", "z")], "doc_id string, text string")
    assert upsert.merge_batch(spark, table, first, weights)
    assert upsert.merge_batch(spark, table, second, weights)
    assert not upsert.merge_batch(spark, table, second, weights)
    published = {r.doc_key: r.summary for r in upsert.published_summaries(spark, table).collect()}
    both = first.unionByName(second)
    direct = dict(S.summarize_records(both, weights).collect())
    assert published == {str(k): v for k, v in direct.items()}
    assert published["1"] == "b. a."


def test_weighting_laws(spark):
    folder = data_dir("sf0.001")
    weights = corpus_jobs.tfidf_weights(spark, folder)
    stats = weights.agg(
        F.min("tf").alias("min_tf"), F.max("tf").alias("max_tf"), F.min("idf").alias("min_idf"), F.max("idf").alias("max_idf")
    ).collect()[0]
    n_docs = corpus_jobs.document_count(spark, folder).collect()[0].n_docs
    assert 0.5 < stats.min_tf <= stats.max_tf <= 1.0
    assert 0.0 <= stats.min_idf <= stats.max_idf <= math.log10(n_docs) + 1e-12
    per_doc = weights.groupBy("doc_id").agg(F.max("tf").alias("top"))
    assert per_doc.filter(F.col("top") != 1.0).count() == 0
    tokens = corpus_jobs.tokenize_corpus(spark, folder).count()
    assert corpus_jobs.term_counts(spark, folder).agg(F.sum("freq")).collect()[0][0] == tokens


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    baseline = sorted(summary_jobs.summarize_corpus(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(summary_jobs.summarize_corpus(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == baseline


def test_sample_summaries_use_full_corpus_weights(spark):
    folder = data_dir("sf0.001")
    full = dict(summary_jobs.summarize_corpus(spark, folder).collect())
    records = tables.records(spark, folder)
    subset = records.filter(F.length("doc_id") % 2 == 0)
    sub = dict(S.summarize_records(subset, W.corpus_weights(records), weights_resolved=True).collect())
    assert all(full[k] == v for k, v in sub.items())


def test_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r.term: r.doc_freq for r in corpus_jobs.document_frequency(spark, folder).collect()}
    approx = {r.term: r.doc_freq_est for r in corpus_jobs.approx_document_frequency(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    records = tables.records(spark, folder)
    ids = records.select("doc_id").distinct().count()
    vocabulary = len(exact)
    row = corpus_jobs.approx_vocabulary_size(spark, folder).collect()[0]
    assert abs(row.vocabulary_est - vocabulary) <= 0.02 * vocabulary
    assert abs(row.ids_est - ids) <= 0.02 * ids
    frequent = {r.term for r in corpus_jobs.approx_frequent_terms(spark, folder).collect()}
    assert {t for t, n in exact.items() if n / ids >= 0.011} <= frequent
    assert not {t for t in frequent if exact[t] / ids < 0.009}


def _sinks(spark, prefix):
    root = f"{shared_root(spark)}/precis"
    return {f"{root}/{name}" for name in list_folder(spark, root) if name.startswith(prefix)}


def test_counting_documents_writes_nothing_and_reads_no_parsed_text(spark):
    before = _sinks(spark, "")
    counted = corpus_jobs.document_count(spark, data_dir("sf0.001"))
    assert counted.collect()[0].n_docs > 0
    assert _sinks(spark, "") == before


def test_jobs_store_summaries_and_set_malformed_lines_aside(spark):
    kinds = ("malformed-sample_lines", "malformed-ids-sample_lines", "malformed-weight-lines", "summaries-")
    before = {kind: _sinks(spark, kind) for kind in kinds}
    result = summary_jobs.summarize_with_weights(spark, data_dir("sf0.01"))
    new = {kind: _sinks(spark, kind) - before[kind] for kind in kinds}
    fields = F.split(F.regexp_replace("line", r"(<====>|\r)+\z", ""), "<====>")
    sample = spark.read.parquet(f"{data_dir('sf0.01')}/sample_lines.parquet").filter(F.col("line").rlike(r"[^\x00-\x20]"))
    weights = spark.read.parquet(f"{data_dir('sf0.01')}/weight_lines.parquet").filter(F.col("line").rlike(r"[^\x00-\x20]"))
    malformed = {
        "malformed-sample_lines": sample.filter(F.size(fields) < 2).count(),
        "malformed-ids-sample_lines": sample.filter((F.size(fields) > 2) & ~fields[1].rlike(r"^[+-]?[0-9]+$")).count(),
        "malformed-weight-lines": weights.filter(~F.col("line").rlike(r"^[^\t]*\t[^\t]*\t[0-9.E-]+\r?$")).count(),
    }
    assert sum(malformed.values()) > 0
    assert all(len(found) == 1 for found in new.values())
    for kind in kinds[:3]:
        rows = spark.read.parquet(*new[kind])
        assert rows.columns == ["path", "offset", "line"]
        assert rows.count() == malformed[kind], kind
    assert sorted(read_summaries(spark, *new["summaries-"]).collect()) == sorted(result.collect())


def test_documents_of_a_term_are_limited_before_they_meet(spark):
    plan = corpus_jobs.best_documents_per_term(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # Printed from the last step down: rank by term, its shuffle, the early limit, rank of the parts.
    lines = [line for line in plan.split("== Initial Plan ==")[0].splitlines() if "Window" in line or "Exchange" in line]
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(term" in line)
    assert "WindowGroupLimit" in lines[shuffle + 1] and any("_slot" in line for line in lines[shuffle + 1 :])


def test_merge_rewrites_only_touched_buckets(spark):
    weights = spark.createDataFrame([("1", "a", 1.0)], "doc_id string, term string, tfidf double")
    table = fresh_folder(spark, "test-buckets")
    many = spark.createDataFrame([(str(i), f"a{i}. b") for i in range(200)], "doc_id string, text string")
    assert upsert.merge_batch(spark, table, many, weights, buckets=16)
    _, _, before = upsert._manifest(spark, table)
    one = spark.createDataFrame([("7", "z. a")], "doc_id string, text string")
    assert upsert.merge_batch(spark, table, one, weights)
    _, buckets, after = upsert._manifest(spark, table)
    assert buckets == 16
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1
    state = {r.doc_key: r.text for r in upsert.current_state(spark, table).collect()}
    assert len(state) == 200 and state["7"] == "z. a"
