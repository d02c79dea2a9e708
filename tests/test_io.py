"""Text sources and sinks: byte offsets, exact round trips, no quoting, existing folders."""


import pytest
from pyspark.sql import functions as F

from conftest import lines_frame
from precis.session import fresh_folder
from precis.sources.corpus import corpus_quarantine, read_corpus
from precis.sources.lines import read_text_lines, scan_text_lines
from precis.sources.term_table import classify_term_lines, read_term_table
from precis.sources.writers import read_written_lines, term_table_lines, write_summaries, write_term_table


def test_text_lines_keep_byte_offsets(spark, tmp_path):
    content = "a<====>1<====>x\r\nétoile<====>2<====>y\n\nlast line without end"
    (tmp_path / "f.txt").write_bytes(content.encode("utf-8"))
    rows = read_text_lines(spark, str(tmp_path)).orderBy("offset").collect()
    starts = [0]
    for piece in content.encode("utf-8").split(b"\n")[:-1]:
        starts.append(starts[-1] + len(piece) + 1)
    assert [r.offset for r in rows] == starts
    assert rows[0].line == "a<====>1<====>x\r"
    assert rows[1].line == "étoile<====>2<====>y"


def test_text_lines_across_splits(spark, tmp_path):
    lines = [f"t<====>{i}<====>" + "word " * (i % 50) for i in range(3000)]
    (tmp_path / "big.txt").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        rows = read_text_lines(spark, str(tmp_path)).orderBy("offset").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected, position = [], 0
    for line in lines:
        expected.append(position)
        position += len(line.encode()) + 1
    assert [r.offset for r in rows] == expected
    assert [r.line for r in rows] == lines


def test_files_with_invalid_bytes_are_read_in_the_jvm(spark, tmp_path):
    # Made-up lines in an older encoding: a single byte E9 stands for an accented letter.
    content = b"a<====>1<====>caf\xe9 noir\nno delimiter \xe9\nb<====>2<====>the\n"
    (tmp_path / "f.txt").write_bytes(content)
    lines = scan_text_lines(spark, str(tmp_path))
    plan = read_corpus(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert sorted((r.doc_id, r.text) for r in read_corpus(lines).collect()) == [("1", "caf\ufffd noir"), ("2", "the")]
    bad = corpus_quarantine(lines).collect()
    assert [(r.offset, r.line) for r in bad] == [(content.index(b"no delim"), "no delimiter \ufffd")]


def test_weight_table_round_trip(spark):
    weights = spark.createDataFrame(
        [("1", "a", 0.6020599913279624), ("1", "b", 0.00043), ("007", "c", 0.0), ("2", "d", 12345678.9)],
        "doc_id string, term string, tfidf double",
    )
    path = fresh_folder(spark, "test-weights")
    write_term_table(weights, path)
    lines = read_written_lines(spark, path)
    assert "1\tb\t4.3E-4" in {r.line for r in lines.collect()}
    table = lines.select(F.lit("p").alias("path"), F.monotonically_increasing_id().alias("offset"), "line")
    back = read_term_table(table).select("doc_id", "term", "tfidf")
    assert sorted(back.collect()) == sorted(weights.collect())
    with pytest.raises(Exception):
        write_term_table(weights, path)


def test_term_tables_take_a_fraction_of_their_text(spark):
    ids = spark.range(20_000).select(F.format_string("%012d", F.col("id") % 200).alias("doc_id"), F.concat(F.lit("term"), "id").alias("term"))
    weights = ids.withColumn("tfidf", F.lit(0.6020599913279624))
    path = fresh_folder(spark, "test-compressed")
    write_term_table(weights, path)
    text = term_table_lines(weights, "tfidf").agg(F.sum(F.octet_length("line") + 1)).first()[0]
    stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    assert stored < text / 3
    assert read_written_lines(spark, path).count() == 20_000


def test_summary_lines_are_unquoted(spark):
    # Made-up summaries with quotes, backslashes and non-ASCII text.
    summaries = spark.createDataFrame(
        [(7, 'He said "hi". Back\\slash.'), (10, "Ünïcode  spaced ."), (7, 'He said "hi". Back\\slash.')],
        "doc_id bigint, summary string",
    )
    path = fresh_folder(spark, "test-summaries")
    write_summaries(summaries, path)
    lines = sorted(r.line for r in read_written_lines(spark, path).collect())
    assert lines == ['10\tÜnïcode  spaced .', '7\tHe said "hi". Back\\slash.', '7\tHe said "hi". Back\\slash.']


@pytest.mark.parametrize(
    "line, status",
    [
        ("1\ta\t0.5", "weight"),
        ("1\ta\t4.3E-4", "weight"),
        ("1\ta\t0.5\textra", "weight"),
        ("1\ta\t0.5\r", "weight"),
        ("1\ta", "malformed"),
        ("1\ta\t", "malformed"),
        ("1\ta\tn/a", "malformed"),
        ("1\ta\tNaN", "malformed"),
        ("1\ta\tInfinity", "malformed"),
        ("1\ta\t1e999", "malformed"),
        ("", "blank"),
        ("\t\t", "blank"),
        ("  ", "blank"),
    ],
)
def test_weight_line_kinds(spark, line, status):
    assert classify_term_lines(lines_frame(spark, [line])).collect()[0].status == status


def test_files_end_to_end(spark, tmp_path):
    from precis import cli

    corpus = tmp_path / "corpus"
    corpus.mkdir()
    (corpus / "part-1.txt").write_text(
        "Fruit<====>1<====>Apple apple banana. The cherry.\n"
        "Market<====>2<====>The banana date\n"
        "\n"
        "Marks<====>3<====>!!! ???\n"
        "Weather<====>4<====>The rain. Wind and snow fall on cold hills. Sun. Fog lifts slowly. Ice melts.\r\n"
        "Empty<====>5<====>\n"
        "no delimiter here\n"
    )
    out = str(tmp_path / "summaries")
    cli.summarize_corpus(spark, str(corpus), out)
    lines = sorted(r.line for r in read_written_lines(spark, out).collect())
    assert lines == [
        "1\tApple apple banana. The cherry..",
        "2\tThe banana date.",
        "4\tWind and snow fall on cold hills. Fog lifts slowly. Ice melts..",
    ]
    weights = sorted(r.line for r in read_written_lines(spark, out + ".weights").collect())
    assert len(weights) == 22 and "1\tapple\t0.6020599913279624" in weights
    malformed = spark.read.parquet(out + ".malformed/corpus").collect()
    assert [(r.offset, r.line) for r in malformed] == [(len(open(corpus / "part-1.txt", "rb").read().rsplit(b"no delimiter", 1)[0]), "no delimiter here")]
    with pytest.raises(FileExistsError):
        cli.summarize(spark, out + ".weights", str(corpus), out)
