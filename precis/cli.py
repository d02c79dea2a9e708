"""Command-line entry points over text files.

    python -m precis weigh <corpus> <out>
        Weight every term of every document of the corpus files and store the
        weights as ``id TAB term TAB weight`` text in <out>. Term counts and term
        frequencies are kept as stage outputs in ``<out>._stages``; running the
        same command again after a stop finishes from the completed stages.

    python -m precis summarize <weights> <corpus> <out>
        Summarize the documents of the corpus files with the stored weights and
        write ``id TAB summary`` text to <out>.

    python -m precis summarize-corpus <corpus> <out>
        Weight the corpus, then summarize it with its own weights; weights go to
        ``<out>.weights``, summaries to <out>.

Corpus files hold ``title<====>id<====>body`` lines. Malformed corpus lines,
weight lines and ids are written next to the output (``<out>.malformed``)
instead of failing the run, unless ``--strict`` is given. An existing output
folder is an error.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession

from precis.functions.numbers import parse_long
from precis.operators import summarize as S
from precis.plans.tfidf_index import build_tfidf_index, is_made_from
from precis.session import build_session, path_exists, rename
from precis.sources.corpus import corpus_quarantine, malformed_ids, read_corpus
from precis.sources.lines import scan_text_lines
from precis.sources.term_table import read_term_table, term_quarantine
from precis.sources.writers import write_summaries


def weigh(spark: SparkSession, corpus: str, out: str) -> None:
    build_tfidf_index(spark, scan_text_lines(spark, corpus), out)


def summarize(spark: SparkSession, weights: str, corpus: str, out: str, strict: bool = False) -> None:
    malformed = f"{out}.malformed"
    for folder in (out, malformed):
        if path_exists(spark, folder):
            raise FileExistsError(f"output folder already exists: {folder}")
    corpus_lines, weight_lines = scan_text_lines(spark, corpus), scan_text_lines(spark, weights)
    records = read_corpus(corpus_lines, strict=strict)
    # Outputs get their names only once complete, so a failed command can run again.
    unfinished = f"._writing-{uuid.uuid4().hex}"
    if strict:
        bad_ids = records.filter(parse_long("doc_id").isNull()).limit(1).collect()
        if bad_ids:
            raise ValueError(f"document id is not an integer: {bad_ids[0].doc_id!r}")
    else:
        corpus_quarantine(corpus_lines).write.parquet(f"{malformed}{unfinished}/corpus")
        term_quarantine(weight_lines).write.parquet(f"{malformed}{unfinished}/weights")
        malformed_ids(corpus_lines).write.parquet(f"{malformed}{unfinished}/ids")
    write_summaries(S.summarize_records(records, read_term_table(weight_lines, strict=strict)), out + unfinished)
    rename(spark, out + unfinished, out)
    if not strict:
        rename(spark, malformed + unfinished, malformed)


def summarize_corpus(spark: SparkSession, corpus: str, out: str, strict: bool = False) -> None:
    weights_dir = f"{out}.weights"
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    # Weights of the same corpus may be there from a run that failed while summarizing.
    if not is_made_from(spark, weights_dir, scan_text_lines(spark, corpus)):
        weigh(spark, corpus, weights_dir)
    summarize(spark, weights_dir, corpus, out, strict)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m precis", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    w = commands.add_parser("weigh", help="weight a corpus")
    w.add_argument("corpus")
    w.add_argument("out")
    s = commands.add_parser("summarize", help="summarize a corpus with stored weights")
    s.add_argument("weights")
    s.add_argument("corpus")
    s.add_argument("out")
    s.add_argument("--strict", action="store_true", help="fail on the first malformed line or id")
    c = commands.add_parser("summarize-corpus", help="weight a corpus and summarize it")
    c.add_argument("corpus")
    c.add_argument("out")
    c.add_argument("--strict", action="store_true", help="fail on the first malformed line or id")
    args = parser.parse_args(argv)

    spark = build_session("precis")
    if args.command == "weigh":
        weigh(spark, args.corpus, args.out)
    elif args.command == "summarize":
        summarize(spark, args.weights, args.corpus, args.out, args.strict)
    else:
        summarize_corpus(spark, args.corpus, args.out, args.strict)
    return 0


if __name__ == "__main__":
    sys.exit(main())
