"""Corpus lines to document records.

A corpus line is ``title<====>id<====>body``. Every distinct line gets one of
four kinds:

- ``blank``: no character above U+0020; skipped.
- ``malformed``: fewer than two fields, or a record with a tab in its id, which the
  tab-separated tables could not hold; set aside with its path and offset.
- ``bodyless``: exactly two fields (an id but no body); skipped.
- ``record``: three or more fields; title, id and body are the first three and
  later fields are dropped, so a delimiter inside a body ends it.

Records keep their text verbatim; empty titles, empty ids and empty or
token-free bodies are valid. Records sharing an id stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.functions.numbers import parse_long
from precis.functions.text import field_count, is_blank, record_field, strip_line_end, strip_trailing_delimiters
from precis.sources.lines import located_lines

BLANK, MALFORMED, BODYLESS, RECORD = "blank", "malformed", "bodyless", "record"

RECORD_COLUMNS = ["path", "offset", "title", "doc_id", "text"]


def _status(line: Column, n_fields: Column, doc_id: Column) -> Column:
    return (
        F.when(is_blank(line), F.lit(BLANK))
        .when(n_fields < 2, F.lit(MALFORMED))
        .when(n_fields == 2, F.lit(BODYLESS))
        .when(doc_id.contains("\t"), F.lit(MALFORMED))
        .otherwise(F.lit(RECORD))
    )


def classify_corpus_lines(lines: DataFrame) -> DataFrame:
    """Give each line its kind and, for records, title, doc_id and text.

    Input: a line table with one row per line (see ``distinct_lines``).
    Output: the input's columns with ``line`` stripped of a final carriage
    return, plus ``n_fields``, ``status``, ``title``, ``doc_id`` and ``text``;
    the last three are NULL unless the line is a record.
    """
    line = strip_line_end("line")
    stripped = strip_trailing_delimiters(line)
    n_fields = field_count(stripped)
    status = _status(line, n_fields, record_field(stripped, 1))
    is_record = status == F.lit(RECORD)
    others = [c for c in lines.columns if c not in ("line", "title", "doc_id", "text", "status", "n_fields")]
    return lines.select(
        *others,
        line.alias("line"),
        n_fields.alias("n_fields"),
        status.alias("status"),
        F.when(is_record, record_field(stripped, 0)).alias("title"),
        F.when(is_record, record_field(stripped, 1)).alias("doc_id"),
        F.when(is_record, record_field(stripped, 2)).alias("text"),
    )


def read_corpus(lines: DataFrame, strict: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Document records ``(path, offset, title, doc_id, text)`` of distinct corpus lines.

    Blank and bodyless lines are skipped. Malformed lines are left out (see
    ``corpus_quarantine`` for them); with ``strict`` a malformed line fails
    the job instead. The check sits inside the filter itself, so predicate
    pushdown cannot silently drop a malformed line before it is seen.
    ``extra`` names further input columns to carry, such as ``modified_at``.
    """
    classified = classify_corpus_lines(lines)
    status = F.col("status")
    if strict:
        keep = F.when(
            status == MALFORMED,
            F.raise_error(F.concat(F.lit("malformed corpus line in "), F.col("path"), F.lit(": "), F.substring("line", 1, 200))),
        ).otherwise(status == RECORD)
    else:
        keep = status == RECORD
    return classified.filter(keep).select(*RECORD_COLUMNS, *extra)


def corpus_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed corpus lines, with path, offset and the line itself."""
    return located_lines(classify_corpus_lines(lines), F.col("status") == MALFORMED)


def malformed_ids(lines: DataFrame) -> DataFrame:
    """Records whose id is not a 64-bit integer: path, offset and the whole line with the raw id."""
    classified = classify_corpus_lines(lines)
    return located_lines(classified, (F.col("status") == RECORD) & parse_long("doc_id").isNull())


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one character above U+0020, without a final carriage return."""
    line = strip_line_end("line")
    return lines.select("path", "offset", line.alias("line")).filter(~is_blank("line"))


def drop_bodyless_records(lines: DataFrame) -> DataFrame:
    """Non-blank lines with a body field, with their number of fields.

    Malformed lines and lines with exactly two fields, which are bodyless, are left out.
    """
    return (
        classify_corpus_lines(lines)
        .filter(F.col("status") == RECORD)
        .select("path", "offset", "line", "n_fields")
    )


def path_day(path: Column | str) -> Column:
    """The feed day in a path such as ``/corpus/2026/03/01/name.txt``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.to_date(F.regexp_extract(c, r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*\z", 1), "yyyy/MM/dd")
