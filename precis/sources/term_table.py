"""Stored ``id TAB term TAB value`` lines to typed rows.

The same layout holds term counts, term frequencies and weights. Each distinct
line is ``blank`` (no character above U+0020), ``malformed`` (fewer than three
fields after dropping empty trailing fields, or a value that is not a finite
decimal number) or a value row. Ids and terms are kept verbatim; repeated lines
and repeated keys stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.numbers import parse_finite_double
from precis.functions.text import is_blank, strip_line_end, tab_fields
from precis.sources.lines import located_lines

BLANK, MALFORMED, VALUE = "blank", "malformed", "weight"


def classify_term_lines(lines: DataFrame, value_col: str = "tfidf", value_status: str = VALUE) -> DataFrame:
    """Give each distinct line its kind and, for value rows, doc_id, term and value.

    Output columns: those of the input, with ``line`` stripped of a final
    carriage return, then status, doc_id, term and ``value_col``; the last
    three are NULL unless the status is ``value_status``.
    """
    line = strip_line_end("line")
    fields = tab_fields(line)
    value = parse_finite_double(F.get(fields, 2))
    status = (
        F.when(is_blank(line), F.lit(BLANK))
        .when((F.size(fields) < 3) | value.isNull(), F.lit(MALFORMED))
        .otherwise(F.lit(value_status))
    )
    ok = status == F.lit(value_status)
    return lines.select(
        *[c for c in lines.columns if c != "line"],
        line.alias("line"),
        status.alias("status"),
        F.when(ok, F.get(fields, 0)).alias("doc_id"),
        F.when(ok, F.get(fields, 1)).alias("term"),
        F.when(ok, value).alias(value_col),
    )


def read_term_table(lines: DataFrame, value_col: str = "tfidf", strict: bool = False) -> DataFrame:
    """Typed rows ``(path, offset, doc_id, term, <value_col>)`` of distinct table lines.

    Blank lines are skipped and malformed ones left out (``term_quarantine``),
    or fail the job when ``strict``.
    """
    classified = classify_term_lines(lines, value_col)
    status = F.col("status")
    if strict:
        keep = F.when(
            status == MALFORMED,
            F.raise_error(F.concat(F.lit("malformed table line in "), F.col("path"), F.lit(": "), F.substring("line", 1, 200))),
        ).otherwise(status == VALUE)
    else:
        keep = status == VALUE
    return classified.filter(keep).select("path", "offset", "doc_id", "term", value_col)


def term_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed table lines with path, offset and the line itself."""
    return located_lines(classify_term_lines(lines), F.col("status") == MALFORMED)
