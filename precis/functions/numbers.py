"""Strict text-to-number parsing and Java-style number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, nothing else (no white space, no point).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal or E-notation number; words such as NaN or Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str) -> Column:
    """The text as a signed 64-bit integer, or NULL.

    Leading zeros are accepted ('000000000001' is 1). Empty text, white space,
    other characters and values that overflow give NULL. Spark's own cast
    would trim white space, so the pattern is checked first.
    """
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_finite_double(text: Column | str) -> Column:
    """The nearest double to a decimal or E-notation number, or NULL.

    'n/a', 'NaN', 'Infinity' and values that overflow to infinity give NULL.
    """
    c = _col(text)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def java_double_text(value: Column | str) -> Column:
    """A double as Java prints it: '0.0', '0.6020599913279624', '4.3E-4'."""
    return _col(value).cast("string")
