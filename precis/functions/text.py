"""Column expressions for records, tokens and sentences.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside the JVM and whole-stage code generation; none of them
touches Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal that separates title, id and body in a corpus line.
RECORD_DELIMITER = "<====>"

# Token separators: space, tab, newline, carriage return and form feed. No other
# white space (vertical tab, no-break space, ...) ends a token.
TOKEN_SEPARATORS = " \t\n\r\f"

# A sentence ends at a period followed by exactly one space.
SENTENCE_DELIMITER = ". "

# Characters U+0000 to U+0020: a line made only of these is blank, and trimming
# a sentence strips them from both ends.
SPACE_AND_CONTROL = "".join(chr(code) for code in range(0x21))

_SEPARATOR_CLASS = r" \t\n\r\f"

# Characters deleted from tokens: anything but ASCII letters, digits and the
# separators. Java's \w is exactly [a-zA-Z_0-9], so the class below plus the
# underscore is that set; it runs several times faster than the same set
# spelled as explicit ranges.
_DELETED = r"[^\w" + _SEPARATOR_CLASS + "]|_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Remove one carriage return that ends a line read from a Windows file.

    Byte-level test and cut: a regular expression would decode the whole
    (possibly very long) line to find one final character.
    """
    c = _col(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def is_blank(line: Column | str) -> Column:
    """True when a line has no character above U+0020 (NULL counts as blank).

    Trimming stops at the first character above U+0020 from either end, so
    a line with content is rejected after looking at its first characters.
    """
    return F.coalesce(F.btrim(_col(line), F.lit(SPACE_AND_CONTROL)) == F.lit(""), F.lit(True))


def strip_trailing_delimiters(line: Column | str) -> Column:
    """A corpus line without the record delimiters that end it."""
    c = _col(line)
    trailing = "(" + RECORD_DELIMITER + r")+\z"
    return F.when(c.endswith(RECORD_DELIMITER), F.regexp_replace(c, trailing, "")).otherwise(c)


def field_count(stripped: Column) -> Column:
    """Number of fields of a line already stripped of trailing delimiters.

    Counted from the bytes the delimiters take, without splitting the line.
    """
    removed = F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(RECORD_DELIMITER), F.lit("")))
    return (removed / F.lit(len(RECORD_DELIMITER))).cast("int") + F.lit(1)


def record_field(stripped: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a stripped line with more than ``index`` fields.

    Uses byte-level substring search, so a long body is copied once rather
    than decoded, split and re-encoded.
    """
    prefix = F.substring_index(stripped, RECORD_DELIMITER, index + 1)
    return prefix if index == 0 else F.substring_index(prefix, RECORD_DELIMITER, -1)


def tab_fields(line: Column | str) -> Column:
    """Split a stored table line on tabs after removing tabs that end it."""
    return F.split(F.regexp_replace(_col(line), r"\t+\z", ""), "\t")


def tokens(text: Column | str) -> Column:
    """Array of the terms of a text, in order.

    The text is cut at runs of the five separators; from each piece every
    character other than ASCII letters and digits is deleted and the rest is
    lower-cased; empty pieces are dropped. Deleting before lower-casing keeps
    U+212A and U+0130 from turning into ``k`` and ``i``.
    """
    kept = F.regexp_replace(_col(text), _DELETED, "")
    return F.array_remove(F.split(F.lower(kept), "[" + _SEPARATOR_CLASS + "]+"), "")


def has_token(text: Column | str) -> Column:
    """True when a text yields at least one token."""
    return _col(text).rlike("[A-Za-z0-9]")


def sentence_pieces(text: Column | str) -> Column:
    """Split a body at every period-plus-space, dropping empty pieces at the end.

    A body made only of delimiters leaves one empty piece. The trailing
    delimiters are looked for only when the body ends with one, so most
    bodies go through a single regular-expression pass.
    """
    c = _col(text)
    trimmed = F.when(c.endswith(SENTENCE_DELIMITER), F.regexp_replace(c, r"(\. )+\z", "")).otherwise(c)
    return F.split(trimmed, r"\. ")


def trim_control(text: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends (Spark's trim strips spaces only)."""
    return F.btrim(_col(text), F.lit(SPACE_AND_CONTROL))


def cut_at_tab(text: Column | str) -> Column:
    """The part of a text before its first tab; the whole text when it has none."""
    return F.substring_index(_col(text), "\t", 1)


def utf16_order_key(text: Column | str) -> Column:
    """Binary key whose unsigned byte order is UTF-16 code-unit order.

    UTF-8 byte order equals code-point order, which differs from UTF-16 order
    only between U+E000..U+FFFF and characters outside the Basic Multilingual
    Plane.
    """
    return F.encode(_col(text), "UTF-16BE")
