"""Splitting and parsing of delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a field before it is read as a number: space, tab, CR and LF.
BLANKS = " \t\r\n"

# A whole integer: optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
# No exponent, no thousands separators, no special values such as NaN or Infinity.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """Split a line at every single space, the way ``String.split(" ")`` does on the JVM.

    Empty words between two spaces, or before a leading space, are kept; empty words at the end of
    the line are dropped; an empty line gives one empty word and a line of only spaces gives none.
    Tabs and other white space stay inside words. Spark's own ``split`` keeps the trailing empty
    words, so they are removed first with ``rtrim``, which only strips the space character.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(line: Column | str, sep: str = "\t") -> Column:
    """All fields of a delimited line, trailing empty fields included."""
    return F.split(_col(line), sep, -1)


def field(fields: Column, k: int) -> Column:
    """Field ``k`` (zero-based) of a split line, or null when the line has fewer fields."""
    return F.get(fields, k)


def first_token(line: Column | str) -> Column:
    """Text before the first space of a line, or the whole line when it has no space."""
    return F.substring_index(_col(line), " ", 1)


def trim_blanks(c: Column | str) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds at both ends."""
    return F.trim(_col(c), F.lit(BLANKS))


def is_integer_text(c: Column | str, kind: str = "int") -> Column:
    """True when the text is a whole integer that fits ``kind`` (int or bigint)."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast(kind).isNotNull()


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``PLAIN_DECIMAL_PATTERN``)."""
    return _col(c).rlike(PLAIN_DECIMAL_PATTERN)


def integer_field(c: Column | str) -> Column:
    """Trimmed text read as an int (``01`` and `` 1`` give 1); null when it is not integer text."""
    t = trim_blanks(c)
    return F.when(is_integer_text(t), t.try_cast("int"))


def decimal_field(c: Column | str) -> Column:
    """Trimmed text read as a double; null unless it is a plain decimal number."""
    t = trim_blanks(c)
    return F.when(is_plain_decimal(t), t.try_cast("double"))


def format_pair(word: Column | str, count: Column | str) -> Column:
    """Render ``word, count`` as one printable line."""
    return F.concat(_col(word), F.lit(", "), _col(count).cast("string"))
