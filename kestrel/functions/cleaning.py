"""Predicates and conversions for the many spellings of a missing value.

A reading can be missing as SQL null, as NaN, as empty text, or as a sentinel word such as ``NA``.
Which spellings count as missing differs from job to job, so each rule is its own function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text, with an optional exponent; anything else (na, NaN, inf, 1d) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_empty(c: Column | str) -> Column:
    """Drops null and the empty string; white space counts as a value."""
    return F.length(_col(c)) > 0


def not_sentinel(c: Column | str, sentinel: str = "NA") -> Column:
    """Drops null, the empty string and the exact sentinel; case matters."""
    c = _col(c)
    return not_empty(c) & (c != sentinel)


def not_sentinel_any_case(c: Column | str, sentinel: str = "NA") -> Column:
    """Drops null, the empty string and the sentinel in any letter case."""
    c = _col(c)
    return not_empty(c) & (F.upper(c) != sentinel.upper())


def is_valid_number(c: Column | str) -> Column:
    """True for a present floating-point value: neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_number_text(c: Column | str) -> Column:
    """True when the text is a decimal number (see ``NUMBER_PATTERN``)."""
    return _col(c).rlike(NUMBER_PATTERN)


def sentinel_to_nan(c: Column | str, sentinel: str = "NA") -> Column:
    """Text reading to double: the exact sentinel becomes NaN, number text its value, anything
    else null."""
    c = _col(c)
    return (
        F.when(c == sentinel, F.lit(float("nan")))
        .when(is_number_text(c), F.trim(c).try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
