"""Column expressions shared by the jobs: splitting, parsing, cleaning and JSON.

Everything here builds a ``Column`` from built-in Spark functions, so it runs inside whole-stage
code generation on the executors.
"""

from kestrel.functions.cleaning import (
    is_number_text,
    is_valid_number,
    not_empty,
    not_sentinel,
    not_sentinel_any_case,
    sentinel_to_nan,
)
from kestrel.functions.text import (
    field,
    first_token,
    format_pair,
    integer_field,
    is_integer_text,
    is_plain_decimal,
    decimal_field,
    split_fields,
    split_words,
    trim_blanks,
)

__all__ = [
    "decimal_field",
    "field",
    "first_token",
    "format_pair",
    "integer_field",
    "is_integer_text",
    "is_number_text",
    "is_plain_decimal",
    "is_valid_number",
    "not_empty",
    "not_sentinel",
    "not_sentinel_any_case",
    "sentinel_to_nan",
    "split_fields",
    "split_words",
    "trim_blanks",
]
