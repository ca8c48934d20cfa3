import math

import pytest
from pyspark.sql import functions as F

from kestrel.functions import (
    decimal_field,
    first_token,
    format_pair,
    integer_field,
    is_valid_number,
    not_empty,
    not_sentinel,
    not_sentinel_any_case,
    sentinel_to_nan,
    split_words,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize(
    "line,words",
    [
        ("a  b ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("  ", []),
        ("a\tb c", ["a\tb", "c"]),
        ("dim owl", ["dim", "owl"]),
        ("x   ", ["x"]),
    ],
)
def test_split_words_follows_jvm_split(spark, line, words):
    got = one_col(spark, [line]).select(split_words("v").alias("w")).collect()[0].w
    assert got == words


def test_first_token(spark):
    rows = one_col(spark, ["1.2.3.4 - - x", "nospace", " lead", "", "- - y", "::1 a"])
    got = [r.t for r in rows.select(first_token("v").alias("t")).collect()]
    assert got == ["1.2.3.4", "nospace", "", "", "-", "::1"]


def test_integer_and_decimal_fields(spark):
    df = one_col(spark, ["01", " 1", "1\r", "+4", "-2", "1.5", "x", "", None, "99999999999"])
    got = [r.i for r in df.select(integer_field("v").alias("i")).collect()]
    assert got == [1, 1, 1, 4, -2, None, None, None, None, None]
    df = one_col(spark, ["10.50", " 2.5\r", "1,234.50", "-1.000001", ".5", "5.", "1e3", "NaN",
                         "x", ""])
    got = [r.d for r in df.select(decimal_field("v").alias("d")).collect()]
    assert got == [10.5, 2.5, None, -1.000001, 0.5, 5.0, None, None, None, None]


def test_missing_value_rules(spark):
    df = one_col(spark, ["NA", "na", "", " ", None, "12"])
    keep = [r.k for r in df.select(not_empty("v").alias("k")).collect()]
    assert keep == [True, True, False, True, None, True]
    exact = [r.k for r in df.select(not_sentinel("v").alias("k")).collect()]
    assert exact == [False, True, False, True, None, True]
    any_case = [r.k for r in df.select(not_sentinel_any_case("v").alias("k")).collect()]
    assert any_case == [False, False, False, True, None, True]


def test_sentinel_to_nan(spark):
    df = one_col(spark, ["NA", "na", "", None, "12", " 7 ", "nan", "Infinity", "1d", "-3.5e2"])
    got = [r.x for r in df.select(sentinel_to_nan("v").alias("x")).collect()]
    assert math.isnan(got[0])
    assert got[1:] == [None, None, None, 12.0, 7.0, None, None, None, -350.0]


def test_valid_number_excludes_null_and_nan(spark):
    df = one_col(spark, [1.0, float("nan"), None], "double")
    got = [r.k for r in df.select(is_valid_number("v").alias("k")).collect()]
    assert got == [True, False, False]


def test_format_pair(spark):
    df = spark.createDataFrame([("", 3), ("word", 12)], "w string, c bigint")
    got = [r.line for r in df.select(format_pair("w", "c").alias("line")).collect()]
    assert got == [", 3", "word, 12"]
