"""Property tests: column functions against plain-Python statements of the same rules, over many
generated strings evaluated in one Spark job."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.functions import decimal_field, first_token, integer_field, split_words


def jvm_split_on_space(s: str) -> list[str]:
    """String.split(" ") on the JVM: trailing empty strings removed, "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


BLANKS = " \t\r\n"


def python_integer(s):
    if s is None:
        return None
    t = s.strip(BLANKS)
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def python_decimal(s):
    if s is None:
        return None
    t = s.strip(BLANKS)
    return float(t) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t) else None


texts = st.text(alphabet=[" ", "a", "B", "\t", "é", "1", "-", ".", ",", "\r"], max_size=12)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(texts, min_size=1, max_size=60))
def test_word_split_matches_jvm_rule(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: (r.w, r.t) for r in df.select("i", split_words("v").alias("w"),
                                                  first_token("v").alias("t")).collect()}
    for i, v in enumerate(lines):
        assert got[i][0] == jvm_split_on_space(v), v
        assert got[i][1] == v.split(" ", 1)[0], v


numbers = st.one_of(
    st.none(),
    st.text(alphabet=["0", "1", "9", "+", "-", ".", " ", "\t", "\r", "e", "x", ","], max_size=8),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(numbers, min_size=1, max_size=60))
def test_number_fields_match_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.n, r.d) for r in df.select("i", integer_field("v").alias("n"),
                                                  decimal_field("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i][0] == python_integer(v), v
        assert got[i][1] == python_decimal(v), v


def _same(a, b):
    import math

    from tests.helpers import _key, rows_of

    ra, rb = sorted(rows_of(a), key=_key), sorted(rows_of(b), key=_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert u == v


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from kestrel.plans import access_log, air_quality, deals, turnover, words
    from kestrel.sources.files import read_table

    jobs = [
        (deals.user_balance, "deal_records"), (deals.two_way_users, "deal_records"),
        (deals.deals_from_initiators_only, "deal_records"), (deals.top_spenders, "deal_records"),
        (words.word_count, "word_lines"), (access_log.ip_extremes, "access_log"),
        (air_quality.pm_rollup_avg, "pm_sources"), (turnover.turnover_fold, "town_turnover"),
        (turnover.turnover_values, "town_turnover"),
    ]
    for job, table in jobs:
        src = read_table(spark, sf001, table)
        _same(job(src.coalesce(1)), job(src.repartition(13)))
