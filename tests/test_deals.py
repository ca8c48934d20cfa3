import json
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kestrel.plans import deals
from kestrel.schemas import DEAL_RECORD
from kestrel.sources.files import read_table
from tests.helpers import assert_same, duck

DEAL_COLUMNS = "c_id string, c_friend_id string, c_type int, c_amount double"


def records(spark, rows):
    return spark.createDataFrame(rows, DEAL_COLUMNS)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_four_deal_report(spark):
    df = records(spark, [("u7", "u9", 3, 12.5), ("u9", "u7", 2, 4.0), ("u7", "u8", 6, 99.0),
                         ("u7", "u5", 1, 0.25), ("u5", "u5", 4, 1.5)])
    assert deals.deal_summary_table(df).collect()[0] == (5, 4, 12.75, 5.5)


def test_empty_report_is_zeros(spark):
    assert tuple(deals.deal_summary_table(records(spark, [])).collect()[0]) == (0, 0, 0.0, 0.0)
    assert tuple(deals.deal_summary(lines(spark, [])).collect()[0]) == (0, 0, 0.0, 0.0)


def test_null_user_counts_once_and_nan_adds_nothing(spark):
    df = records(spark, [(None, "2", 1, 5.0), ("2", None, 1, float("nan")),
                         ("3", "2", 9, 7.0), ("3", "3", None, 1.0), ("4", "2", 2, None)])
    total_deals, users, income, expend = deals.deal_summary_table(df).collect()[0]
    assert (total_deals, users, income, expend) == (5, 4, 5.0, 0.0)  # users: null, 2, 3, 4


def test_text_lines_with_defects(spark):
    # Made-up deal lines with the defects raw files carry.
    values = [
        "a\tb\t1\tr1\t10.50",
        "a\tb\t01\tr2\t 2.5\r",  # zero-padded type, padded amount, trailing CR
        "b\tc\t 3\tr3\t1,234.50",  # thousands separator: unreadable amount
        "c\td\t2\tr4\tx",  # unreadable amount
        "c\td\t4\tr5\t-1.000001\textra",  # negative, six decimals, sixth field
        "c\td\t2",  # three fields: no amount
        "",  # blank line: a deal with one (empty) user
        "e\tf\t7\tr6\t99",  # other type: deal and users only
    ]
    obs = Observation("report")
    row = deals.deal_summary(lines(spark, values), obs).collect()[0]
    assert row.total_deals == 8
    # users: a b c d e f, "" (blank line) and null (friend of the blank line)
    assert row.total_users == 8
    assert row.total_income == pytest.approx(13.0)
    assert row.total_expend == pytest.approx(-1.000001)
    assert obs.get["unreadable_amounts"] == 3
    bad = {r.value for r in deals.unreadable_amount_lines(lines(spark, values)).collect()}
    assert bad == {"b\tc\t 3\tr3\t1,234.50", "c\td\t2\tr4\tx", "c\td\t2"}


def test_parse_and_quarantine(spark, tmp_path):
    # Made-up deal lines, valid and invalid.
    values = ["a\tb\t1\tr1\t10.5", "a\tb\t1\tr1\t10.5", "\tb\t1\tr\t1", "a\tb\t1.5\tr\t1",
              "a\tb\t2\tr\t1e3", "a\tb\t2", "   ", "x\ty\t+4\tref\t.5\t6th\r"]
    df = lines(spark, values)
    valid = deals.parse_deal_lines(df).collect()
    assert [tuple(r) for r in valid] == [("a", "b", 1, "r1", 10.5), ("a", "b", 1, "r1", 10.5),
                                         ("x", "y", 4, "ref", 0.5)]
    reasons = {r.line: r.reason for r in deals.rejected_deal_lines(df).collect()}
    assert reasons == {
        "\tb\t1\tr\t1": "empty user",
        "a\tb\t1.5\tr\t1": "type is not an integer",
        "a\tb\t2\tr\t1e3": "amount is not a decimal number",
        "a\tb\t2": "fewer than five fields",
        "   ": "blank line",
    }
    valid_dir, quarantine_dir = deals.write_parsed_deals(df, str(tmp_path / "out"))
    assert deals.read_parsed_deals(spark, valid_dir).count() == 3
    assert deals.read_quarantine(spark, quarantine_dir).count() == 5


def test_set_style_user_reports(spark):
    df = records(spark, [("1", "2", 1, 1.0), ("2", "3", 1, 1.0), ("1", None, 1, 1.0),
                         (None, "4", 1, 1.0), ("5", "5", 1, 1.0), ("1", "6", 1, 1.0)])
    two_way = {r.user_id for r in deals.two_way_users(df).collect()}
    assert two_way == {"2", "5", None}  # null is in both columns
    only = {r.user_id for r in deals.initiating_only_users(df).collect()}
    assert only == {"1"}  # null is a friend too, so a null initiator is not "only"
    per_deal = sorted(r.user_id for r in deals.deals_from_initiators_only(df).collect())
    assert per_deal == ["1", "1", "1"]
    ids = {r.user_id for r in deals.deal_user_ids(df).collect()}
    assert ids == {"1", "2", "3", "4", "5", "6", None}
    assert deals.deal_user_ids_all(df).count() == 12


def test_user_balance_and_top_spenders_ties(spark):
    df = records(spark, [("b", "x", 2, 5.0), ("a", "x", 4, 5.0), ("c", "x", 2, 7.0),
                         ("a", "x", 1, 3.0), ("d", "x", 1, 3.0), (None, "x", 2, 99.0),
                         ("e", "x", 2, float("nan"))])
    top = [tuple(r) for r in deals.top_spenders(df).collect()]
    # e spends only a NaN amount: it has expenditure rows, so it takes part with 0.0.
    assert top == [(1, "c", 7.0), (2, "a", 5.0), (3, "b", 5.0), (4, "e", 0.0)]
    bal = {r.c_id: (r.deals, r.income, r.expend, r.balance) for r in
           deals.user_balance(df).collect()}
    assert bal["a"] == (2, 3.0, 5.0, -2.0)
    assert bal["d"] == (1, 3.0, 0.0, 3.0)
    assert bal["e"] == (1, 0.0, 0.0, 0.0)
    assert None not in bal


def test_json_rows_round_trip(spark, sf001):
    src = read_table(spark, sf001, "deal_records")
    js = deals.deals_as_json(src)
    back = js.select(F.from_json("json", DEAL_RECORD).alias("r")).select("r.*")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    sample = js.where(F.col("json").contains("NaN")).limit(1).collect()
    if sample:
        assert json.loads(sample[0].json)["c_amount"] == "NaN"
    nulls = js.where(~F.col("json").contains('"c_id"')).count()
    assert nulls == src.where(F.col("c_id").isNull()).count()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approximate_users_within_bounds(spark, data_root, which):
    src = read_table(spark, f"{data_root}/{which}", "deal_records")
    exact = deals.deal_user_ids(src).where(F.col("user_id").isNotNull()).count()
    approx = deals.deal_users_approx(src).collect()[0].approx_users
    if exact >= 1000:
        assert abs(approx - exact) <= 0.05 * exact
    else:
        assert abs(approx - exact) <= 5


EXPECTED = [
    ("deal_summary", deals.deal_summary, "deal_lines", deals.DEAL_SUMMARY_SQL),
    ("deal_summary_table", deals.deal_summary_table, "deal_records",
     deals.DEAL_SUMMARY_TABLE_SQL),
    ("parse_deal_lines", deals.parse_deal_lines, "deal_lines", deals.PARSED_DEAL_LINES_SQL),
    ("deal_records_dedup", deals.deal_records_dedup, "deal_records",
     deals.DEDUPLICATED_DEALS_SQL),
    ("deals_per_user", deals.deals_per_user, "deal_records", deals.DEALS_PER_USER_SQL),
    ("deal_type_totals", deals.deal_type_totals, "deal_records", deals.DEAL_TYPE_TOTALS_SQL),
    ("user_balance", deals.user_balance, "deal_records", deals.USER_BALANCE_SQL),
    ("top_spenders", deals.top_spenders, "deal_records", deals.TOP_SPENDERS_SQL),
    ("deal_amount_total", deals.deal_amount_total, "deal_records", deals.DEAL_AMOUNT_TOTAL_SQL),
    ("deal_user_ids", deals.deal_user_ids, "deal_records", deals.DEAL_USER_IDS_SQL),
    ("deal_user_ids_all", deals.deal_user_ids_all, "deal_records", deals.DEAL_USER_IDS_ALL_SQL),
    ("two_way_users", deals.two_way_users, "deal_records", deals.TWO_WAY_USERS_SQL),
    ("initiating_only_users", deals.initiating_only_users, "deal_records",
     deals.INITIATING_ONLY_USERS_SQL),
    ("deals_from_initiators_only", deals.deals_from_initiators_only, "deal_records",
     deals.DEALS_FROM_INITIATORS_ONLY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,table,sql", EXPECTED, ids=[r[0] for r in EXPECTED])
def test_matches_expected_sql(spark, data_root, which, name, job, table, sql):
    tables = f"{data_root}/{which}"
    assert_same(job(read_table(spark, tables, table)), duck(tables), sql)


def test_top_spenders_order(spark, sf001):
    rows = deals.top_spenders(read_table(spark, sf001, "deal_records")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(
        (a.expend, b.c_id) >= (b.expend, a.c_id) or math.isclose(a.expend, b.expend)
        for a, b in zip(rows, rows[1:])
    )


def test_report_does_not_depend_on_partitioning(spark, sf001):
    src = read_table(spark, sf001, "deal_records")
    one = deals.deal_summary_table(src.coalesce(1)).collect()[0]
    many = deals.deal_summary_table(src.repartition(13)).collect()[0]
    assert one.total_deals == many.total_deals and one.total_users == many.total_users
    assert one.total_income == pytest.approx(many.total_income, rel=1e-12)


def test_daily_totals_count_each_deal_once(spark):
    import datetime as dt

    rows = [(1, "a", "b", 1, 10.0, dt.datetime(2026, 1, 1, 23, 59)),
            (1, "a", "b", 1, 10.0, dt.datetime(2026, 1, 1, 23, 59)),  # loaded twice
            (2, "a", "b", 2, 4.0, dt.datetime(2026, 1, 2, 0, 1)),
            (3, "c", "d", 4, float("nan"), dt.datetime(2026, 1, 2, 5, 0))]
    df = spark.createDataFrame(rows, DEAL_RECORD)
    got = {str(r.day): (r.deals, r.income, r.expend) for r in
           deals.deal_daily_totals(df).collect()}
    assert got == {"2026-01-01": (1, 10.0, 0.0), "2026-01-02": (2, 0.0, 4.0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_totals_match_expected_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    got = deals.deal_daily_totals(read_table(spark, tables, "deal_records"))
    assert_same(got, duck(tables), deals.DEAL_DAILY_TOTALS_SQL)


def test_approximate_users_of_nothing(spark):
    empty = spark.createDataFrame([], DEAL_RECORD)
    assert deals.deal_users_approx(empty).collect()[0].approx_users == 0
    nulls = records(spark, [(None, None, 1, 1.0)])
    assert deals.deal_users_approx(nulls).collect()[0].approx_users == 0


def test_strict_parsing_fails_on_the_first_bad_line(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = lines(spark, ["a\tb\t1\tr\t1.5", "a\tb\t7\tr\tx"])  # the bad amount is of type 7
    assert deals.deal_summary(good, strict=True).collect()[0].total_deals == 2
    one = deals.parse_deal_lines(lines(spark, ["a\tb\t1\tr\t1.5"]), strict=True)
    assert len(one.collect()) == 1
    with pytest.raises((PySparkException, Py4JJavaError), match="invalid deal line"):
        deals.parse_deal_lines(good, strict=True).collect()
    with pytest.raises((PySparkException, Py4JJavaError), match="readable amount"):
        deals.deal_summary(lines(spark, ["a\tb\t2\tr\tx"]), strict=True).collect()


def test_approximate_users_do_not_depend_on_partitioning(spark, sf001):
    src = read_table(spark, sf001, "deal_records")
    counts = {deals.deal_users_approx(src.repartition(n)).collect()[0].approx_users
              for n in (1, 4, 13)}
    assert len(counts) == 1
