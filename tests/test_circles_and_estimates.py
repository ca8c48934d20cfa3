"""Estimated readings and money that goes round."""

import datetime as dt
import random

import duckdb
import pytest

from kestrel.plans import deal_circles, reading_estimates
from kestrel.schemas import DEAL_RECORD
from tests.helpers import assert_same, duck

HOURLY = "city_code string, No int, PM_Dongsi string, PM_Eastgate string, PM_Post string, PM_Riverside string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_circles_equal_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(deal_circles.deal_circles_job(spark, tables), duck(tables), deal_circles.DEAL_CIRCLES_SQL)


def test_circles_close_in_order_within_a_week(spark):
    # Made-up deals; hours since the start of 2026, the last one before a week's edge.
    def deal(i, payer, payee, hour, code=2):
        pair = (payer, payee) if code in (2, 4) else (payee, payer)
        return (i, *pair, code, 1.0, hour)

    rows = [deal(1, "a", "b", 0), deal(2, "b", "c", 100, code=3), deal(3, "c", "a", 168), deal(3, "c", "a", 168),
            deal(4, "c", "a", 169), deal(5, "c", "a", 100), deal(6, "b", "b", 50), deal(7, "c", "a", 160, code=5)]
    deals = spark.createDataFrame(rows, "deal_id long, c_id string, c_friend_id string, c_type int, c_amount double, h int")
    deals = deals.selectExpr(
        "deal_id", "c_id", "c_friend_id", "c_type", "c_amount", "timestamp'2026-01-01' + make_interval(0,0,0,0,h) as deal_time")
    assert [tuple(r) for r in deal_circles.deal_circles(deals).collect()] == [(1, 2, 3, "a", "b", "c")]
    assert deal_circles.deal_circles(spark.createDataFrame([], DEAL_RECORD)).count() == 0


def made_up_deals(spark):
    """Deals of three months around 1970, with copies, equal times, missing users and one busy user."""
    pick = random.Random(6)
    users = [None, "", "b", "c", "d", "e", "f", "g", *["a"] * 4]
    begin = dt.datetime(1969, 11, 20)
    rows = [
        (i, pick.choice(users), pick.choice(users), pick.choice([1, 2, 3, 4, 5, None]), None,
         begin + dt.timedelta(hours=12 * pick.randrange(180)))
        for i in range(1000)
    ]
    return spark.createDataFrame(rows + rows[::3], DEAL_RECORD)


def test_circles_of_odd_deals_equal_sql(spark):
    deals = made_up_deals(spark)
    con = duckdb.connect()
    con.register("deal_records", deals.toArrow())
    found = deal_circles.deal_circles(deals)
    assert found.count() > 100
    assert_same(found, con, deal_circles.DEAL_CIRCLES_SQL)


def test_circles_move_each_payment_once_for_each_role(spark, capsys):
    deal_circles.deal_circles(made_up_deals(spark)).explain()
    # To and from the least busy user, and between the others; then the pairs that those payments make.
    assert capsys.readouterr().out.count("Exchange") == 4


def test_estimates_halve_the_error_of_the_mean(spark, data_root):
    rows = reading_estimates.pm_reading_estimates_job(spark, f"{data_root}/sf0.01").collect()
    assert all(r.pm_estimate is not None and abs(r.pm_estimate) < 1e5 for r in rows)
    known = [r for r in rows if r.pm is not None]
    mean = sum(r.pm for r in known) / len(known)
    error = sum(abs(r.pm - r.pm_estimate) for r in known)
    assert len(known) > 100 and error <= sum(abs(r.pm - mean) for r in known) / 2


def made_up_hours() -> list[tuple]:
    pick = random.Random(4)
    levels = [pick.randrange(10, 300) for _ in range(80)]
    return [("c", i, str(2 * v + 5), str(v), str(v + 2) if i % 2 else "NA", None) for i, v in enumerate(levels)]


def test_an_estimate_ignores_its_own_reading(spark):
    hours = made_up_hours()
    faulty = [(*h[:2], "999999", *h[3:]) if h[1] == 7 else h for h in hours]
    before, after = (
        {r.No: r for r in reading_estimates.pm_reading_estimates(spark.createDataFrame(h, HOURLY)).collect()}
        for h in (hours, faulty)
    )
    assert before[7].pm_estimate == after[7].pm_estimate and after[7].pm == 999999
    # Readings are exact lines of the others', so estimates are exact.
    assert all(abs(r.pm - r.pm_estimate) < 1e-6 for r in before.values())


def test_estimates_of_few_readings(spark):
    def estimates(*hours):
        found = reading_estimates.pm_reading_estimates(spark.createDataFrame(list(hours), HOURLY))
        return {r.No: r.pm_estimate for r in found.collect()}

    own = ("c", 1, "10", "5", None, "na")
    assert estimates(own) == {1: None}
    assert estimates(own, ("d", 2, "30", "NA", "", None), ("d", 3, "NA", "1", "2", "3")) == {1: 30.0, 3: 20.0}
    assert estimates() == {}
