"""Small worked examples with results computed by hand."""

import pytest

from kestrel.operators.joins import null_safe_join
from kestrel.plans import access_log, air_quality, deals, turnover


def test_means_from_running_totals(spark):
    takings = spark.createDataFrame(
        [("Tarn", 2019, 8), ("Fenwick", 2020, 31), ("Tarn", 2021, 13), ("Fenwick", 2020, 44),
         ("Tarn", 2021, 0), ("Tarn", 2022, 7)], "city string, year int, amount int")
    means = {r.city: r.amount_avg for r in turnover.turnover_mean_by_town(takings).collect()}
    assert means == {"Tarn": 7.0, "Fenwick": 37.5}


def test_many_to_many_pairs(spark):
    left = spark.createDataFrame([("oak", 5), (None, 6), ("elm", 7), ("oak", 8)], "k string, v int")
    right = spark.createDataFrame([("oak", 1), (None, 2), ("oak", 3), ("fir", 4)], "k string, w int")
    rows = sorted((r.v, r.w) for r in null_safe_join(left, right, "k").collect())
    assert rows == [(5, 1), (5, 3), (6, 2), (8, 1), (8, 3)]


def test_number_statistics(spark):
    values = [17.5, -4.0, 250.5, 36.0]
    df = spark.createDataFrame(
        [(i, "s", 2020, 1, 1, 0, 1, v) for i, v in enumerate(values)],
        "id bigint, source string, year int, month int, day int, hour int, season int, pm double")
    assert tuple(air_quality.pm_numeric_stats(df).collect()[0]) == (4, 250.5, -4.0, 75.0, 300.0)


def test_large_readings_count_and_an_empty_export_has_no_months(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2012,5,1,0,2,3000000000\n2,2012,5,1,1,2,4\n3,2012,6,1,1,2,NA\n")
    got = air_quality.pm_top_months_job(spark, str(tmp_path / "a.csv")).collect()
    assert [r.pm_sum for r in got] == [3000000004]
    (tmp_path / "b.csv").write_text("")
    assert air_quality.pm_top_months_job(spark, str(tmp_path / "b.csv")).count() == 0


def test_ties_among_spenders_go_by_id(spark):
    rows = [("b", "x", 2, v) for v in (0.1, 0.2, 0.3)] + [("a", "x", 4, v) for v in (0.3, 0.2, 0.1)]
    df = spark.createDataFrame(rows, "c_id string, c_friend_id string, c_type int, c_amount double")
    assert [r.c_id for r in deals.top_spenders(df.coalesce(1)).collect()] == ["a", "b"]


def test_status_after_a_request_with_escaped_quotes(spark):
    line = r'10.0.0.9 - - [05/Feb/2026:10:00:00 +0800] "GET /a?q=\"b\" HTTP/1.1" 404 12 "-" "x"'
    got = access_log.log_status_counts(spark.createDataFrame([(line,)], "value string")).collect()
    assert [tuple(r) for r in got] == [(404, 1, 12)]


def test_lines_left_out_of_the_deal_totals(spark):
    values = ["a\tb\t01\tr\t 7,5", "a\tb\t2", "a\tb\t3\tr\t-1.5", "a\tb\t6\tr\tx", ""]
    got = deals.deal_unreadable_amounts(spark.createDataFrame([(v,) for v in values], "value string"))
    assert sorted(map(tuple, got.collect())) == [(values[0], 1, " 7,5"), (values[1], 2, None)]


def test_no_valid_deal_line(spark, tmp_path):
    only_bad = spark.createDataFrame([("nothing here",)], "value string")
    valid, quarantine = deals.write_parsed_deals(only_bad, str(tmp_path / "out"))
    assert deals.read_parsed_deals(spark, valid).count() == 0
    assert deals.read_quarantine(spark, quarantine).count() == 1


@pytest.mark.parametrize("rows", [0, 2])
def test_json_export_keeps_columns_without_values(spark, tmp_path, rows):
    from kestrel.plans import exports
    from kestrel.schemas import PM_HOURLY

    empty = {f.name: None for f in PM_HOURLY.fields}
    data = [empty | {"No": 1, "DEWP": float("nan")}, empty | {"No": 2, "DEWP": 1.5}][:rows]
    df = spark.createDataFrame([tuple(d.values()) for d in data], PM_HOURLY)
    back = exports.pm_json_export(df, str(tmp_path / "json"))
    assert dict(back.dtypes)["DEWP"] == "double" and back.count() == rows
