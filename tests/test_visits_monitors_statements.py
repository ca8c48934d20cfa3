"""Visits, failing pages, monitors and account statements: against SQL, and odd cases by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from kestrel.functions.cleaning import sentinel_to_nan
from kestrel.plans import monitors, statements, web_visits
from kestrel.sources.files import read_table
from tests.helpers import assert_same, duck

JOBS = {
    "visits": (web_visits.log_visits_job, web_visits.LOG_VISITS_SQL),
    "failing pages": (web_visits.log_failing_pages_job, web_visits.LOG_FAILING_PAGES_SQL),
    "long readings": (monitors.pm_long_readings_job, monitors.PM_LONG_READINGS_SQL),
    "polluted spells": (monitors.pm_polluted_spells_job, monitors.PM_POLLUTED_SPELLS_SQL),
    "agreement": (monitors.pm_monitor_agreement_job, monitors.PM_MONITOR_AGREEMENT_SQL),
    "statements": (statements.user_statement_job, statements.USER_STATEMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_sql(spark, data_root, folder, name):
    job, sql = JOBS[name]
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def log(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_visit_ends_after_a_pause_and_crosses_midnight(spark):
    # Made-up log lines. The pause of exactly half an hour keeps the first visit going.
    got = web_visits.log_visits(log(
        spark,
        '198.51.100.4 - - [03/Feb/2026:00:10:00 +0000] "GET /b HTTP/1.1" 200 1',
        '198.51.100.4 - - [02/Feb/2026:23:40:00 +0000] "GET /a HTTP/1.1" 200 1',
        '198.51.100.4 - - [03/Feb/2026:08:40:01 +0800] cut off',
        '198.51.100.4 - - [31/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        "198.51.100.4 - - [note] [03/Feb/2026:00:10:00 +0000]",
        " 198.51.100.4 - - [03/Feb/2026:00:10:00 +0000]",
    )).selectExpr("unix_seconds(visit_start)", "unix_seconds(visit_end)", "requests").collect()
    midnight = int(dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, got)) == [
        (midnight - 1200, midnight + 600, 2), (midnight + 2401, midnight + 2401, 1)]


def test_failing_pages(spark):
    # Made-up log lines with odd requests.
    got = web_visits.log_failing_pages(log(
        spark,
        r'a [t] "GET /x?q=\"1\" HTTP/1.1" 404 5',
        'a [t] "GET /x HTTP/1.1" 200',
        'a [t] "GET /X HTTP/1.1" 200 5',
        'a [t] "GET  /x HTTP/1.1" 500 5',
        'a [t] "GET /x" 500 5',
        'a [t] "GET /x HTTP/1.1" 5000 5',
        'a [t] "-" 400 "GET /x HTTP/1.1" 500 5',
    )).collect()
    assert [tuple(r) for r in got] == [("/x", 2, 1, 0.5)]


def test_monitors_that_never_change_have_no_correlation(spark, sf001):
    hourly = read_table(spark, sf001, "pm_hourly").limit(3).drop(*monitors.MONITORS)
    rows = hourly.selectExpr(
        "*", "'0.1' as PM_Dongsi", "cast(No as string) as PM_Eastgate", "'NA' as PM_Post",
        "'1e999' as PM_Riverside",
    )
    (only,) = monitors.pm_monitor_agreement(rows).collect()
    assert (only.monitor_a, only.monitor_b, only.hours) == ("PM_Dongsi", "PM_Eastgate", 3)
    assert only.correlation is None
    assert monitors.pm_weather_fit(rows).count() == 0


def test_weather_fit_is_the_least_squares_fit(spark, sf001):
    hourly = read_table(spark, sf001, "pm_hourly")
    got = {(r.city_code, r.term): r.coefficient for r in monitors.pm_weather_fit(hourly).collect()}
    cities = {}
    for row in hourly.withColumn("pm", sentinel_to_nan("PM_Dongsi")).collect():
        values = [row[c] for c in [*monitors.WEATHER, "pm"]]
        if all(v is not None and math.isfinite(v) for v in values):
            cities.setdefault(row.city_code, []).append(values)
    assert len(got) == 6 * len(cities) > 0
    for city, values in cities.items():
        table = np.array(values)
        x = np.column_stack([np.ones(len(table)), table[:, :-1]])
        want = np.linalg.lstsq(x, table[:, -1], rcond=None)[0]
        found = [got[city, term] for term in ["intercept", *monitors.WEATHER]]
        assert np.allclose(found, want, rtol=1e-6)
