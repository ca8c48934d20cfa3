"""Plan-level checks over every batch job that reads a folder of tables."""

import inspect
import math

import pytest

from kestrel.plans import access_log, air_quality, deals, exports, people, students, turnover, words
from kestrel.schemas import PM_SOURCES
from kestrel.sources.files import read_csv_with_schema

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
WRITERS = {"pm_partitioned_export_job", "pm_json_export_job"}


def table_jobs():
    for module in (access_log, air_quality, deals, people, students, turnover, words, exports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if name.endswith("_job") and params[:2] == ["spark", "tables_dir"] \
                    and name not in WRITERS and fn.__module__ == module.__name__:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = sorted(table_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_on_rows(spark, sf001, name, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan], name


def test_declared_csv_schema_binds_by_position(spark, tmp_path):
    path = tmp_path / "readings.csv"
    # Made-up readings: a bad integer cell, a NaN reading and an empty reading.
    path.write_text("id,source,year,month,day,hour,season,pm\n"
                    "1,A,2010,1,1,0,4,NaN\n"
                    "2,A,x,1,1,0,4,\n"
                    "3,B,2011,2,1,0,4,12.5\n")
    rows = {r.id: r for r in read_csv_with_schema(spark, str(path), PM_SOURCES).collect()}
    assert math.isnan(rows[1].pm) and rows[2].pm is None and rows[3].pm == 12.5
    assert rows[2].year is None and rows[3].year == 2011


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    from kestrel.sources.files import read_table

    deals_table = read_table(spark, sf001, "deal_records")
    plan = _plan(deals.user_balance(deals_table))
    assert "ReadSchema: struct<c_id:string,c_type:int,c_amount:double>" in plan
    assert "IsNotNull(c_id)" in plan
    plan = _plan(deals.deals_per_user(deals_table))
    assert "ReadSchema: struct<c_id:string>" in plan
    sources = read_table(spark, sf001, "pm_sources")
    plan = _plan(air_quality.pm_cube_avg(sources))
    assert "ReadSchema: struct<source:string,year:int,pm:double>" in plan
    assert plan.count("Expand") == 1


def test_prefix_pattern_is_pushed_to_the_scan(spark, sf001):
    from kestrel.sources.files import read_table

    plan = _plan(students.students_name_like(read_table(spark, sf001, "students")))
    assert "StringStartsWith(name,ka)" in plan


def test_declared_csv_schema_strict_modes(spark, tmp_path):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    path = tmp_path / "readings.csv"
    # Made-up readings with one bad integer cell.
    path.write_text("id,source,year,month,day,hour,season,pm\n"
                    "1,A,2010,1,1,0,4,1.5\n"
                    "2,A,x,1,1,0,4,2.5\n")
    kept = read_csv_with_schema(spark, str(path), PM_SOURCES, mode="DROPMALFORMED")
    assert [r.id for r in kept.collect()] == [1]
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_with_schema(spark, str(path), PM_SOURCES, mode="FAILFAST").collect()
