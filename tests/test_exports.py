import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kestrel.plans import exports
from kestrel.schemas import PM_HOURLY
from kestrel.sources.files import read_table
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def hourly(spark, sf001):
    return read_table(spark, sf001, "pm_hourly")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_export_replaces_and_round_trips(spark, hourly, tmp_path):
    csv = str(tmp_path / "csv")
    hourly.write.option("nullValue", "\\N").csv(csv, header=True)
    target = str(tmp_path / "parquet")
    spark.range(3).write.parquet(target)  # earlier content to be replaced
    back = exports.pm_export_parquet(spark, csv, target, null_value="\\N")
    assert back.schema == PM_HOURLY or [f.dataType for f in back.schema] == [
        f.dataType for f in PM_HOURLY]
    assert same_rows(back, hourly)


def test_partitioned_export(spark, hourly, tmp_path):
    target = str(tmp_path / "by_month")
    back = exports.pm_partitioned_export(hourly, target)
    assert same_rows(back, hourly)
    assert dict(back.dtypes)["year"] == "int" and dict(back.dtypes)["month"] == "int"
    years = {p.name for p in (tmp_path / "by_month").iterdir() if p.name.startswith("year=")}
    assert years == {f"year={r.year}" for r in hourly.select("year").distinct().collect()}
    one_month = spark.read.parquet(f"{target}/year=2010/month=1")
    assert "year" not in one_month.columns
    assert one_month.count() == hourly.where("year = 2010 AND month = 1").count()


def test_json_export_refuses_existing_target(spark, hourly, tmp_path):
    target = str(tmp_path / "json")
    back = exports.pm_json_export(hourly, target)
    assert dict(back.dtypes)["No"] == "bigint" and dict(back.dtypes)["PM_Dongsi"] == "string"
    expected = hourly.select(
        *[F.col(c).cast("bigint").alias(c) if t == "int" else F.col(c) for c, t in hourly.dtypes])
    assert same_rows(back, expected)
    before = sorted(p.name for p in (tmp_path / "json").iterdir())
    with pytest.raises(AnalysisException):
        exports.pm_json_export(hourly, target)
    assert sorted(p.name for p in (tmp_path / "json").iterdir()) == before


def test_infer_types(spark, sf001, hourly, tmp_path):
    csv = str(tmp_path / "csv")
    hourly.write.csv(csv, header=True)
    back = exports.pm_infer_types(spark, csv)
    assert [t for _, t in back.dtypes] == [t for _, t in hourly.dtypes]
    assert_same(back, duck(sf001), exports.PM_INFER_TYPES_SQL)


def test_partitioned_writer_spreads_large_folders(spark, tmp_path):
    from kestrel.sources.files import write_partitioned

    hot = spark.range(1000).select(F.lit("hot").alias("k"), "id")
    cold = spark.range(5).select(F.lit("cold").alias("k"), "id")
    missing = spark.range(3).select(F.lit(None).cast("string").alias("k"), "id")
    target = tmp_path / "parts"
    write_partitioned(hot.union(cold).union(missing), str(target), ["k"], rows_per_file=100)

    def files(folder):
        return [p for p in (target / folder).iterdir() if p.name.endswith(".parquet")]

    assert len(files("k=hot")) >= 10
    assert len(files("k=cold")) == 1
    back = spark.read.parquet(str(target))
    assert back.count() == 1008 and back.where("k IS NULL").count() == 3
