"""Load jobs between file formats: CSV to Parquet, partitioned Parquet, JSON Lines, and reading a
CSV export with inferred types. Each job writes, then reads the written data back, so its result
is what a later reader of the target sees.

Targets are arguments; when none is given a fresh folder under the session's checkpoint root is
used. Nothing is deleted by these jobs: replacing a target's contents is Spark's ``overwrite``
save mode, and the ``error`` mode refuses an existing target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.schemas import PM_HOURLY
from kestrel.session import scratch_path
from kestrel.sources.files import (
    read_csv_inferred,
    read_csv_with_schema,
    read_json_lines,
    read_parquet,
    read_table,
    write_json_lines,
    write_parquet,
    write_partitioned,
)

HOURLY_COLUMNS = [f.name for f in PM_HOURLY.fields]


def pm_export_parquet(
    spark: SparkSession, export_path: str, target: str, null_value: str | None = None
) -> DataFrame:
    """Convert the headed CSV export to Parquet at ``target``, replacing what was there, and read
    it back. The CSV is bound to the export's declared schema, so the types survive; give the
    export's null marker as ``null_value`` when it has one."""
    rows = read_csv_with_schema(spark, export_path, PM_HOURLY, header=True, null_value=null_value)
    write_parquet(rows, target, mode="overwrite")
    return read_parquet(spark, target)


def pm_partitioned_export(
    hourly: DataFrame, target: str, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Write the readings with one folder per year and, inside it, one per month; read the root
    back with ``year`` and ``month`` recovered from the folder names."""
    write_partitioned(hourly, target, ["year", "month"], rows_per_file=rows_per_file)
    # The declared schema types the folder-name columns, whatever the session's inference setting.
    return hourly.sparkSession.read.schema(hourly.schema).parquet(target).select(*hourly.columns)


def pm_partitioned_export_job(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    target = target or scratch_path(spark, "pm_partitioned_export")
    return pm_partitioned_export(read_table(spark, tables_dir, "pm_hourly"), target)


def pm_json_export(hourly: DataFrame, target: str) -> DataFrame:
    """Write the readings as JSON Lines to a new ``target`` (an existing target is an error and is
    left untouched) and read them back with the types inferred from the JSON."""
    write_json_lines(hourly, target, mode="error")
    found = read_json_lines(hourly.sparkSession, target)
    # A column without values isn't in the JSON at all, and NaN makes numbers look like text.
    whole, real, text = "bigint", "double", "string"
    kinds = {"int": whole, "bigint": whole, "double": real, "float": real}
    return found.select(
        *[
            (F.col(c) if c in found.columns else F.lit(None)).cast(kinds.get(kind, text)).alias(c)
            for c, kind in hourly.select(*HOURLY_COLUMNS).dtypes
        ]
    )


def pm_json_export_job(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    target = target or scratch_path(spark, "pm_json_export")
    return pm_json_export(read_table(spark, tables_dir, "pm_hourly"), target)


def pm_infer_types(spark: SparkSession, export_path: str) -> DataFrame:
    """The headed CSV export with each column's type inferred from all of its values."""
    return read_csv_inferred(spark, export_path).select(*HOURLY_COLUMNS)


# Expected-result SQL (DuckDB dialect): each export reads back exactly the rows it was given.
PM_EXPORT_PARQUET_SQL = "SELECT * FROM pm_hourly"
PM_PARTITIONED_EXPORT_SQL = "SELECT * FROM pm_hourly"
# Empty text is an empty field in the export, so it reads back as null.
PM_INFER_TYPES_SQL = """
SELECT No, year, month, day, hour, season, nullif(PM_Dongsi, '') AS PM_Dongsi,
       nullif(PM_Eastgate, '') AS PM_Eastgate, nullif(PM_Riverside, '') AS PM_Riverside,
       nullif(PM_Post, '') AS PM_Post, DEWP, HUMI, PRES, TEMP, nullif(cbwd, '') AS cbwd, Iws,
       nullif(city_code, '') AS city_code
FROM pm_hourly
"""
PM_JSON_EXPORT_SQL = """
SELECT CAST(No AS BIGINT) AS No, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
       CAST(day AS BIGINT) AS day, CAST(hour AS BIGINT) AS hour, CAST(season AS BIGINT) AS season,
       PM_Dongsi, PM_Eastgate, PM_Riverside, PM_Post, DEWP, HUMI, PRES, TEMP, cbwd, Iws, city_code
FROM pm_hourly
"""
