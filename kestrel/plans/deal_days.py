"""The deal table kept in one folder per UTC day, with new loads merged into the days they belong to.

Deals arrive late and loads repeat deals. A merge reads and rewrites only the days that gain deals.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.aggregates import one_row_per_key
from kestrel.operators.partitioning import cut_lineage
from kestrel.plans.amount_quantiles import utc_day
from kestrel.schemas import DEAL_RECORD

DAY = "deal_day"
MOST_ROWS_PER_FILE = 2_000_000


def read_deal_days(spark: SparkSession, target: str) -> DataFrame:
    """All deals of the table at ``target`` with their ``deal_day``; no rows before the first load."""
    schema = f"{DEAL_RECORD.simpleString()[7:-1].replace(':', ' ').replace(',', ', ')}, {DAY} date"
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # With the limit, Spark knows that there are no rows and plans no joins with them.
        return spark.createDataFrame([], schema).limit(0)


def merge_load(load: DataFrame, target: str) -> None:
    """Add the deals of ``load`` that the table at ``target`` doesn't hold yet, each to its own day.

    Rows with the same deal_id are copies of one deal, which has one time and so one day: only the
    days of the load are searched for its deals. Days that gain none keep their files, so merging
    a load again changes nothing. A merge that was cut short is completed by running it again.
    """
    spark = load.sparkSession
    # Saved, for its days are looked up before its deals are gathered.
    load = cut_lineage(load.select(*DEAL_RECORD.fieldNames(), utc_day("deal_time").alias(DAY)))
    table = read_deal_days(spark, target)

    def days_of(rows: DataFrame) -> list:
        """There are few days, however many deals."""
        return [r[DAY] for r in rows.select(DAY).distinct().collect()]

    known = table.where(F.col(DAY).isin(days_of(load))).select("deal_id")
    new = cut_lineage(one_row_per_key(load, ["deal_id"]).join(known, "deal_id", "left_anti"))
    gaining = days_of(new)
    if not gaining:
        return
    # Spark replaces the folders only after all rows are written, so the old ones are read from there.
    whole = table.where(F.col(DAY).isin(gaining)).unionByName(new)
    (
        whole.hint("rebalance", F.col(DAY))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MOST_ROWS_PER_FILE)
        .partitionBy(DAY)
        .parquet(target)
    )


# Expected-result SQL (DuckDB dialect): the table after all loads.
DEAL_DAYS_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', deal_time) AS DATE) AS deal_day FROM deal_records
"""
