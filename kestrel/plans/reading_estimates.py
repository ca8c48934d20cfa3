"""What a monitor should have read, judged by the city's other monitors."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cleaning import sentinel_to_nan
from kestrel.plans.monitors import MONITORS, finite
from kestrel.sources.files import read_table

# Rows that a line is fitted to, at least.
LEAST_ROWS = 30
# Larger readings are faults; they count as this large, so that one can't spoil a whole fit.
LARGEST = 2000.0


def _bounded(reading: Column) -> Column:
    """The reading, at most `LARGEST` in size; null stays null."""
    return F.when(reading.isNotNull(), F.greatest(F.least(reading, F.lit(LARGEST)), F.lit(-LARGEST)))


def _products() -> dict[str, Column]:
    x, y = F.col("x"), F.col("y")
    return {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}


def _sums() -> Column:
    """What fitting a line to the columns x and y needs to know of them."""
    return F.struct(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(k) for k, v in _products().items()])


def _others(sums: Column) -> dict[str, Column]:
    """The sums without the row itself, if it has a reading."""
    known = F.col("y").isNotNull()
    return {k: sums[k] - F.when(known, v).otherwise(0.0) for k, v in _products().items()}


def _on_line(sums: Column) -> Column:
    """The value at x of the line fitted to the other rows; null where they don't define one."""
    s = _others(sums)
    spread = s["n"] * s["xx"] - s["x"] ** 2
    slope = (s["n"] * s["xy"] - s["x"] * s["y"]) / spread
    defined = (s["n"] >= LEAST_ROWS) & (spread > 1e-9 * s["n"] * s["xx"])
    return F.when(defined, (s["y"] + slope * (s["n"] * F.col("x") - s["x"])) / s["n"])


def pm_reading_estimates(hourly: DataFrame, monitor: str = "PM_Dongsi") -> DataFrame:
    """Each hour's reading of ``monitor`` and what the city's other monitors make of it.

    The estimate is a line over the mean of the readings that the others have. It is fitted to
    the city's rows in which the same monitors have one, else to all rows of the city, else to all
    cities; where none has enough rows, it is the mean reading. The row itself is taken out of
    the sums first, so a faulty reading can't vouch for itself. Rows without any other reading are
    left out.
    """
    others = [m for m in MONITORS if m != monitor]
    present = reduce(add, [F.col(m).isNotNull().cast("int") for m in others])
    total = reduce(add, [F.coalesce(_bounded(F.col(m)), F.lit(0.0)) for m in others])
    rows = (
        hourly.select("city_code", "No", *[finite(sentinel_to_nan(m)).alias(m) for m in MONITORS])
        .where(present > 0)
        .select(
            "city_code",
            "No",
            F.col(monitor).alias("pm"),
            _bounded(F.col(monitor)).alias("y"),
            # Six times the mean is whole where readings are, which keeps the sums exact.
            (total * (6 / present)).alias("x"),
            F.concat(*[F.col(m).isNotNull().cast("int").cast("string") for m in others]).alias("having"),
        )
    )
    known = rows.where("y is not null")
    by_others = known.groupBy("city_code", "having").agg(_sums().alias("alike"))
    by_city = known.groupBy("city_code").agg(_sums().alias("city"))
    # Readings count here even where no other monitor has one in that hour.
    anywhere = (
        hourly.select(_bounded(finite(sentinel_to_nan(monitor))).alias("y"))
        .agg(F.struct(F.count("y").alias("n"), F.sum("y").alias("y")).alias("s"))
        .scalar()
    )
    summed = (
        rows.join(by_others, ["city_code", "having"], "left")
        .join(by_city, "city_code", "left")
        .withColumns({"all": known.agg(_sums()).scalar(), "any": anywhere})
    )
    count = F.col("any.n") - F.col("y").isNotNull().cast("int")
    mean = F.when(count > 0, (F.col("any.y") - F.coalesce("y", F.lit(0.0))) / count)
    lines = [_on_line(F.col(c)) for c in ("alike", "city", "all")]
    return summed.select("city_code", "No", "pm", F.coalesce(*lines, mean).alias("pm_estimate"))


def pm_reading_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_reading_estimates(read_table(spark, tables_dir, "pm_hourly"))
