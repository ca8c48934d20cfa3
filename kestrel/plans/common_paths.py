"""Ways through the web site that visits have in common.

Paths are found by length: a path can only be common if the path without its last page and the one
without its first page are. Paths of two steps are read off the steps. Each further round joins two
common paths that overlap, one step apart in the same visit, and goes on with those that at least two
visits contain. What is rare drops out after the first round, and no list of a visit's pages is ever
built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.text import first_token
from kestrel.operators.partitioning import cut_lineage
from kestrel.plans.access_log import TIME_FORMAT
from kestrel.plans.web_visits import PAUSE_SECONDS, REQUEST, VISIT_TIME
from kestrel.sources.files import read_table

HOUR_SECONDS = 3600


def visit_steps(log: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """The pages of each visit in order: ip, visit, place, page and the page before (null for the first).

    Requests of the same instant come in order of their pages, and a page requested several times
    in a row is one step. ``place`` rises by one from step to step of a client. Places are counted
    within hours and carried on through a list of the hours, so a busy client is spread over tasks.
    """
    stamp = F.regexp_extract("value", VISIT_TIME, 1)
    time = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)))
    requests = (
        log.where(F.regexp_extract("value", REQUEST, 2) != "")
        .select(
            first_token(F.col("value")).alias("ip"),
            F.unix_seconds(time).alias("at"),
            F.substring_index(F.regexp_extract("value", REQUEST, 1), "?", 1).alias("page"),
        )
        .where("ip <> '' and at is not null")
        .distinct()
        .select("ip", F.floor(F.col("at") / HOUR_SECONDS).alias("hour"), F.struct("at", "page").alias("request"))
        # Always true. Both sides of the join below need it, and share their work if it is stated here.
        .where("hour is not null")
    )
    by_hour = Window.partitionBy("ip").orderBy("hour")
    in_hour = Window.partitionBy("ip", "hour").orderBy("request")

    def begins(request: str, before: str) -> Column:
        return F.coalesce(F.col(f"{request}.at") - F.col(f"{before}.at") > pause, F.lit(True))

    def is_step(request: str, before: str) -> Column:
        return begins(request, before) | (F.col(f"{request}.page") != F.col(f"{before}.page"))

    requests = requests.withColumn("before", F.lag("request").over(in_hour))
    # What the first request of an hour is depends on the hour before.
    later = F.col("before").isNotNull()
    hours = (
        requests.groupBy("ip", "hour")
        .agg(
            F.min("request").alias("first"),
            F.max("request").alias("last"),
            F.count_if(later & is_step("request", "before")).alias("steps"),
            F.count_if(later & begins("request", "before")).alias("visits"),
        )
        .withColumn("carried", F.lag("last").over(by_hour))
        .withColumn("steps", F.col("steps") + is_step("first", "carried").cast("int"))
        .withColumn("visits", F.col("visits") + begins("first", "carried").cast("int"))
    )
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "ip", "hour", "carried", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("steps", "visits")]
    )
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    return (
        requests.join(carried, ["ip", "hour"])
        .withColumn("before", F.coalesce("before", "carried"))
        .where(is_step("request", "before"))
        .withColumn("begins", begins("request", "before"))
        .select(
            "ip",
            (F.col("visits") + F.sum(F.col("begins").cast("int")).over(so_far)).alias("visit"),
            (F.col("steps") + F.row_number().over(in_hour)).alias("place"),
            F.col("request.page").alias("page"),
            F.when(~F.col("begins"), F.col("before.page")).alias("page_before"),
        )
    )


def _common(paths: DataFrame) -> DataFrame:
    """Paths that at least two visits contain, with the number of those visits."""
    return (
        paths.select("path", "ip", "visit")
        .distinct()
        .groupBy("path")
        .agg(F.count("*").alias("visits"))
        .where("visits > 1")
    )


def log_common_paths(log: DataFrame) -> DataFrame:
    """Runs of two or more steps that several visits contain, and how many visits do.

    A visit counts once for a path, however often it takes it. Takes as many rounds as the longest
    common path has steps; each is saved to the checkpoint folder.
    """
    # The paths of one round: the place of each, its pages, and the last of them.
    paths = cut_lineage(
        visit_steps(log)
        .where("page_before is not null")
        .select("ip", "visit", "place", F.concat_ws(" ", "page_before", "page").alias("path"), F.col("page").alias("last"))
    )
    found = None
    while True:
        common = cut_lineage(_common(paths))
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found
        paths = paths.join(common.select("path"), "path", "left_semi")
        following = paths.select("ip", "visit", (F.col("place") - 1).alias("place"), F.col("last").alias("next"))
        paths = cut_lineage(
            paths.join(following, ["ip", "visit", "place"]).select(
                "ip", "visit", "place", F.concat_ws(" ", "path", "next").alias("path"), F.col("next").alias("last")
            )
        )


def log_common_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_common_paths(read_table(spark, tables_dir, "access_log"))
