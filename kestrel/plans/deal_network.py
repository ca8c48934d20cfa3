"""Users by their place in the network of deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import rank_nodes
from kestrel.sources.files import read_table


def deal_user_rank(deals: DataFrame) -> DataFrame:
    """How central each user is: users count for more when others who count deal with them.

    Every deal is a vote of the user who made it for the other party. Copies of a deal count once;
    deals without one of the two users are left out.
    """
    votes = (
        deals.select("deal_id", F.col("c_id").alias("a"), F.col("c_friend_id").alias("b"))
        .where("a is not null and b is not null")
        .distinct()
    )
    return rank_nodes(votes).withColumnRenamed("node", "user_id")


def deal_user_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_user_rank(read_table(spark, tables_dir, "deal_records"))
