"""Deal reports.

A deal is one transaction between a user (``c_id``) and another party (``c_friend_id``) with a type
code and an amount. Types 1 and 3 are income, 2 and 4 expenditure; other codes are neither but still
count as deals. Deals arrive as tab-separated text lines (fields: user, other party, type, a deal
reference, amount), as a catalog table, or as messages on a topic (see ``kestrel.streaming``).

Every ``*_job`` function takes a session and a folder holding the ``deal_records`` or
``deal_lines`` table and returns the report as a DataFrame; the functions without the suffix take
DataFrames and hold the logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cleaning import is_valid_number
from kestrel.functions.json import row_to_json
from kestrel.functions.text import (
    decimal_field,
    field,
    integer_field,
    is_integer_text,
    is_plain_decimal,
    split_fields,
    trim_blanks,
)
from kestrel.operators.aggregates import (
    distinct_values,
    labelled_total,
    one_row_per_key,
    sum_or_zero,
)
from kestrel.operators.ordering import top_k
from kestrel.operators.sets import except_distinct, intersect_distinct, union_all
from kestrel.sources.catalog import read_catalog_table
from kestrel.sources.files import read_table, read_text_folder

INCOME_TYPES = (1, 3)
EXPEND_TYPES = (2, 4)

# Log2 of the nominal entries of the distinct-user sketch: a theta sketch keeps up to 2^14 hashes,
# so it is exact below about 16k users and within about 1% (relative standard error) above.
USERS_SKETCH_LG_K = 14

# Sketches merged per group before the final merge: bounds what the last task receives.
SKETCH_MERGE_FANOUT = 1024


# --------------------------------------------------------------------------------------------
# The four-figure deal report
# --------------------------------------------------------------------------------------------


def summarize_deals(
    df: DataFrame, user: Column, friend: Column, c_type: Column, amount: Column
) -> DataFrame:
    """Deal count, distinct users (null counts as one), income and expenditure, in one row.

    One scan and one shuffle of the data: every deal is unpivoted into its two users, with the
    deal's money on the initiator's row, and aggregated per user; a per-task partial aggregate
    shrinks each task's rows to one per user before the shuffle, however skewed the users are.
    The final one-row aggregate then counts the user rows and adds up their sums (its exchange
    carries one partial row per task).
    """
    income = F.when(c_type.isin(*INCOME_TYPES) & is_valid_number(amount), amount)
    expend = F.when(c_type.isin(*EXPEND_TYPES) & is_valid_number(amount), amount)
    none = F.lit(None).cast("double")
    rows = df.select(
        F.explode(
            F.array(
                F.struct(
                    user.alias("u"), F.lit(1).alias("d"), income.alias("i"), expend.alias("e")
                ),
                F.struct(
                    friend.alias("u"), F.lit(0).alias("d"), none.alias("i"), none.alias("e")
                ),
            )
        ).alias("r")
    ).select("r.*")
    per_user = rows.groupBy("u").agg(
        F.sum("d").alias("d"), F.sum("i").alias("i"), F.sum("e").alias("e")
    )
    return per_user.agg(
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("total_deals"),
        F.count(F.lit(1)).cast("bigint").alias("total_users"),
        F.coalesce(F.sum("i"), F.lit(0.0)).alias("total_income"),
        F.coalesce(F.sum("e"), F.lit(0.0)).alias("total_expend"),
    )


def deal_line_columns(lines: DataFrame) -> DataFrame:
    """Split raw deal lines into ``c_id``, ``c_friend_id``, ``c_type`` (trimmed integer, else
    null) and ``c_amount`` (trimmed plain decimal, else null); missing fields are null."""
    f = split_fields(F.col("value"))
    return lines.select(
        field(f, 0).alias("c_id"),
        field(f, 1).alias("c_friend_id"),
        integer_field(field(f, 2)).alias("c_type"),
        decimal_field(field(f, 4)).alias("c_amount"),
    )


def unreadable_amount(parsed: DataFrame) -> Column:
    """True for a deal of an income or expenditure type whose amount could not be read."""
    return F.col("c_type").isin(*INCOME_TYPES, *EXPEND_TYPES) & F.col("c_amount").isNull()


def deal_summary(
    lines: DataFrame, observation: Observation | None = None, strict: bool = False
) -> DataFrame:
    """The deal report over tab-separated deal lines (column ``value``).

    Every line is a deal, blank and repeated lines included. When ``observation`` is given it
    collects ``unreadable_amounts``, the number of typed lines whose amount cannot be read, in the
    same pass as the report. With ``strict`` the job fails at the first such line instead.
    """
    parsed = deal_line_columns(lines)
    if strict:
        message = F.lit("income or expenditure line without a readable amount")
        parsed = parsed.where(
            F.when(unreadable_amount(parsed), F.raise_error(message)).otherwise(F.lit(True))
        )
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.when(unreadable_amount(parsed), 1)).alias("unreadable_amounts"),
        )
    return summarize_deals(
        parsed, F.col("c_id"), F.col("c_friend_id"), F.col("c_type"), F.col("c_amount")
    )


def unreadable_amount_lines(lines: DataFrame) -> DataFrame:
    """The raw income and expenditure lines whose amount cannot be read, for a report."""
    f = split_fields(F.col("value"))
    c_type = integer_field(field(f, 2))
    amount = decimal_field(field(f, 4))
    return lines.where(c_type.isin(*INCOME_TYPES, *EXPEND_TYPES) & amount.isNull())


def deal_unreadable_amounts(lines: DataFrame) -> DataFrame:
    """The income and expenditure lines that the deal report leaves out of its totals, with the
    type as read and the amount as written (null where the line has no such field)."""
    f = split_fields(F.col("value"))
    return unreadable_amount_lines(lines).select(
        F.col("value").alias("line"),
        integer_field(field(f, 2)).alias("c_type"),
        field(f, 4).alias("amount_text"),
    )


def deal_unreadable_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_unreadable_amounts(read_table(spark, tables_dir, "deal_lines"))


def deal_summary_job(spark: SparkSession, lines_folder: str) -> DataFrame:
    """The deal report over every text file of ``lines_folder``."""
    return deal_summary(read_text_folder(spark, lines_folder, line_sep="\n"))


def deal_summary_table(deals: DataFrame) -> DataFrame:
    """The deal report over deal records; null and NaN amounts add nothing."""
    return summarize_deals(
        deals, F.col("c_id"), F.col("c_friend_id"), F.col("c_type"), F.col("c_amount")
    )


def deal_summary_table_job(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The deal report over catalog table ``database.table``."""
    return deal_summary_table(read_catalog_table(spark, database, table))


# --------------------------------------------------------------------------------------------
# Validating deal lines
# --------------------------------------------------------------------------------------------


def classify_deal_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed deal and a ``reason`` that is null for a valid line.

    A line is valid with at least five tab-separated fields, non-empty user fields, an integer type
    and a plain decimal amount (both read after trimming blanks). Fields past the fifth are
    ignored.
    """
    f = split_fields(F.col("value"))
    t = trim_blanks(field(f, 2))
    a = trim_blanks(field(f, 4))
    reason = (
        F.when(trim_blanks(F.col("value")) == "", F.lit("blank line"))
        .when(F.size(f) < 5, F.lit("fewer than five fields"))
        .when((F.length(field(f, 0)) == 0) | (F.length(field(f, 1)) == 0), F.lit("empty user"))
        .when(~is_integer_text(t), F.lit("type is not an integer"))
        .when(~is_plain_decimal(a), F.lit("amount is not a decimal number"))
    )
    return lines.select(
        field(f, 0).alias("c_id"),
        field(f, 1).alias("c_friend_id"),
        t.try_cast("int").alias("c_type"),
        field(f, 3).alias("deal_ref"),
        a.try_cast("double").alias("c_amount"),
        F.col("value").alias("line"),
        reason.alias("reason"),
    )


def parse_deal_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """The valid deal lines as typed rows, repeated lines kept. Invalid lines are left out, or
    with ``strict`` the job fails at the first one, naming the line and the reason."""
    classified = classify_deal_lines(lines)
    reason = F.col("reason")
    if strict:
        message = F.concat(F.lit("invalid deal line ("), reason, F.lit("): "), F.col("line"))
        keep = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    else:
        keep = reason.isNull()
    return classified.where(keep).select("c_id", "c_friend_id", "c_type", "deal_ref", "c_amount")


def rejected_deal_lines(lines: DataFrame) -> DataFrame:
    """The invalid lines, raw, with the reason each was rejected."""
    return classify_deal_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


VALID_FOLDER = "outcome=valid"
QUARANTINE_FOLDER = "outcome=quarantine"


def write_parsed_deals(lines: DataFrame, target: str, mode: str = "error") -> tuple[str, str]:
    """Validate ``lines`` and write both outcomes in one pass over the input.

    Valid rows land in ``target/outcome=valid`` and rejected lines, with their reason, in
    ``target/outcome=quarantine``. Returns the two folder paths.

    Nothing is shuffled: every input task writes its own valid and rejected rows, so the
    quarantine holds one small file per task that saw a rejected line. Re-reading the input to
    write the rejects separately would cost a second full scan; if the quarantine is read often,
    compact it instead (it is small).
    """
    classified = classify_deal_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )
    # Valid rows hold the line's fields already.
    classified = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    classified.write.mode(mode).partitionBy("outcome").parquet(target)
    root = target.rstrip("/")
    return f"{root}/{VALID_FOLDER}", f"{root}/{QUARANTINE_FOLDER}"


def _read_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome of ``write_parsed_deals``, whose folder is missing where no line had it."""
    root, outcome = folder.rstrip("/").rsplit("/outcome=", 1)
    schema = (
        "c_id string, c_friend_id string, c_type int, deal_ref string, c_amount double,"
        " line string, reason string, outcome string"
    )
    return spark.read.schema(schema).parquet(root).where(F.col("outcome") == outcome)


def read_parsed_deals(spark: SparkSession, valid_folder: str) -> DataFrame:
    """Typed deal rows written by ``write_parsed_deals``."""
    return _read_outcome(spark, valid_folder).select(
        "c_id", "c_friend_id", "c_type", "deal_ref", "c_amount"
    )


def read_quarantine(spark: SparkSession, quarantine_folder: str) -> DataFrame:
    """Rejected lines written by ``write_parsed_deals``."""
    return _read_outcome(spark, quarantine_folder).select("line", "reason")


# --------------------------------------------------------------------------------------------
# Reports over the deal table
# --------------------------------------------------------------------------------------------


def deal_records_dedup(deals: DataFrame) -> DataFrame:
    """One row per deal id; rows sharing a deal id are copies of one load, so any one is kept."""
    return one_row_per_key(deals, ["deal_id"])


def deal_daily_totals(deals: DataFrame) -> DataFrame:
    """Per UTC day of ``deal_time``: deals, income and expenditure, counting each deal id once;
    late rows count on their own day. The day is computed on epoch seconds, so it does not depend
    on the session time zone.

    Rows sharing a deal id are copies of one load, so de-duplicating the four values the report
    needs (id, day, type, amount) keeps one row per deal; only those fixed-width columns are
    shuffled, and a deal id that is copied many times is reduced on every task first.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("deal_time") / 86400).cast("int"))
    unique = deals.select("deal_id", day.alias("day"), "c_type", "c_amount").distinct()
    t, a = F.col("c_type"), F.col("c_amount")
    return unique.groupBy("day").agg(
        F.count(F.lit(1)).alias("deals"),
        sum_or_zero(a, t.isin(*INCOME_TYPES)).alias("income"),
        sum_or_zero(a, t.isin(*EXPEND_TYPES)).alias("expend"),
    )


def deals_per_user(deals: DataFrame) -> DataFrame:
    """Deals per initiating user, null being one user; shows which keys are skewed."""
    return deals.groupBy("c_id").agg(F.count(F.lit(1)).alias("deals"))


def deal_type_totals(deals: DataFrame) -> DataFrame:
    """Deal count and amount per type code; null and NaN amounts add nothing."""
    return deals.groupBy("c_type").agg(
        F.count(F.lit(1)).alias("deals"), sum_or_zero("c_amount").alias("amount_sum")
    )


def user_balance(deals: DataFrame) -> DataFrame:
    """Per non-null initiating user: deals, income, expenditure and their balance."""
    t, a = F.col("c_type"), F.col("c_amount")
    per_user = (
        deals.where(F.col("c_id").isNotNull())
        .groupBy("c_id")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            sum_or_zero(a, t.isin(*INCOME_TYPES)).alias("income"),
            sum_or_zero(a, t.isin(*EXPEND_TYPES)).alias("expend"),
        )
    )
    return per_user.withColumn("balance", F.col("income") - F.col("expend"))


def top_spenders(deals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest expenditure, ties by user id; ranked 1..k. Users with
    expenditure rows take part even when none of those rows has a usable amount (expend 0.0)."""
    spent = (
        deals.where(F.col("c_id").isNotNull() & F.col("c_type").isin(*EXPEND_TYPES))
        .groupBy("c_id")
        .agg(sum_or_zero("c_amount").alias("expend"))
    )
    # Sums of the same amounts in another order differ in the last digits; rank without those.
    return top_k(spent, [F.round("expend", 6).desc(), F.col("c_id").asc()], k)


def deal_amount_total(deals: DataFrame) -> DataFrame:
    """One labelled grand total of all amounts, whatever the type."""
    return labelled_total(deals, "c_amount", "total")


def deal_user_ids(deals: DataFrame) -> DataFrame:
    """Distinct users among initiators and friends; null, if present, is one row."""
    return distinct_values(deals, ["c_id", "c_friend_id"], "user_id")


def deal_user_ids_all(deals: DataFrame) -> DataFrame:
    """Every initiator id, then every friend id, with nulls and repeats kept."""
    return union_all(
        deals.select(F.col("c_id").alias("user_id"), F.lit("initiator").alias("role")),
        deals.select(F.col("c_friend_id").alias("user_id"), F.lit("friend").alias("role")),
    )


def deal_users_approx(
    deals: DataFrame, lg_k: int = USERS_SKETCH_LG_K, fanout: int = SKETCH_MERGE_FANOUT
) -> DataFrame:
    """Estimated number of distinct non-null users from a theta sketch.

    Every task builds one sketch of its users; no user id is shuffled. The sketches are merged in
    two levels, first in ``fanout`` groups (by input task), then once more, so the last task
    merges at most ``fanout`` sketches however many input tasks there are. A theta union keeps the
    smallest hashes of all inputs, so the estimate does not depend on row order, repeats or how
    the rows are partitioned (a HyperLogLog union's estimate can).
    """
    users = deals.select(F.explode(F.array("c_id", "c_friend_id")).alias("u"))
    per_group = users.groupBy((F.spark_partition_id() % fanout).alias("_g")).agg(
        F.theta_sketch_agg("u", lg_k).alias("_s")
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("_s", lg_k))
    return per_group.agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias("approx_users"))


def deals_as_json(deals: DataFrame) -> DataFrame:
    """Each deal as one JSON object of its non-null columns, beside its deal id."""
    return deals.select("deal_id", row_to_json(deals).alias("json"))


def two_way_users(deals: DataFrame) -> DataFrame:
    """Users who initiate deals and also appear as the other party; null is one value."""
    return intersect_distinct(
        deals.select(F.col("c_id").alias("user_id")),
        deals.select(F.col("c_friend_id").alias("user_id")),
    )


def initiating_only_users(deals: DataFrame) -> DataFrame:
    """Distinct initiators never seen as the other party; null is one value."""
    return except_distinct(
        deals.select(F.col("c_id").alias("user_id")),
        deals.select(F.col("c_friend_id").alias("user_id")),
    )


def deals_from_initiators_only(deals: DataFrame) -> DataFrame:
    """The initiator of every deal whose initiator is never a friend, one row per deal.

    A left anti join against the distinct friend ids with null-safe equality; adaptive execution
    splits the partitions of very active users instead of sending them to one task.
    """
    friends = deals.select(F.col("c_friend_id").alias("f")).distinct()
    initiators = deals.select(F.col("c_id").alias("user_id"))
    return initiators.join(
        friends, initiators["user_id"].eqNullSafe(friends["f"]), "left_anti"
    )


# --------------------------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------------------------


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deal_records")


def deal_records_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_records_dedup(_records(spark, tables_dir))


def deal_daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_daily_totals(_records(spark, tables_dir))


def deals_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals_per_user(_records(spark, tables_dir))


def deal_type_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_type_totals(_records(spark, tables_dir))


def user_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_balance(_records(spark, tables_dir))


def top_spenders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_spenders(_records(spark, tables_dir))


def deal_amount_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_amount_total(_records(spark, tables_dir))


def deal_user_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_user_ids(_records(spark, tables_dir))


def deal_user_ids_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_user_ids_all(_records(spark, tables_dir))


def deal_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_users_approx(_records(spark, tables_dir))


def deals_as_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals_as_json(_records(spark, tables_dir))


def two_way_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_way_users(_records(spark, tables_dir))


def initiating_only_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return initiating_only_users(_records(spark, tables_dir))


def deals_from_initiators_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals_from_initiators_only(_records(spark, tables_dir))


# --------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables, stating what each report returns.
# Tests run it on DuckDB and compare the Spark jobs with it.
# --------------------------------------------------------------------------------------------

# Deal lines split at tabs; type and amount trimmed of space, tab, CR and LF, then read strictly.
_DEAL_LINE_FIELDS_SQL = """
  SELECT p[1] AS c_id, p[2] AS c_friend_id,
         CASE WHEN regexp_full_match(ty, '[+-]?[0-9]+') THEN TRY_CAST(ty AS INTEGER) END AS c_type,
         CASE WHEN regexp_full_match(am, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(am AS DOUBLE) END AS c_amount
  FROM (SELECT p, trim(p[3], ' ' || chr(9) || chr(13) || chr(10)) AS ty,
               trim(p[5], ' ' || chr(9) || chr(13) || chr(10)) AS am
        FROM (SELECT string_split(value, chr(9)) AS p FROM deal_lines))
"""

DEAL_SUMMARY_SQL = f"""
WITH v AS ({_DEAL_LINE_FIELDS_SQL})
SELECT (SELECT count(*) FROM v)::BIGINT AS total_deals,
       (SELECT count(*) FROM (SELECT c_id FROM v UNION SELECT c_friend_id FROM v))::BIGINT
           AS total_users,
       coalesce((SELECT sum(c_amount) FROM v WHERE c_type IN (1, 3)), 0.0) AS total_income,
       coalesce((SELECT sum(c_amount) FROM v WHERE c_type IN (2, 4)), 0.0) AS total_expend
"""

DEAL_SUMMARY_TABLE_SQL = """
SELECT count(*)::BIGINT AS total_deals,
       (SELECT count(*) FROM (SELECT c_id FROM deal_records
                              UNION SELECT c_friend_id FROM deal_records))::BIGINT AS total_users,
       coalesce(sum(CASE WHEN c_type IN (1, 3) AND NOT isnan(c_amount) THEN c_amount END), 0.0)
           AS total_income,
       coalesce(sum(CASE WHEN c_type IN (2, 4) AND NOT isnan(c_amount) THEN c_amount END), 0.0)
           AS total_expend
FROM deal_records
"""

PARSED_DEAL_LINES_SQL = """
SELECT p[1] AS c_id, p[2] AS c_friend_id, TRY_CAST(ty AS INTEGER) AS c_type, p[4] AS deal_ref,
       CAST(am AS DOUBLE) AS c_amount
FROM (SELECT p, trim(p[3], ' ' || chr(9) || chr(13) || chr(10)) AS ty,
             trim(p[5], ' ' || chr(9) || chr(13) || chr(10)) AS am
      FROM (SELECT string_split(value, chr(9)) AS p FROM deal_lines))
WHERE len(p) >= 5 AND length(p[1]) > 0 AND length(p[2]) > 0
  AND regexp_full_match(ty, '[+-]?[0-9]+') AND TRY_CAST(ty AS INTEGER) IS NOT NULL
  AND regexp_full_match(am, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""

DEDUPLICATED_DEALS_SQL = """
SELECT deal_id, c_id, c_friend_id, c_type, c_amount, deal_time
FROM deal_records QUALIFY row_number() OVER (PARTITION BY deal_id) = 1
"""

DEALS_PER_USER_SQL = """
SELECT c_id, count(*)::BIGINT AS deals FROM deal_records GROUP BY c_id
"""

DEAL_TYPE_TOTALS_SQL = """
SELECT c_type, count(*)::BIGINT AS deals,
       coalesce(sum(CASE WHEN NOT isnan(c_amount) THEN c_amount END), 0.0) AS amount_sum
FROM deal_records GROUP BY c_type
"""

USER_BALANCE_SQL = """
SELECT c_id, deals, income, expend, income - expend AS balance FROM (
  SELECT c_id, count(*)::BIGINT AS deals,
         coalesce(sum(CASE WHEN c_type IN (1, 3) AND NOT isnan(c_amount) THEN c_amount END), 0.0)
             AS income,
         coalesce(sum(CASE WHEN c_type IN (2, 4) AND NOT isnan(c_amount) THEN c_amount END), 0.0)
             AS expend
  FROM deal_records WHERE c_id IS NOT NULL GROUP BY c_id)
"""

TOP_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY expend DESC, c_id) AS INTEGER) AS rank, c_id, expend
FROM (SELECT c_id, coalesce(sum(CASE WHEN NOT isnan(c_amount) THEN c_amount END), 0.0) AS expend
      FROM deal_records WHERE c_id IS NOT NULL AND c_type IN (2, 4)
      GROUP BY c_id)
ORDER BY rank LIMIT 10
"""

DEAL_AMOUNT_TOTAL_SQL = """
SELECT 'total' AS label,
       coalesce(sum(CASE WHEN NOT isnan(c_amount) THEN c_amount END), 0.0) AS amount
FROM deal_records
"""

DEAL_USER_IDS_SQL = """
SELECT c_id AS user_id FROM deal_records UNION SELECT c_friend_id FROM deal_records
"""

DEAL_USER_IDS_ALL_SQL = """
SELECT c_id AS user_id, 'initiator' AS role FROM deal_records
UNION ALL SELECT c_friend_id, 'friend' FROM deal_records
"""

TWO_WAY_USERS_SQL = """
SELECT c_id AS user_id FROM deal_records INTERSECT SELECT c_friend_id FROM deal_records
"""

INITIATING_ONLY_USERS_SQL = """
SELECT c_id AS user_id FROM deal_records EXCEPT SELECT c_friend_id FROM deal_records
"""

DEALS_FROM_INITIATORS_ONLY_SQL = """
SELECT d.c_id AS user_id FROM deal_records d
WHERE NOT EXISTS (SELECT 1 FROM deal_records f WHERE f.c_friend_id IS NOT DISTINCT FROM d.c_id)
"""

DEAL_DAILY_TOTALS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch(deal_time) / 86400) AS INTEGER) AS day,
       count(*)::BIGINT AS deals,
       coalesce(sum(CASE WHEN c_type IN (1, 3) AND NOT isnan(c_amount) THEN c_amount END), 0.0)
           AS income,
       coalesce(sum(CASE WHEN c_type IN (2, 4) AND NOT isnan(c_amount) THEN c_amount END), 0.0)
           AS expend
FROM ({DEDUPLICATED_DEALS_SQL}) GROUP BY 1
"""
