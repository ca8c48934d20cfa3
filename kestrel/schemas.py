"""Declared record types of the job inputs and outputs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One deal as kept in the deal catalog table.
DEAL_RECORD = StructType(
    [
        StructField("deal_id", LongType()),
        StructField("c_id", StringType()),
        StructField("c_friend_id", StringType()),
        StructField("c_type", IntegerType()),
        StructField("c_amount", DoubleType()),
        StructField("deal_time", TimestampType()),
    ]
)

# A deal parsed from a tab-separated line: user, other party, type code, reference, amount.
PARSED_DEAL = StructType(
    [
        StructField("c_id", StringType()),
        StructField("c_friend_id", StringType()),
        StructField("c_type", IntegerType()),
        StructField("deal_ref", StringType()),
        StructField("c_amount", DoubleType()),
    ]
)

# The JSON envelope a deal message carries: a small schema description and the payload line.
DEAL_ENVELOPE = StructType(
    [
        StructField(
            "schema",
            StructType([StructField("type", StringType()), StructField("optional", BooleanType())]),
        ),
        StructField("payload", StringType()),
    ]
)

# Records as a message-topic source delivers them (the column layout of Spark's Kafka source).
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The student file: tab-separated name, age and grade points, without a header.
STUDENT = StructType(
    [
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("gpa", FloatType()),
    ]
)

# The declared record type students are checked against: wider numeric types.
STUDENT_RECORD = StructType(
    [
        StructField("name", StringType()),
        StructField("age", LongType()),
        StructField("gpa", DoubleType()),
    ]
)

# Hourly air-quality readings in the wide export layout, one city per file.
PM_HOURLY = StructType(
    [
        StructField("No", IntegerType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("season", IntegerType()),
        StructField("PM_Dongsi", StringType()),
        StructField("PM_Eastgate", StringType()),
        StructField("PM_Riverside", StringType()),
        StructField("PM_Post", StringType()),
        StructField("DEWP", DoubleType()),
        StructField("HUMI", DoubleType()),
        StructField("PRES", DoubleType()),
        StructField("TEMP", DoubleType()),
        StructField("cbwd", StringType()),
        StructField("Iws", DoubleType()),
        StructField("city_code", StringType()),
    ]
)

# Air-quality readings in long form: one reading of one monitor per row.
PM_SOURCES = StructType(
    [
        StructField("id", LongType()),
        StructField("source", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("season", IntegerType()),
        StructField("pm", DoubleType()),
    ]
)
