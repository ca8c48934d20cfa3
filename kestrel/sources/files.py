"""File sources and sinks.

Readers take a file or a folder; a folder is read whole, every file in it. Writers never remove
anything themselves: they refuse an existing target by default (Spark's ``error`` save mode), and
replace a folder's contents only when asked for ``overwrite``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one Parquet file or folder per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """A Parquet file or folder. Partition columns are recovered from ``name=value`` folder names;
    pass ``base_path`` when ``path`` is a leaf folder but the partition columns should be kept."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_text_folder(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Every text file of a folder (or one file), one row per line in column ``value``.

    By default a line ends at ``\\n``, ``\\r\\n`` or ``\\r``; give ``line_sep`` to split at one
    separator only and keep any other control character inside the line.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_csv_headerless(
    spark: SparkSession, path: str, sep: str = ",", columns: int | None = None
) -> DataFrame:
    """Comma-separated lines without a header: text columns ``_c0``, ``_c1``, and so on.

    Their number is that of the first line, unless given as ``columns``; an empty file has them
    only then.
    """
    reader = spark.read
    if columns is not None:
        reader = reader.schema(", ".join(f"_c{k} string" for k in range(columns)))
    return reader.csv(path, sep=sep, header=False)


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line: columns named by the header, every value text."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False)


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0
) -> DataFrame:
    """CSV with a header, each column typed from its values.

    Inference reads the data an extra time (all of it at ``sampling_ratio`` 1.0); on large inputs a
    declared schema is cheaper, or a smaller ratio when the sample is known to be representative.
    """
    return spark.read.csv(
        path, sep=sep, header=True, inferSchema=True, samplingRatio=sampling_ratio
    )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    sep: str = ",",
    null_value: str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """CSV bound to a declared schema by position; ``NaN`` reads as a floating-point NaN.

    With the default ``PERMISSIVE`` mode a cell that does not parse becomes null;
    ``FAILFAST`` fails the job at the first such cell and ``DROPMALFORMED`` drops its row.
    By default an empty field is null, quoted or not. Exports that spell null with a marker (such
    as ``\\N``) pass it as ``null_value``; quoted empty fields then read as empty text, others as null.
    """
    reader = spark.read
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path, schema=schema, header=header, sep=sep, mode=mode)


def read_tsv_with_schema(
    spark: SparkSession, path: str, schema: StructType, null_value: str | None = None
) -> DataFrame:
    """Tab-separated file without a header, bound to a declared schema."""
    return read_csv_with_schema(spark, path, schema, header=False, sep="\t", null_value=null_value)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """JSON Lines, typed by a declared schema or inferred from the values."""
    if schema is not None:
        return spark.read.json(path, schema=schema)
    return spark.read.json(path, samplingRatio=sampling_ratio)


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet. By default an existing target is an error; ``overwrite`` replaces what was
    in the folder."""
    df.write.mode(mode).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    null_value: str | None = None,
    mode: str = "error",
) -> None:
    """Write delimited text with values exactly as they are: Spark's CSV writer trims leading and
    trailing white space by default, which is turned off here. Nulls are empty fields, or
    ``null_value`` when given (so that empty text stays apart from null)."""
    writer = (
        df.write.mode(mode)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path, header=header, sep=sep)


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write one JSON object per row; with the default mode an existing target is an error and is
    left untouched. Null columns are left out of an object."""
    df.write.mode(mode).json(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    rows_per_file: int = 2_000_000,
    mode: str = "error",
) -> None:
    """Write Parquet with one sub-folder per value combination of ``partition_cols``.

    Rows are gathered by folder in one shuffle, so that small folders get one file each. Adaptive
    execution splits what is large over several tasks, and no file has more than
    ``rows_per_file`` rows.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_cols])
        .write.mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )
