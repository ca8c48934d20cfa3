"""Word counts over lines of text.

Lines are split at every single space (U+0020) with JVM ``String.split`` rules: empty words
between two spaces or before a leading space count, empty words at the end of a line do not, an
empty line is one empty word and a line of only spaces has none. Words compare as exact text, so
case, punctuation and Unicode normal form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import format_pair, split_words
from kestrel.operators.ordering import top_k
from kestrel.sources.files import read_table, read_text_folder


def words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence, column ``word``."""
    return lines.select(F.explode(split_words(F.col("value"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word. Frequent words are pre-counted on every task, so a very
    common word moves as one row per task rather than once per occurrence."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_report(lines: DataFrame) -> DataFrame:
    """Every word count as a printable line ``word, count``."""
    return word_count(lines).select(format_pair("word", "count").alias("line"))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order; ranked 1..k."""
    return top_k(word_count(lines), [F.col("count").desc(), F.col("word").asc()], k)


def word_count_job(spark: SparkSession, lines_folder: str) -> DataFrame:
    """Word counts over every text file of ``lines_folder``."""
    return word_count(read_text_folder(spark, lines_folder, line_sep="\n"))


def word_count_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_report(read_table(spark, tables_dir, "word_lines"))


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(read_table(spark, tables_dir, "word_lines"))


# Expected-result SQL (DuckDB dialect). Words: split at spaces after removing trailing spaces; an
# empty line is one empty word and a line of spaces none.
_WORDS_SQL = """
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM word_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({_WORDS_SQL}) GROUP BY word
"""

WORD_COUNT_REPORT_SQL = f"""
SELECT word || ', ' || CAST(count AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY rank LIMIT 10
"""
