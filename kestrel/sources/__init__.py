"""Readers and writers: text and CSV files, Parquet and JSON folders, catalog tables, relational
databases over JDBC, and message topics (Kafka, or a folder of records with the same columns)."""

from kestrel.sources.catalog import read_catalog_table, save_managed_table
from kestrel.sources.files import (
    read_csv_header,
    read_csv_headerless,
    read_csv_inferred,
    read_csv_with_schema,
    read_json_lines,
    read_parquet,
    read_table,
    read_text_folder,
    read_tsv_with_schema,
    write_csv,
    write_json_lines,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "read_catalog_table",
    "read_csv_header",
    "read_csv_headerless",
    "read_csv_inferred",
    "read_csv_with_schema",
    "read_json_lines",
    "read_parquet",
    "read_table",
    "read_text_folder",
    "read_tsv_with_schema",
    "save_managed_table",
    "write_csv",
    "write_json_lines",
    "write_parquet",
    "write_partitioned",
]
