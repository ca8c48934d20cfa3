"""Runs the catalog jobs on a session with Hive support; used by test_hive_catalog.py.

Usage: python -m tests.hive_catalog_run <scratch folder> <tables folder>
The metastore is an embedded Derby database inside the scratch folder; no server is started.
"""

import json
import sys

from pyspark.sql import SparkSession

from kestrel.plans import deals, students
from kestrel.sources.files import read_table, write_csv


def main() -> None:
    scratch, tables = sys.argv[1], sys.argv[2]
    spark = (
        SparkSession.builder.master("local[2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                f"jdbc:derby:;databaseName={scratch}/metastore_db;create=true")
        .enableHiveSupport()
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.sql("CREATE DATABASE finance")
    spark.sql(f"CREATE TABLE finance.deal_records USING parquet "
              f"LOCATION '{tables}/deal_records.parquet'")
    report = deals.deal_summary_table_job(spark, "finance", "deal_records").collect()[0]
    tsv = f"{scratch}/students"
    write_csv(read_table(spark, tables, "students"), tsv, header=False, sep="\t",
              null_value="\\N")
    spark.sql("CREATE DATABASE school")
    loaded = students.students_to_table(spark, tsv, "school", "older", null_value="\\N").count()
    provider = spark.conf.get("spark.sql.catalogImplementation")
    print(json.dumps({"report": list(report), "loaded": loaded, "catalog": provider}))
    spark.stop()


if __name__ == "__main__":
    main()
