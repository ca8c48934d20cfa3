"""kestrel: batch and streaming data jobs on Spark DataFrames.

The package is organised by what a piece of code is for:

- ``kestrel.sources``: readers and writers for files, catalog tables, databases and message topics.
- ``kestrel.functions``: column expressions (splitting, parsing, cleaning, JSON).
- ``kestrel.operators``: DataFrame-to-DataFrame building blocks (joins, aggregates, sets, sampling,
  missing values, partitioning, custom Python steps).
- ``kestrel.plans``: the batch jobs built from those pieces (deal reports, word counts, access-log
  rankings, air-quality reports, people and student tables, town takings).
- ``kestrel.streaming``: the same transforms run continuously over topics and growing folders.

Every operator is a plain function of DataFrames. None of them collects rows to the driver, prints
or creates a session; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
