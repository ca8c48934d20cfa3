"""Batch jobs: deal reports, word counts, access-log rankings, air-quality reports, people and
student tables, and town takings. Each module holds DataFrame transforms, ``*_job`` runners that
read their inputs from a folder of tables (or a folder of raw files), and expected-result SQL
stating the results."""
