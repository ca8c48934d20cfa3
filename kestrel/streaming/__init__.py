"""Continuous versions of the deal and word jobs.

Sources are message topics (Kafka, or a growing folder with the same columns) and folders of text
files. Results go through ``foreachBatch`` writers that tag every micro-batch with its id and
overwrite only that batch's folder, so a batch replayed after a failure replaces its own output
instead of adding to it; with the checkpoint location, every source offset is reflected exactly
once across stops and restarts.

Running totals keep no watermark: every record counts whenever it arrives, so their state grows
with the number of distinct keys (users, words). Give the session the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) when that number is large.
"""
