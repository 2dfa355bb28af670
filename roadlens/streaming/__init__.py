"""Structured Streaming jobs: applying deliveries to the current table, loading raw lines,
and keeping the dashboard figures current.

Rows are written by Spark's Parquet file sink, which records the files of every finished batch.
Readers see only those, so a batch that broke off and was replayed is neither lost nor counted
twice.
"""
