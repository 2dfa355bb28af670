"""Applying delivery rows to the current accident table as they arrive.

The stream stores every row as it comes, and the current table is the latest row of each key. The
order of a key's rows is the load position ``(source_file, line_no)``, so a late file for an old
incident still replaces it, and the result does not depend on how the rows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlens.config import KEY, LOAD_ORDER
from roadlens.operators.merge import latest_per_key
from roadlens.schema import ACCIDENT_SCHEMA
from roadlens.streaming.stream_files import start, written


def accident_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Accident rows arriving as Parquet files under ``landing`` (oldest files first)."""
    return (
        spark.readStream.schema(ACCIDENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def start_upsert(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of accident rows to the keyed table at ``table_path``."""
    return start(rows.writeStream.format("parquet").option("path", table_path), checkpoint, available_now)


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current accident table: one row per key, its latest delivered version."""
    return latest_per_key(written(spark, table_path, ACCIDENT_SCHEMA), KEY, LOAD_ORDER)
