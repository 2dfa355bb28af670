"""Loading raw delivery-file lines as they arrive, with bad lines set aside.

Each line is parsed once and stored with its outcome, by which the files are partitioned. Loaded
rows and quarantined lines are two views of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.schema import CSV_LINES_SCHEMA
from roadlens.sources.delivery_lines import classify_lines, quarantined_lines, typed_rows
from roadlens.streaming.stream_files import start, written


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw lines (``file_name``, ``line_no``, ``line``) arriving as Parquet files under ``landing``."""
    return spark.readStream.schema(CSV_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def start_ingest(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start parsing a stream of lines into the table of classified lines at ``table_path``."""
    parsed = classify_lines(lines).where("_kind <> 'skip'")
    return start(parsed.writeStream.format("parquet").partitionBy("_kind").option("path", table_path), checkpoint, available_now)


def _classified(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per line position."""
    schema = classify_lines(spark.createDataFrame([], CSV_LINES_SCHEMA)).schema
    return written(spark, table_path, schema).dropDuplicates(["file_name", "line_no"])


def loaded_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """All loaded rows, one per load position."""
    return typed_rows(_classified(spark, table_path))


def quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """All quarantined lines with their reason, one per line position."""
    return quarantined_lines(_classified(spark, table_path)).withColumn("line_no", F.col("line_no").cast("long"))
