"""Starting streams that write Parquet files, and reading what they wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``; it ends with the present input if asked to."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that a stream has written to ``path``; none before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
