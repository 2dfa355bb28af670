"""Keeping the dashboard figures current while accident rows arrive.

The totals of every report and bucket are a streaming aggregation whose state lives in the
checkpoint. They are few, so each batch stores them all in place of the old ones. The top-ten
rule is applied when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.plans.reports import apply_top_rule, combine_cells, report_cells
from roadlens.streaming.stream_files import start, written

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


def start_reports(rows: DataFrame, totals_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the report totals of a stream of accident rows.

    A batch that breaks off while it stores the totals is replayed at the next start. Each task adds
    up its own part of the totals; only the sums are brought together, in one file.
    """

    def store(totals: DataFrame, batch: int) -> None:
        totals.repartition(1).write.mode("overwrite").parquet(totals_path)

    return start(combine_cells(report_cells(rows)).writeStream.outputMode("complete").foreachBatch(store), checkpoint, available_now)


def current_reports(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current dashboard table: each bucket's total, top-ten rule applied."""
    return apply_top_rule(written(spark, totals_path, TOTALS_SCHEMA))
