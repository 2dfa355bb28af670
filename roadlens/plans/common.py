"""Shared pieces of the jobs."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from roadlens.config import LOAD_ORDER
from roadlens.operators.cleaning import null_containing
from roadlens.session import new_work_path
from roadlens.sources.tables import read_accidents

# Columns that identify an accident row in outputs: its load position and key.
ROW_ID = (*LOAD_ORDER, "accident_index")

# Whole accident rows that one task sorts, at up to a kilobyte each.
ROWS_PER_SORT = 150_000


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident table."""
    return read_accidents(spark, data_dir)


def sort_parts(df: DataFrame, rows: int = ROWS_PER_SORT) -> int:
    """The number of partitions in which to sort the rows of a stored table, about ``rows`` in each.

    It follows the table's size, so that the memory and spills of a task don't.
    """
    return max(1, ceil(df.count() / rows))


def missing_as_null(df: DataFrame, cols) -> DataFrame:
    """Treat missing text as null in the given string columns."""
    return null_containing(df, cols=list(cols))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a table of the session catalog, replacing an earlier one, and return it as stored."""
    if "." in name:
        raise ValueError("table names must not contain a dot")
    path = new_work_path(df.sparkSession, "tables")
    df.write.mode("overwrite").option("path", f"{path}/{name}").saveAsTable(name)
    return df.sparkSession.table(name)
