"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schema import ACCIDENT_SCHEMA, CSV_LINES_SCHEMA, POPULATION_PAGES_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed accident rows, with the declared schema (no inference)."""
    return spark.read.schema(ACCIDENT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/accidents.parquet")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery-file lines: ``file_name``, ``line_no``, ``line``."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/accident_csv_lines.parquet")


def read_population_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches of the district population page."""
    return spark.read.schema(POPULATION_PAGES_SCHEMA).parquet(
        f"{data_dir.rstrip('/')}/population_pages.parquet"
    )
