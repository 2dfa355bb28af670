"""Jobs that write files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.common import accidents
from roadlens.plans.encoding import dictionaries
from roadlens.schema import ACCIDENT_SCHEMA
from roadlens.session import new_work_path
from roadlens.sources import sinks


def write_clean_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every accident row to a CSV folder (replacing it) and read the folder back.

    Without a ``target`` a fresh folder under the session's checkpoint root is used.
    """
    target = target or new_work_path(spark, "clean-csv")
    sinks.write_csv(accidents(spark, data_dir), target)
    return sinks.read_csv(spark, target, ACCIDENT_SCHEMA)


def write_dictionaries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one CSV file set per dictionary (replacing old ones) and read them all back."""
    target = target or new_work_path(spark, "dictionaries")
    sinks.write_dictionaries(dictionaries(accidents(spark, data_dir)), target)
    return sinks.read_dictionaries(spark, target)
