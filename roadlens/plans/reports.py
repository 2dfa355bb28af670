"""The data behind the five dashboard charts, as one long table ``(report, bucket, value)``.

All five reports come from one scan: every row contributes one cell per report, the
cells are summed by (report, bucket) with map-side combining, and only the top-ten rule
for districts runs over the aggregated buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import MISSING_TEXT
from roadlens.functions.calendar import hour_of_day, month_of_year, parse_date_dayfirst
from roadlens.operators.fitted import sized_lookup
from roadlens.plans import sql_parts
from roadlens.plans.common import accidents

TOP_DISTRICTS = 10
REPORTS = ("top_districts", "by_hour", "casualties_by_month", "casualties_by_surface", "by_weekday")
# Reports whose buckets are codes in prepared facts, with the column that has the code.
CODED_REPORTS = {"top_districts": "local_authority_district", "casualties_by_surface": "road_surface_conditions", "by_weekday": "day_of_week"}


def _known(c: str) -> Column:
    return F.when(~F.col(c).contains(MISSING_TEXT), F.col(c))


def report_cells(df: DataFrame, date: Column | None = None, kind: str = "long") -> DataFrame:
    """One ``(report, bucket, value)`` cell per row and report; null buckets are dropped.

    ``date`` is the accident's date, by default read from the day-first text; ``kind`` is the
    type of the values.
    """
    date = parse_date_dayfirst("date") if date is None else date
    casualties = F.coalesce(F.col("number_of_casualties").cast(kind), F.lit(0).cast(kind))
    time_known = F.when(_known("time").isNotNull(), 1).otherwise(0).cast(kind)
    one = F.lit(1).cast(kind)
    cells = F.array(
        F.struct(F.lit("top_districts").alias("report"), _known("local_authority_district").alias("bucket"), one.alias("value")),
        F.struct(F.lit("by_hour").alias("report"), hour_of_day("time").cast("string").alias("bucket"), one.alias("value")),
        F.struct(
            F.lit("casualties_by_month").alias("report"),
            month_of_year(date).cast("string").alias("bucket"),
            casualties.alias("value"),
        ),
        F.struct(F.lit("casualties_by_surface").alias("report"), _known("road_surface_conditions").alias("bucket"), casualties.alias("value")),
        F.struct(F.lit("by_weekday").alias("report"), _known("day_of_week").alias("bucket"), time_known.alias("value")),
    )
    return df.select(F.explode(cells).alias("c")).select("c.report", "c.bucket", "c.value").where(F.col("bucket").isNotNull())


def combine_cells(cells: DataFrame) -> DataFrame:
    """Sum cells by (report, bucket)."""
    return cells.groupBy("report", "bucket").agg(F.sum("value").alias("value"))


def apply_top_rule(totals: DataFrame, top: int = TOP_DISTRICTS) -> DataFrame:
    """Keep only the ``top`` districts by count (ties by name); other reports pass through."""
    w = Window.partitionBy("report").orderBy(F.desc("value"), F.asc("bucket"))
    ranked = totals.withColumn("_r", F.when(F.col("report") == "top_districts", F.row_number().over(w)))
    return ranked.where(F.col("_r").isNull() | (F.col("_r") <= top)).drop("_r")


def single_report(df: DataFrame, report: str) -> DataFrame:
    """One of the five reports alone: ``bucket``, ``value``."""
    cells = report_cells(df).where(F.col("report") == report)
    return apply_top_rule(combine_cells(cells)).select("bucket", "value")


def top_districts(df: DataFrame) -> DataFrame:
    """The ten districts with most accidents (ties by name)."""
    return single_report(df, "top_districts").orderBy(F.desc("value"), F.asc("bucket"))


def count_by_hour(df: DataFrame) -> DataFrame:
    """Accidents per hour of day."""
    return single_report(df, "by_hour")


def sum_by_month(df: DataFrame) -> DataFrame:
    """Casualties per month of the year."""
    return single_report(df, "casualties_by_month")


def sum_by_surface(df: DataFrame) -> DataFrame:
    """Casualties per road surface condition."""
    return single_report(df, "casualties_by_surface")


def count_by_weekday(df: DataFrame) -> DataFrame:
    """Accidents with a known time per weekday name, sorted by name."""
    return single_report(df, "by_weekday").orderBy("bucket")


def dashboard_table(df: DataFrame) -> DataFrame:
    """The five reports over the given accident rows."""
    return apply_top_rule(combine_cells(report_cells(df)))


def dashboard_from_facts(facts: DataFrame, dicts: DataFrame) -> DataFrame:
    """The five reports over prepared facts, with codes turned into labels by ``dicts``.

    Codes are summed up first, so that only the few sums are decoded. Codes that are null or
    without a label drop out of their report.
    """
    coded = facts.select("time", "date", "number_of_casualties", *[F.col(c).cast("string").alias(c) for c in CODED_REPORTS.values()])
    totals = combine_cells(report_cells(coded, F.col("date"), "double"))
    feature = F.try_element_at(F.create_map(*[F.lit(x) for pair in CODED_REPORTS.items() for x in pair]), F.col("report"))
    labels = sized_lookup(dicts.select("feature", F.col("code").cast("string").alias("bucket"), "label"))
    named = totals.withColumn("feature", feature).join(labels, ["feature", "bucket"], "left").where("feature is null or label is not null")
    return apply_top_rule(named.select("report", F.coalesce("label", "bucket").alias("bucket"), "value"))


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard reports over all accident rows."""
    return dashboard_table(accidents(spark, data_dir))


# Expected-result SQL (DuckDB) for the job above, over views named after the stored tables.
DASHBOARD_REPORTS_SQL = f"""WITH k AS (SELECT {sql_parts.known('local_authority_district')} AS district, {sql_parts.hour('time')} AS hour,
  CAST(month({sql_parts.dayfirst('date')}) AS INTEGER) AS month, {sql_parts.known('road_surface_conditions')} AS surface,
  {sql_parts.known('day_of_week')} AS weekday, {sql_parts.known('time')} AS t, number_of_casualties AS c FROM accidents),
d AS (SELECT district AS bucket, count(*) AS value FROM k WHERE district IS NOT NULL GROUP BY district)
SELECT 'top_districts' AS report, bucket, value FROM (SELECT *, row_number() OVER (ORDER BY value DESC, bucket) AS r FROM d) WHERE r <= 10
UNION ALL SELECT 'by_hour', CAST(hour AS VARCHAR), count(*) FROM k WHERE hour IS NOT NULL GROUP BY hour
UNION ALL SELECT 'casualties_by_month', CAST(month AS VARCHAR), CAST(coalesce(sum(c), 0) AS BIGINT) FROM k WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT 'casualties_by_surface', surface, CAST(coalesce(sum(c), 0) AS BIGINT) FROM k WHERE surface IS NOT NULL GROUP BY surface
UNION ALL SELECT 'by_weekday', weekday, count(t) FROM k WHERE weekday IS NOT NULL GROUP BY weekday"""
