"""Statistics jobs: fences, outliers, winsorizing, scaling, date bins and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import IQR_COLUMNS, SCALED_COLUMNS, STAT_COLUMNS
from roadlens.functions.calendar import hour_of_day, in_time_window, is_weekend, iso_week, month_of_year, parse_date_dayfirst
from roadlens.operators import numeric
from roadlens.operators.fitted import sized_lookup
from roadlens.plans import sql_parts
from roadlens.plans.common import ROW_ID, accidents
from roadlens.session import stored

QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of the vehicle and casualty counts."""
    return numeric.iqr_fences(accidents(spark, data_dir), IQR_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose vehicle or casualty count lies strictly outside its fences."""
    return numeric.iqr_outliers(accidents(spark, data_dir), IQR_COLUMNS, keep=ROW_ID)


def replace_high_vehicle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle counts above mean + 3 sample deviations replaced by the median."""
    df = accidents(spark, data_dir).select(*ROW_ID, "number_of_vehicles")
    return numeric.replace_high_outliers(df, "number_of_vehicles", 3.0)


def winsorize_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty counts floored and capped at their 10th and 90th percentiles."""
    df = accidents(spark, data_dir).select(*ROW_ID, "number_of_casualties")
    return numeric.winsorize(df, "number_of_casualties", 0.1, 0.9)


def minmax_scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle count, casualty count and speed limit scaled to [0, 1]."""
    df = accidents(spark, data_dir).select(*ROW_ID, *SCALED_COLUMNS)
    return numeric.minmax_scale(df, SCALED_COLUMNS)


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return accidents(spark, data_dir).select(*ROW_ID, parse_date_dayfirst("date").alias("date"))


def date_decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates cut into ten equal-frequency bins, closed on the right; fails on repeated edges."""
    df = _dated(spark, data_dir)
    return numeric.quantile_bins(df, F.unix_date("date"), 10, exact=True)


def approx_date_decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates cut into ten roughly equal-frequency bins from approximate inner edges."""
    df = _dated(spark, data_dir)
    return numeric.quantile_bins(df, F.unix_date("date"), 10, exact=False)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the numeric columns."""
    return numeric.column_stats(accidents(spark, data_dir), STAT_COLUMNS)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the numeric columns."""
    return numeric.approx_quantiles(accidents(spark, data_dir), STAT_COLUMNS, QUANTILE_LEVELS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed date, ISO week, month and weekend flag of each row."""
    df = accidents(spark, data_dir).select(*ROW_ID, parse_date_dayfirst("date").alias("date"), "day_of_week")
    return df.select(
        *ROW_ID,
        "date",
        iso_week("date").alias("week_number"),
        month_of_year("date").alias("month"),
        is_weekend("day_of_week").alias("isweekend"),
    )


def time_of_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and small-hours flag of each row from its time text."""
    df = accidents(spark, data_dir).select(*ROW_ID, "time")
    return df.select(*ROW_ID, "time", hour_of_day("time").alias("hour"), in_time_window("time").alias("ismidnight"))


# Distinct-key estimates below this are recounted exactly.
EXACT_DISTINCT_BELOW = 1_000


def approx_incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct incident keys per district.

    Keys are estimated with HyperLogLog++ (about 1% relative error). Districts whose
    estimate is small are recounted exactly, from distinct (district, key) pairs of those
    districts only, so small counts are exact.
    """
    df = accidents(spark, data_dir).where(F.col("local_authority_district").isNotNull())
    est = stored(df.groupBy("local_authority_district").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("accident_index", 0.01).alias("approx")
    ), "estimates")
    small = est.where(F.col("approx") < EXACT_DISTINCT_BELOW).select("local_authority_district")
    exact = (
        df.join(sized_lookup(small), "local_authority_district", "left_semi")
        .select("local_authority_district", "accident_index")
        .distinct()
        .groupBy("local_authority_district")
        .agg(F.count("*").alias("exact"))
    )
    return est.join(exact, "local_authority_district", "left").select(
        "local_authority_district", "rows", F.coalesce("exact", "approx").cast("long").alias("keys")
    )


# Expected-result SQL (DuckDB) for the jobs above, over views named after the stored tables.
IQR_FENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", p25, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper
FROM (SELECT quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75 FROM accidents)"""
    for c in IQR_COLUMNS
)

IQR_OUTLIERS_SQL = f"WITH f AS ({IQR_FENCES_SQL}) " + " UNION ALL ".join(
    f"""SELECT a.source_file, a.line_no, a.accident_index, '{c}' AS "column", a.{c} AS value,
  CASE WHEN a.{c} > f.upper THEN 'high' ELSE 'low' END AS side
FROM accidents a JOIN f ON f."column" = '{c}' WHERE a.{c} > f.upper OR a.{c} < f.lower"""
    for c in IQR_COLUMNS
)

REPLACE_HIGH_VEHICLE_OUTLIERS_SQL = f"""WITH s AS (SELECT avg(number_of_vehicles) AS m, stddev_samp(number_of_vehicles) AS sd,
  quantile_cont(number_of_vehicles, 0.5) AS med FROM accidents)
SELECT {sql_parts.ROW_ID}, CASE WHEN number_of_vehicles > s.m + 3 * s.sd THEN s.med ELSE CAST(number_of_vehicles AS DOUBLE) END AS number_of_vehicles
FROM accidents, s"""

WINSORIZE_CASUALTIES_SQL = f"""WITH s AS (SELECT quantile_cont(number_of_casualties, 0.1) AS lo, quantile_cont(number_of_casualties, 0.9) AS hi FROM accidents)
SELECT {sql_parts.ROW_ID}, CASE WHEN number_of_casualties < s.lo THEN s.lo WHEN number_of_casualties > s.hi THEN s.hi
  ELSE CAST(number_of_casualties AS DOUBLE) END AS number_of_casualties
FROM accidents, s"""

MINMAX_SCALE_COUNTS_SQL = "WITH s AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALED_COLUMNS
) + f" FROM accidents) SELECT {sql_parts.ROW_ID}, " + ", ".join(
    f"CASE WHEN s.hi_{c} = s.lo_{c} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - s.lo_{c}) / CAST(s.hi_{c} - s.lo_{c} AS DOUBLE) END AS {c}"
    for c in SCALED_COLUMNS
) + " FROM accidents, s"

DATE_DECILE_BINS_SQL = f"""WITH d AS (SELECT {sql_parts.ROW_ID}, {sql_parts.dayfirst('date')} AS date FROM accidents),
e AS (SELECT quantile_cont(CAST(date - DATE '1970-01-01' AS DOUBLE), [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges FROM d),
b AS (SELECT d.*, e.edges, CASE WHEN date IS NOT NULL THEN
  CAST(len(list_filter(e.edges[2:10], lambda x: x < CAST(date - DATE '1970-01-01' AS DOUBLE))) AS INTEGER) END AS bin FROM d, e)
SELECT source_file, line_no, accident_index, date, bin, edges[bin + 1] AS lower, edges[bin + 2] AS upper FROM b"""

COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS n, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
  CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median,
  quantile_cont({c}, 0.75) AS p75 FROM accidents"""
    for c in STAT_COLUMNS
)

CALENDAR_FEATURES_SQL = f"""WITH d AS (SELECT {sql_parts.ROW_ID}, {sql_parts.dayfirst('date')} AS date, day_of_week FROM accidents)
SELECT source_file, line_no, accident_index, date, CAST(weekofyear(date) AS INTEGER) AS week_number, CAST(month(date) AS INTEGER) AS month,
  CASE WHEN day_of_week IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS isweekend
FROM d"""

TIME_OF_DAY_FEATURES_SQL = f"""SELECT {sql_parts.ROW_ID}, time, {sql_parts.hour('time')} AS hour,
  CASE WHEN {sql_parts.minutes('time')} IS NULL THEN NULL WHEN {sql_parts.minutes('time')} > 0 AND {sql_parts.minutes('time')} < 300 THEN 1 ELSE 0 END AS ismidnight
FROM accidents"""
