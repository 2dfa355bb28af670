"""Jobs over repeated deliveries: duplicates, reloaded lines, the current table per key,
corrections between versions, and reports over the current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import DEDUPE_IGNORED, KEY, LOAD_ORDER, MISSING_TEXT
from roadlens.functions.calendar import month_of_year, parse_date_dayfirst
from roadlens.operators import dedupe, merge
from roadlens.operators.cleaning import replace_authority_aliases
from roadlens.operators.components import components
from roadlens.operators.repeats import reduce_repeats
from roadlens.plans import sql_parts
from roadlens.plans.common import ROW_ID, ROWS_PER_SORT, accidents, sort_parts
from roadlens.schema import ACCIDENT_COLUMNS
from roadlens.session import new_work_path, stored


def _subset(df: DataFrame) -> list[str]:
    return dedupe.compare_subset(df, DEDUPE_IGNORED)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every duplicate group, with the group's size."""
    df = accidents(spark, data_dir)
    return dedupe.duplicate_rows(df, _subset(df), keep=ROW_ID)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of rows that duplicate an earlier row."""
    df = accidents(spark, data_dir)
    return dedupe.duplicate_count(df, _subset(df))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident table with each duplicate group reduced to its first delivered row."""
    df = accidents(spark, data_dir)
    return dedupe.dedupe_keep_first(df, _subset(df), LOAD_ORDER)


def incidents_under_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different keys whose rows duplicate each other."""
    df = accidents(spark, data_dir)
    return dedupe.key_pairs(df, _subset(df), KEY)


def incidents(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per incident: ``incident_key``, the number of its ``keys``, and ``cols`` of its latest delivered row.

    Keys whose rows duplicate each other, directly or through further keys, are one incident, named
    by its smallest key. All other keys are incidents of their own.
    """
    groups = stored(components(dedupe.key_links(df, _subset(df), KEY), "incidents"), "incident-keys")
    sizes = groups.groupBy("component").agg(F.count("*").alias("_keys"))
    names = groups.join(sizes, "component")

    def latest(rows: DataFrame) -> DataFrame:
        named = rows.join(names, F.col(KEY) == F.col("node"), "left")
        found = named.groupBy(F.coalesce("component", KEY).alias("incident_key")).agg(
            F.coalesce(F.max("_keys"), F.lit(1)).alias("keys"), F.max_by(F.struct(*(F.col(c).alias(c) for c in carried)), F.struct(*LOAD_ORDER)).alias("_row")
        )
        return found.select("incident_key", "keys", "_row.*")

    carried = list(dict.fromkeys([KEY, *LOAD_ORDER, *cols]))
    rows = df.select(F.col(KEY).alias("incident_key"), F.lit(1).cast("long").alias("keys"), *carried)
    return reduce_repeats(rows, [KEY], latest, also=groups.select("node")).select("incident_key", "keys", *cols)


def resolve_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master list of incidents: keys whose rows duplicate each other, directly or through
    further keys, become one, named by its smallest key and holding its latest delivered row."""
    df = accidents(spark, data_dir)
    return incidents(df, df.columns)


def reloaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the load positions that were loaded more than once and the extra rows."""
    return dedupe.reloaded_positions(accidents(spark, data_dir), *LOAD_ORDER)


def current_rows(df: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """The latest delivered row of each key; only ``cols`` of it when they are given."""
    if cols:
        df = df.select(*dict.fromkeys([KEY, *LOAD_ORDER, *cols]))
    return merge.latest_per_key(df, KEY, LOAD_ORDER)


def store_current_table(spark: SparkSession, data_dir: str, path: str, rows_per_file: int = ROWS_PER_SORT) -> DataFrame:
    """Write the current table (one row per accident key) to ``path``, replacing what was
    there, and return it as stored. Rows are clustered by key in the files, so re-running over
    the same deliveries gives the same table. A file holds about ``rows_per_file`` rows."""
    rows = accidents(spark, data_dir)
    current = current_rows(rows)
    current.repartition(sort_parts(rows, rows_per_file), KEY).sortWithinPartitions(KEY).write.mode("overwrite").parquet(path)
    return spark.read.schema(current.schema).parquet(path)


def merge_accident_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery files upserted into one stored table, one row per accident key."""
    return store_current_table(spark, data_dir, new_work_path(spark, "current"))


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-by-field changes between consecutive versions of each resent key."""
    return merge.correction_log(accidents(spark, data_dir), KEY, LOAD_ORDER)


def most_common_year(df: DataFrame) -> int | None:
    """The most common ``accident_year`` (ties to the larger year)."""
    top = (
        df.where(F.col("accident_year").isNotNull())
        .groupBy("accident_year")
        .count()
        .orderBy(F.desc("count"), F.desc("accident_year"))
        .limit(1)
        .collect()
    )
    return top[0]["accident_year"] if top else None


def late_reported_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, its current rows and how many of them date from before the reporting year."""
    cur = current_rows(accidents(spark, data_dir), ["accident_year", "date"]).select(
        "source_file", "accident_year", parse_date_dayfirst("date").alias("_date")
    )
    cur = stored(cur, "current")
    year = most_common_year(cur)
    early = F.year("_date") < F.lit(year) if year is not None else F.lit(False)
    out = cur.groupBy("source_file").agg(
        F.count("*").alias("current"),
        F.count(F.when(early, 1)).alias("early"),
        F.min("_date").alias("earliest_date"),
    )
    return out


def severity_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents and casualties by speed limit and severity, with each severity's share
    of the accidents at that speed limit."""
    cur = current_rows(accidents(spark, data_dir), ["speed_limit", "accident_severity", "number_of_casualties"]).where(
        F.col("speed_limit").isNotNull()
        & F.col("accident_severity").isNotNull()
        & ~F.col("accident_severity").contains(MISSING_TEXT)
    )
    counts = cur.groupBy("speed_limit", "accident_severity").agg(
        F.count("*").alias("accidents"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).cast("long").alias("casualties"),
    )
    total = F.sum("accidents").over(Window.partitionBy("speed_limit"))
    return counts.withColumn("share", F.col("accidents") / total)


def casualty_rate_by_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents, casualties and casualties per accident by first road class and
    urban or rural area; rows with either value null or missing are left out."""
    cur = current_rows(accidents(spark, data_dir), ["first_road_class", "urban_or_rural_area", "number_of_casualties"])
    keep = cur.where(
        F.col("first_road_class").isNotNull()
        & F.col("urban_or_rural_area").isNotNull()
        & ~F.col("first_road_class").contains(MISSING_TEXT)
        & ~F.col("urban_or_rural_area").contains(MISSING_TEXT)
    )
    out = keep.groupBy("first_road_class", "urban_or_rural_area").agg(
        F.count("*").alias("accidents"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).cast("long").alias("casualties"),
    )
    return out.withColumn("casualties_per_accident", F.col("casualties") / F.col("accidents"))


CONDITION_COLUMNS = ("light_conditions", "weather_conditions", "road_surface_conditions")


def casualties_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents, casualties and casualties per accident for each combination of light,
    weather and surface conditions; rows with any of them null or missing are left out."""
    cur = current_rows(accidents(spark, data_dir), [*CONDITION_COLUMNS, "number_of_casualties"])
    known = F.lit(True)
    for c in CONDITION_COLUMNS:
        known = known & F.col(c).isNotNull() & ~F.col(c).contains(MISSING_TEXT)
    out = cur.where(known).groupBy(*CONDITION_COLUMNS).agg(
        F.count("*").alias("accidents"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).cast("long").alias("casualties"),
    )
    return out.withColumn("casualties_per_accident", F.col("casualties") / F.col("accidents"))


def monthly_severity_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents and casualties by district, month and severity."""
    wanted = ["local_authority_district", "date", "accident_severity", "number_of_casualties"]
    cur = replace_authority_aliases(current_rows(accidents(spark, data_dir), wanted))
    cols = {
        "local_authority_district": F.col("local_authority_district"),
        "month": month_of_year(parse_date_dayfirst("date")),
        "accident_severity": F.col("accident_severity"),
    }
    keep = cur.select(*[c.alias(n) for n, c in cols.items()], "number_of_casualties").where(
        F.col("local_authority_district").isNotNull()
        & F.col("accident_severity").isNotNull()
        & F.col("month").isNotNull()
        & ~F.col("local_authority_district").contains(MISSING_TEXT)
        & ~F.col("accident_severity").contains(MISSING_TEXT)
    )
    return keep.groupBy(*cols).agg(
        F.count("*").alias("accidents"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).cast("long").alias("casualties"),
    )


# Expected-result SQL (DuckDB) for the jobs above, over views named after the stored tables.
DUPLICATE_ROWS_SQL = f"""SELECT source_file, line_no, accident_index, group_size FROM (
  SELECT source_file, line_no, accident_index, count(*) OVER (PARTITION BY {sql_parts.SUBSET}) AS group_size FROM accidents)
WHERE group_size > 1"""

DUPLICATE_COUNT_SQL = f"""SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM accidents GROUP BY {sql_parts.SUBSET})"""

DEDUPE_KEEP_FIRST_SQL = f"""SELECT {sql_parts.ALL_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {sql_parts.SUBSET} ORDER BY source_file, line_no) AS r FROM accidents)
WHERE r = 1"""

INCIDENTS_UNDER_TWO_KEYS_SQL = f"""WITH g AS (SELECT DISTINCT dense_rank() OVER (ORDER BY {sql_parts.SUBSET}) AS gid, accident_index FROM accidents)
SELECT DISTINCT a.accident_index AS key_a, b.accident_index AS key_b
FROM g a JOIN g b ON a.gid = b.gid AND a.accident_index < b.accident_index"""

RESOLVE_INCIDENTS_SQL = f"""WITH RECURSIVE g AS (SELECT DISTINCT dense_rank() OVER (ORDER BY {sql_parts.SUBSET}) AS gid, accident_index AS k FROM accidents),
l AS (SELECT DISTINCT a.k AS a, b.k AS b FROM g a JOIN g b ON a.gid = b.gid),
r(k, m) AS (SELECT a, b FROM l UNION SELECT r.k, l.b FROM r JOIN l ON r.m = l.a),
c AS (SELECT k, min(m) AS incident_key FROM r GROUP BY k),
n AS (SELECT incident_key, count(*) AS keys FROM c GROUP BY incident_key)
SELECT incident_key, keys, {sql_parts.ALL_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_key ORDER BY source_file DESC, line_no DESC) AS r
  FROM accidents JOIN c ON accident_index = c.k JOIN n USING (incident_key))
WHERE r = 1"""

RELOADED_LINES_SQL = """SELECT source_file, count(*) AS positions, sum(n - 1) AS extra_rows FROM (
  SELECT source_file, line_no, count(*) AS n FROM accidents GROUP BY source_file, line_no HAVING count(*) > 1)
GROUP BY source_file"""

_CURRENT_SQL = f"""SELECT {sql_parts.ALL_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY accident_index ORDER BY source_file DESC, line_no DESC) AS r FROM accidents)
WHERE r = 1"""

MERGE_ACCIDENT_BATCHES_SQL = _CURRENT_SQL


def _correction_log_sql() -> str:
    compare = [c for c in ACCIDENT_COLUMNS if c not in ("accident_index", "source_file", "line_no")]
    lags = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in compare)
    parts = " UNION ALL ".join(
        f"""SELECT accident_index, '{c}' AS "column", CAST(old_{c} AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value,
  old_source_file, old_line_no, source_file AS new_source_file, line_no AS new_line_no
FROM v WHERE r > 1 AND {c} IS DISTINCT FROM old_{c}"""
        for c in compare
    )
    return f"""WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accident_index, source_file, line_no) AS k FROM accidents) WHERE k = 1),
v AS (SELECT *, {lags}, lag(source_file) OVER w AS old_source_file, lag(line_no) OVER w AS old_line_no,
  row_number() OVER w AS r FROM d WINDOW w AS (PARTITION BY accident_index ORDER BY source_file, line_no))
{parts}"""


CORRECTION_LOG_SQL = _correction_log_sql()

LATE_REPORTED_INCIDENTS_SQL = f"""WITH c AS ({_CURRENT_SQL}),
y AS (SELECT accident_year FROM c WHERE accident_year IS NOT NULL GROUP BY accident_year ORDER BY count(*) DESC, accident_year DESC LIMIT 1),
p AS (SELECT source_file, {sql_parts.dayfirst('date')} AS d FROM c)
SELECT source_file, count(*) AS current, count(CASE WHEN year(d) < (SELECT accident_year FROM y) THEN 1 END) AS early, min(d) AS earliest_date
FROM p GROUP BY source_file"""

MONTHLY_SEVERITY_BY_DISTRICT_SQL = f"""WITH c AS ({_CURRENT_SQL}),
p AS (SELECT {sql_parts.alias('local_authority_district')} AS local_authority_district,
  CAST(month({sql_parts.dayfirst('date')}) AS INTEGER) AS month, accident_severity, number_of_casualties FROM c)
SELECT local_authority_district, month, accident_severity, count(*) AS accidents,
  CAST(coalesce(sum(number_of_casualties), 0) AS BIGINT) AS casualties
FROM p WHERE local_authority_district IS NOT NULL AND month IS NOT NULL AND accident_severity IS NOT NULL
  AND strpos(local_authority_district, 'missing') = 0 AND strpos(accident_severity, 'missing') = 0
GROUP BY local_authority_district, month, accident_severity"""

SEVERITY_BY_SPEED_LIMIT_SQL = f"""WITH c AS ({_CURRENT_SQL}),
g AS (SELECT speed_limit, accident_severity, count(*) AS accidents, CAST(coalesce(sum(number_of_casualties), 0) AS BIGINT) AS casualties
  FROM c WHERE speed_limit IS NOT NULL AND accident_severity IS NOT NULL AND strpos(accident_severity, 'missing') = 0
  GROUP BY speed_limit, accident_severity)
SELECT *, accidents / sum(accidents) OVER (PARTITION BY speed_limit) AS share FROM g"""

CASUALTY_RATE_BY_ROAD_CLASS_SQL = f"""WITH c AS ({_CURRENT_SQL})
SELECT first_road_class, urban_or_rural_area, count(*) AS accidents,
  CAST(coalesce(sum(number_of_casualties), 0) AS BIGINT) AS casualties,
  CAST(coalesce(sum(number_of_casualties), 0) AS DOUBLE) / count(*) AS casualties_per_accident
FROM c WHERE first_road_class IS NOT NULL AND urban_or_rural_area IS NOT NULL
  AND strpos(first_road_class, 'missing') = 0 AND strpos(urban_or_rural_area, 'missing') = 0
GROUP BY first_road_class, urban_or_rural_area"""

CASUALTIES_BY_CONDITIONS_SQL = f"""WITH c AS ({_CURRENT_SQL})
SELECT light_conditions, weather_conditions, road_surface_conditions, count(*) AS accidents,
  CAST(coalesce(sum(number_of_casualties), 0) AS BIGINT) AS casualties,
  CAST(coalesce(sum(number_of_casualties), 0) AS DOUBLE) / count(*) AS casualties_per_accident
FROM c WHERE light_conditions IS NOT NULL AND weather_conditions IS NOT NULL AND road_surface_conditions IS NOT NULL
  AND strpos(light_conditions, 'missing') = 0 AND strpos(weather_conditions, 'missing') = 0
  AND strpos(road_surface_conditions, 'missing') = 0
GROUP BY light_conditions, weather_conditions, road_surface_conditions"""
