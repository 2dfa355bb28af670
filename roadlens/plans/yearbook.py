"""Tables of the yearly statistics: all subtotals, public holidays, and the areas with most accidents."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import LSOA_SENTINEL, MISSING_TEXT, PUBLIC_HOLIDAYS
from roadlens.functions.calendar import month_of_year, parse_date_dayfirst
from roadlens.operators.cleaning import replace_authority_aliases
from roadlens.plans import batches, sql_parts
from roadlens.plans.common import accidents, missing_as_null
from roadlens.session import stored

DISTRICT, SEVERITY, AREA = "local_authority_district", "accident_severity", "lsoa_of_accident_location"
# Areas that a delivery's summary follows. There are fewer census codes than that, so counts are
# exact; with more codes an area's count would be off by at most 0.003 % of the rows.
FOLLOWED_AREAS = 100_000
TOP_AREAS = 10


def accidents_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents and casualties by district, month and severity, with every subtotal and the grand total.

    ``all_districts``, ``all_months`` and ``all_severities`` mark what a row totals over; a null
    beside false is an unknown value. Rows are first summed up by all three columns, so that only
    these sums are repeated for the subtotals.
    """
    rows = batches.current_rows(accidents(spark, data_dir), [DISTRICT, SEVERITY, "date", "number_of_casualties"])
    rows = missing_as_null(replace_authority_aliases(rows), [DISTRICT, SEVERITY])
    sums = rows.groupBy(DISTRICT, month_of_year(parse_date_dayfirst("date")).alias("month"), SEVERITY).agg(
        F.count("*").alias("accidents"), F.coalesce(F.sum("number_of_casualties"), F.lit(0)).alias("casualties")
    )
    by = {"all_districts": DISTRICT, "all_months": "month", "all_severities": SEVERITY}
    over = [(F.grouping(c) == 1).alias(name) for name, c in by.items()]
    return sums.cube(*by.values()).agg(*over, F.sum("accidents").alias("accidents"), F.sum("casualties").alias("casualties")).select(
        *by, *by.values(), "accidents", "casualties"
    )


def comparison_days(day: dt.date, holidays: Mapping[dt.date, str]) -> list[dt.date]:
    """The same weekday up to four weeks before and after, within the year and without holidays."""
    days = [day + dt.timedelta(weeks=w) for w in range(-4, 5)]
    return [d for d in days if d.year == day.year and d not in holidays]


def holiday_effect(spark: SparkSession, data_dir: str, holidays: Mapping[dt.date, str] = PUBLIC_HOLIDAYS) -> DataFrame:
    """Each police force's current accidents on public holidays against its usual number for that weekday.

    One pass counts the accidents of every holiday and of its comparison days. ``ratio`` is null
    where there usually are none.
    """
    rows = batches.current_rows(accidents(spark, data_dir), ["police_force", "date"]).where("police_force is not null")
    rows = rows.select("police_force", parse_date_dayfirst("date").alias("day"))
    counts, cells = [], []
    for i, (day, name) in enumerate(holidays.items()):
        usual = comparison_days(day, holidays)
        counts += [F.count_if(F.col("day") == day).alias(f"on{i}"), F.count_if(F.col("day").isin(usual)).alias(f"usual{i}")]
        mean = F.col(f"usual{i}") / F.lit(len(usual)) if usual else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(name).alias("holiday"), F.lit(day).alias("date"), F.col(f"on{i}").alias("accidents"), mean.alias("usual")))
    found = rows.groupBy("police_force").agg(*counts).select("police_force", F.inline(F.array(*cells)))
    return found.withColumn("ratio", F.when(F.col("usual") > 0, F.col("accidents") / F.col("usual")))


def summarise_areas(df: DataFrame) -> DataFrame:
    """One row per delivery file: ``areas``, a mergeable summary of its commonest census codes, and its ``rows`` with a code."""
    known = F.when((F.col(AREA) != LSOA_SENTINEL) & ~F.col(AREA).contains(MISSING_TEXT), F.col(AREA))
    rows = df.select("source_file", known.alias("area"))
    return rows.groupBy("source_file").agg(F.expr(f"approx_top_k_accumulate(area, {FOLLOWED_AREAS})").alias("areas"), F.count("area").alias("rows"))


def areas_after_each_delivery(summaries: DataFrame, top: int = TOP_AREAS) -> DataFrame:
    """The areas with most accidents after each delivery, from the deliveries' summaries alone.

    A running merge adds one summary per file, so a new delivery only needs its own.
    """
    upto = "OVER (ORDER BY source_file ROWS UNBOUNDED PRECEDING)"
    merged = summaries.select("source_file", F.expr(f"approx_top_k_combine(areas, {FOLLOWED_AREAS}) {upto}").alias("areas"), F.expr(f"sum(rows) {upto}").alias("rows"))
    counts = F.inline(F.expr(f"approx_top_k_estimate(areas, {FOLLOWED_AREAS})")).alias("area", "accidents")
    ranks = Window.partitionBy("source_file").orderBy(F.desc("accidents"), "area")
    ranked = merged.select("source_file", "rows", counts).where("area is not null").withColumn("rank", F.row_number().over(ranks))
    return ranked.where(F.col("rank") <= top).select("source_file", "rank", "area", "accidents", "rows")


def common_census_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each delivery file, the ten small areas with most accident reports so far."""
    return areas_after_each_delivery(stored(summarise_areas(accidents(spark, data_dir)), "areas"))


# Expected-result SQL (DuckDB) for the jobs above, over views named after the stored tables.
ACCIDENTS_WITH_SUBTOTALS_SQL = f"""WITH c AS (SELECT {sql_parts.alias(DISTRICT)} AS d, CAST(month({sql_parts.dayfirst('date')}) AS INTEGER) AS month,
  {sql_parts.known(SEVERITY)} AS accident_severity, number_of_casualties FROM ({batches.MERGE_ACCIDENT_BATCHES_SQL})),
k AS (SELECT {sql_parts.known('d')} AS local_authority_district, month, accident_severity, number_of_casualties FROM c)
SELECT grouping(local_authority_district) = 1 AS all_districts, grouping(month) = 1 AS all_months, grouping(accident_severity) = 1 AS all_severities,
  local_authority_district, month, accident_severity, count(*) AS accidents, CAST(coalesce(sum(number_of_casualties), 0) AS BIGINT) AS casualties
FROM k GROUP BY CUBE (local_authority_district, month, accident_severity)"""

_HOLIDAYS = ", ".join(f"('{name}', DATE '{day}')" for day, name in PUBLIC_HOLIDAYS.items())

HOLIDAY_EFFECT_SQL = f"""WITH h(holiday, date) AS (VALUES {_HOLIDAYS}),
c AS (SELECT police_force, {sql_parts.dayfirst('date')} AS day FROM ({batches.MERGE_ACCIDENT_BATCHES_SQL}) WHERE police_force IS NOT NULL),
w AS (SELECT holiday, CAST(date + CAST(7 * w AS INTEGER) AS DATE) AS day FROM h, range(-4, 5) AS r(w)),
u AS (SELECT * FROM w WHERE year(day) = 2000 AND day NOT IN (SELECT date FROM h)),
f AS (SELECT DISTINCT police_force FROM c),
n AS (SELECT police_force, holiday, date, (SELECT count(*) FROM c WHERE c.police_force = f.police_force AND c.day = h.date) AS accidents,
  (SELECT count(*) FROM c JOIN u USING (day) WHERE c.police_force = f.police_force AND u.holiday = h.holiday) / (SELECT count(*) FROM u WHERE u.holiday = h.holiday) AS usual FROM f, h)
SELECT *, CASE WHEN usual > 0 THEN accidents / usual END AS ratio FROM n"""

COMMON_CENSUS_AREAS_SQL = f"""WITH k AS (SELECT source_file, {AREA} AS area, count(*) AS n FROM accidents
  WHERE {AREA} <> '-1' AND strpos({AREA}, 'missing') = 0 GROUP BY source_file, area),
t AS (SELECT f.source_file, area, CAST(sum(n) AS BIGINT) AS accidents FROM (SELECT DISTINCT source_file FROM accidents) f JOIN k ON k.source_file <= f.source_file GROUP BY f.source_file, area),
r AS (SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY accidents DESC, area) AS INTEGER) AS rank, area, accidents,
  CAST(sum(accidents) OVER (PARTITION BY source_file) AS BIGINT) AS rows FROM t)
SELECT * FROM r WHERE rank <= {TOP_AREAS}"""
