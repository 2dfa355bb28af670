"""Jobs that fill unknown values. Missing text counts as null in every column a job uses;
modes count every row and break ties by the smallest value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import LSOA_DEFAULT, LSOA_SENTINEL
from roadlens.operators import cleaning, impute
from roadlens.plans import sql_parts
from roadlens.plans.common import ROW_ID, accidents, missing_as_null


def _used(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    """The row id and the used columns, missing text in string columns made null."""
    df = accidents(spark, data_dir).select(*ROW_ID, *cols)
    types = dict(df.dtypes)
    return missing_as_null(df, [c for c in cols if types[c] == "string"])


def fill_police_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown police attendance filled with 'No'."""
    col = "did_police_officer_attend_scene_of_accident"
    return impute.fill_constant(_used(spark, data_dir, [col]), {col: "No"}).select(*ROW_ID, col)


def fill_crossing_control_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown pedestrian crossing control filled with the column's overall mode."""
    col = "pedestrian_crossing_human_control"
    return impute.fill_mode(_used(spark, data_dir, [col]), col).select(*ROW_ID, col)


def fill_junction_detail_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown junction detail filled with its mode among rows with no second road."""
    df = _used(spark, data_dir, ["junction_detail", "second_road_class", "second_road_number", "first_road_class", "first_road_number"])
    df = cleaning.road_number_rules(df)
    out = impute.fill_filtered_mode(df, "junction_detail", F.col("second_road_number") == "-1")
    return out.select(*ROW_ID, "junction_detail")


def fill_road_type_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown road type filled with the mode of its first road class."""
    df = _used(spark, data_dir, ["first_road_class", "road_type"])
    return impute.fill_group_mode(df, "road_type", "first_road_class").select(*ROW_ID, "first_road_class", "road_type")


def fill_trunk_flag_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown trunk road flag filled with the mode of its speed limit."""
    df = _used(spark, data_dir, ["speed_limit", "trunk_road_flag"])
    return impute.fill_group_mode(df, "trunk_road_flag", "speed_limit").select(*ROW_ID, "speed_limit", "trunk_road_flag")


def fill_weather_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown weather filled with the mode of its road surface condition."""
    df = _used(spark, data_dir, ["road_surface_conditions", "weather_conditions"])
    out = impute.fill_group_mode(df, "weather_conditions", "road_surface_conditions")
    return out.select(*ROW_ID, "road_surface_conditions", "weather_conditions")


def fill_facilities_by_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown crossing facilities filled with the mode for the crossing control, after the
    control itself is filled with its overall mode."""
    key, col = "pedestrian_crossing_human_control", "pedestrian_crossing_physical_facilities"
    df = impute.fill_mode(_used(spark, data_dir, [key, col]), key)
    return impute.fill_group_mode(df, col, key).select(*ROW_ID, key, col)


def fill_lsoa_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown census codes filled with the district's mode, or 'Not Available' when the
    district has no known code."""
    key, col = "local_authority_district", "lsoa_of_accident_location"
    df = cleaning.sentinel_to_null(_used(spark, data_dir, [key, col]), [col], [LSOA_SENTINEL])
    return impute.fill_group_mode(df, col, key, default=LSOA_DEFAULT).select(*ROW_ID, key, col)


# Expected-result SQL (DuckDB) for the jobs above, over views named after the stored tables.
def _known_view(cols) -> str:
    return "SELECT source_file, line_no, accident_index, " + ", ".join(
        f"{sql_parts.known(c)} AS {c}" if c != "speed_limit" else c for c in cols
    ) + " FROM accidents"


FILL_POLICE_ATTENDANCE_SQL = f"""SELECT source_file, line_no, accident_index,
  coalesce(did_police_officer_attend_scene_of_accident, 'No') AS did_police_officer_attend_scene_of_accident
FROM ({_known_view(['did_police_officer_attend_scene_of_accident'])})"""

FILL_CROSSING_CONTROL_MODE_SQL = f"""WITH k AS ({_known_view(['pedestrian_crossing_human_control'])})
SELECT source_file, line_no, accident_index,
  coalesce(pedestrian_crossing_human_control, {sql_parts.scalar_mode('k', 'pedestrian_crossing_human_control')}) AS pedestrian_crossing_human_control
FROM k"""

FILL_JUNCTION_DETAIL_MODE_SQL = f"""WITH k AS (SELECT source_file, line_no, accident_index, {sql_parts.known('junction_detail')} AS junction_detail,
  CASE WHEN second_road_class = '-1' THEN '-1' WHEN second_road_class IN ('C', 'Unclassified') THEN '0' ELSE {sql_parts.known('second_road_number')} END AS second_road_number
  FROM accidents)
SELECT source_file, line_no, accident_index,
  coalesce(junction_detail, {sql_parts.scalar_mode('k', 'junction_detail', "second_road_number = '-1'")}) AS junction_detail
FROM k"""


def _group_fill_sql(col: str, by: str, default: str | None = None, sentinel: bool = False) -> str:
    value = f"CASE WHEN {col} = '-1' THEN NULL ELSE {col} END" if sentinel else col
    fill = "m.mode" if default is None else f"coalesce(m.mode, CASE WHEN k.{by} IS NOT NULL THEN '{default}' END)"
    return f"""WITH k0 AS ({_known_view([by, col])}),
k AS (SELECT source_file, line_no, accident_index, {by}, {value} AS {col} FROM k0),
m AS ({sql_parts.mode_table('k', col, by)})
SELECT k.source_file, k.line_no, k.accident_index, k.{by}, coalesce(k.{col}, {fill}) AS {col}
FROM k LEFT JOIN m ON k.{by} = m.g"""


FILL_ROAD_TYPE_BY_CLASS_SQL = _group_fill_sql("road_type", "first_road_class")
FILL_TRUNK_FLAG_BY_SPEED_SQL = _group_fill_sql("trunk_road_flag", "speed_limit")
FILL_WEATHER_BY_SURFACE_SQL = _group_fill_sql("weather_conditions", "road_surface_conditions")
FILL_LSOA_BY_DISTRICT_SQL = _group_fill_sql("lsoa_of_accident_location", "local_authority_district", "Not Available", sentinel=True)

FILL_FACILITIES_BY_CONTROL_SQL = f"""WITH k0 AS ({_known_view(['pedestrian_crossing_human_control', 'pedestrian_crossing_physical_facilities'])}),
k AS (SELECT source_file, line_no, accident_index,
  coalesce(pedestrian_crossing_human_control, {sql_parts.scalar_mode('k0', 'pedestrian_crossing_human_control')}) AS pedestrian_crossing_human_control,
  pedestrian_crossing_physical_facilities FROM k0),
m AS ({sql_parts.mode_table('k', 'pedestrian_crossing_physical_facilities', 'pedestrian_crossing_human_control')})
SELECT k.source_file, k.line_no, k.accident_index, k.pedestrian_crossing_human_control,
  coalesce(k.pedestrian_crossing_physical_facilities, m.mode) AS pedestrian_crossing_physical_facilities
FROM k LEFT JOIN m ON k.pedestrian_crossing_human_control = m.g"""
