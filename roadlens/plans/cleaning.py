"""Cleaning jobs over the accident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import AUTHORITY_COLUMNS, LSOA_SENTINEL, MISSING_TEXT, REQUIRED_COLUMNS
from roadlens.operators import cleaning as ops
from roadlens.plans import sql_parts
from roadlens.sources.tables import read_table
from roadlens.plans.common import ROW_ID, accidents
from roadlens.schema import ACCIDENT_FIELDS
from pyspark.sql import types as T

ROAD_COLUMNS = ("first_road_class", "first_road_number", "second_road_class", "second_road_number")


def road_number_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road numbers set by road class: '0' for C and unclassified roads; '-1' and class
    'Not Present' when there is no second road."""
    df = ops.road_number_rules(accidents(spark, data_dir))
    return df.select("source_file", "line_no", *ROAD_COLUMNS)


def lsoa_sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census code with its '-1' sentinel turned into null."""
    df = ops.sentinel_to_null(accidents(spark, data_dir), ["lsoa_of_accident_location"], [LSOA_SENTINEL])
    return df.select(*ROW_ID, "lsoa_of_accident_location")


def recode_junction_control_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junction control values holding missing text marked as '-1', which shields them from
    the later null-making step."""
    df = ops.recode_containing(accidents(spark, data_dir), "junction_control", MISSING_TEXT, "-1")
    return df.select(*ROW_ID, "junction_control")


def null_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string value holding missing text replaced by null, all columns kept."""
    return ops.null_containing(accidents(spark, data_dir), MISSING_TEXT)


def required_present(df: DataFrame, cols=REQUIRED_COLUMNS) -> F.Column:
    """True when none of the columns is null or holds missing text."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] == "string":
            ok = ok & ~F.col(c).contains(MISSING_TEXT)
        cond = cond & ok
    return cond


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that have all seven required fields, unchanged."""
    df = accidents(spark, data_dir)
    return df.where(required_present(df))


def road_number_problems(df: DataFrame) -> DataFrame:
    """Road numbers that are not numbers once the road-number rules ran and missing text is null."""
    fixed = ops.null_containing(ops.road_number_rules(df), MISSING_TEXT, ["first_road_number", "second_road_number"])
    return ops.invalid_numbers(fixed, ["first_road_number", "second_road_number"], keep=ROW_ID)


def validate_road_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road numbers that a strict numeric cast would reject; no rows means the cast succeeds."""
    return road_number_problems(accidents(spark, data_dir))


def validate_road_numbers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`validate_road_numbers`, but fail when any road number is not a number."""
    problems = validate_road_numbers(spark, data_dir)
    bad = problems.limit(5).collect()
    if bad:
        raise ValueError(f"road numbers that are not numbers, for example {[tuple(r) for r in bad]}")
    return problems


def replace_authority_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three authority columns with raw spellings rewritten to canonical names."""
    df = ops.replace_authority_aliases(accidents(spark, data_dir))
    return df.select("source_file", "line_no", *AUTHORITY_COLUMNS)


def district_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the two district fields agree after alias rewriting, with both names when not."""
    df = ops.replace_authority_aliases(accidents(spark, data_dir))
    df = ops.compare_columns(df, "local_authority_ons_district", "local_authority_district")
    return df.select(*ROW_ID, "is_equal", "detail")


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident table's columns that are neither numeric nor boolean, with positions."""
    rows = ops.select_categorical(read_table(spark, data_dir, "accidents"))
    return spark.createDataFrame(rows, "column_name string, position int")


# Expected-result SQL (DuckDB) for the jobs above, over views named after the stored tables.
ROAD_NUMBER_RULES_SQL = f"""SELECT source_file, line_no, first_road_class, first_road_number, second_road_class, second_road_number
FROM ({sql_parts.road_rules()})"""

LSOA_SENTINEL_TO_NULL_SQL = """SELECT source_file, line_no, accident_index,
  CASE WHEN lsoa_of_accident_location = '-1' THEN NULL ELSE lsoa_of_accident_location END AS lsoa_of_accident_location
FROM accidents"""

RECODE_JUNCTION_CONTROL_MISSING_SQL = """SELECT source_file, line_no, accident_index,
  CASE WHEN strpos(junction_control, 'missing') > 0 THEN '-1' ELSE junction_control END AS junction_control
FROM accidents"""

NULL_MISSING_TEXT_SQL = "SELECT " + ", ".join(
    f"{sql_parts.known(c)} AS {c}" if isinstance(t, T.StringType) else c for c, t in ACCIDENT_FIELDS
) + " FROM accidents"

DROP_MISSING_REQUIRED_SQL = f"SELECT {sql_parts.ALL_COLUMNS} FROM accidents WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + ("" if c == "location_easting_osgr" else f" AND strpos({c}, 'missing') = 0") for c in REQUIRED_COLUMNS
)

VALIDATE_ROAD_NUMBERS_SQL = f"""WITH r AS ({sql_parts.road_rules()}),
cells AS (
  SELECT source_file, line_no, accident_index, 'first_road_number' AS "column", {sql_parts.known('first_road_number')} AS value FROM r
  UNION ALL
  SELECT source_file, line_no, accident_index, 'second_road_number' AS "column", {sql_parts.known('second_road_number')} AS value FROM r)
SELECT * FROM cells WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[+-]?[0-9]+([.][0-9]*)?')"""

REPLACE_AUTHORITY_ALIASES_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{sql_parts.alias(c)} AS {c}" for c in AUTHORITY_COLUMNS
) + " FROM accidents"

DISTRICT_MISMATCH_SQL = f"""WITH a AS (SELECT source_file, line_no, accident_index,
  {sql_parts.alias('local_authority_district')} AS d, {sql_parts.alias('local_authority_ons_district')} AS o FROM accidents)
SELECT source_file, line_no, accident_index, (d IS NOT DISTINCT FROM o) AS is_equal,
  CASE WHEN d IS NOT DISTINCT FROM o THEN NULL ELSE o || ' , ' || d END AS detail
FROM a"""

CATEGORICAL_COLUMNS_SQL = """SELECT column_name, CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'accidents'
  AND data_type NOT IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE', 'REAL', 'BOOLEAN')
  AND data_type NOT LIKE 'DECIMAL%'"""
