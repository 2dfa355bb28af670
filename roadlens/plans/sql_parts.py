"""Pieces of DuckDB SQL shared by the expected-result queries that sit beside the jobs.

Each job that SQL can state has a ``*_SQL`` constant in its module: a query over views
named after the stored tables, used by the tests to check the Spark job.
"""

from roadlens.config import AUTHORITY_ALIASES, DEDUPE_IGNORED
from roadlens.schema import ACCIDENT_COLUMNS

ROW_ID = "source_file, line_no, accident_index"
ALL_COLUMNS = ", ".join(ACCIDENT_COLUMNS)
SUBSET = ", ".join(c for c in ACCIDENT_COLUMNS if c not in DEDUPE_IGNORED)


def known(c: str) -> str:
    """The value, null when it holds missing text."""
    return f"(CASE WHEN strpos({c}, 'missing') > 0 THEN NULL ELSE {c} END)"


def alias(c: str) -> str:
    """The authority alias rewriting of a column."""
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in AUTHORITY_ALIASES.items())
    return f"(CASE {whens} ELSE {c} END)"


def dayfirst(c: str) -> str:
    """Day-first date parse, null when malformed."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)"


def hour(c: str) -> str:
    """Hour of H:MM / HH:MM text, null when malformed."""
    return f"(CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(split_part({c}, ':', 1) AS INTEGER) END)"


def minutes(c: str) -> str:
    """Minutes since midnight of H:MM / HH:MM text."""
    return f"(CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(split_part({c}, ':', 1) AS INTEGER) * 60 + CAST(split_part({c}, ':', 2) AS INTEGER) END)"


def road_rules(source: str = "accidents") -> str:
    """The accident rows with the road-number rules applied."""
    others = ", ".join(c for c in ACCIDENT_COLUMNS if c not in ("first_road_number", "second_road_class", "second_road_number"))
    return f"""SELECT {others},
  CASE WHEN first_road_class IN ('C', 'Unclassified') THEN '0' ELSE first_road_number END AS first_road_number,
  CASE WHEN second_road_class = '-1' THEN 'Not Present' ELSE second_road_class END AS second_road_class,
  CASE WHEN second_road_class = '-1' THEN '-1' WHEN second_road_class IN ('C', 'Unclassified') THEN '0' ELSE second_road_number END AS second_road_number
FROM {source}"""


def mode_table(source: str, col: str, by: str) -> str:
    """Per non-null group: the most frequent non-null value, ties to the smallest."""
    return f"""SELECT {by} AS g, {col} AS mode, n FROM (
  SELECT {by}, {col}, count(*) AS n, row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, {col}) AS r
  FROM {source} WHERE {by} IS NOT NULL AND {col} IS NOT NULL GROUP BY {by}, {col}) WHERE r = 1"""


def scalar_mode(source: str, col: str, where: str = "TRUE") -> str:
    """The most frequent non-null value of a column, ties to the smallest."""
    return f"(SELECT {col} FROM {source} WHERE {col} IS NOT NULL AND {where} GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"
