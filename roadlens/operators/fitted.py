"""Helpers for fit-then-apply steps.

A fitted statistic is either a handful of scalars (one-row aggregate, read back to the
driver as constants) or a small lookup table that is joined back to the facts. Lookup
tables are broadcast only after their row count has been checked; above the limit the
join is left to a shuffle join, so the plan holds however large the lookup grows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import BROADCAST_ROW_LIMIT
from roadlens.session import stored


def scalars(df: DataFrame, exprs: Mapping[str, Column]) -> dict:
    """Evaluate aggregate expressions in one pass and return them as a dict of Python values."""
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict() if row is not None else {k: None for k in exprs}


def sized_lookup(table: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Store a fitted lookup table, count it, and mark it for broadcast when it is small.

    The count is an action on the (already aggregated) lookup, not on the facts.
    """
    table = stored(table, "lookup")
    return F.broadcast(table) if table.count() <= max_rows else table


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a fitted lookup table to the facts, broadcasting it only when its size allows."""
    return facts.join(sized_lookup(table, max_rows), on=on, how=how)


def lit_or_null(value, dtype: str) -> Column:
    """A typed literal, or a typed null when ``value`` is None."""
    return F.lit(value).cast(dtype)
