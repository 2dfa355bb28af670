"""Imputation: constants, modes, group modes and means.

Modes ignore nulls, count every row, and break ties by the smallest value. Group modes are
computed as two aggregations (count per group and value, then the best value per group);
both combine map-side, so a group that holds a large share of the rows does not end up
in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.fitted import lit_or_null, lookup_join, scalars


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of each column with a constant."""
    return df.na.fill(dict(values))


def mode_value(df: DataFrame, col: str, where: Column | None = None):
    """The most frequent non-null value of ``col`` (ties to the smallest), or None."""
    rows = df if where is None else df.where(where)
    top = (
        rows.where(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(1)
        .collect()
    )
    return top[0][col] if top else None


def mode_values(df: DataFrame, exprs: Mapping[str, Column]) -> dict:
    """Modes of several expressions of one type in one job: {name: mode or None}.

    A row contributes to a mode where its expression is not null, so a filtered mode is
    ``when(condition, column)``.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), e.alias("label")) for k, e in exprs.items()]))
    counts = df.select(cells.alias("_c")).select("_c.*").where(F.col("label").isNotNull()).groupBy("feature", "label").count()
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("label"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).collect()
    found = {r["feature"]: r["label"] for r in top}
    return {k: found.get(k) for k in exprs}


def fill_mode(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls of ``col`` with its overall mode."""
    value = mode_value(df, col)
    if value is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), lit_or_null(value, dict(df.dtypes)[col])))


def fill_filtered_mode(df: DataFrame, col: str, where: Column) -> DataFrame:
    """Learn the mode of ``col`` from the rows where ``where`` holds, then fill every null row."""
    value = mode_value(df, col, where)
    if value is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), lit_or_null(value, dict(df.dtypes)[col])))


def group_mode(df: DataFrame, col: str, by: str) -> DataFrame:
    """Most frequent non-null ``col`` per non-null ``by``: columns ``by``, ``mode``, ``count``."""
    pair_counts = df.where(F.col(col).isNotNull() & F.col(by).isNotNull()).groupBy(by, col).count()
    return pair_counts.groupBy(by).agg(
        F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).alias("mode"),
        F.max("count").alias("count"),
    )


def fill_group_mode(df: DataFrame, col: str, by: str, default: object | None = None) -> DataFrame:
    """Fill nulls of ``col`` with the mode of its ``by`` group.

    A null key stays unfilled. A group with no non-null value stays null, or takes
    ``default`` when one is given.
    """
    modes = group_mode(df, col, by).select(F.col(by), F.col("mode").alias("_fill"))
    joined = lookup_join(df, modes, on=by, how="left")
    fill = F.col("_fill")
    if default is not None:
        fill = F.coalesce(fill, F.when(F.col(by).isNotNull(), F.lit(default)))
    return joined.withColumn(col, F.coalesce(F.col(col), fill)).drop("_fill").select(*df.columns)


def fill_mean(df: DataFrame, col: str, truncate: bool = True) -> DataFrame:
    """Fill nulls of ``col`` with its mean over the non-null rows, truncated toward zero."""
    mean = scalars(df, {"m": F.avg(col)})["m"]
    if mean is None:
        return df
    value = F.lit(mean).cast("long") if truncate else F.lit(mean)
    return df.withColumn(col, F.coalesce(F.col(col), value.cast(dict(df.dtypes)[col])))
