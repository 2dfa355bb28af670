"""Categorical encoding: code dictionaries, label codes, indicators and decoding.

A dictionary is a DataFrame ``(feature, code, label)``: the distinct non-null labels of
each feature numbered from 0 in ascending code-point order, the same order as
``StringIndexer(stringOrderType="alphabetAsc")``. Building it unpivots the columns and
de-duplicates labels map-side, so only distinct labels are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import BROADCAST_ROW_LIMIT
from roadlens.operators.fitted import sized_lookup


def unpivot_labels(df: DataFrame, cols: Iterable[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., feature, label)`` of the given string columns, nulls dropped."""
    cols = list(cols)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("label")) for c in cols]))
    return (
        df.select(*keep, cells.alias("_c"))
        .select(*keep, "_c.feature", "_c.label")
        .where(F.col("label").isNotNull())
    )


def label_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows per (feature, label) over the given columns, nulls dropped; combined map-side."""
    return unpivot_labels(df, cols).groupBy("feature", "label").count()


def dictionary_from_counts(counts: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Code dictionaries from a :func:`label_counts` table, optionally for some features only."""
    if cols is not None:
        counts = counts.where(F.col("feature").isin(*list(cols)))
    w = Window.partitionBy("feature").orderBy("label")
    return counts.select("feature", (F.row_number().over(w) - 1).cast("int").alias("code"), "label")


def indicator_labels(counts: DataFrame, top_k: int | None = None) -> DataFrame:
    """The labels that get an indicator, as ``(feature, label)``, from a :func:`label_counts` table:
    all of them, or the ``top_k`` commonest of each feature (ties by label)."""
    if top_k is None:
        return counts.select("feature", "label")
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("label"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_k).select("feature", "label")


def build_dictionary(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Number each column's distinct non-null labels from 0 in ascending order."""
    labels = unpivot_labels(df, cols).distinct()
    w = Window.partitionBy("feature").orderBy("label")
    return labels.select("feature", (F.row_number().over(w) - 1).cast("int").alias("code"), "label")


def label_encode(df: DataFrame, cols: Iterable[str], dicts: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Replace each column by its dictionary code; null labels and unknown labels give null.

    Each column is a left join to its slice of the dictionary, broadcast when the dictionary
    is small enough.
    """
    out = df
    dicts = sized_lookup(dicts, max_rows)
    for c in cols:
        lookup = dicts.where(F.col("feature") == c).select(F.col("label").alias(c), F.col("code").alias("_code"))
        out = out.join(lookup, on=c, how="left").withColumn(c, F.col("_code")).drop("_code")
    return out.select(*df.columns)


def decode(df: DataFrame, col: str, dicts: DataFrame, feature: str | None = None, code_col: str = "code") -> DataFrame:
    """Turn codes in ``col`` back into labels by an inner join; unknown and null codes drop out.

    The input code column is kept as ``code_col``.
    """
    feature = feature or col
    lookup = dicts.where(F.col("feature") == feature).select(F.col("code").alias(code_col), F.col("label").alias(col))
    coded = df.withColumnRenamed(col, code_col)
    return coded.join(sized_lookup(lookup), on=code_col, how="inner")


def indicators(labels: Iterable[str], top: dict[str, list[str]]) -> Column:
    """The names ``<column>_<label>`` of a row's indicators that are 1, sorted.

    ``labels`` are columns with an indicator for every label, ``top`` those with an indicator
    for some labels only.
    """
    name = lambda c: F.concat(F.lit(f"{c}_"), F.col(c))
    names = [name(c) for c in labels] + [F.when(F.col(c).isin(*found), name(c)) for c, found in top.items()]
    return F.sort_array(F.filter(F.array(*names), lambda x: x.isNotNull()))


def one_hot_long(df: DataFrame, cols: Iterable[str], labels: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per input row and indicator of ``cols``: ``(keep..., indicator, value)``.

    The columns' values are joined with the table of labels on the column's name, so the number
    of labels has no limit.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("_value")) for c in cols]))
    long = df.select(*keep, cells.alias("_c")).select(*keep, "_c.*").join(sized_lookup(labels), "feature")
    value = F.coalesce((F.col("_value") == F.col("label")).cast("int"), F.lit(0))
    return long.select(*keep, F.concat("feature", F.lit("_"), "label").alias("indicator"), value.alias("value"))


def stack_lookups(dicts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Wide lookup: ``feature``, ``code`` and one label column per feature, filled only in its own rows."""
    return dicts.select(
        "feature",
        "code",
        *[F.when(F.col("feature") == F.lit(f), F.col("label")).alias(f) for f in features],
    )
