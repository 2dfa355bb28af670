"""Work on rows that agree with other rows, which spares all others a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.fitted import sized_lookup
from roadlens.session import stored

# Hashes of repeated values are broadcast up to this number, at a few dozen bytes each.
HASH_LIMIT = 4_000_000


def _shared_hashes(df: DataFrame, hashed: Column, also: DataFrame | None = None) -> DataFrame | None:
    """The hashes that occur more than once, marked for broadcast; None if they are too many."""
    hashes = df.select(hashed.alias("_hash"))
    hashes = hashes if also is None else hashes.union(also.select(F.xxhash64(*also.columns)))
    shared = stored(hashes.groupBy("_hash").count().where("count > 1").select("_hash"), "repeats")
    return F.broadcast(shared) if shared.count() <= HASH_LIMIT else None


def repeated_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All rows of ``df`` that agree in ``cols`` with another row, nulls being equal.

    Rows are compared by a hash, so some others may be among them: compare the values themselves
    afterwards. When very many rows repeat, ``df`` comes back whole.
    """
    hashed = F.xxhash64(*cols)
    shared = _shared_hashes(df, hashed)
    if shared is None:
        return df
    return stored(df.withColumn("_hash", hashed).join(shared, "_hash", "left_semi").drop("_hash"), "repeated")


def reduce_repeats(df: DataFrame, cols: Sequence[str], reduce: Callable[[DataFrame], DataFrame], also: DataFrame | None = None) -> DataFrame:
    """``reduce(df)``, where ``reduce`` leaves a row alone that agrees with no other in ``cols``.

    Such rows pass as they are, without a sort or shuffle of their wide columns; only the others are
    reduced. Rows with the values in ``also``, a table of ``cols`` that all occur in ``df``, count as
    repeated. When very many rows repeat, all are reduced together.
    """
    hashed = F.xxhash64(*cols)
    shared = _shared_hashes(df, hashed, also)
    if shared is None:
        return reduce(df)
    rows = df.withColumn("_hash", hashed)
    once, more = (rows.join(shared, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once.unionByName(reduce(more))


def rows_among(df: DataFrame, values: DataFrame) -> DataFrame:
    """The rows of ``df`` whose columns of the same names agree with a row of ``values``.

    Rows are found by a hash, so a few others may be among them.
    """
    hashes = values.select(F.xxhash64(*values.columns).alias("_hash")).distinct()
    return df.withColumn("_hash", F.xxhash64(*values.columns)).join(sized_lookup(hashes, HASH_LIMIT), "_hash", "left_semi").drop("_hash")
