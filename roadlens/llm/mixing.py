"""Mixing sources to target weights with hash thresholds instead of a sort.

Every document has a fixed pseudo-random position of 48 bits, derived from its id. What a
source has to give beyond whole copies is a budget in words; the documents below a threshold
position fill it. The threshold is found digit by digit: word counts by leading digit show in
which bucket the budget runs out, and only that bucket is counted again by the next digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.session import stored


WORD = r"[^\x20\x09-\x0D]+"
_DIGIT, _DIGITS = 12, 4


def position(id_column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_column), 64 - _DIGIT * _DIGITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words that each source should give: columns source, source_size and target.

    ``sizes`` has source and size. Sources in the order of their names, null last, take the
    weights in turn. They share the sum of all sizes by weight; none gives more than ``most``
    times its size, and what that leaves over is shared by the others. With the sources in the
    order of the share at which they reach their limit, the common share per weight is the
    largest that any split into limited and unlimited sources gives.
    """
    total = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    limit = most * F.col("source_size")
    by_limit = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    share = (F.sum("source_size").over(W.partitionBy()) - before) / rest
    shared = total.withColumn("weight", weight).withColumn("share", share)
    return shared.select("source", "source_size", F.least(limit, F.max("share").over(W.partitionBy()) * F.col("weight")).alias("target"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How often to take the documents of each source: one row per source.

    ``sizes`` has the columns source, position and size and is read several times. Documents
    are taken ``copies`` times, those with a position below ``threshold`` once more.
    """
    targets = source_targets(sizes, weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", copies).withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
    plan = stored(plan.withColumn("prefix", F.lit(0).cast("long")), "mixing")
    cut = plan.where("source_size > 0").select(F.col("source").alias("name"), "prefix", "budget")
    for digit in reversed(range(_DIGITS)):
        bucket = F.shiftright("position", digit * _DIGIT)
        inside = F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("position", (digit + 1) * _DIGIT) == F.col("prefix"))
        counted = sizes.join(cut, inside).groupBy("name", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
        upto = F.sum("size").over(W.partitionBy("name").orderBy("bucket"))
        # The first bucket that the budget can't hold as a whole.
        cut = counted.withColumn("upto", upto).where("upto > budget").groupBy("name").agg(
            F.min_by(F.struct(F.col("bucket").alias("prefix"), (F.col("budget") - F.col("upto") + F.col("size")).alias("budget"), "size"), "bucket").alias("c")
        ).select("name", "c.prefix", "c.budget", F.col("c.size").alias("last"))
    # Documents on the last position go where the result is nearer to the budget.
    threshold = F.coalesce(F.col("cut") + F.when(2 * F.col("left") > F.col("last"), 1).otherwise(0), F.lit(0))
    cut = cut.select("name", F.col("prefix").alias("cut"), F.col("budget").alias("left"), "last")
    found = plan.join(cut, F.col("source").eqNullSafe(F.col("name")), "left")
    return stored(found.select("source", "source_size", "target", "copies", threshold.alias("threshold")), "mixing")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), position(F.col(id_col)).alias("position"), size.alias("size")), "sizes")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """What a mix takes of each document: doc_id, size, source_size, target and taken, in words.

    A text that is null has no words. Rows with the same id, or a null one, share a position and
    are taken together. An empty table gives an empty result.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    plan = mixing_plan(sizes, **options)
    both = sizes.join(plan, sizes.source.eqNullSafe(plan.source))
    times = F.col("copies") + F.when(F.col("position") < F.col("threshold"), 1).otherwise(0)
    return both.select("doc_id", "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: all columns of ``docs``, each row as often as the mix takes it."""
    plan = mixing_plan(_sizes(docs, id_col, text_col, source_col), **options)
    both = docs.alias("d").join(plan.select(F.struct("*").alias("plan")).alias("p"), F.col(f"d.`{source_col}`").eqNullSafe(F.col("p.plan.source")))
    more = F.when(position(F.col(f"d.`{id_col}`")) < F.col("p.plan.threshold"), 1).otherwise(0)
    return both.select(F.struct("d.*").alias("d"), F.explode(F.array_repeat(F.lit(0), (F.col("p.plan.copies") + more).cast("int")))).select("d.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1, repeating."""
    return mixed_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
