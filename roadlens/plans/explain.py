"""What became of every loaded line on its way to the published facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import config as cfg
from roadlens.operators import dedupe
from roadlens.operators.repeats import reduce_repeats, repeated_rows
from roadlens.plans import learned as values
from roadlens.plans.common import accidents
from roadlens.plans.preparation import prepare_features
from roadlens.session import stored

DISTRICT = "local_authority_district"


def _absent(df: DataFrame, c: str) -> Column:
    """Null, or not a number in a column of doubles."""
    return F.col(c).isNull() | F.isnan(c) if isinstance(df.schema[c].dataType, T.DoubleType) else F.col(c).isNull()


def explain_rows(df: DataFrame) -> DataFrame:
    """One row per loaded line: its ``outcome`` ('published', 'missing' or 'duplicate'), the reason, and its ``filled`` columns.

    The values that fill gaps are learned from the same rows as in preparation, then also
    applied to rows that preparation drops. A line is a duplicate of the first line of its group.
    """
    tidy = values.tidy(reduce_repeats(df, cfg.LOAD_ORDER, lambda rows: rows.dropDuplicates([*cfg.LOAD_ORDER])))
    gaps = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(df.columns))))
    learned = values.learn_fills(values.clean(df))
    rows = values.fill_gaps(values.fill_attendance(tidy.withColumn("_gaps", gaps)), learned)
    still = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns)))
    missing = F.coalesce(*(F.when(_absent(df, c), F.lit(c)) for c in cfg.REQUIRED_COLUMNS))
    lines = rows.select(
        *cfg.LOAD_ORDER, cfg.KEY, missing.alias("_missing"), F.when(F.col(DISTRICT).isNull(), DISTRICT).alias("_district"), F.array_except("_gaps", still).alias("_filled")
    )

    facts = stored(prepare_features(df).facts, "features")
    subset = dedupe.compare_subset(facts, cfg.DEDUPE_IGNORED)
    key = F.struct(F.xxhash64(*subset).alias("hash"), *subset)
    position = F.struct(*cfg.LOAD_ORDER)
    keyed = repeated_rows(facts.select(*cfg.LOAD_ORDER, *subset), subset).select(*cfg.LOAD_ORDER, key.alias("_key"))
    groups = keyed.groupBy("_key").agg(F.min(position).alias("_kept"), F.max(position).alias("_last")).where("_kept <> _last")
    later = keyed.join(groups.select("_key", "_kept"), "_key").where(position != F.col("_kept")).select(*cfg.LOAD_ORDER, "_kept").distinct()

    found = lines.join(later, [*cfg.LOAD_ORDER], "left")
    outcome = F.when(F.col("_missing").isNotNull(), "missing").when(F.col("_kept").isNotNull(), "duplicate").when(F.col("_district").isNotNull(), "missing").otherwise("published")
    found = found.withColumn("outcome", outcome)
    file, line = cfg.LOAD_ORDER
    return found.select(
        file, line, cfg.KEY, "outcome",
        F.when(F.col("outcome") == "missing", F.coalesce("_missing", "_district")).alias("missing_column"),
        F.col(f"_kept.{file}").alias(f"kept_{file}"), F.col(f"_kept.{line}").alias(f"kept_{line}"),
        F.when(F.col("outcome") == "published", F.col("_filled")).otherwise(F.array().cast("array<string>")).alias("filled"),
    )


def explain_published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded line: whether the published facts hold it, why not, and which of its values were filled in."""
    return explain_rows(accidents(spark, data_dir))
