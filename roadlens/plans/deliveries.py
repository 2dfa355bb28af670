"""Jobs that follow the deliveries: profiles per file, totals after each file, and where accidents cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.config import KEY, LOAD_ORDER, MISSING_TEXT
from roadlens.operators.repeats import reduce_repeats
from roadlens.plans.batches import current_rows
from roadlens.plans.common import accidents

FILE, LINE = LOAD_ORDER
SERIOUS = "accident_severity in ('Serious', 'Fatal')"


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def totals_after_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accidents and casualties the current table held after each delivery file.

    A file's last version of a key replaces the key's version from an earlier file, so each file
    changes the totals by the differences between the two; a running sum over the files gives
    the totals. Only one row per key and file is compared.
    """
    rows = accidents(spark, data_dir).select(KEY, FILE, LINE, F.expr(SERIOUS).alias("serious"), "number_of_casualties")
    versions = rows.groupBy(KEY, FILE).agg(
        F.max_by(F.coalesce(F.col("serious"), F.lit(False)).cast("long"), LINE).alias("serious"),
        F.max_by(F.coalesce(F.col("number_of_casualties"), F.lit(0)).cast("long"), LINE).alias("casualties"),
    )
    before = Window.partitionBy(KEY).orderBy(FILE)
    changes = versions.select(
        FILE,
        F.lag("serious").over(before).isNull().alias("new"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("serious", "casualties")],
    )
    files = changes.groupBy(FILE).agg(
        _count(F.col("new")).alias("new_keys"), _count(~F.col("new")).alias("revised_keys"), F.sum("serious").alias("serious"), F.sum("casualties").alias("casualties")
    )
    upto = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, 0)
    return files.select(
        FILE, "new_keys", "revised_keys", F.sum("new_keys").over(upto).alias("accidents"),
        F.sum("serious").over(upto).alias("serious_or_fatal"), F.sum("casualties").over(upto).alias("casualties"),
    )


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file and column: rows, nulls, missing text, -1 values and exact distinct values.

    Lines that were loaded twice count once. Rows are first counted per value, so the exact
    distinct count of a column never gathers its values in one place.
    """
    df = accidents(spark, data_dir)
    cells = []
    for field in df.schema.fields:
        if field.name in LOAD_ORDER:
            continue
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            state = F.when(value.isNull(), "null").when(value.contains(MISSING_TEXT), "missing").when(value == "-1", "minus_one")
        else:
            state = F.when(value.isNull() | F.isnan(value.cast("double")), "null").when(value == -1, "minus_one")
            value = value + F.lit(0).cast(field.dataType)  # one zero only
        cells.append(F.struct(F.lit(field.name).alias("column"), state.alias("state"), F.when(state.isNull(), value.cast("string")).alias("value")))
    lines = reduce_repeats(df, LOAD_ORDER, lambda rows: rows.dropDuplicates([*LOAD_ORDER]))
    counts = lines.select(FILE, F.inline(F.array(*cells))).groupBy(FILE, "column", "state", "value").count()
    total = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col("count"))), F.lit(0))
    return counts.groupBy(FILE, "column").agg(
        F.sum("count").alias("rows"), total("null").alias("nulls"), total("missing").alias("missing_text"),
        total("minus_one").alias("minus_one"), F.count("value").alias("distinct_values"),
    )


def accident_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents, serious ones and casualties per kilometre square, and with the eight squares around."""
    place = {"east_km": "location_easting_osgr", "north_km": "location_northing_osgr"}
    rows = current_rows(accidents(spark, data_dir), [*place.values(), "accident_severity", "number_of_casualties"])
    for c in place.values():
        rows = rows.where(F.abs(c) < float("inf"))  # neither null, NaN nor infinite
    squares = rows.groupBy(*[F.floor(F.col(c) / 1000).alias(name) for name, c in place.items()]).agg(
        F.count("*").alias("accidents"), _count(F.expr(SERIOUS)).alias("serious_or_fatal"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).cast("long").alias("casualties"),
    )
    steps = F.array(*[F.struct(F.lit(e).alias("e"), F.lit(n).alias("n")) for e in (-1, 0, 1) for n in (-1, 0, 1)])
    spread = squares.select("east_km", "north_km", "accidents", F.inline(steps))
    nearby = spread.groupBy((F.col("east_km") + F.col("e")).alias("east_km"), (F.col("north_km") + F.col("n")).alias("north_km")).agg(
        F.sum("accidents").alias("nearby_accidents")
    )
    return squares.join(nearby, ["east_km", "north_km"])
