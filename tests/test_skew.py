"""A key holding a third of the rows: results stay exact, and the grouping steps combine
rows map-side before the shuffle."""

import contextlib
import io

from pyspark.sql import functions as F

from roadlens.operators import impute

N = 30_000


def _skewed(spark):
    # Made-up rows for the test: group 'hot' holds a third of them, all identical apart from ids.
    return spark.range(N).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 997).cast("string"))).alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise((F.col("id") % 7).cast("string")).alias("v"),
    ).repartition(8)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_group_mode_with_hot_group(spark):
    df = _skewed(spark)
    modes = {r.g: (r.mode, r["count"]) for r in impute.group_mode(df, "v", "g").collect()}
    assert modes["hot"] == ("same", N // 3)
    text = _plan(impute.group_mode(df, "v", "g"))
    assert "partial_count" in text
