"""Pairs of rows that lie close together in place and time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import stored

# Positions beyond this share the outermost squares; their distances are still checked exactly.
_EDGE = 1e15


def near_pairs(points: DataFrame, metres: float, minutes: int) -> DataFrame:
    """All pairs of ``points`` (key, x, y, minute) within both limits, which are included.

    Gives ``key_a`` < ``key_b``, ``metres`` and ``minutes``. Each point falls into a box four times
    as wide as the limits, and looks for later points in the few boxes that the limits around it
    touch. Only these four columns are joined, from plain scans, so that a crowded box can be
    split over tasks. Keys must be unique, positions finite.
    """
    side, span = max(metres, 1.0) * 4, max(minutes, 1) * 4
    reach = metres * 1.001  # a little wider than the limit, so that rounding never hides a near point
    box = lambda x, y, t: F.struct(*(
        F.floor(F.greatest(F.least(c, F.lit(_EDGE)), F.lit(-_EDGE)) / side).alias(name) for c, name in ((x, "_x"), (y, "_y"))
    ), F.floor(t / span).alias("_t"))
    rows = stored(points.select("key", "x", "y", "minute"), "points")
    x, y, t = F.col("x"), F.col("y"), F.col("minute")
    around = F.array_distinct(F.array(*(box(x + i * reach, y + j * reach, t + k * minutes) for i, j, k in product((-1, 1), (-1, 1), (0, 1)))))
    point = F.struct("key", "x", "y", "minute")
    pairs = rows.select(point.alias("a"), F.inline(around)).join(rows.select(box(x, y, t).alias("_box"), point.alias("b")).select("_box.*", "b"), ["_x", "_y", "_t"])
    pairs = pairs.where("a.minute < b.minute or a.minute = b.minute and a.key < b.key").select(
        F.least("a.key", "b.key").alias("key_a"), F.greatest("a.key", "b.key").alias("key_b"),
        F.sqrt(F.pow(F.col("a.x") - F.col("b.x"), 2) + F.pow(F.col("a.y") - F.col("b.y"), 2)).alias("metres"),
        (F.col("b.minute") - F.col("a.minute")).cast("long").alias("minutes"),
    )
    return pairs.where((F.col("metres") <= metres) & (F.col("minutes") <= minutes))
