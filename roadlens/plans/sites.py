"""Sites where accidents lie close together, as candidates for road-safety work."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.components import components
from roadlens.plans.batches import incidents
from roadlens.plans.common import accidents
from roadlens.session import stored

EAST, NORTH = "location_easting_osgr", "location_northing_osgr"
SITE_METRES, SITE_INCIDENTS = 100.0, 3


def _square(c: str | Column, side: float) -> Column:
    """The number of the strip of width ``side`` that holds a position. A side that is a power of two divides exactly."""
    return F.rint((F.col(c) if isinstance(c, str) else c) / side) + F.lit(0.0)  # one zero only


def _distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt(F.pow(ax - bx, 2) + F.pow(ay - by, 2))


def near_places(a: DataFrame, b: DataFrame, metres: float) -> DataFrame:
    """Pairs of places (x, y and more) of ``a`` and ``b`` within the distance, as structs ``a`` and ``b``.

    The places of ``b`` lie in squares more than twice as wide as the distance, so each place of
    ``a`` looks into at most four.
    """
    side, reach = 2.0 ** math.ceil(math.log2(2.01 * metres)), metres * 1.001
    corners = F.array_distinct(F.array(*(
        F.struct(_square(F.col("x") + i * reach, side).alias("_x"), _square(F.col("y") + j * reach, side).alias("_y")) for i, j in product((-1, 1), repeat=2)
    )))
    left = a.select(F.struct(*a.columns).alias("a"), F.inline(corners))
    pairs = left.join(b.select(_square("x", side).alias("_x"), _square("y", side).alias("_y"), F.struct(*b.columns).alias("b")), ["_x", "_y"])
    return pairs.where(_distance(F.col("a.x"), F.col("a.y"), F.col("b.x"), F.col("b.y")) <= metres).select("a", "b")


def _joined(squares: DataFrame, links: DataFrame, purpose: str) -> DataFrame:
    """``squares`` (square, part) with the parts that ``links`` (a, b) chain together made one."""
    named = components(links, purpose).select(F.col("node").alias("part"), "component")
    return stored(squares.join(named, "part", "left").select("square", F.coalesce("component", "part").alias("part")), purpose)


def _rim(places: DataFrame) -> DataFrame:
    """The outermost places of each row and column of a square (square, x, y): those nearest to any place outside."""
    rows = places.groupBy("square", "y").agg(F.array(F.min("x"), F.max("x")).alias("x")).select("square", F.explode("x").alias("x"), "y")
    columns = places.groupBy("square", "x").agg(F.array(F.min("y"), F.max("y")).alias("y")).select("square", "x", F.explode("y").alias("y"))
    return rows.union(columns).distinct()


def linked_squares(dense: DataFrame, metres: float, side: float) -> DataFrame:
    """The squares of ``dense`` places (square_x, square_y, x, y) with the ``part`` that chains of near places link them to.

    Squares are first linked by their outermost places alone, which settles crowded areas. All
    places that matter are compared only where two squares are still apart.
    """
    place = F.struct("x", "y")
    ends = F.array(F.min_by(place, "x"), F.max_by(place, "x"), F.min_by(place, "y"), F.max_by(place, "y"))
    squares = stored(dense.groupBy("square_x", "square_y").agg(ends.alias("ends")).withColumn("square", F.monotonically_increasing_id()), "squares")
    reach = math.ceil(metres / side)
    steps = [s for s in product(range(-reach, reach + 1), repeat=2) if s > (0, 0)]
    around = F.array(*(F.struct((F.col("square_x") + i).alias("square_x"), (F.col("square_y") + j).alias("square_y")) for i, j in steps))
    left = squares.select(F.col("square").alias("a"), F.col("ends").alias("a_ends"), F.inline(around))
    pairs = left.join(squares.select("square_x", "square_y", F.col("square").alias("b"), F.col("ends").alias("b_ends")), ["square_x", "square_y"]).where("a <> b")
    near = F.exists("a_ends", lambda p: F.exists("b_ends", lambda q: _distance(p.x, p.y, q.x, q.y) <= metres))
    pairs = stored(pairs.select("a", "b", near.alias("near")), "square-pairs")
    parts = _joined(squares.select("square", F.col("square").alias("part")), pairs.where("near").select("a", "b"), "parts")
    apart = pairs.where("not near").select("a", "b")
    for s in "ab":
        apart = apart.join(parts.select(F.col("square").alias(s), F.col("part").alias(f"part_{s}")), s)
    apart = stored(apart.where("part_a <> part_b"), "squares-apart")
    numbered = dense.join(squares.select("square_x", "square_y", "square"), ["square_x", "square_y"]).select("square", "x", "y")
    open_ends = apart.select(F.col("a").alias("square")).union(apart.select("b")).distinct()
    rim = stored(_rim(numbered.join(open_ends, "square", "left_semi")), "rims")
    for s in "ab":
        apart = apart.join(rim.select(F.col("square").alias(s), F.col("x").alias(f"x_{s}"), F.col("y").alias(f"y_{s}")), s)
    links = apart.where(_distance(F.col("x_a"), F.col("y_a"), F.col("x_b"), F.col("y_b")) <= metres).select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    return squares.select("square_x", "square_y", "square").join(_joined(parts, links.distinct(), "sites"), "square").drop("square")


def cluster_sites(incidents: DataFrame, metres: float = SITE_METRES, least: int = SITE_INCIDENTS) -> DataFrame:
    """Sites of ``incidents`` (key, x, y, severe, casualties) that chains of dense incidents link.

    An incident is dense with ``least`` incidents within ``metres``, itself included. Incidents at
    one position are counted together first. Positions in one square are always near each
    other, so all incidents of a square with ``least`` of them are dense, and only those of emptier
    squares are compared with their surroundings: the work grows with the number of places, however
    crowded they are.
    """
    side = 2.0 ** math.floor(math.log2(metres * 0.7))
    places = incidents.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.sum("severe").alias("severe"), F.sum("casualties").alias("casualties"))
    places = stored(places.withColumns({"square_x": _square("x", side), "square_y": _square("y", side)}), "places")
    crowded = places.groupBy("square_x", "square_y").agg(F.sum("n").alias("_n")).where(F.col("_n") >= least).drop("_n")
    lonely = places.join(crowded, ["square_x", "square_y"], "left_anti")
    near = near_places(lonely.select("x", "y"), places.select("x", "y", "n"), metres).groupBy("a.x", "a.y").agg(F.sum("b.n").alias("near"))
    # Every lonely place is near itself, so the places without a count lie in crowded squares.
    places = stored(places.join(near, ["x", "y"], "left").withColumn("dense", F.coalesce(F.col("near") >= least, F.lit(True))).drop("near"), "judged-places")
    dense = places.where("dense")
    dense = stored(dense.join(linked_squares(dense, metres, side), ["square_x", "square_y"]).drop("square_x", "square_y", "dense"), "dense-places")
    beside = near_places(places.where("not dense").select("x", "y", "n", "severe", "casualties"), dense.select("x", "y", "part"), metres)
    beside = beside.select("a.*", "b.part").distinct()
    members = dense.withColumn("dense", F.col("n")).unionByName(beside.withColumn("dense", F.lit(0).cast("long")), allowMissingColumns=True)
    mean = lambda c: F.sum(F.col(c) * F.col("n")) / F.sum("n")
    return members.groupBy("part").agg(
        F.min("key").alias("site"), F.sum("dense").alias("dense"), F.sum("n").alias("accidents"), F.sum("severe").alias("serious_or_fatal"),
        F.sum("casualties").alias("casualties"), mean("x").alias("east"), mean("y").alias("north"),
    ).drop("part")


def accident_cluster_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites where at least three incidents lie within 100 metres, whatever the sites' shape, with all incidents near them."""
    rows = incidents(accidents(spark, data_dir), [EAST, NORTH, "accident_severity", "number_of_casualties"])
    rows = rows.where((F.abs(EAST) < float("inf")) & (F.abs(NORTH) < float("inf")))
    severe = F.coalesce(F.col("accident_severity").isin("Serious", "Fatal"), F.lit(False)).cast("long")
    casualties = F.coalesce("number_of_casualties", F.lit(0)).cast("long")
    return cluster_sites(rows.select(
        F.col("incident_key").alias("key"), F.col(EAST).alias("x"), F.col(NORTH).alias("y"), severe.alias("severe"), casualties.alias("casualties")
    ))
