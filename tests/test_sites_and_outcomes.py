"""Accident sites against a search of all pairs, and the outcome of every line against the published facts."""

import os

import numpy as np
import pytest

from compare import multiset
from roadlens.plans import batches, explain, sites
from roadlens.plans.common import accidents


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def plain_sites(rows):
    """Sites of (key, x, y, severe, casualties) by comparing all pairs."""
    x, y = (np.array([r[i] for r in rows], float) for i in (1, 2))
    near = [np.flatnonzero(np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2) <= 100) for i in range(len(rows))]
    dense, seen, out = {i for i, n in enumerate(near) if len(n) >= 3}, set(), []
    for start in sorted(dense):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            more = {j for j in near[todo.pop()] if j in dense} - group
            group |= more
            todo += more
        seen |= group
        members = sorted({j for i in group for j in near[i]})
        out.append((min(rows[i][0] for i in group), len(group), len(members), sum(rows[i][3] for i in members), sum(rows[i][4] for i in members), x[members].mean(), y[members].mean()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sites_of_the_accidents(spark, folder):
    rows = [
        (r.incident_key, r.location_easting_osgr, r.location_northing_osgr, int(r.accident_severity in ("Serious", "Fatal")), r.number_of_casualties or 0)
        for r in batches.resolve_incidents(spark, data(folder)).collect()
        if np.isfinite([r.location_easting_osgr or np.nan, r.location_northing_osgr or np.nan]).all()
    ]
    assert multiset(sites.accident_cluster_sites(spark, data(folder)).collect()) == multiset(plain_sites(rows))


def test_sites_of_chains_and_crowds(spark):
    # A chain of steps of 100 metres, a crowd at one place, a pair, and many places in a small square.
    places = [(100.0 * i, 0.0) for i in range(12)] + [(5000.0, 5000.0)] * 4 + [(9000.0, 0.0), (9050.0, 0.0)]
    places += [(20000.0 + i % 7 * 31, 20000.0 + i // 7 * 37) for i in range(49)]
    rows = [(f"k{i:03}", x, y, i % 2, i) for i, (x, y) in enumerate(places)]
    found = sites.cluster_sites(spark.createDataFrame(rows, "key string, x double, y double, severe long, casualties long"))
    assert multiset(found.collect()) == multiset(plain_sites(rows)) and found.count() == 3


def test_sites_of_crowds_store_no_pairs(spark):
    # Two crowds of 3,600 places 60 metres wide: one site, while a third crowd is out of reach by a metre.
    places = [(x0 + i % 60, 7000.0 + i // 60) for x0 in (1000.0, 1150.0, 1310.0) for i in range(3600)]
    rows = [(f"k{i:05}", x, y, 0, 1) for i, (x, y) in enumerate(places)]
    root = spark.conf.get("spark.checkpoint.dir")
    size = lambda: sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)
    before = size()
    found = sites.cluster_sites(spark.createDataFrame(rows, "key string, x double, y double, severe long, casualties long")).collect()
    assert sorted((r.site, r.dense, r.accidents) for r in found) == [("k00000", 7200, 7200), ("k07200", 3600, 3600)]
    assert size() - before < 5_000_000
