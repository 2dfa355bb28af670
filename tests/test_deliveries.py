"""Delivery jobs against a row-by-row pandas reading."""

import math
import os

import pandas as pd
import pytest

from compare import multiset
from roadlens.plans import deliveries


@pytest.fixture(params=["sf0.001", "odd"])
def data(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def raw(data):
    return pd.read_parquet(f"{data}/accidents.parquet").sort_values(["source_file", "line_no"])


def totals(rows):
    return len(rows), int(rows.accident_severity.isin(["Serious", "Fatal"]).sum()), int(rows.number_of_casualties.fillna(0).sum())


def test_totals_after_each_delivery(spark, data, raw):
    want, seen = [], set()
    for name in sorted(raw.source_file.unique()):
        keys = set(raw[raw.source_file == name].accident_index)
        table = raw[raw.source_file <= name].drop_duplicates("accident_index", keep="last")
        want.append((name, len(keys - seen), len(keys & seen), *totals(table)))
        seen |= keys
    assert multiset(deliveries.totals_after_each_delivery(spark, data).collect()) == multiset(want)


def test_profile_of_each_delivery(spark, data, raw):
    raw, want = raw.drop_duplicates(["source_file", "line_no"]), []
    for name, rows in raw.groupby("source_file"):
        for c in rows.columns.drop(["source_file", "line_no"]):
            values = rows[c].dropna()
            text = values.map(lambda v: isinstance(v, str) and "missing" in v).astype(bool)
            minus = values.map(lambda v: v in ("-1", -1)).astype(bool)
            want.append((name, c, len(rows), len(rows) - len(values), int(text.sum()), int(minus.sum()), values[~text & ~minus].nunique()))
    assert multiset(deliveries.profile_deliveries(spark, data).collect()) == multiset(want)


def test_density_map(spark, data, raw):
    rows = raw.drop_duplicates("accident_index", keep="last").dropna(subset=["location_easting_osgr", "location_northing_osgr"])
    squares = {k: totals(v) for k, v in rows.groupby([rows.location_easting_osgr.map(lambda v: math.floor(v / 1000)), rows.location_northing_osgr.map(lambda v: math.floor(v / 1000))])}
    near = lambda e, n: sum(squares.get((e + i, n + j), (0,))[0] for i in (-1, 0, 1) for j in (-1, 0, 1))
    assert multiset(deliveries.accident_density_map(spark, data).collect()) == multiset([(*k, *v, near(*k)) for k, v in squares.items()])
