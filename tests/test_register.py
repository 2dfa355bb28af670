"""The accident register, near pairs and similar names against plain searches."""

import datetime as dt
import os
from itertools import accumulate, combinations, product

import pytest

from compare import multiset
from roadlens.operators.nearby import near_pairs
from roadlens.plans.common import accidents


def edits(a, b):
    """Insertions, deletions and replacements between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_around_the_limits(spark):
    places = [0.0, 99.99999999999994, 100.0, 199.99999999999994, 200.0, -100.0, 1e300]
    points = [(f"k{i}", x, y, t) for i, (x, y, t) in enumerate(product(places, (0.0, 60.0, 80.0), (-1, 0, 29, 30)))]
    want = [
        (*sorted((a[0], b[0])), ((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) ** 0.5, abs(a[3] - b[3]))
        for a, b in combinations(points, 2)
        if max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= 100 and ((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) ** 0.5 <= 100 and abs(a[3] - b[3]) <= 30
    ]
    found = near_pairs(spark.createDataFrame(points, "key string, x double, y double, minute long"), 100.0, 30)
    assert multiset(found.collect()) == multiset(want)
