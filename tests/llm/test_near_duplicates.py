import random

import numpy as np
import pytest

from roadlens.llm import near_duplicates as nd

ROWS = "doc_id long, text string, n_shingles string"


def brute_force(rows, size, percent):
    """Every pair of sets compared, groups spread until nothing changes."""
    sets = {}
    for i, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def edited(words, rng, share):
    return " ".join(rng.choice(["red", "blue", "green"]) if rng.random() < share else w for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(0, None, "x"), (1, "", None), (2, " \t\n", None), (3, "Once", "x"), (4, "ONCE", "x"), (5, "\x85 é\x1f É", None)]
    for group in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 40, 200, 900]))]
        out += [(len(out) + k, edited(words, rng, rng.choice([0, 0.01, 0.03, 0.05, 0.08])), None) for k in range(rng.choice([1, 2, 25]))]
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, rows, size):
    got = nd.near_duplicates(spark.createDataFrame(rows, ROWS).repartition(5), shingle=size).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute_force(rows, size, 80)


def test_large_groups_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2000)
    got = nd.near_duplicates(spark.createDataFrame(rows, ROWS), shingle=2).collect()
    assert {tuple(r) for r in got} == brute_force(rows, 2, 80)


def test_empty_table_and_repeated_rows(spark):
    assert nd.near_duplicates(spark.createDataFrame([], ROWS)).collect() == []
    twice = spark.createDataFrame([(7, "a b c", "x"), (7, "a b c", "x"), (None, "a b c", "x")], ROWS)
    assert [tuple(r) for r in nd.near_duplicates(twice).collect()] == [(7, 1, 7, True)] * 2


def test_overlaps_of_many_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(300)]
    cluster = np.arange(300) % 3
    label = nd.linked_groups(sets, cluster, 55)
    want = np.arange(300)
    for _ in range(20):
        for a in range(300):
            for b in range(a % 3, 300, 3):
                i = len(np.intersect1d(sets[a], sets[b]))
                if 100 * i >= 55 * (len(sets[a]) + len(sets[b]) - i):
                    want[a] = want[b] = min(want[a], want[b])
        if (want == want[want]).all():
            break
    assert (label == want).all()
