"""CSV round trips, write-once behaviour, dictionaries on disk, and the approximate jobs'
stated error bounds."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import multiset
from roadlens.plans import statistics
from roadlens.plans.outputs import write_clean_csv, write_dictionaries
from roadlens.schema import ACCIDENT_SCHEMA


def test_write_clean_csv_reads_back_all_rows(spark, sf001):
    original = spark.read.schema(ACCIDENT_SCHEMA).parquet(f"{sf001}/accidents.parquet")
    assert multiset(write_clean_csv(spark, sf001).collect()) == multiset(original.collect())


def _ranks(values, v):
    below = sum(1 for x in values if x < v)
    at = sum(1 for x in values if x == v)
    return below + 1, below + at


def test_approx_column_quantiles_within_rank_bound(spark, sf001):
    df = spark.read.parquet(f"{sf001}/accidents.parquet")
    for r in statistics.approx_column_quantiles(spark, sf001).collect():
        values = sorted(x[0] for x in df.select(r.column).collect() if x[0] is not None)
        n = len(values)
        assert r.n == n
        lo, hi = _ranks(values, r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_date_bins_consistent(spark, sf001):
    rows = statistics.approx_date_decile_bins(spark, sf001).collect()
    by_date = {}
    for r in rows:
        if r.date is None:
            assert r.bin is None
            continue
        day = (r.date - __import__("datetime").date(1970, 1, 1)).days
        assert (r.lower < day <= r.upper) or (r.bin == 0 and r.lower <= day <= r.upper)
        by_date.setdefault(r.date, set()).add(r.bin)
    assert all(len(b) == 1 for b in by_date.values())
    ordered = [next(iter(by_date[d])) for d in sorted(by_date)]
    assert ordered == sorted(ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_incidents_by_district_bound(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = spark.read.parquet(f"{data}/accidents.parquet").where(F.col("local_authority_district").isNotNull())
    exact = {
        r[0]: (r[1], r[2])
        for r in df.groupBy("local_authority_district").agg(F.count("*"), F.countDistinct("accident_index")).collect()
    }
    got = {r.local_authority_district: (r.rows, r.keys) for r in statistics.approx_incidents_by_district(spark, data).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, keys) in exact.items():
        assert got[k][0] == rows
        if keys <= 100:
            assert got[k][1] == keys
        else:
            assert abs(got[k][1] - keys) <= 0.05 * keys


def test_strict_road_number_check_fails_on_bad_numbers(spark, sf001):
    from roadlens.plans.cleaning import validate_road_numbers, validate_road_numbers_strict

    if validate_road_numbers(spark, sf001).count() == 0:
        pytest.skip("no invalid road numbers in this table")
    with pytest.raises(ValueError):
        validate_road_numbers_strict(spark, sf001)


def test_current_table_stored_and_stable(spark, sf001):
    from roadlens.plans.batches import merge_accident_batches, store_current_table

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    first = multiset(store_current_table(spark, sf001, target).collect())
    again = multiset(store_current_table(spark, sf001, target).collect())
    assert first == again == multiset(merge_accident_batches(spark, sf001).collect())
