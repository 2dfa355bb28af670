"""Rows that agree with no other row are spared grouping, and the others are grouped exactly."""

from pyspark.sql import functions as F
from roadlens.operators.repeats import  rows_among
from roadlens.plans import batches
from roadlens.plans.common import accidents
from roadlens.session import new_work_path


def _rows(spark):
    # Made-up keys for the test: a hundred that come once and two that come three times.
    data = [(f"k{i}", f"v{i}", i) for i in range(100)] + [(k, "same", n) for k in ("a", "b") for n in range(3)]
    return spark.createDataFrame(data, "k string, v string, n int")


def test_rows_among_values_are_found_without_the_rest(spark):
    rows = _rows(spark)
    values = spark.createDataFrame([("a", "same"), ("k7", "v7"), ("k8", "other"), (None, None)], "k string, v string")
    assert sorted({r.k for r in rows_among(rows, values).collect()}) == ["a", "k7"]


def test_files_of_the_current_table_dont_grow_with_it(spark, sf001):
    table = batches.store_current_table(spark, sf001, new_work_path(spark, "current"), rows_per_file=500)
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 700 and sum(sizes) == accidents(spark, sf001).select("accident_index").distinct().count()
