"""Edge cases of the operators on small tables built here: ties, nulls, boundaries,
constant columns and empty groups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions import (
    hour_of_day,
    in_time_window,
    is_weekend,
    iso_week,
    parse_date_dayfirst,
    parse_grouped_int,
    strip_text,
    strip_tokens,
)
from roadlens.operators import cleaning, encode, impute
from roadlens.operators.components import components


def test_road_number_rules(spark):
    df = spark.createDataFrame(
        [("A", "5", "-1", "7"), ("C", None, "C", None), ("Unclassified", "x", "B", "3"), (None, "9", None, "4")],
        "first_road_class string, first_road_number string, second_road_class string, second_road_number string",
    )
    out = [tuple(r) for r in cleaning.road_number_rules(df).collect()]
    assert out == [
        ("A", "5", "Not Present", "-1"),
        ("C", "0", "C", "0"),
        ("Unclassified", "0", "B", "3"),
        (None, "9", None, "4"),
    ]


def test_null_containing_is_case_sensitive_and_idempotent(spark):
    df = spark.createDataFrame([("Data missing",), ("Missing",), (None,), ("ok",)], "v string")
    once = cleaning.null_containing(df)
    assert [r.v for r in once.collect()] == [None, "Missing", None, "ok"]
    assert [r.v for r in cleaning.null_containing(once).collect()] == [r.v for r in once.collect()]


def test_group_mode_fill_and_default(spark):
    rows = [("g1", "b"), ("g1", "a"), ("g1", "b"), ("g1", "a"), ("g1", None), ("g2", None), (None, None)]
    df = spark.createDataFrame(rows, "g string, v string")
    filled = [r.v for r in impute.fill_group_mode(df, "v", "g").collect()]
    assert filled == ["b", "a", "b", "a", "a", None, None]
    with_default = [r.v for r in impute.fill_group_mode(df, "v", "g", default="Not Available").collect()]
    assert with_default == ["b", "a", "b", "a", "a", "Not Available", None]


def test_fill_mode_ignores_nulls_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("z",), ("y",), ("z",), ("y",), (None,)], "v string")
    assert [r.v for r in impute.fill_mode(df, "v").collect()][-1] == "y"


def test_dictionary_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Z",), ("a",), (None,), ("a",)], "v string")
    d = encode.build_dictionary(df, ["v"]).orderBy("code").collect()
    assert [(r.code, r.label) for r in d] == [(0, "Z"), (1, "a"), (2, "b")]


def test_label_encode_round_trip(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, v string")
    d = encode.build_dictionary(df, ["v"])
    coded = encode.label_encode(df, ["v"], d)
    back = encode.decode(coded, "v", d).select("id", "v").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, "b"), (2, "a"), (4, "b")]


def test_calendar_functions(spark):
    df = spark.createDataFrame(
        [("01/01/2000", "Saturday"), ("3/1/2000", "Monday"), ("31/04/2000", None), ("1/1/00", "Sunday")],
        "d string, day string",
    )
    out = df.select(parse_date_dayfirst("d").alias("d"), is_weekend("day").alias("w")).select(
        "d", iso_week("d").alias("wk"), "w"
    ).collect()
    assert [tuple(r) for r in out] == [
        (dt.date(2000, 1, 1), 52, 1),
        (dt.date(2000, 1, 3), 1, 0),
        (None, None, 0),
        (None, None, 1),
    ]


def test_time_window(spark):
    df = spark.createDataFrame([("00:00",), ("00:01",), ("4:59",), ("05:00",), ("24:00",), (None,)], "t string")
    out = df.select(in_time_window("t").alias("m"), hour_of_day("t").alias("h")).collect()
    assert [tuple(r) for r in out] == [(0, 0), (1, 0), (1, 4), (0, 5), (None, None), (None, None)]


def test_text_helpers(spark):
    df = spark.createDataFrame([("\n   City of Bristol \t",), ("1,234,567",)], "s string")
    out = df.select(strip_text("s").alias("a"), parse_grouped_int("s").alias("b")).collect()
    assert out[0].a == "City of Bristol" and out[1].b == 1234567
    tok = spark.createDataFrame([("Southampton",), ("North Devon",)], "s string")
    got = [r.x for r in tok.select(strip_tokens("s", ["City of ", "East ", "West ", "North ", "South", " of "]).alias("x")).collect()]
    assert got == ["ampton", "Devon"]


def test_compare_columns(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, None), ("a", None)], "l string, r string")
    out = [tuple(r)[2:] for r in cleaning.compare_columns(df, "l", "r").collect()]
    assert out == [(True, None), (False, "a , b"), (True, None), (False, None)]


def test_single_reports_agree_with_dashboard(spark):
    from roadlens.plans.reports import count_by_hour, dashboard_table, top_districts

    rows = [("d1", "8:05", "1/1/2000", 2, "Dry", "Monday"), ("d1", "08:59", "2/1/2000", None, "Wet", "Monday"),
            ("d2", "bad", None, 1, "missing", None)]
    df = spark.createDataFrame(rows, "local_authority_district string, time string, date string, number_of_casualties int, road_surface_conditions string, day_of_week string")
    full = {(r.report, r.bucket): r.value for r in dashboard_table(df).collect()}
    assert {r.bucket: r.value for r in count_by_hour(df).collect()} == {"8": 2}
    assert [tuple(r) for r in top_districts(df).collect()] == [("d1", 2), ("d2", 1)]
    assert full[("casualties_by_month", "1")] == 2 and full[("by_weekday", "Monday")] == 2
    assert ("casualties_by_surface", "missing") not in full


def test_strict_and_lenient_numeric_cast(spark):
    df = spark.createDataFrame([("12",), ("-1",), (None,), ("0.5",)], "n string")
    assert [r.n for r in cleaning.cast_numeric(df, ["n"]).collect()] == [12.0, -1.0, None, 0.5]
    bad = spark.createDataFrame([("12",), ("class C road",)], "n string")
    assert [r.n for r in cleaning.cast_numeric(bad, ["n"], strict=False).collect()] == [12.0, None]
    with pytest.raises(Exception):
        cleaning.cast_numeric(bad, ["n"]).collect()


def test_fill_mean_truncates(spark):
    df = spark.createDataFrame([("City of Bristol", 460), ("Northampton", 250), ("Mid Devon", 98), ("Nowhere", None)], "d string, p long")
    assert [r.p for r in impute.fill_mean(df, "p").collect()] == [460, 250, 98, 269]


def test_reshape_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cleaning.reshape_columns(df, drop=["b"], rename={"c": "z"}).columns == ["a", "z"]


def test_indicators_have_no_label_limit(spark):
    from roadlens.operators import encode

    df = spark.range(10_001).select("id", F.concat(F.lit("l"), "id").alias("c"))
    labels = encode.indicator_labels(encode.label_counts(df, ["c"]))
    long = encode.one_hot_long(df.where("id < 3").union(spark.sql("select 9, null")), ["c"], labels, ["id"])
    assert long.count() == 4 * 10_001
    assert {tuple(r) for r in long.where("value = 1").collect()} == {(i, f"c_l{i}", 1) for i in range(3)}


def test_numbers_and_times_end_with_their_text(spark):
    from roadlens.functions.calendar import hour_of_day
    from roadlens.functions.text import is_decimal_number

    df = spark.createDataFrame([("12", "7:30"), ("12\n", "7:30\n")], "n string, t string")
    assert [tuple(r) for r in df.select(is_decimal_number("n"), hour_of_day("t")).collect()] == [(True, 7), (False, None)]


def test_components_follow_links_over_any_distance(spark):
    chain = [(f"k{i:02d}", f"k{i + 1:02d}") for i in range(20)]
    other = [("x", "y"), ("z", "y"), ("q", "q"), ("x", "y")]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + other, "a string, b string"), "test").collect()}
    assert found == {**{f"k{i:02d}": "k00" for i in range(21)}, "x": "x", "y": "x", "z": "x"}
    assert components(spark.createDataFrame([], "a string, b string"), "test").count() == 0
