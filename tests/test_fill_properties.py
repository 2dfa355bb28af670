"""Generated tables with nulls and ties: group-mode and overall-mode fills agree with a
direct Python computation, and never change a known value."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.operators import impute

cell = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "c "]))


def mode(values):
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return None
    best = max(counts.values())
    return min(v for v, n in counts.items() if n == best)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(cell, cell), min_size=1, max_size=40))
def test_group_and_overall_mode_fills(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, g string, v string")
    groups = {}
    for _, g, v in data:
        if g is not None:
            groups.setdefault(g, []).append(v)
    by_group = {g: mode(vs) for g, vs in groups.items()}
    expect = [v if v is not None else (by_group.get(g, None) if g is not None else None) for _, g, v in data]
    got = [r.v for r in impute.fill_group_mode(df, "v", "g").orderBy("id").collect()]
    assert got == expect
    overall = mode([v for _, _, v in data])
    got = [r.v for r in impute.fill_mode(df, "v").orderBy("id").collect()]
    assert got == [v if v is not None else overall for _, _, v in data]
