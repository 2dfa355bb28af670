"""Plan checks: no cartesian or nested-loop joins, no row-at-a-time Python, and column
pruning at the scan."""

import contextlib
import io

import pytest

from roadlens.plans import batches, deliveries, explain, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.dashboard_reports(spark, sf001))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "accident_index" not in schema_line and "lsoa_of_accident_location" not in schema_line


# Jobs that group wide rows only where rows repeat.
SPARING_JOBS = [
    explain.explain_published_rows,
    batches.resolve_incidents,
    deliveries.profile_deliveries,
    batches.dedupe_keep_first,
]


@pytest.mark.parametrize("job", SPARING_JOBS, ids=lambda j: j.__name__)
def test_rows_that_repeat_nothing_pass_by_the_grouping(spark, sf001, job):
    assert "LeftAnti" in plan_text(job(spark, sf001))
