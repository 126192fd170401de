"""Landed tick-line jobs against expected-result SQL, on regular and odd tables."""

import pytest

from logtide.plans import ticks
from tests.compare import assert_same_rows

CASES = [
    (ticks.quarantine_bad_tick_lines, ticks.QUARANTINE_BAD_TICK_LINES_SQL),
    (ticks.lateness_audit, ticks.LATENESS_AUDIT_SQL),
    (ticks.late_lines_per_window, ticks.LATE_LINES_PER_WINDOW_SQL),
    (ticks.collector_quality_report, ticks.COLLECTOR_QUALITY_REPORT_SQL),
    (ticks.backfill_window_sums, ticks.BACKFILL_WINDOW_SUMS_SQL),
    (ticks.tick_window_sums, ticks.TICK_WINDOW_SUMS_SQL),
    (ticks.tick_window_sums_per_trigger, ticks.TICK_WINDOW_SUMS_PER_TRIGGER_SQL),
    (ticks.backfill_window_concat, ticks.BACKFILL_WINDOW_CONCAT_SQL),
    (ticks.tick_window_concat, ticks.TICK_WINDOW_CONCAT_SQL),
    (ticks.backfill_window_totals, ticks.BACKFILL_WINDOW_TOTALS_SQL),
    (ticks.tick_window_totals_with_side_output, ticks.TICK_WINDOW_TOTALS_WITH_SIDE_OUTPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), root, sql)
