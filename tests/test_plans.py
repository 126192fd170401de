"""Physical-plan checks over every job: built-ins in the hot path, no funnel into
one task, and filters pushed into the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from logtide.__main__ import jobs

# Jobs whose single-partition step sees a bounded number of rows: one row per
# topic partition (a catalogue-sized table) or the k rows of a top-k report.
BOUNDED_SINGLE_PARTITION = {"partition_watermarks", "heavy_hitter_keys"}

PUSHED = {
    "scan_documents": "EqualTo(index_name,app-json-2026.03.04)",
    "top_documents": "EqualTo(doc_type,log)",
    "scan_index_first_1000": "EqualTo(index_name,app-json-2026.03.04)",
    "relay_logs_to_text": "EqualTo(topic,prod-app-json)",
    "relay_without_info_lines": "EqualTo(topic,prod-app-json)",
    "log_word_count": "EqualTo(topic,prod-app-json)",
    "parse_topic_ticks": "EqualTo(topic,prod-ticks)",
    "cell_row_collisions": "EqualTo(family,cf)",
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(sf001):
    return sf001


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_shape(spark, small, name):
    plan = _plan(jobs()[name](spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan
    if name in PUSHED:
        assert PUSHED[name] in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs()["ingest_rate_per_minute"](spark, small))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "key" not in schema.replace("timestamp", "")


@pytest.mark.parametrize("name", ["parse_topic_ticks", "ingest_logs_to_index", "logs_to_cells", "log_word_count"])
def test_replays_are_removed_without_sorting(spark, small, name):
    assert "SortAggregate" not in _plan(jobs()[name](spark, small))
