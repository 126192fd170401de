"""The keyed table beneath the index and the cell store. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from logtide.sinks.versions import VersionedTable

SCHEMA = "day string, id string, data string"


@pytest.fixture
def table(tmp_path):
    return VersionedTable(f"file:{tmp_path}/table", SCHEMA, ("day", "id"), "id", ("day",))


def scanned_rows(df) -> int:
    """Rows that the file scans of a query handed on."""
    df.collect()
    found, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif name == "FileSourceScanExec":
            found += plan.metrics().get("numOutputRows").get().value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def test_random_puts_and_merges_equal_a_dictionary(spark, table):
    random.seed(4)
    expected = {}
    for step in range(6):
        rows = {(random.choice(["2024", "007"]), f"it's {random.randrange(30)}\\"): random.choice(["x", "y", "", None]) for _ in range(12)}
        changed = sum(k not in expected or expected[k] != v for k, v in rows.items())
        batch = spark.createDataFrame([(*k, v) for k, v in rows.items()], SCHEMA)
        assert table.put(batch, lookup_keys=random.choice([1, 100])) == changed
        assert table.put(batch) == 0
        expected |= rows
        table.merge_recent(spark, fanout=3)
        assert {(r.day, r.id): r.data for r in table.read(spark).collect()} == expected
    live, within, _ = table._runs(spark)
    assert len(live) <= 5 and len(table.superseded(spark)) == len(within) > 6


def test_a_small_put_reads_only_files_that_may_hold_its_keys(spark, table):
    for run in range(5):
        table.put(spark.range(1000).select(F.lit("d").alias("day"), F.format_string(f"{run}-%d", F.col("id") * 7919 % 1000).alias("id"),
                                           F.lit("x").alias("data")).coalesce(1))
    stored = table._versions(spark, table._runs(spark)[0])
    batch = spark.createDataFrame([("d", f"3-{i}", "x") for i in range(15)] + [("d", f"9-{i}", "x") for i in range(15)], SCHEMA)
    assert scanned_rows(table._may_match(stored, batch, 100)) == 1000
    assert scanned_rows(table._may_match(stored, batch, 10)) == 5000


def test_a_write_that_never_finished_is_not_read(spark, table, tmp_path):
    rows = spark.createDataFrame([("d", "a", "x")], SCHEMA)
    table.put(rows)
    (tmp_path / "table" / "runs=000000000002-000000000002").mkdir()
    assert table.read(spark).count() == 1
    assert table.put(rows.withColumn("data", F.lit("y"))) == 1
    assert table.merge(spark) and not table.merge(spark)
    assert [r.data for r in table.read(spark).collect()] == ["y"]


def test_an_empty_table(spark, table):
    assert table.read(spark).count() == 0 and table.put(spark.createDataFrame([], SCHEMA)) == 0
    assert table.read(spark).count() == 0 and not table.merge(spark)
