"""Tests that inspect the physical plans of batch queries for scalability problems."""

import re

import pytest

from tickladder.operators.messages import decode_ticks
from tickladder.operators.ticks import priced
from tickladder.plans import anomalies, ingest, inputs, market, monitoring, statistics
from tickladder.plans.catalog import PLANS

_REPORT_MODULES = {module.__name__ for module in (anomalies, market, monitoring)}
REPORTS = [plan for plan in PLANS.values() if plan.__module__ in _REPORT_MODULES]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan", [*REPORTS, ingest.dedup_consecutive], ids=lambda p: p.__name__
)
def test_avoids_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, small_dir, explain, plan
):
    physical_plan = explain(plan(spark, small_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan
    )
    # Only partial aggregates (one row per task) may be shuffled to a single partition.
    exchange_children = re.findall(r"Exchange SinglePartition.*\n(.*)", physical_plan)
    assert all("keys=[], functions=[partial_" in child for child in exchange_children)


@pytest.mark.parametrize("plan", [statistics.ladder_stats, statistics.archive_zscores])
def test_window_plans_use_one_pruned_scan_and_no_joins(spark, small_dir, explain, plan):
    physical_plan = explain(plan(spark, small_dir))
    assert physical_plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(ts)]" in physical_plan
    assert (
        "ReadSchema: struct<symbol:string,price:double,ts:timestamp>" in physical_plan
    )
    assert not re.search("Join|SortAggregate|Arrow", physical_plan)


def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_dir, explain):
    ticks = decode_ticks(inputs.read_topic_records(spark, small_dir, "tick_messages"))
    assert explain(priced(ticks)).count("from_json") == explain(ticks).count(
        "from_json"
    )
