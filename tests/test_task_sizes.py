"""Tests that task count scales with row count, regardless of shuffle size in bytes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_tick_df
from tickladder.analytics.tick_scores import compute_robust_zscores
from tickladder.models.ewma import ewma_zscores
from tickladder.sinks.targets import FolderTargets

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(spark):
    spark.conf.set("spark.tickladder.taskRows", TASK_ROWS)
    yield
    spark.conf.unset("spark.tickladder.taskRows")


def assert_evenly_spread(df, expected_count):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert len(partition_ids) == expected_count
    assert max(map(partition_ids.count, set(partition_ids))) <= 2 * TASK_ROWS


def test_robust_zscores_are_evenly_partitioned(spark):
    ticks = make_tick_df(spark, [(100 * n, float(n)) for n in range(800)])
    assert_evenly_spread(compute_robust_zscores(ticks), 797)


def test_ewma_zscores_are_evenly_partitioned(spark):
    ticks = make_tick_df(spark, [(3600 * n, float(n)) for n in range(800)])
    assert_evenly_spread(ewma_zscores(ticks), 800)


def test_large_target_write_is_parallel_and_idempotent(spark, tmp_path):
    entries = spark.range(800).selectExpr(
        "'fast' target_name",
        "'30s' window_label",
        "'A' symbol",
        "double(id) zscore_price",
        "timestamp_seconds(0) ts",
        "ts appended_at",
        "0L shard_id",
        "id msg_offset",
        "1 entry_no",
    )
    targets = FolderTargets(str(tmp_path))
    for _ in range(2):
        targets.append(entries, ["fast"], "first")
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert max(rows_per_file) <= 2 * TASK_ROWS
    assert sorted(row.zscore_price for row in targets.read(spark).collect()) == list(
        range(800)
    )
