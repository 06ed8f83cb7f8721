"""Skew detection and handling for operators that process a whole group in one task.

Most operators pre-aggregate and need no check. Those that must sort or buffer a group first count
the rows per group in a pass with map-side combine. A group is hot if it exceeds one core's share
of the rows or `spark.tickladder.maxGroupRows`. Hot groups use a separate code path that spreads
them over many tasks and still gives exact results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.storage import checkpoint_reliably

MAX_GROUP_ROWS_SETTING = "spark.tickladder.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 2_000_000
TASK_ROWS_SETTING = "spark.tickladder.taskRows"
_DEFAULT_TASK_ROWS = 300_000
# Splitting a group smaller than this costs more than it saves.
_MIN_HOT_GROUP_ROWS = 100_000
_MAX_BROADCAST_KEYS = 100_000
_TASKS_PER_CORE = 3
# Enough bits to hold any shuffle partition ID.
_PARTITION_BITS = 24


@dataclass(frozen=True)
class GroupSizes:
    """Row `counts` per group, their maximum (`largest`) and `total`, and the per-task `limit`."""

    keys: Sequence[str]
    counts: DataFrame
    largest: int
    total: int
    limit: int

    @property
    def task_loads(self) -> int:
        """Number of tasks needed at `limit` rows each; an upper bound on the hot group count."""
        return ceil(self.total / self.limit)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into groups that fit in one task and hot groups (None if there are none)."""
        if self.largest <= self.limit:
            return df, None
        hot_keys = checkpoint_reliably(self.counts.filter(F.col("count") > self.limit))
        if self.task_loads <= _MAX_BROADCAST_KEYS:
            hot_keys = F.broadcast(hot_keys)
        non_hot_df = skew_join(df, hot_keys, self.keys, "left_anti")
        return non_hot_df, skew_join(df, hot_keys, self.keys, "left_semi")


def measure_groups(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    spark = df.sparkSession
    counts = df.groupBy(*keys).count()
    largest, total = (
        size or 0 for size in counts.agg(F.max("count"), F.sum("count")).first()
    )
    cap = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))
    per_core = total // spark.sparkContext.defaultParallelism
    return GroupSizes(
        keys, counts, largest, total, min(cap, max(_MIN_HOT_GROUP_ROWS, per_core))
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    return measure_groups(df, keys).split(df)


def assign_ordered_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    made_from: DataFrame | None = None,
) -> DataFrame:
    """Assign each row a `block` that fits in one task, and the number of `copies` it represents.

    The initial `block` is in epoch seconds and must be non-decreasing in `order`. Hot blocks are
    deduplicated and split into smaller blocks. If `df` was aggregated from another DataFrame, pass
    that as `made_from` to count its rows instead, which saves a shuffle.
    """
    # Reserve the low bits for the sub-block IDs of a hot block.
    initial_block = {"block": F.shiftleft(block.cast("long"), _PARTITION_BITS)}
    source_df = df if made_from is None else made_from
    sizes = measure_groups(source_df.withColumns(initial_block), [*keys, "block"])
    non_hot_df, hot_df = sizes.split(df.withColumns(initial_block))
    blocks = non_hot_df.withColumn("copies", F.lit(1))
    if hot_df is None:
        return blocks
    deduped = hot_df.groupBy(*hot_df.columns).agg(F.count("*").alias("copies"))
    return blocks.unionByName(
        assign_range_blocks(deduped, [*keys, *order], sizes, F.col("block"))
    )


def assign_id_blocks(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Assign blocks ordered by a unique, possibly sparse ID: one per key, unless the key is hot."""
    return assign_ordered_blocks(df, keys, [id_column], F.lit(0))


def assign_range_blocks(
    df: DataFrame, order: Sequence[str], sizes: GroupSizes, offset: Column | int = 0
) -> DataFrame:
    """Range-partition rows into evenly sized blocks, numbered from `offset` in a `block` column.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    ranges = df.repartitionByRange(
        max(_shuffle_partitions(df), sizes.task_loads), *order
    )
    return checkpoint_reliably(
        ranges.withColumn("block", F.spark_partition_id().cast("long") + offset)
    )


def skew_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE does that only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. An extra join key that nothing else uses ensures both.
    """
    left, right = (
        df.withColumn("own_key", F.hash(*keys)) for df in (large_df, small_df)
    )
    return left.join(right, [*keys, "own_key"], how).drop("own_key")


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, where sizing by bytes would yield too few tasks."""
    num_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_tasks, _shuffle_partitions(df)), *keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition so that the number of partitions, rather than their size, grows with `row_count`.

    Spark sizes partitions by shuffle bytes, a fraction of the memory needed to hash and sort rows.
    """
    spark = df.sparkSession
    num_tasks = max(
        estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_tasks, *keys)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """How many tasks hold `count` rows, at `spark.tickladder.taskRows` each."""
    return ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def _shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))
