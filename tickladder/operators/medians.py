"""Exact medians for groups of any size. Values and keys must not be null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.operators.ordering import with_running_totals
from tickladder.operators.skew import (
    GroupSizes,
    measure_groups,
    assign_range_blocks,
    skew_join,
)
from tickladder.storage import checkpoint_reliably


def compute_medians(
    df: DataFrame, value_col: str, group_sizes: GroupSizes
) -> DataFrame:
    """Compute each group's `median`, in memory or distributed depending on its measured size."""
    keys = group_sizes.keys
    regular_df, hot_df = group_sizes.split(df.select(*keys, value_col))
    medians = compute_medians_in_memory(regular_df.repartition(*keys), keys, value_col)
    return (
        medians
        if hot_df is None
        else medians.unionByName(compute_medians_distributed(hot_df, keys, value_col))
    )


def compute_medians_in_memory(
    df: DataFrame, keys: Sequence[str], value_col: str, with_mad: bool = False
) -> DataFrame:
    """Compute the `median` of groups known to fit in memory.

    If `with_mad` is set, also compute the median absolute deviation (`mad`).
    """
    groups = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col)).alias("values")
    )
    medians = groups.withColumn("median", sorted_array_median(F.col("values")))
    if with_mad:
        abs_deviations = F.sort_array(
            F.transform("values", lambda x: F.abs(x - F.col("median")))
        )
        medians = medians.withColumn("values", abs_deviations).withColumn(
            "mad", sorted_array_median(F.col("values"))
        )
    return medians.drop("values")


def compute_medians_distributed(
    df: DataFrame, keys: Sequence[str], value_col: str, with_mad: bool = False
) -> DataFrame:
    """Like `compute_medians_in_memory`, but rank values across many tasks to handle hot groups."""
    df = df.select(*keys, F.col(value_col).alias("value"))
    medians = _ranked_median(df, keys)
    if not with_mad:
        return medians
    medians = checkpoint_reliably(medians)
    abs_deviation = F.abs(F.col("value") - F.col("median"))
    mad_df = _ranked_median(
        skew_join(df, medians, keys).withColumn("value", abs_deviation), keys
    )
    return medians.join(mad_df.withColumnRenamed("median", "mad"), list(keys))


def sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) / 2


def _ranked_median(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_counts = df.groupBy(*keys, "value").count()
    blocks = assign_range_blocks(
        value_counts, [*keys, "value"], measure_groups(df, keys)
    )
    group_sizes = blocks.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked_df = skew_join(
        with_running_totals(blocks, keys, ["value"], {"count": F.sum}),
        group_sizes,
        keys,
    )
    midpoint_offset = 2 * F.col("running_count") - F.col("size")
    lower = F.min(F.when(midpoint_offset >= 0, F.col("value")))
    upper = F.min(F.when(midpoint_offset > 0, F.col("value")))
    return ranked_df.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
