"""Z-scores for every tick, including those that do not fall on a window boundary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions.numbers import zscore
from tickladder.functions.times import floor_time, add_seconds
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.histories import with_last_windows, with_trailing_windows
from tickladder.operators.medians import (
    compute_medians_distributed,
    compute_medians_in_memory,
)
from tickladder.operators.skew import measure_groups, repartition_by_row_count
from tickladder.operators.ticks import TICK_COLUMNS, priced
from tickladder.storage import checkpoint_reliably

# Scales the median absolute deviation (MAD) of normally distributed data to its standard deviation.
_MAD_TO_STDDEV = 1.4826


def compute_asof_zscores(
    ticks: DataFrame, ladder: Ladder = STANDARD_LADDER, wanted: Column | bool = True
) -> DataFrame:
    """Score ticks matching `wanted` against each rung's latest completed window; null if empty."""
    return _score_per_rung(with_last_windows(ticks, ladder, wanted), ladder)


def compute_trailing_zscores(
    ticks: DataFrame, ladder: Ladder = STANDARD_LADDER
) -> DataFrame:
    """Score each tick against a trailing window of exactly each rung's length; null if empty."""
    return _score_per_rung(with_trailing_windows(ticks, ladder), ladder)


def compute_robust_zscores(ticks: DataFrame, window_s: int = 300) -> DataFrame:
    """Score each tick against the median and MAD of the previous tumbling window."""
    keys = ["symbol", "window_start"]
    windowed_ticks = priced(ticks).select(
        *TICK_COLUMNS, floor_time("ts", window_s).alias("window_start")
    )
    group_sizes = measure_groups(windowed_ticks, keys)
    regular_rows, hot_rows = group_sizes.split(windowed_ticks)
    ticks = repartition_by_row_count(regular_rows, group_sizes.total, *keys).distinct()
    baseline = compute_medians_in_memory(ticks, keys, "price", with_mad=True)
    if hot_rows is not None:
        hot_rows = checkpoint_reliably(hot_rows.distinct())
        ticks = ticks.unionByName(hot_rows)
        baseline = baseline.unionByName(
            compute_medians_distributed(hot_rows, keys, "price", with_mad=True)
        )
    baseline = baseline.withColumn(
        "window_start", add_seconds("window_start", window_s)
    )
    score = zscore(F.col("price"), F.col("median"), _MAD_TO_STDDEV * F.col("mad"))
    stat_cols = F.col("median").alias("median_price"), "mad", score.alias("robust_z")
    return ticks.join(baseline, keys).select("tick_id", "symbol", "ts", *stat_cols)


def _score_per_rung(ticks: DataFrame, ladder: Ladder) -> DataFrame:
    def score(index: int) -> Column:
        mean = F.col(f"avg_price_{index}")
        stddev = F.col(f"std_price_{index}")
        return F.when(mean.isNotNull(), zscore(F.col("price"), mean, stddev))

    scores = [
        score(index).alias(f"z_{rung.label}") for index, rung in enumerate(ladder)
    ]
    return ticks.select("tick_id", "symbol", "ts", *scores)
