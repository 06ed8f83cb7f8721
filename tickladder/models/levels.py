"""Mean reversion and segmentation models, fitted to each symbol's log minute closes."""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickladder.functions.times import DAY_S, floor_seconds
from tickladder.operators.bars import minute_closes, minute_returns
from tickladder.operators.ordering import with_running_totals
from tickladder.operators.skew import (
    skew_join,
    split_hot_groups,
    repartition_for_compute,
)
from tickladder.storage import checkpoint_reliably

_SEGMENT_KEY = ["symbol", "segment"]
# Round gains to this resolution before comparing, so floating-point error doesn't break ties.
_GAIN_RESOLUTION = 1e-12


def fit_mean_reversion(ticks: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit an AR(1) model to log minute closes and return the slope `phi` and its half-life."""
    x, y = F.log("previous_close"), F.log("close")
    # Regressing y - x gives the same residuals while avoiding catastrophic cancellation.
    log_return = y - x
    pair_count = F.count("*")
    slope = F.try_divide(F.covar_pop(x, log_return), F.var_pop(x))
    residual_variance = F.greatest(
        F.var_pop(log_return) - slope * F.covar_pop(x, log_return), F.lit(0.0)
    )
    phi = F.col("phi")
    is_mean_reverting = (phi > 0.001) & (phi < 0.999)
    return (
        minute_returns(ticks)
        .groupBy("symbol")
        .agg(
            pair_count.alias("pairs"),
            F.when(F.min(x) < F.max(x), 1 + slope).alias("phi"),
            F.sqrt(F.try_divide(residual_variance * pair_count, pair_count - 2)).alias(
                "residual_std"
            ),
        )
        .filter((F.col("pairs") >= min_pairs) & phi.isNotNull())
        .withColumn(
            "half_life_minutes", F.when(is_mean_reverting, log(0.5) / F.log(phi))
        )
    )


def segment_price_levels(
    ticks: DataFrame, depth: int = 6, min_closes: int = 5, min_gain: float = 1e-4
) -> DataFrame:
    """Run `depth` rounds of binary segmentation, splitting each segment to minimise squared error.

    Ticks are first aggregated to minute closes. A symbol that fits in one task is shuffled once,
    and every split then reuses that partitioning.
    """
    closes = checkpoint_reliably(minute_closes(ticks)).withColumn("segment", F.lit(1))
    regular_df, hot_df = split_hot_groups(closes, ["symbol"])
    best_split = _best_split_point(min_closes, min_gain)
    closes = _split_within_partitions(
        repartition_for_compute(regular_df, "symbol"), best_split, depth
    )
    if hot_df is not None:
        closes = closes.unionByName(_split_distributed(hot_df, best_split, depth))
    return (
        closes.groupBy(*_SEGMENT_KEY)
        .agg(
            F.min("ts").alias("first_minute"),
            F.max("ts").alias("last_minute"),
            F.count("*").alias("minutes"),
            F.exp(F.avg(F.log("close"))).alias("level_price"),
        )
        .drop("segment")
    )


def _best_split_point(min_closes: int, min_gain: float) -> Column:
    """Build an aggregate returning a struct with the `ts` after which to split a segment.

    Requires each close's `running_one` and `running_level`, and its segment's `size` and `mean`.
    """
    left_size = F.col("running_one")
    size = F.col("size")
    right_size = size - left_size
    centred_sum = F.col("running_level") - left_size * F.col("mean")
    gain = F.when(
        F.least(left_size, right_size) >= min_closes,
        centred_sum**2 * size / left_size / right_size,
    )
    rank = (-F.rint(gain / _GAIN_RESOLUTION)).alias("rank")
    return F.min(F.when(gain > min_gain, F.struct(rank, "ts")))


def _split_within_partitions(
    closes: DataFrame, best_split: Column, depth: int
) -> DataFrame:
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("ts")
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stat_cols = {
        "running_one": F.count("*").over(running_window),
        "running_level": F.sum("level").over(running_window),
        "size": F.count("*").over(full_window),
        "mean": F.avg("level").over(full_window),
    }
    closes = _with_level(
        closes, F.min_by("close", "ts").over(Window.partitionBy("symbol"))
    )
    for _ in range(depth):
        closes = _bisect_segments(
            closes.withColumns(stat_cols).withColumn(
                "cut", best_split.over(full_window)
            )
        )
    return closes


def _split_distributed(closes: DataFrame, best_split: Column, depth: int) -> DataFrame:
    first_closes = closes.groupBy("symbol").agg(
        F.min_by("close", "ts").alias("first_close")
    )
    closes = _with_level(
        skew_join(closes, first_closes, ["symbol"]), F.col("first_close")
    )
    segment_aggs = F.count("*").alias("size"), F.avg("level").alias("mean")
    for _ in range(depth):
        daily_blocks = closes.withColumns(
            {"block": floor_seconds("ts", DAY_S), "one": F.lit(1)}
        )
        running_df = with_running_totals(
            daily_blocks, _SEGMENT_KEY, ["ts"], {"one": F.sum, "level": F.sum}
        )
        stats_df = skew_join(
            running_df, closes.groupBy(*_SEGMENT_KEY).agg(*segment_aggs), _SEGMENT_KEY
        )
        split_points = stats_df.groupBy(*_SEGMENT_KEY).agg(best_split.alias("cut"))
        closes = checkpoint_reliably(
            _bisect_segments(skew_join(closes, split_points, _SEGMENT_KEY))
        )
    return closes


def _with_level(closes: DataFrame, first_close: Column) -> DataFrame:
    """Add `level`, the log price taken relative to the first close to keep its sums small."""
    return closes.withColumn("level", F.log(F.col("close") / first_close))


def _bisect_segments(closes: DataFrame) -> DataFrame:
    """Reassign rows of segment s to 2s + 1 if they fall after its `cut`, and to 2s otherwise."""
    child_offset = F.when(F.col("ts") > F.col("cut.ts"), 1).otherwise(0)
    segment = (2 * F.col("segment") + child_offset).alias("segment")
    return closes.select("symbol", "ts", "close", "level", segment)
