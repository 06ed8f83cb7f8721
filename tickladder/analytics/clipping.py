"""Window statistics with outliers removed by sigma clipping.

Each pass drops the prices that are too far from the mean of the remaining ones. Retained prices
always form an interval, so the only state per window is its bounds and a few aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.columns import evaluate_once
from tickladder.functions.numbers import FLAT_STDDEV_THRESHOLD
from tickladder.functions.times import floor_time
from tickladder.operators.skew import skew_join, split_hot_groups
from tickladder.operators.ticks import priced
from tickladder.storage import checkpoint_reliably

_KEYS = ["symbol", "window_start"]


def compute_clipped_stats(
    ticks: DataFrame,
    window_s: int = 300,
    num_stddevs: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per symbol and tumbling window."""
    window_start = floor_time("ts", window_s).alias("window_start")
    prices = priced(ticks).select("symbol", window_start, "price")
    regular_rows, hot_rows = split_hot_groups(prices, _KEYS)
    windows = _clip_in_memory(regular_rows, num_stddevs, max_passes)
    if hot_rows is not None:
        windows = windows.unionByName(
            _clip_distributed(hot_rows, num_stddevs, max_passes)
        )
    retained_stats = F.col("kept")
    return windows.select(
        *_KEYS,
        retained_stats["ticks"].alias("kept"),
        (F.col("total") - retained_stats["ticks"]).alias("removed"),
        F.col("passes").alias("rounds"),
        *moments.price_stats(retained_stats.getField),
    )


def _is_within_clip_bounds(
    price: Column, retained_stats: Column, num_stddevs: float
) -> Column:
    """Check that `price` is within the range of `retained_stats` and not clipped by this pass."""
    stddev = moments.deviation(retained_stats.getField)
    is_inlier = (stddev <= FLAT_STDDEV_THRESHOLD) | (
        F.abs(price - retained_stats["mean"]) <= num_stddevs * stddev
    )
    return price.between(retained_stats["low"], retained_stats["high"]) & is_inlier


def _clip_in_memory(
    prices: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Run all passes on an array of each window's prices. The caller must check window sizes."""

    def build_state(values: Column, passes: Column, converged: Column) -> Column:
        summary = moments.summarize_array(values).alias("kept")
        return F.struct(summary, passes.alias("passes"), converged.alias("settled"))

    def clip(state: Column, _: Column) -> Column:
        def next_state(inliers: Column) -> Column:
            converged = F.size(inliers) == state["kept"]["ticks"]
            return build_state(
                inliers, state["passes"] + (~converged).cast("int"), converged
            )

        inliers = F.filter(
            "prices",
            lambda price: _is_within_clip_bounds(price, state["kept"], num_stddevs),
        )
        return F.when(state["settled"], state).otherwise(
            evaluate_once(inliers, next_state)
        )

    groups = prices.repartition(*_KEYS).groupBy(*_KEYS)
    windows = groups.agg(F.collect_list("price").alias("prices"))
    initial_state = build_state(F.col("prices"), F.lit(0), F.lit(False))
    final_state = F.aggregate(F.array_repeat(F.lit(0), max_passes), initial_state, clip)
    clipped = windows.select(
        *_KEYS, F.size("prices").cast("long").alias("total"), final_state.alias("end")
    )
    return clipped.select(*_KEYS, "total", "end.kept", "end.passes")


def _clip_distributed(
    prices: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Run one aggregation per pass, for the few windows that are too large for a single task."""
    prices = checkpoint_reliably(prices)
    summary = F.struct(*moments.summarize("price"))
    windows = checkpoint_reliably(
        prices.groupBy(*_KEYS).agg(
            F.count("*").alias("total"), summary.alias("kept"), F.lit(0).alias("passes")
        )
    )
    any_clipped = F.count("*") < F.max("kept.ticks")
    passes = F.max("passes") + any_clipped.cast("int")
    for pass_number in range(1, max_passes + 1):
        windows = checkpoint_reliably(
            skew_join(prices, windows, _KEYS)
            .filter(_is_within_clip_bounds(F.col("price"), F.col("kept"), num_stddevs))
            .groupBy(*_KEYS, "total")
            .agg(summary.alias("kept"), passes.alias("passes"))
        )
        if windows.filter(F.col("passes") == pass_number).isEmpty():
            break
    return windows
