"""Price analytics: resampling, time-weighted statistics, volatility and drawdown."""

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.times import (
    HOUR_S,
    MICROS,
    ceil_time,
    floor_seconds,
    floor_time,
    micros_between,
    add_seconds,
)
from tickladder.operators.bars import minute_returns
from tickladder.operators.ordering import neighbour_pairs, with_running_totals
from tickladder.operators.skew import assign_ordered_blocks
from tickladder.operators.ticks import (
    EVENT_ORDER,
    last_per_key,
    filter_positive_prices,
    priced,
)

# KLL sketches of this size give the price bands a normalized rank error of about 1/700.
_BAND_SKETCH_SIZE = 2_000
_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def forward_fill(ticks: DataFrame, step_s: int = 5, max_age_s: int = 60) -> DataFrame:
    """Resample to a `step_s` grid using each symbol's latest tick, if less than `max_age_s` old."""
    step = ceil_time("ts", step_s).alias("step")
    prices = priced(ticks).select("symbol", step, *EVENT_ORDER, "price")
    latest_per_step = last_per_key(prices, ["symbol", "step"], EVENT_ORDER)
    intervals = _with_validity_intervals(
        latest_per_step.withColumn("block", floor_seconds("ts", HOUR_S)), max_age_s
    )
    start_us = F.unix_micros(ceil_time("ts", step_s))
    end_us = F.unix_micros("until") - 1
    grid_points = F.when(
        start_us <= end_us,
        F.sequence(start_us, end_us, F.lit(step_s * MICROS).cast("long")),
    )
    return intervals.withColumn("point", F.explode(grid_points)).select(
        "symbol",
        F.timestamp_micros("point").alias("grid_ts"),
        "price",
        "tick_id",
        F.col("ts").alias("source_ts"),
    )


def compute_time_weighted_stats(
    ticks: DataFrame, window_s: int = 300, max_age_s: int = 30
) -> DataFrame:
    """Compute the time-weighted mean and population standard deviation per tumbling window."""
    prices = priced(ticks).select("symbol", *EVENT_ORDER, "price")
    blocks = assign_ordered_blocks(
        prices, ["symbol"], EVENT_ORDER, floor_seconds("ts", HOUR_S)
    )
    window_starts = F.sequence(
        *(floor_seconds(bound, window_s) for bound in ("ts", "until")), F.lit(window_s)
    )
    window_start = F.timestamp_seconds("start")
    overlap_us = micros_between(
        F.greatest("ts", window_start),
        F.least("until", add_seconds(window_start, window_s)),
    )
    windows = (
        _with_validity_intervals(blocks, max_age_s)
        .withColumn("start", F.explode(window_starts))
        .select(
            "symbol",
            window_start.alias("window_start"),
            *moments.summarize_value(F.col("price"), overlap_us),
        )
        .filter(F.col("weight") > 0)
        .groupBy("symbol", "window_start")
    )
    return windows.agg(*moments.merge()).select(
        "symbol",
        "window_start",
        (F.col("weight") / MICROS).alias("covered_seconds"),
        moments.average().alias("avg_price"),
        moments.deviation(sample=False).alias("std_price"),
    )


def estimate_quantile_bands(
    ticks: DataFrame, length_s: int = HOUR_S, slide_s: int = 600
) -> DataFrame:
    """Estimate the p05, p50 and p95 prices per sliding window by merging per-pane KLL sketches."""
    panes = (
        priced(ticks)
        .groupBy(floor_time("ts", gcd(length_s, slide_s)).alias("pane"), "symbol")
        .agg(F.kll_sketch_agg_double("price", _BAND_SKETCH_SIZE).alias("sketch"))
    )
    window = F.window("pane", f"{length_s} seconds", f"{slide_s} seconds")
    merged_sketch = F.kll_merge_agg_double("sketch", _BAND_SKETCH_SIZE).alias("sketch")
    bands = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in _BAND_QUANTILES.items()
    ]
    tick_count = F.kll_sketch_get_n_double("sketch").alias("ticks")
    windows = panes.groupBy("symbol", window).agg(merged_sketch)
    return windows.select("symbol", F.col("window.end").alias("ts"), tick_count, *bands)


def compute_hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Compute hourly realized volatility as the root sum of squared one-minute log returns."""
    log_return = F.col("log_return")
    hourly_groups = minute_returns(ticks).groupBy(
        "symbol", floor_time("ts", HOUR_S).alias("hour_start")
    )
    return hourly_groups.agg(
        F.count("*").alias("minutes"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def compute_max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, taking the earliest on ties."""
    prices = filter_positive_prices(ticks).select("symbol", *EVENT_ORDER, "price")
    blocks = assign_ordered_blocks(
        prices, ["symbol"], EVENT_ORDER, floor_seconds("ts", HOUR_S)
    )
    peak_sort_key = F.struct((-F.col("price")).alias("negated"), "ts")
    running_peaks = with_running_totals(
        blocks.withColumn("peak", peak_sort_key),
        ["symbol"],
        EVENT_ORDER,
        {"peak": F.min},
    )
    peak_price = -F.col("running_peak.negated")
    drawdown = 1 - F.col("price") / peak_price
    drawdown_struct = F.struct(
        drawdown.alias("drawdown"),
        F.col("running_peak.ts").alias("peak_ts"),
        peak_price.alias("peak_price"),
        F.col("ts").alias("trough_ts"),
        F.col("price").alias("trough_price"),
    )
    max_drawdown = F.min_by(drawdown_struct, F.struct(-drawdown, *EVENT_ORDER))
    return (
        running_peaks.groupBy("symbol")
        .agg(max_drawdown.alias("fall"))
        .select("symbol", "fall.*")
    )


def compute_lead_symbol_betas(ticks: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Compute the beta and correlation of one-minute returns against the most quoted symbol."""
    returns = minute_returns(ticks)
    lead_symbol = (
        filter_positive_prices(ticks)
        .groupBy("symbol")
        .count()
        .orderBy(F.desc("count"), "symbol")
        .limit(1)
    )
    lead_returns = returns.join(F.broadcast(lead_symbol), "symbol").select(
        "ts",
        F.col("symbol").alias("lead_symbol"),
        F.col("log_return").alias("lead_return"),
    )
    symbol_return = F.col("log_return")
    lead_return = F.col("lead_return")
    symbol_stddev, lead_stddev = (
        F.when(F.min(r) < F.max(r), F.stddev_pop(r))
        for r in (symbol_return, lead_return)
    )
    covariance = F.covar_pop(symbol_return, lead_return)
    return (
        returns.join(lead_returns, "ts")
        .groupBy("symbol", "lead_symbol")
        .agg(
            F.count("*").alias("minutes"),
            F.try_divide(covariance, lead_stddev * lead_stddev).alias("beta"),
            F.try_divide(covariance, lead_stddev * symbol_stddev).alias("correlation"),
        )
        .filter(F.col("minutes") >= min_minutes)
    )


def _with_validity_intervals(blocks: DataFrame, max_age_s: int) -> DataFrame:
    """Add `until`, each tick's expiry: the symbol's next tick time, capped at `ts + max_age_s`."""
    pairs = neighbour_pairs(blocks, ["symbol"], EVENT_ORDER, ["price"])
    valid_until = F.least("after.ts", add_seconds("before.ts", max_age_s)).alias(
        "until"
    )
    return pairs.select("symbol", "before.*", valid_until).filter(
        F.col("ts") < F.col("until")
    )
