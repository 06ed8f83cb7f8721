"""Trading and alerting signals derived from moving statistics, and their evaluation metrics."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.analytics.prices import forward_fill
from tickladder.analytics.tick_scores import compute_asof_zscores
from tickladder.functions.numbers import FLAT_STDDEV_THRESHOLD, sum_if
from tickladder.functions.times import DAY_S, floor_seconds, floor_time, add_seconds
from tickladder.ladder import STANDARD_LADDER, Ladder, Rung, common_pane_s
from tickladder.operators.moving_stats import moving_stats, join_windows_to_ticks
from tickladder.operators.ordering import neighbour_pairs
from tickladder.operators.scores import window_scores
from tickladder.operators.ticks import (
    first_per_key,
    get_latest_verdicts,
    filter_positive_prices,
    priced,
)


def returns_by_score_band(
    ticks: DataFrame,
    ladder: Ladder = STANDARD_LADDER,
    horizon_s: int = 60,
    max_age_s: int = 30,
) -> DataFrame:
    """Aggregate forward returns over `horizon_s` by label and integer z-score band (-3 to 3).

    The future price is the latest one as of the horizon, provided it is less than `max_age_s` old.
    """
    prices = filter_positive_prices(ticks).select("symbol", "ts", "tick_id", "price")
    ticks = first_per_key(prices, ["symbol", "ts"], ["tick_id"])
    future_prices = forward_fill(
        ticks, gcd(common_pane_s(ladder), horizon_s), max_age_s
    ).select(
        "symbol",
        add_seconds("grid_ts", -horizon_s).alias("ts"),
        F.col("price").alias("later"),
    )
    scored = window_scores(join_windows_to_ticks(ticks, ladder), "high_price")
    band = F.greatest(F.least("zscore_price", F.lit(3.0)), F.lit(-3.0)).cast("int")
    price = F.col("high_price")
    return (
        scored.join(future_prices, ["symbol", "ts"])
        .groupBy("window_label", band.alias("band"))
        .agg(
            F.count("*").alias("signals"),
            F.count_if(F.col("later") > price).alias("rises"),
            F.avg(F.log(F.col("later") / price)).alias("mean_return"),
        )
    )


def evaluate_thresholds(
    ticks: DataFrame,
    reviews: DataFrame,
    ladder: Ladder = STANDARD_LADDER,
    thresholds: Sequence[int] = (2, 3, 4, 6, 10),
) -> DataFrame:
    """Compute precision and recall of flagging ticks by as-of z-score, per label and threshold."""
    is_bad = F.col("is_bad")

    def count_outcomes(label: str, threshold: int) -> Column:
        is_flagged = F.abs(F.col(f"`z_{label}`")) >= threshold
        true_positives = F.count_if(is_flagged & is_bad)
        false_positives = F.count_if(is_flagged & ~is_bad)
        return F.struct(
            F.lit(label).alias("window_label"),
            F.lit(threshold).alias("threshold"),
            true_positives.alias("hits"),
            false_positives.alias("false_alarms"),
            (F.count_if(is_bad) - true_positives).alias("misses"),
        )

    outcomes = [
        count_outcomes(rung.label, threshold)
        for rung in ladder
        for threshold in thresholds
    ]
    verdicts = get_latest_verdicts(reviews)
    ticks_with_verdicts = ticks.join(verdicts, "tick_id", "left")
    reviewed_scores = compute_asof_zscores(
        ticks_with_verdicts, ladder, wanted=is_bad.isNotNull()
    ).join(verdicts, "tick_id")
    true_positives = F.col("hits")
    return (
        reviewed_scores.agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "alert_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "alert_recall",
            F.try_divide(true_positives, true_positives + F.col("misses")),
        )
    )


def count_band_breakouts(
    ticks: DataFrame, length_s: int = 300, slide_s: int = 50, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute each window's Bollinger bands and count the next slide's ticks outside them."""
    keys = ["symbol", "ts"]
    ticks = priced(ticks)
    mean = F.col("avg_price")
    half_width = num_stddevs * F.col("std_price")
    bands = (
        moving_stats(ticks, [Rung("band", length_s, slide_s)])
        .filter(F.col("std_price") > FLAT_STDDEV_THRESHOLD)
        .select(
            *keys,
            (mean - half_width).alias("lower_band"),
            (mean + half_width).alias("upper_band"),
        )
    )
    price_counts = ticks.groupBy(
        "symbol", floor_time("ts", slide_s).alias("ts"), "price"
    ).count()
    # An inner join lets Spark split skewed partitions; the union restores bands without ticks.
    prices_with_bands = price_counts.join(bands, keys).unionByName(
        bands, allowMissingColumns=True
    )
    price = F.col("price")
    return prices_with_bands.groupBy(*bands.columns).agg(
        sum_if(price.isNotNull(), "count").alias("ticks"),
        sum_if(price < F.col("lower_band"), "count").alias("below"),
        sum_if(price > F.col("upper_band"), "count").alias("above"),
    )


def find_crossovers(
    ticks: DataFrame, fast_s: int = 60, slow_s: int = 300, step_s: int = 50
) -> DataFrame:
    """Find crossovers of the fast and slow moving averages, evaluated at multiples of `step_s`."""
    window_lengths = {"fast_mean": fast_s, "slow_mean": slow_s}
    ladder = [
        Rung(name, length, step_s, -length % step_s)
        for name, length in window_lengths.items()
    ]
    windows = moving_stats(priced(ticks), ladder).groupBy("symbol", "ts")
    means = windows.agg(
        *(
            F.max(F.when(F.col("window_label") == n, F.col("avg_price"))).alias(n)
            for n in window_lengths
        )
    )
    mean_diff = F.col("fast_mean") - F.col("slow_mean")
    trends = means.filter(F.abs(mean_diff) > FLAT_STDDEV_THRESHOLD).withColumns(
        {
            "direction": F.when(mean_diff > 0, "up").otherwise("down"),
            "block": floor_seconds("ts", DAY_S),
        }
    )
    pairs = neighbour_pairs(trends, ["symbol"], ["ts"], ["direction", *window_lengths])
    return pairs.filter(F.col("before.direction") != F.col("after.direction")).select(
        "symbol",
        "after.ts",
        "after.direction",
        F.col("before.ts").alias("previous_ts"),
        "after.fast_mean",
        "after.slow_mean",
    )
