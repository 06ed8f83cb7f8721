"""Reconciliation checks between the outputs of pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.functions.numbers import FLAT_STDDEV_THRESHOLD, is_finite, sum_if
from tickladder.functions.times import utc_date
from tickladder.functions.windows import explode_rungs
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.messages import ENTRY_ORDER
from tickladder.operators.moving_stats import (
    SERIES_KEY,
    WINDOW_KEY,
    get_latest_published_stats,
    moving_stats,
    join_windows_to_ticks,
)
from tickladder.operators.routing import Routes, is_routed
from tickladder.operators.scores import price_ranges, range_zscore
from tickladder.operators.skew import skew_join
from tickladder.operators.ticks import priced, timed


def compute_score_coverage(
    ticks: DataFrame, ladder: Ladder = STANDARD_LADDER
) -> DataFrame:
    """Count ticks per symbol and label by outcome: off-grid, no history, flat or scored."""
    ticks = priced(ticks)
    stddev = F.col("std_price")
    on_grid = (
        join_windows_to_ticks(ticks, ladder)
        .groupBy(*SERIES_KEY)
        .agg(
            sum_if(stddev.isNull(), "quotes").alias("no_history"),
            sum_if(stddev <= FLAT_STDDEV_THRESHOLD, "quotes").alias("flat"),
            sum_if(stddev > FLAT_STDDEV_THRESHOLD, "quotes").alias("scored"),
        )
    )
    totals = (
        ticks.groupBy("symbol")
        .agg(F.count("*").alias("ticks"))
        .select("*", explode_rungs(ladder))
    )
    outcome_cols = ["no_history", "flat", "scored"]
    off_grid = F.col("ticks") - sum(map(F.col, outcome_cols))
    counts = totals.join(on_grid, SERIES_KEY, "left").fillna(0, outcome_cols)
    return counts.select(
        *SERIES_KEY, "ticks", off_grid.alias("off_grid"), *outcome_cols
    )


def compare_published_means(
    ticks: DataFrame,
    entries: DataFrame,
    ladder: Ladder = STANDARD_LADDER,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Reconcile each window's latest published mean with the mean recomputed from its ticks.

    `tolerance` is relative to the recomputed mean.
    """
    computed_avg = F.col("computed_avg")
    published_avg = F.col("published_avg")
    computed = moving_stats(priced(ticks), ladder).withColumnRenamed(
        "avg_price", "computed_avg"
    )
    published = get_latest_published_stats(entries).withColumnRenamed(
        "avg_price", "published_avg"
    )
    status = (
        F.when(F.col("published_at").isNull(), "unpublished")
        .when(computed_avg.isNull(), "no_ticks")
        .when(
            F.abs(published_avg - computed_avg) <= tolerance * F.abs(computed_avg),
            "agrees",
        )
        .otherwise("differs")
    )
    joined = computed.join(published, WINDOW_KEY, "full")
    return joined.select(
        *WINDOW_KEY, computed_avg, published_avg, status.alias("status")
    )


def compute_revision_bias(
    ticks: DataFrame, entries: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Measure how much the maximum z-score across revisions exceeds that of the latest revision."""
    has_finite_stats = is_finite("avg_price") & is_finite("std_price")
    valid_entries = entries.dropna(subset=WINDOW_KEY).filter(has_finite_stats)
    joined = skew_join(valid_entries, price_ranges(priced(ticks)), ["symbol", "ts"])
    excess_by_window = joined.groupBy(*WINDOW_KEY).agg(
        (
            F.max(range_zscore()) - F.max_by(range_zscore(), F.struct(*ENTRY_ORDER))
        ).alias("excess")
    )
    return excess_by_window.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("instants"),
        F.count_if(F.col("excess") > tolerance).alias("inflated"),
        F.avg("excess").alias("mean_excess"),
        F.max("excess").alias("max_excess"),
    )


def compare_topic_with_store(
    entries: DataFrame,
    stored_scores: DataFrame,
    routes: Routes,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Count missing, matching, mismatched and duplicate scores per symbol, label and day."""
    combined = entries.select(
        *WINDOW_KEY, F.col("zscore_price").alias("sent")
    ).unionByName(
        stored_scores.select(*WINDOW_KEY, F.col("zscore_price").alias("kept")),
        allowMissingColumns=True,
    )
    topic_score = F.col("sent")
    store_score = F.col("kept")
    scores_by_key = (
        timed(combined)
        .filter(is_routed(routes) & is_finite(F.coalesce(topic_score, store_score)))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max(topic_score).alias("sent"),
            F.max(store_score).alias("kept"),
            F.count(store_score).alias("copies"),
        )
    )
    return scores_by_key.groupBy(*SERIES_KEY, utc_date("ts").alias("utc_date")).agg(
        F.count_if(store_score.isNull()).alias("topic_only"),
        F.count_if(topic_score.isNull()).alias("store_only"),
        F.count_if(F.abs(topic_score - store_score) <= tolerance).alias("agreeing"),
        F.count_if(F.abs(topic_score - store_score) > tolerance).alias("differing"),
        F.count_if(F.col("copies") > 1).alias("doubled"),
    )
