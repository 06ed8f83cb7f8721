"""Compute z-scores of ticks against the windows that end exactly at their timestamp.

A window's end is exclusive, so a tick is never part of the statistics that it is scored against.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions.columns import evaluate_once, named_struct
from tickladder.functions.numbers import is_finite, zscore
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.moving_stats import WINDOW_KEY, join_windows_to_ticks
from tickladder.operators.ticks import timed

SCORE_SCHEMA = "symbol string, ts timestamp, window_label string, zscore_price double"


def price_ranges(ticks: DataFrame) -> DataFrame:
    """Return the minimum and maximum price per symbol and timestamp.

    The maximum score at a timestamp comes from one of those two prices, so joining this to the
    statistics gives the same scores as joining every tick to every entry.
    """
    return ticks.groupBy("ts", "symbol").agg(*_price_range_aggregates())


def _price_range_aggregates() -> list[Column]:
    return [F.min("price").alias("low_price"), F.max("price").alias("high_price")]


def range_zscore(get_stat: Callable[[str], Column] = F.col) -> Column:
    """Return the maximum z-score of a `price_ranges` row against `avg_price` and `std_price`."""
    bounds = (F.col("low_price"), F.col("high_price"))
    return F.greatest(
        *(zscore(p, get_stat("avg_price"), get_stat("std_price")) for p in bounds)
    )


def score_ticks(ticks: DataFrame, ladder: Ladder = STANDARD_LADDER) -> DataFrame:
    """Score ticks against their own history, keeping the max per symbol, timestamp and label."""
    return window_scores(join_windows_to_ticks(ticks, ladder))


def window_scores(windows: DataFrame, *extra_columns: str) -> DataFrame:
    """Score each `join_windows_to_ticks` row that has statistics, retaining `extra_columns`."""
    score = range_zscore().alias("zscore_price")
    return windows.filter(F.col("ticks").isNotNull()).select(
        *WINDOW_KEY, score, *extra_columns
    )


def score_against_published(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Score ticks against published statistics, keeping the max per symbol, timestamp and label.

    All entries are used, including those revised later. Both sides are aggregated before the join,
    so duplicates don't cause fan-out. Accepts batch DataFrames or watermarked streams.
    """
    versions = entries.groupBy(*WINDOW_KEY, "avg_price", "std_price").count()
    # Keep ticks on the right, where a stream-stream join matches finalized rows without adding
    # them to the state store.
    windows = versions.join(price_ranges(ticks), ["ts", "symbol"]).groupBy(*WINDOW_KEY)
    return windows.agg(F.max(range_zscore()).alias("zscore_price"))


def score_against_published_nested(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Like `score_against_published`, but nest labelled scores in `zscores`, sorted by label.

    The result has one row per join key, so a union and a single aggregation with map-side combine
    replace the join. A stream then needs one shuffle and one state store instead of seven.
    """
    label = F.col("window_label")
    version = F.when(label.isNotNull(), F.struct(label, "avg_price", "std_price"))
    unioned = ticks.select(
        "ts", "symbol", "price", F.lit(True).alias("is_tick")
    ).unionByName(
        entries.select("ts", "symbol", version.alias("version")),
        allowMissingColumns=True,
    )
    aggregated = unioned.groupBy("ts", "symbol").agg(
        *_price_range_aggregates(),
        F.bool_or("is_tick").alias("has_tick"),
        F.collect_set("version").alias("versions"),
    )

    def to_score(stats: Column) -> Column:
        return named_struct(
            window=stats["window_label"], zscore_price=range_zscore(stats.getField)
        )

    zscores = evaluate_once(
        F.sort_array(F.transform("versions", to_score)), _keep_last_per_label
    )
    matched = aggregated.filter(F.col("has_tick") & (F.size("versions") > 0))
    return matched.select("ts", "symbol", zscores.alias("zscores"))


def _keep_last_per_label(ordered: Column) -> Column:
    def is_last_for_label(entry: Column, index: Column) -> Column:
        return ~entry["window"].eqNullSafe(F.get(ordered, index + 1)["window"])

    return F.filter(ordered, is_last_for_label)


def keep_max_scores(scores: DataFrame) -> DataFrame:
    """Return the maximum score per symbol, timestamp and label. NaN sorts above all numbers."""
    return (
        timed(scores)
        .groupBy(*WINDOW_KEY)
        .agg(F.max("zscore_price").alias("zscore_price"))
    )


def finite_scores(scores: DataFrame) -> DataFrame:
    """Return the maximum finite score per symbol, timestamp and label."""
    return keep_max_scores(scores.filter(is_finite("zscore_price")))


def pivot_scores_by_label(scores: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot each label's maximum finite score into `score_<index>`, per symbol and timestamp."""
    label_col = F.col("window_label")
    max_scores = (
        F.max(F.when(label_col == label, F.col("zscore_price"))) for label in labels
    )
    valid_scores = timed(scores).filter(
        is_finite("zscore_price") & label_col.isin(list(labels))
    )
    columns = (score.alias(f"score_{index}") for index, score in enumerate(max_scores))
    return valid_scores.groupBy("symbol", "ts").agg(*columns)
