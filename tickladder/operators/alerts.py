"""Alerts with hysteresis: raised on an extreme score and cleared below a reset threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.functions.numbers import EXTREME_SCORE_THRESHOLD
from tickladder.functions.times import HOUR_S, floor_seconds
from tickladder.operators.moving_stats import SERIES_KEY
from tickladder.operators.ordering import with_running_totals
from tickladder.operators.skew import assign_ordered_blocks

RESET_THRESHOLD = 1.0


def find_alerts(
    scores: DataFrame,
    alert_threshold: float = EXTREME_SCORE_THRESHOLD,
    reset_threshold: float = RESET_THRESHOLD,
) -> DataFrame:
    """Return one row per alert. Expects one finite score per symbol, timestamp and label.

    Each series is split into sessions that end at an absolute score below `reset_threshold`. A
    session has at most one alert, lasting from its first extreme score until the reset.
    """
    abs_score = F.abs("zscore_price")
    blocks = assign_ordered_blocks(
        scores, SERIES_KEY, ["ts"], floor_seconds("ts", HOUR_S)
    )
    flagged_df = blocks.withColumns(
        {"calm": (abs_score < reset_threshold).cast("int"), "row": F.lit(1)}
    )
    numbered_df = with_running_totals(
        flagged_df, SERIES_KEY, ["ts"], {"calm": F.sum, "row": F.sum}
    )
    row_number = F.col("running_row")
    is_reset = F.col("calm") == 1
    first_row = F.min(F.when(abs_score >= alert_threshold, row_number))
    last_row = F.max(F.when(~is_reset, row_number))
    return (
        numbered_df.groupBy(
            *SERIES_KEY, (F.col("running_calm") - F.col("calm")).alias("stretch")
        )
        .agg(
            F.min(F.when(abs_score >= alert_threshold, F.col("ts"))).alias("raised_at"),
            F.max(F.when(is_reset, F.col("ts"))).alias("cleared_at"),
            (last_row - first_row + 1).alias("scores"),
            F.max(abs_score).alias("peak"),
        )
        .filter(F.col("raised_at").isNotNull())
        .drop("stretch")
    )
