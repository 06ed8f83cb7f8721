"""Reports on stored z-scores. Each deduplicates its input, keeping the maximum score per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickladder.functions.columns import named_struct
from tickladder.functions.numbers import EXTREME_SCORE_THRESHOLD
from tickladder.functions.times import HOUR_S, floor_seconds, seconds_between, utc_date
from tickladder.functions.windows import slide_for_label
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.medians import compute_medians
from tickladder.operators.moving_stats import SERIES_KEY
from tickladder.operators.ordering import neighbour_pairs, with_running_totals
from tickladder.operators.scores import finite_scores, pivot_scores_by_label
from tickladder.operators.skew import measure_groups, assign_ordered_blocks
from tickladder.operators.ticks import timed
from tickladder.storage import checkpoint_reliably

# Limits the relative rank error of the absolute z-score quantiles to 1/4,000.
_THRESHOLD_ACCURACY = 4_000


def compute_score_calibration(stored_scores: DataFrame) -> DataFrame:
    """Summarize each label's z-scores, daily and overall, for comparison with a standard normal."""
    score = F.col("zscore_price")
    return (
        finite_scores(stored_scores)
        .withColumn("period", utc_date("ts").cast("string"))
        .groupingSets(
            [["window_label", "period"], ["window_label"]], "window_label", "period"
        )
        .agg(
            F.count("*").alias("scores"),
            F.count_if(score == 0).alias("zeros"),
            F.count_if(F.abs(score) >= 2).alias("beyond_2"),
            F.count_if(F.abs(score) >= 3).alias("beyond_3"),
            F.avg(score).alias("mean_zscore"),
            F.stddev_samp(score).alias("std_zscore"),
        )
        .fillna("all", ["period"])
    )


def align_scores_across_windows(
    stored_scores: DataFrame, ladder: Ladder = STANDARD_LADDER
) -> DataFrame:
    """Return each label's unexpired z-score and the extreme counts at every scored timestamp."""
    ts = F.col("ts")
    score_cols = [f"score_{index}" for index in range(len(ladder))]
    pivoted = pivot_scores_by_label(stored_scores, [rung.label for rung in ladder])
    timestamped_scores = {
        n: F.when(F.isnotnull(n), named_struct(ts=ts, z=F.col(n))) for n in score_cols
    }
    blocks = assign_ordered_blocks(
        pivoted, ["symbol"], ["ts"], floor_seconds(ts, HOUR_S), timed(stored_scores)
    )
    latest_scores = with_running_totals(
        blocks.withColumns(timestamped_scores),
        ["symbol"],
        ["ts"],
        dict.fromkeys(score_cols, F.max),
    )

    def null_if_stale(score: Column, slide_s: int) -> Column:
        return F.when(seconds_between(score["ts"], ts) < slide_s, score["z"])

    scores = (
        null_if_stale(F.col(f"running_{n}"), rung.slide_s)
        for n, rung in zip(score_cols, ladder)
    )
    current_scores = latest_scores.withColumn("current", F.array(*scores))
    return current_scores.select(
        "symbol",
        "ts",
        *(
            F.get("current", i).alias(f"z_{rung.label}")
            for i, rung in enumerate(ladder)
        ),
        F.size(F.filter("current", lambda z: z >= EXTREME_SCORE_THRESHOLD)).alias(
            "high_windows"
        ),
        F.size(F.filter("current", lambda z: z <= -EXTREME_SCORE_THRESHOLD)).alias(
            "low_windows"
        ),
    )


def find_anomaly_episodes(
    stored_scores: DataFrame, ladder: Ladder = STANDARD_LADDER
) -> DataFrame:
    """Find runs of consecutive extreme z-scores with the same sign, at most one slide apart."""

    def direction(struct_name: str) -> Column:
        score = F.col(f"{struct_name}.zscore_price")
        return F.when(score >= EXTREME_SCORE_THRESHOLD, "up").when(
            score <= -EXTREME_SCORE_THRESHOLD, "down"
        )

    block = floor_seconds("ts", HOUR_S)
    stored_scores = timed(stored_scores).filter(
        F.col("window_label").isin([rung.label for rung in ladder])
    )
    scores = assign_ordered_blocks(
        finite_scores(stored_scores), SERIES_KEY, ["ts"], block, made_from=stored_scores
    )
    is_within_slide = seconds_between("before.ts", "after.ts") <= slide_for_label(
        F.col("window_label"), ladder
    )
    continues_episode = is_within_slide & (direction("before") == direction("after"))
    extremes = (
        neighbour_pairs(scores, SERIES_KEY, ["ts"], ["zscore_price"])
        .select(
            *SERIES_KEY,
            "after.*",
            direction("after").alias("direction"),
            F.when(continues_episode, None).otherwise(F.col("after.ts")).alias("start"),
        )
        .filter(F.col("direction").isNotNull())
    )
    extremes = assign_ordered_blocks(
        checkpoint_reliably(extremes), SERIES_KEY, ["ts"], block
    )
    peak = F.min(_abs_score_sort_key())
    return (
        with_running_totals(extremes, SERIES_KEY, ["ts"], {"start": F.max})
        .groupBy(*SERIES_KEY, F.col("running_start").alias("first_ts"))
        .agg(
            F.max("ts").alias("last_ts"),
            F.max("direction").alias("direction"),
            F.count("*").alias("scores"),
            peak["zscore_price"].alias("peak_zscore"),
            peak["ts"].alias("peak_ts"),
        )
    )


def rank_extreme_symbols(stored_scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` symbols by peak absolute z-score for each day and window label."""
    peaks = (
        finite_scores(stored_scores)
        .groupBy(utc_date("ts").alias("utc_date"), *SERIES_KEY)
        .agg(F.min(_abs_score_sort_key()).alias("peak"))
        .select("utc_date", *SERIES_KEY, "peak.*")
    )
    rank_window = Window.partitionBy("utc_date", "window_label").orderBy(
        "mildness", "ts", "symbol"
    )
    return (
        peaks.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("utc_date", "window_label", "place", "symbol", "ts", "zscore_price")
    )


def compute_market_breadth(
    stored_scores: DataFrame, min_symbols: int = 2, min_fraction: float = 0.25
) -> DataFrame:
    """Count symbols with extreme z-scores per timestamp and label, and flag market-wide moves."""
    keys = ["ts", "window_label"]
    scores = finite_scores(stored_scores)
    counts = scores.groupBy(*keys).agg(
        F.count("*").alias("symbols"),
        F.count_if(F.col("zscore_price") >= EXTREME_SCORE_THRESHOLD).alias(
            "high_symbols"
        ),
        F.count_if(F.col("zscore_price") <= -EXTREME_SCORE_THRESHOLD).alias(
            "low_symbols"
        ),
    )
    extreme_count = F.greatest("high_symbols", "low_symbols")
    return (
        counts.join(
            compute_medians(
                scores, "zscore_price", measure_groups(stored_scores, keys)
            ),
            keys,
        )
        .withColumnRenamed("median", "median_zscore")
        .withColumn(
            "market_wide",
            (extreme_count >= min_symbols)
            & (extreme_count >= min_fraction * F.col("symbols")),
        )
    )


def estimate_abs_score_quantiles(stored_scores: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 absolute z-score for each symbol and window label."""
    quantiles = F.percentile_approx(
        F.abs("zscore_price"), [0.5, 0.95, 0.99], _THRESHOLD_ACCURACY
    )
    return (
        finite_scores(stored_scores)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("scores"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])),
        )
    )


def _abs_score_sort_key() -> Column:
    """Return a struct that sorts by descending absolute z-score, then by timestamp."""
    return F.struct((-F.abs("zscore_price")).alias("mildness"), "ts", "zscore_price")
