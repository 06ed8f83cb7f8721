"""Batch plans for moving statistics, z-scores and table maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.jobs import store_upkeep
from tickladder.jobs.repair import repair_stats
from tickladder.jobs.score_table import backfill_scores, update_scores
from tickladder.jobs.stages import run_stages
from tickladder.ladder import STANDARD_LADDER, common_pane_s, scale_windows
from tickladder.operators import messages
from tickladder.operators.moving_stats import (
    get_latest_published_stats,
    moving_stats,
    read_ladder,
    compute_rollups,
)
from tickladder.operators.scores import score_ticks
from tickladder.operators.ticks import ticks_from_events
from tickladder.plans import inputs
from tickladder.plans.inputs import DEFAULT_CUTOFF
from tickladder.storage import new_workspace


def ladder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's mean and standard deviation over the six standard sliding windows."""
    return moving_stats(inputs.ticks(spark, data_dir))


def custom_ladder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's mean and standard deviation over the windows in `ladder_rungs`."""
    window_specs = read_ladder(inputs.table(spark, data_dir, "ladder_rungs"))
    return moving_stats(inputs.ticks(spark, data_dir), window_specs)


def tumbling_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices over five-second, one-minute, hourly and daily tumbling windows."""
    return compute_rollups(inputs.ticks(spark, data_dir))


def latest_published_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each window from the statistics topic."""
    return get_latest_published_stats(
        messages.stats_entries(
            inputs.read_topic_records(spark, data_dir, "stats_messages")
        )
    )


def tick_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live tick to the latest published statistics of windows ending at its timestamp."""
    ticks = messages.decode_ticks(
        inputs.read_topic_records(spark, data_dir, "tick_messages")
    )
    return ticks.join(latest_published_stats(spark, data_dir), ["symbol", "ts"]).select(
        "shard_id",
        "msg_offset",
        "window_label",
        "symbol",
        "ts",
        "price",
        *messages.STATS_METRICS
    )


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late ticks to a statistics table and return the corrected windows."""
    return repair_stats(
        spark, inputs.path(data_dir, "price_ticks"), new_workspace(spark, "repair")
    )


def archive_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the full archive without writing a table."""
    return score_ticks(inputs.ticks(spark, data_dir))


def zscore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the score table from the full archive, partitioned by window label and date."""
    ticks_path = inputs.path(data_dir, "price_ticks")
    return backfill_scores(spark, ticks_path, new_workspace(spark, "backfill"))


def zscore_incremental_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the score table in two incremental runs: up to the cutoff, then the remaining ticks."""
    ticks_path = inputs.path(data_dir, "price_ticks")
    output = new_workspace(spark, "incremental")
    update_scores(spark, ticks_path, output, until=cutoff)
    return update_scores(spark, ticks_path, output)


def events_zscore(spark: SparkSession, data_dir: str, slowdown: int = 60) -> DataFrame:
    """Compute z-scores for a sparse metric stream, scaling the grid and windows by `slowdown`."""
    window_specs = scale_windows(STANDARD_LADDER, slowdown)
    events = inputs.table(spark, data_dir, "events")
    return score_ticks(
        ticks_from_events(events, common_pane_s(window_specs)), window_specs
    )


def polls_to_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the stored poll responses and return the rows in the targets."""
    loaded_scores = run_stages(
        spark,
        inputs.path(data_dir, "poll_responses"),
        inputs.routes(spark, data_dir),
        new_workspace(spark, "stages"),
    )
    return loaded_scores.select(
        "symbol", "ts", "window_label", "target_name", "zscore_price"
    )


def compact_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the score store, removing duplicates left by repeated loads."""
    store_path = inputs.path(data_dir, "stored_scores")
    return store_upkeep.compact_store(
        spark, store_path, new_workspace(spark, "compact")
    )


def republish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored z-scores to a topic and return the decoded messages."""
    store_path = inputs.path(data_dir, "stored_scores")
    topic = store_upkeep.republish_store(
        spark, store_path, new_workspace(spark, "republish")
    )
    score_messages = messages.decode_scores(topic.read(spark))
    return score_messages.select(
        "symbol", "ts", "zscores", F.size("zscores").alias("entries")
    )


def expire_old_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Expire stored scores before the cutoff and return the hourly summaries that replace them."""
    store_path = inputs.path(data_dir, "stored_scores")
    return store_upkeep.expire_scores(
        spark, store_path, new_workspace(spark, "expire"), cutoff
    )
