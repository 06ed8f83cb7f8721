"""Plans that run the streaming jobs to completion on recorded input."""

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions.times import add_seconds
from tickladder.operators.messages import (
    ENTRY_ORDER,
    STATS_METRICS,
    decode_ticks,
    score_entries,
    stats_entries,
)
from tickladder.operators.moving_stats import SERIES_KEY, WINDOW_KEY
from tickladder.operators.ticks import last_per_key, timed
from tickladder.plans import inputs
from tickladder.plans.inputs import DEFAULT_CUTOFF
from tickladder.sinks.targets import FolderTargets
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import FolderTopic
from tickladder.storage import new_workspace
from tickladder.streaming import (
    alerts,
    loading,
    progress,
    replay,
    scoring,
    stats,
    ticks,
)
from tickladder.streaming.chain import start_chain
from tickladder.streaming.extraction import start_extraction
from tickladder.streaming.runner import StreamSettings

logger = logging.getLogger(__name__)

_DELIVERY_INTERVAL = timedelta(minutes=15)


def stream_extract_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream poll responses and return each published tick's collector, symbol and timestamp."""
    output, settings = _prepare_backlog_run(spark, "extract")
    source = ParquetSource(inputs.path(data_dir, "poll_responses"), "poll_responses")
    sink = FolderTopic(f"{output}/ticks")
    start_extraction(spark, source, sink, output, settings).wait()
    published_ticks = decode_ticks(sink.read(spark))
    return published_ticks.select(
        F.col("shard_id").alias("collector_id"), "symbol", "ts"
    )


def moving_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick topic and return the latest published statistics per symbol and window."""
    output, settings = _prepare_backlog_run(spark, "moving-stats")
    source = inputs.topic(data_dir, "tick_messages", tolerate_loss=True)
    sink = FolderTopic(f"{output}/stats")
    stats.start_moving_stats(spark, source, sink, output, settings).wait()
    entries = stats_entries(sink.read(spark))
    versions = entries.select(*WINDOW_KEY, *ENTRY_ORDER, *STATS_METRICS, "entries")
    return last_per_key(versions, WINDOW_KEY, ENTRY_ORDER).drop(*ENTRY_ORDER, "copies")


def zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tick and statistics streams and return the published z-scores."""
    output, settings = _prepare_backlog_run(spark, "zscores")
    sources = (
        inputs.topic(data_dir, name) for name in ("tick_messages", "stats_messages")
    )
    sink = FolderTopic(f"{output}/zscores")
    scoring.start_scoring(spark, *sources, sink, settings).wait()
    return score_entries(sink.read(spark)).select(
        *WINDOW_KEY, "zscore_price", "entries"
    )


def load_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full z-score topic into the targets and return the loaded rows."""
    output, settings = _prepare_backlog_run(spark, "load")
    source = inputs.topic(data_dir, "zscore_messages")
    targets = FolderTargets(f"{output}/targets")
    routes = inputs.routes(spark, data_dir)
    loading.start_loading(spark, source, routes, targets, output, settings).wait()
    return targets.read(spark)


def stream_chain_job(
    spark: SparkSession, data_dir: str, settled_after_s: int = 30
) -> DataFrame:
    """Run the three chained streams on the tick topic and return the finalized scores they load."""
    output, settings = _prepare_backlog_run(spark, "chain")
    source = inputs.topic(data_dir, "tick_messages")
    targets = FolderTargets(f"{output}/targets")
    intermediate_topics = FolderTopic(f"{output}/stats"), FolderTopic(
        f"{output}/zscores"
    )
    routes = inputs.routes(spark, data_dir)
    start_chain(
        spark, source, *intermediate_topics, routes, targets, output, settings
    ).wait()
    max_ts_us = (
        timed(decode_ticks(source.read(spark)))
        .agg(F.max(F.unix_micros("ts")))
        .first()[0]
    )
    is_final = F.unix_micros(add_seconds("ts", settled_after_s)) <= F.lit(max_ts_us)
    return (
        targets.read(spark)
        .filter(is_final)
        .select(*WINDOW_KEY, "target_name", "zscore_price")
    )


def load_zscores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the z-score topic into the store and return the current score for each key."""
    output, settings = _prepare_backlog_run(spark, "upsert")
    source = inputs.topic(data_dir, "zscore_messages")
    routes = inputs.routes(spark, data_dir)
    store_path = inputs.path(data_dir, "stored_scores")
    loading.start_upserting(spark, source, routes, store_path, output, settings).wait()
    return loading.current_scores_table(output).read(spark).drop("position")


def load_from_latest(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load from the latest offsets at the cutoff and count skipped and consumed records per shard.

    The loader stops after each replay batch, so all later records arrive while it is down.
    """
    output, settings = _prepare_backlog_run(spark, "load-latest")
    source = FolderTopic(f"{output}/zscores", start_at="latest")
    routes = inputs.routes(spark, data_dir)
    targets = FolderTargets(f"{output}/targets")
    backlog, new_records = replay.split_log(
        inputs.read_topic_records(spark, data_dir, "zscore_messages"), cutoff
    )
    batches = replay.split_by_arrival(
        new_records, "appended_at", [cutoff + _DELIVERY_INTERVAL]
    )
    for _ in replay.deliver([backlog, *batches], source.path):
        loading.start_loading(spark, source, routes, targets, output, settings).wait()

    consumed = loading.read_shard_totals(spark, output)
    skipped = source.skipped_backlog(spark, settings.checkpoint).select(
        "shard_id", "skipped"
    )
    return skipped.join(consumed, "shard_id", "full").fillna(
        0, ["skipped", "consumed", "loaded"]
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final statistics that a stream of the archive publishes for its closed windows."""
    output, settings = _prepare_backlog_run(spark, "closed-windows")
    source = inputs.tick_archive(data_dir)
    sink = FolderTopic(f"{output}/stats")
    metrics = ("ticks", *STATS_METRICS)
    stats.start_closed_windows(spark, source, sink, settings, figures=metrics).wait()
    entries = stats_entries(sink.read(spark), figures=metrics)
    return entries.select(*WINDOW_KEY, F.col("ticks").cast("long"), *STATS_METRICS)


def stream_provisional_feed(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Replay the archive in four batches around the cutoff and return the provisional stats log."""
    output, settings = _prepare_backlog_run(spark, "provisional")
    for _, source in _replay_archive(spark, data_dir, output, cutoff):
        stats.start_provisional_log(spark, source, output, settings).wait()
    stats_log = stats.provisional_log(output).read(spark)
    return stats_log.select("delivery", *WINDOW_KEY, "ticks", *STATS_METRICS)


def stream_late_drops(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """The closed windows when the archive arrives in four deliveries and late ticks are dropped."""
    output, settings = _prepare_backlog_run(spark, "late-drops")
    for batch_number, source in _replay_archive(spark, data_dir, output, cutoff):
        progress_path = f"{output}/late_drops/{batch_number}"
        with progress.logged_progress(spark, progress_path):
            stats.start_final_stats_table(spark, source, output, settings).wait()
        drop_count = progress.count_late_drops(spark, progress_path)
        logger.info(
            "Delivery %d: %d closed windows turned ticks away", batch_number, drop_count
        )
    return stats.final_stats_table(output).read(spark).drop("std_price")


def stream_zscore_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the archive in a single streaming query, counting each tick once."""
    output, settings = _prepare_backlog_run(spark, "direct-scores")
    scoring.start_direct_scoring(
        spark, inputs.tick_archive(data_dir), output, settings
    ).wait()
    return scoring.streamed_scores_table(output).read(spark)


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick topic and deduplicate to one tick per symbol and 100 ms interval."""
    output, settings = _prepare_backlog_run(spark, "dedup")
    source = inputs.topic(data_dir, "tick_messages")
    ticks.start_deduplication(spark, source, output, settings).wait()
    return ticks.grid_ticks_table(output).read(spark)


def stream_unmatched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live ticks on the scoring grid that have no matching published statistics."""
    output, settings = _prepare_backlog_run(spark, "unmatched")
    sources = (
        inputs.topic(data_dir, name) for name in ("tick_messages", "stats_messages")
    )
    scoring.start_unmatched_ticks(spark, *sources, output, settings).wait()
    return scoring.unmatched_table(output).read(spark)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick topic and aggregate it into one-minute OHLC bars."""
    output, settings = _prepare_backlog_run(spark, "bars")
    ticks.start_price_bars(
        spark, inputs.topic(data_dir, "tick_messages"), output, settings
    ).wait()
    return ticks.bars_table(output).read(spark)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks and report whether each session has timed out."""
    output, settings = _prepare_backlog_run(spark, "sessions")
    ticks.start_sessions(spark, inputs.tick_archive(data_dir), output, settings).wait()
    return ticks.read_sessions(spark, output, settings.checkpoint)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the z-score topic and return the latest score per symbol and window label."""
    output, settings = _prepare_backlog_run(spark, "latest-scores")
    source = inputs.topic(data_dir, "zscore_messages")
    routes = inputs.routes(spark, data_dir)
    loading.start_latest_scores(spark, source, routes, output, settings).wait()
    return (
        loading.latest_scores_table(output)
        .read(spark)
        .select(*SERIES_KEY, "ts", "zscore_price")
    )


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-score topic alerts, opened by an extreme score and closed by the next normal one."""
    output, settings = _prepare_backlog_run(spark, "alerts")
    alerts.start_alerts(
        spark, inputs.topic(data_dir, "zscore_messages"), output, settings
    ).wait()
    return alerts.read_alerts(spark, output)


def _prepare_backlog_run(spark: SparkSession, name: str) -> tuple[str, StreamSettings]:
    output = new_workspace(spark, name)
    return output, StreamSettings(f"{output}/checkpoint", backlog=True)


def _replay_archive(
    spark: SparkSession, data_dir: str, output: str, cutoff: datetime
) -> Iterator[tuple[int, ParquetSource]]:
    source = ParquetSource(f"{output}/inbox", "price_ticks")
    boundaries = [cutoff - _DELIVERY_INTERVAL, cutoff, cutoff + _DELIVERY_INTERVAL]
    batches = replay.split_by_arrival(
        inputs.ticks(spark, data_dir), "received_at", boundaries
    )
    return (
        (batch_number, source) for batch_number in replay.deliver(batches, source.path)
    )
