"""Streaming moving statistics, updated as ticks arrive or finalized when a window closes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators import messages
from tickladder.operators.moving_stats import moving_stats, revised_stats
from tickladder.operators.ticks import has_symbol_and_timestamp, priced, timed
from tickladder.sinks.quarantine import record_quarantine
from tickladder.sinks.tables import Table
from tickladder.sources.topics import Topic
from tickladder.streaming import runner
from tickladder.streaming.clock import to_stream_window_specs
from tickladder.streaming.feeds import tick_feed
from tickladder.streaming.runner import Feed, RunningJob, Source, StreamSettings

_STATS_COLUMNS = (
    "symbol string, ts timestamp, window_label string, ticks bigint, "
    "avg_price double, std_price double"
)


def start_moving_stats(
    spark: SparkSession,
    tick_topic: Topic,
    stats_topic: Topic,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
) -> RunningJob:
    """Publish a message per symbol and window end whenever a tick updates one of its windows.

    Later messages supersede earlier ones. Records missing a timestamp or symbol are written to
    `quarantine` under `output`.
    """

    def publish_batch(batch_df: DataFrame, _: str) -> None:
        stats_topic.append(messages.encode_stats(messages.nest_stats(batch_df)))

    def start_windows(stage_settings: StreamSettings) -> RunningJob:
        compute_stats = partial(revised_stats, ladder=to_stream_window_specs(ladder))
        updates_df = runner.build_update_stream(
            spark, tick_feed(tick_topic, timed), compute_stats, stage_settings
        )
        return runner.start_foreach_batch(
            updates_df, publish_batch, stage_settings, "update", [tick_topic]
        )

    def start_quarantine(stage_settings: StreamSettings) -> RunningJob:
        invalid_df = (
            Feed(tick_topic, messages.doubtful_ticks)
            .stream(spark, stage_settings)
            .filter(~has_symbol_and_timestamp())
        )
        writer = record_quarantine(output).stream_writer(
            messages.rejected_records(invalid_df)
        )
        return runner.start(spark, writer, stage_settings)

    return runner.start_stages(
        {"windows": start_windows, "quarantine": start_quarantine}, settings
    )


def start_closed_windows(
    spark: SparkSession,
    tick_source: Source,
    stats_topic: Topic,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
    figures: Sequence[str] = messages.STATS_METRICS,
) -> RunningJob:
    """Publish one final message per symbol and window end, once the watermark passes that end."""

    def compute_stats(events_df: DataFrame) -> DataFrame:
        return messages.nest_stats(
            moving_stats(events_df, to_stream_window_specs(ladder)), figures
        )

    def build_writer(nested_df: DataFrame) -> DataStreamWriter:
        return stats_topic.stream_writer(messages.encode_stats(nested_df))

    return runner.start_append_job(
        spark, [tick_feed(tick_source, timed)], compute_stats, build_writer, settings
    )


def final_stats_table(output: str) -> Table:
    return Table(f"{output}/final_stats", _STATS_COLUMNS)


def start_final_stats_table(
    spark: SparkSession,
    tick_source: Source,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
) -> RunningJob:
    """Append statistics over finite prices as each window closes. Windows are never reopened."""
    compute_stats = partial(moving_stats, ladder=to_stream_window_specs(ladder))
    build_writer = final_stats_table(output).stream_writer
    return runner.start_append_job(
        spark, [tick_feed(tick_source, priced)], compute_stats, build_writer, settings
    )


def provisional_log(output: str) -> Table:
    return Table(
        f"{output}/provisional_stats", f"{_STATS_COLUMNS}, delivery int", ["delivery"]
    )


def start_provisional_log(
    spark: SparkSession,
    tick_source: Source,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
) -> RunningJob:
    """Log provisional statistics for the windows updated by each micro-batch.

    The `delivery` partition column holds the 1-based micro-batch number.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = f"{provisional_log(output).path}/delivery={batch_id + 1}"
        Table(partition_path, _STATS_COLUMNS).replace(batch_df)

    compute_stats = partial(moving_stats, ladder=to_stream_window_specs(ladder))
    updates_df = runner.build_update_stream(
        spark, tick_feed(tick_source, priced), compute_stats, settings
    )
    writer = updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return runner.start(spark, writer, settings, [tick_source])
