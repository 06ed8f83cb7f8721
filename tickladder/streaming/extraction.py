"""Streaming extraction of tick messages from the responses stored by collectors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.operators.polls import check_polls, tick_messages
from tickladder.sinks.quarantine import poll_quarantine
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import Topic
from tickladder.streaming import runner
from tickladder.streaming.runner import Feed, RunningJob, StreamSettings

_DEDUP_KEY = ["collector_id", "symbol", "ts"]


def start_extraction(
    spark: SparkSession,
    responses: ParquetSource,
    ticks: Topic,
    output: str,
    settings: StreamSettings,
) -> RunningJob:
    """Publish one tick per collector, symbol and timestamp, and quarantine invalid responses.

    Ticks are published immediately. A stream does not order the polls, so unlike in the batch job,
    a timestamp that reappears is not republished, and any of its polls may supply the price. On
    live input, responses that exceed the lateness bound are dropped.
    """

    def clean_polls(polls: DataFrame) -> DataFrame:
        return deduplicate_within_batches(
            check_polls(polls).filter(F.col("reason").isNull())
        )

    def start_ticks(stage_settings: StreamSettings) -> RunningJob:
        feed = Feed(responses, clean_polls)
        deduplicated = runner.build_update_stream(
            spark, feed, lambda polls: polls.dropDuplicates(_DEDUP_KEY), stage_settings
        )
        return runner.start(
            spark,
            ticks.stream_writer(tick_messages(deduplicated)),
            stage_settings,
            [responses],
        )

    def start_quarantine(stage_settings: StreamSettings) -> RunningJob:
        checked_polls = Feed(responses, check_polls).stream(spark, stage_settings)
        writer = poll_quarantine(output).stream_writer(
            checked_polls.filter(F.col("reason").isNotNull())
        )
        return runner.start(spark, writer, stage_settings)

    return runner.start_stages(
        {"ticks": start_ticks, "quarantine": start_quarantine}, settings
    )


def deduplicate_within_batches(polls: DataFrame) -> DataFrame:
    """Keep the first poll per key in each Arrow batch, as streaming dedup has no map-side combine."""
    keys = _DEDUP_KEY

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            deduplicated = grouped.aggregate([("poll_id", "first"), ("price", "first")])
            yield from deduplicated.rename_columns(batch.column_names).to_batches()

    projected = polls.select(*keys, "poll_id", "price")
    return projected.mapInArrow(keep_first_per_key, projected.schema)
