"""Streams that score ticks, or report those that can't be scored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickladder.functions.times import floor_time
from tickladder.ladder import STANDARD_LADDER, Ladder, common_pane_s
from tickladder.operators.messages import encode_scores
from tickladder.operators.scores import (
    SCORE_SCHEMA,
    score_against_published_nested,
    score_ticks,
)
from tickladder.operators.ticks import deduplicate_by_tick_id, priced, timed
from tickladder.sinks.tables import Table
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import Topic
from tickladder.streaming import runner
from tickladder.streaming.clock import to_stream_window_specs
from tickladder.streaming.feeds import stats_feed, tick_feed
from tickladder.streaming.runner import Feed, RunningJob, Source, StreamSettings

_ALL_ROWS = 2**31 - 1


def start_scoring(
    spark: SparkSession,
    ticks: Source,
    stats: Topic,
    scores: Topic,
    settings: StreamSettings,
    console: bool | int = False,
    ladder: Ladder | None = None,
) -> RunningJob:
    """Join ticks to the statistics published for their timestamp, and publish their z-scores.

    A timestamp's message is emitted once, after both streams pass it by the lateness bound. With
    `console`, a second stream prints the published messages so that the join doesn't run twice:
    True prints all of them, and an integer caps the number per micro-batch. The batch limit applies
    only to ticks. If `stats` is known to contain the windows of `ladder`, ticks that cannot fall on
    a window end are filtered out before they reach state.
    """

    def compute_scores(tick_events: DataFrame, stats_events: DataFrame) -> DataFrame:
        if ladder:
            grid_s = common_pane_s(to_stream_window_specs(ladder))
            tick_events = tick_events.filter(F.col("ts") == floor_time("ts", grid_s))
        return score_against_published_nested(tick_events, stats_events)

    def build_writer(nested_scores: DataFrame) -> DataStreamWriter:
        return scores.stream_writer(encode_scores(nested_scores))

    feeds = [tick_feed(ticks, timed), stats_feed(stats)]
    launchers = {
        "join": lambda stage_settings: runner.start_append_job(
            spark, feeds, compute_scores, build_writer, stage_settings
        )
    }
    if console:
        rows_per_batch = _ALL_ROWS if console is True else console
        launchers["console"] = lambda stage_settings: start_console(
            spark, scores, stage_settings, rows_per_batch
        )
    return runner.start_stages(launchers, settings, chained=True)


def start_console(
    spark: SparkSession,
    topic: Topic,
    settings: StreamSettings,
    rows_per_batch: int = _ALL_ROWS,
) -> RunningJob:
    """Print a topic's messages to the console without truncation."""
    records = Feed(topic).stream(spark, settings)
    messages = records.select(F.col("payload").cast("string").alias("message"))
    writer = messages.writeStream.format("console").options(
        truncate=False, numRows=rows_per_batch
    )
    return runner.start(spark, writer, settings)


def streamed_scores_table(output: str) -> Table:
    return Table(f"{output}/scores", SCORE_SCHEMA, ["utc_date"])


def start_direct_scoring(
    spark: SparkSession,
    ticks: ParquetSource,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
) -> RunningJob:
    """Score each tick in a growing archive once, against final statistics, in a single stream."""

    def compute_scores(events: DataFrame) -> DataFrame:
        # Deduplication shuffles a symbol's ticks across partitions. Repartition by symbol and ID
        # range to allow partial aggregation per window before the next shuffle. The IDs are
        # distinct, which bounds the size of each group.
        repartitioned = deduplicate_by_tick_id(events).repartition(
            "symbol", F.shiftright("tick_id", 18)
        )
        return score_ticks(repartitioned, to_stream_window_specs(ladder))

    build_writer = streamed_scores_table(output).stream_writer
    return runner.start_append_job(
        spark, [tick_feed(ticks, priced)], compute_scores, build_writer, settings
    )


def unmatched_table(output: str) -> Table:
    schema = (
        "shard_id bigint, msg_offset bigint, symbol string, ts timestamp, price double"
    )
    return Table(f"{output}/unmatched_ticks", schema)


def start_unmatched_ticks(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
    num_salts: int = 4,
) -> RunningJob:
    """Report ticks on the scoring grid whose statistics don't arrive within the lateness bound.

    The join key is salted with `num_salts` values to limit skew when many ticks share a timestamp.
    """
    grid_s = common_pane_s(to_stream_window_specs(ladder))

    def find_unmatched_ticks(
        tick_events: DataFrame, stats_events: DataFrame
    ) -> DataFrame:
        original_ts = F.timestamp_micros(F.unix_micros("ts") + 1)
        aligned_ticks = tick_events.filter(
            original_ts == floor_time(original_ts, grid_s)
        )
        aligned_ticks = aligned_ticks.withColumn(
            "salt", F.pmod(F.hash("shard_id", "msg_offset"), num_salts)
        )
        published_stats = (
            stats_events.groupBy("symbol", "ts")
            .agg(F.count("window_label").alias("labels"))
            .filter(F.col("labels") > 0)
            .withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
        )
        joined = aligned_ticks.join(published_stats, ["symbol", "ts", "salt"], "left")
        return joined.filter(F.col("labels").isNull()).withColumn("ts", original_ts)

    feeds = [
        _with_exclusive_watermark(feed)
        for feed in (tick_feed(ticks, timed), stats_feed(stats))
    ]
    return runner.start_append_job(
        spark,
        feeds,
        find_unmatched_ticks,
        unmatched_table(output).stream_writer,
        settings,
    )


def _with_exclusive_watermark(feed: Feed) -> Feed:
    """Shift event times back one microsecond so the watermark must pass them, not just reach them.

    Spark floors the watermark to a millisecond, which turns this shift into a strict bound.
    """
    shifted_ts = F.timestamp_micros(F.unix_micros("ts") - 1)
    return Feed(feed.source, lambda df: feed.events(df).withColumn("ts", shifted_ts))
