"""Streaming jobs for tick deduplication, price bars and sessionization."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder import storage
from tickladder.functions.times import MICROS, floor_time
from tickladder.operators.bars import minute_bars
from tickladder.operators.messages import RECORD_ORDER
from tickladder.operators.ticks import POLLING_GRID_S, first_per_key, priced, timed
from tickladder.session import session_defaults
from tickladder.sinks.tables import BY_HOUR, Table, upsert_by_key
from tickladder.sources.topics import Topic
from tickladder.streaming import runner
from tickladder.streaming.clock import to_real_time
from tickladder.streaming.feeds import tick_feed
from tickladder.streaming.runner import RunningJob, Source, StreamSettings

# Merge sessions on the map side, so a high-volume symbol's ticks aren't all shuffled to one task.
_LOCAL_SESSION_MERGE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def grid_ticks_table(output: str) -> Table:
    schema = "symbol string, grid_ts timestamp, price double"
    return Table(f"{output}/grid_ticks", schema, BY_HOUR, time_column="grid_ts")


def start_deduplication(
    spark: SparkSession,
    ticks: Topic,
    output: str,
    settings: StreamSettings,
    step_s: float = POLLING_GRID_S,
) -> RunningJob:
    """Append one tick per symbol and grid interval, regardless of how late duplicates arrive.

    Each micro-batch is deduplicated against the target table over the batch's time range, so
    there is no growing streaming state and no limit on lateness.
    """
    keys = ["symbol", "grid_ts"]

    def append_batch(batch_df: DataFrame, _: str) -> None:
        grid_ts = floor_time("ts", step_s).alias("grid_ts")
        aligned_df = batch_df.select("symbol", grid_ts, *RECORD_ORDER, "price")
        deduplicated_df = first_per_key(aligned_df, keys, RECORD_ORDER).select(
            *keys, "price"
        )
        grid_ticks_table(output).insert_missing(deduplicated_df, keys)

    return runner.start_foreach_batch(
        tick_feed(ticks, priced).stream(spark, settings), append_batch, settings
    )


def bars_table(output: str) -> Table:
    return Table(
        f"{output}/bars",
        "symbol string, minute_start timestamp, ticks bigint, open_price double, "
        "high_price double, low_price double, close_price double",
        BY_HOUR,
        time_column="minute_start",
    )


def start_price_bars(
    spark: SparkSession, ticks: Topic, output: str, settings: StreamSettings
) -> RunningJob:
    """Upsert one OHLC bar per symbol and minute, including the minute still in progress."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        bars_table(output).upsert(batch_df, upsert_by_key(["symbol", "minute_start"]))

    compute_bars = partial(minute_bars, order=["ts", *RECORD_ORDER])
    updates_df = runner.build_update_stream(
        spark, tick_feed(ticks, priced), compute_bars, settings
    )
    return runner.start_foreach_batch(
        updates_df, upsert_batch, settings, "update", [ticks]
    )


def start_sessions(
    spark: SparkSession,
    ticks: Source,
    output: str,
    settings: StreamSettings,
    gap_s: int = 60,
) -> RunningJob:
    """Sessionize ticks by symbol with a maximum gap of `gap_s` and append closed sessions."""

    def compute_sessions(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(
            "symbol", F.session_window("ts", f"{gap_s} seconds")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("ticks"),
        )

    build_writer = _closed_sessions_table(output).stream_writer
    with session_defaults(spark, _LOCAL_SESSION_MERGE):
        return runner.start_append_job(
            spark, [tick_feed(ticks, timed)], compute_sessions, build_writer, settings
        )


def read_sessions(
    spark: SparkSession, output: str, checkpoint: str, gap_s: int = 60
) -> DataFrame:
    """Return closed sessions from the output table and open sessions from the state store.

    A session is `silent` if its last tick is more than `gap_s` older than the latest tick across
    all symbols.
    """
    sessions_df = _closed_sessions_table(output).read(spark)
    if storage.exists(spark, f"{checkpoint}/state"):
        state_df = spark.read.format("statestore").load(checkpoint)
        open_sessions_df = state_df.select(
            "key.symbol", "value.min", "value.max", "value.count"
        )
        sessions_df = sessions_df.union(to_real_time(open_sessions_df))
    max_ts_micros = sessions_df.agg(F.max(F.unix_micros("last_ts"))).first()[0]
    return sessions_df.withColumn(
        "silent", F.lit(max_ts_micros) - F.unix_micros("last_ts") > gap_s * MICROS
    )


def _closed_sessions_table(output: str) -> Table:
    schema = "symbol string, first_ts timestamp, last_ts timestamp, ticks bigint"
    return Table(f"{output}/sessions", schema)
