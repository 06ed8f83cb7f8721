"""Start and manage streaming queries on live input or a backlog."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickladder import storage
from tickladder.functions.times import DAY_S
from tickladder.ladder import DEFAULT_LATENESS_S
from tickladder.session import session_defaults, session_overrides
from tickladder.sources.tables import ParquetSource
from tickladder.sources.topics import Topic
from tickladder.streaming.clock import to_real_time, to_stream_time

Source = ParquetSource | Topic

STATE_STORE_BYTES_SETTING = "spark.tickladder.backlogBytesPerStore"
_DEFAULT_STATE_STORE_BYTES = 6 << 20
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Backlogs are repartitioned in chunks of 2^17 consecutive rows, which share most of their windows.
_CHUNK_BITS = 17

# Keep state on executor disks rather than on the heap, and checkpoint only the changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing keeps each store's write buffer in memory. Without it, commits flush it.
_MANY_STORES_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}
# Hadoop's local file system already provides atomic renames and checksums. Spark's default
# checkpoint file manager adds no benefit there and spawns a shell command for each of its checks.
_LOCAL_FILE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# A lateness bound large enough that the watermark never advances.
_UNBOUNDED_LATENESS_S = 100_000 * 365 * DAY_S


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    On live input, the job runs until stopped, triggers a micro-batch every `trigger_s` seconds (0:
    as soon as possible), and uses a watermark delay of `lateness_s` seconds. In `backlog` mode, it
    processes all available data in any order, treats no rows as late, and terminates.
    `batch_limit` caps the micro-batch size, in records for a broker or in files for a folder.
    """

    checkpoint: str
    backlog: bool = False
    lateness_s: int = DEFAULT_LATENESS_S
    batch_limit: int | None = None
    trigger_s: int = 0

    def for_stage(self, name: str) -> "StreamSettings":
        """Return a copy of these settings with a stage-specific checkpoint location."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class Feed:
    """A source and the stateless transform that converts its rows to events with event time `ts`.

    Set `paced=False` to bypass the batch limit when reading another stream's output. The files of
    one upstream batch cover the same time range, so the first would advance the watermark past the
    others.
    """

    source: Source
    events: Callable[[DataFrame], DataFrame] = lambda df: df
    paced: bool = True

    def stream(
        self, spark: SparkSession, settings: StreamSettings, into_state: bool = False
    ) -> DataFrame:
        """Return the event stream.

        Set `into_state` when feeding a stateful operator, so that a large backlog read in a single
        batch is repartitioned into small tasks.
        """
        limit = settings.batch_limit if self.paced else None
        df = self.source.stream(spark, settings.checkpoint, limit)
        if into_state and settings.backlog and not limit:
            df = _repartition_source(df, self.source)
        return self.events(df)


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries, ordered from upstream to downstream."""

    queries: tuple[StreamingQuery, ...] = ()

    def __add__(self, later: "RunningJob") -> "RunningJob":
        return RunningJob(self.queries + later.queries)

    def wait(self) -> "RunningJob":
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self

    def drain(self) -> "RunningJob":
        """Process all available input through every query, then stop."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    state_sources: Sequence[Source] = (),
) -> RunningJob:
    """Start a query. On a backlog, scale its state partitions to the size of `state_sources`."""
    if settings.backlog:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_s} seconds")
    defaults = _get_stream_defaults(spark, settings)
    overrides = {}
    if settings.backlog and state_sources:
        with session_defaults(spark, defaults):
            configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        if (
            required_partitions := _estimate_state_partitions(spark, state_sources)
        ) > configured_partitions:
            defaults |= _MANY_STORES_DEFAULTS
            overrides[_SHUFFLE_PARTITIONS_SETTING] = str(required_partitions)
    with session_defaults(spark, defaults), session_overrides(spark, overrides):
        return RunningJob((writer.start(checkpointLocation=settings.checkpoint),))


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    output_mode: str = "append",
    state_sources: Sequence[Source] = (),
) -> RunningJob:
    """Call `batch_handler` with each micro-batch and a step ID that repeats only on replay."""
    spark = df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"{query_id}-{batch_id:09d}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    return start(spark, writer, settings, state_sources)


def start_stages(
    launchers: Mapping[str, Callable[[StreamSettings], RunningJob]],
    settings: StreamSettings,
    chained: bool = False,
) -> RunningJob:
    """Start each stage with a checkpoint under its name; stop all stages if one fails to start.

    On a backlog, each `chained` stage starts only after its upstream stages have finished.
    """
    job = RunningJob()
    try:
        for name, start_stage in launchers.items():
            if chained and settings.backlog:
                job.wait()
            job += start_stage(settings.for_stage(name))
    except BaseException:
        job.stop()
        raise
    return job


def build_update_stream(
    spark: SparkSession,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    settings: StreamSettings,
) -> DataFrame:
    """Build a stream that updates its results, watermarked only to bound state on live input.

    `transform` operates in stream time.
    """
    events = to_stream_time(feed.stream(spark, settings, into_state=True))
    if not settings.backlog:
        events = events.withWatermark("ts", f"{settings.lateness_s} seconds")
    return to_real_time(transform(events))


def start_append_job(
    spark: SparkSession,
    feeds: Sequence[Feed],
    transform: Callable[..., DataFrame],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    settings: StreamSettings,
) -> RunningJob:
    """Start an append-mode job that writes each result once, after the watermark passes it.

    `transform` receives one watermarked stream per feed, in stream time, and `build_writer`
    receives its result in real time. Spark advances the watermark only between micro-batches, so a
    backlog read in a single batch drops no rows. With a batch limit, the backlog is first ingested
    without advancing the watermark. A heartbeat (a flagged copy of each feed's latest event) then
    advances it to where a single batch would have left it.

    With multiple feeds, Spark checkpoints only the minimum watermark. A resumed backlog run thus
    also sends heartbeats; otherwise an idle feed would block results that the others complete.
    """
    heartbeat_paths = [
        f"{settings.checkpoint}/heartbeats/{index}" for index in range(len(feeds))
    ]

    def start_query(lateness_s: int) -> RunningJob:
        streams = (feed.stream(spark, settings, into_state=True) for feed in feeds)
        watermarked = (
            _with_watermark(*pair, lateness_s) for pair in zip(streams, heartbeat_paths)
        )
        writer = build_writer(to_real_time(transform(*watermarked)))
        return start(spark, writer, settings, [feed.source for feed in feeds])

    is_multi_feed_restart = len(feeds) > 1 and storage.exists(spark, heartbeat_paths[0])
    if settings.backlog and settings.batch_limit:
        start_query(_UNBOUNDED_LATENESS_S).wait()
    if settings.backlog and (settings.batch_limit or is_multi_feed_restart):
        for feed, path in zip(feeds, heartbeat_paths):
            latest_event = (
                feed.events(feed.source.read(spark)).orderBy(F.desc("ts")).limit(1)
            )
            latest_event.write.mode("append").parquet(path)
    return start_query(settings.lateness_s)


def _get_stream_defaults(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if storage.is_local(spark, settings.checkpoint):
        defaults |= _LOCAL_FILE_DEFAULTS
    # A query's state partition count is fixed on its first run. One per core works better than the
    # default of 200, unless dynamic allocation may still scale the cluster up.
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def _estimate_state_partitions(spark: SparkSession, sources: Sequence[Source]) -> int:
    """Estimate the number of state partitions from the size of the sources.

    The entire backlog is in state before the watermark advances, and each task handles a whole
    state store.
    """
    bytes_per_store = int(
        spark.conf.get(STATE_STORE_BYTES_SETTING, str(_DEFAULT_STATE_STORE_BYTES))
    )
    return ceil(sum(source.stored_bytes(spark) for source in sources) / bytes_per_store)


def _repartition_source(df: DataFrame, source: Source) -> DataFrame:
    """Repartition a large source, as a file scan task reads too many rows to aggregate or sort."""
    spark = df.sparkSession
    num_partitions = _estimate_state_partitions(spark, [source])
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df
    log_position = ("shard_id", "msg_offset")
    file_position = ("_metadata.file_path", "_metadata.row_index")
    partition_column, offset_column = (
        log_position if isinstance(source, Topic) else file_position
    )
    chunk_key = F.xxhash64(partition_column, F.shiftright(offset_column, _CHUNK_BITS))
    return (
        df.withColumn("stretch", chunk_key)
        .repartition(num_partitions, "stretch")
        .drop("stretch")
    )


def _with_watermark(
    events: DataFrame, heartbeat_path: str, lateness_s: int
) -> DataFrame:
    spark = events.sparkSession
    storage.make_folder(spark, heartbeat_path)
    heartbeats = spark.readStream.schema(events.schema).parquet(heartbeat_path)
    combined = events.unionByName(
        heartbeats.withColumn("beat_ts", F.col("ts")), allowMissingColumns=True
    )
    # Referencing the event-time column stops Spark from pushing this filter below the watermark.
    is_event = ~F.col("ts").eqNullSafe(F.col("beat_ts"))
    watermarked = to_stream_time(combined).withWatermark("ts", f"{lateness_s} seconds")
    return watermarked.filter(is_event).drop("beat_ts")
