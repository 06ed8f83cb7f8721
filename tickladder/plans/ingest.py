"""Tick and message ingestion: extraction, decoding, quarantine and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.jobs.archive import merge_into_archive
from tickladder.jobs.quarantine import quarantine_unrouted, split_ticks
from tickladder.jobs.stages import extract_ticks
from tickladder.operators import messages
from tickladder.operators.ticks import first_on_grid, drop_consecutive_duplicate_times
from tickladder.plans import inputs
from tickladder.storage import new_workspace

_ENTRY_COLUMNS = ("shard_id", "msg_offset", "entry_no", "ts", "symbol", "window_label")


def extract_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tick messages from stored ticker responses and read them back as written."""
    responses_path = inputs.path(data_dir, "poll_responses")
    records = extract_ticks(
        spark, responses_path, new_workspace(spark, "extract")
    ).read(spark)
    schema = "symbol string, price double, timestamp string"
    message = F.from_json(F.col("payload").cast("string"), schema)
    return records.withColumn("message", message).select(
        F.col("msg_offset").alias("poll_id"),
        F.col("shard_id").alias("collector_id"),
        "message.symbol",
        "message.price",
        F.col("message.timestamp").alias("timestamp_text"),
    )


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each tick record's symbol, price and timestamp, leaving unparseable fields null."""
    ticks = messages.decode_ticks(
        inputs.read_topic_records(spark, data_dir, "tick_messages")
    )
    return ticks.select("shard_id", "msg_offset", "symbol", "price", "ts")


def quarantine_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid tick records and return them with their rejection reasons."""
    source = inputs.topic(data_dir, "tick_messages")
    rejected = split_ticks(spark, source, new_workspace(spark, "split-ticks"))
    payload_size = messages.payload_bytes().alias("payload_bytes")
    return rejected.select("shard_id", "msg_offset", payload_size, "reason")


def explode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the statistics topic into one row per window entry, with its shard and offset."""
    entries = messages.stats_entries(
        inputs.read_topic_records(spark, data_dir, "stats_messages")
    )
    return entries.select(*_ENTRY_COLUMNS, *messages.STATS_METRICS)


def explode_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the z-score topic into one row per entry, with its shard and offset."""
    entries = messages.score_entries(
        inputs.read_topic_records(spark, data_dir, "zscore_messages")
    )
    return entries.select(*_ENTRY_COLUMNS, "zscore_price")


def unrouted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score records and entries that the loader would reject, with the reasons."""
    rejected = quarantine_unrouted(
        spark,
        inputs.topic(data_dir, "zscore_messages"),
        inputs.routes(spark, data_dir),
        new_workspace(spark, "unrouted"),
    )
    return rejected.select(
        "shard_id", "msg_offset", "entry_no", "window_label", "reason"
    )


def dedup_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived ticks that repeat the timestamp of the symbol's previous arrival."""
    return drop_consecutive_duplicate_times(inputs.ticks(spark, data_dir))


def dedup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived ticks, keeping the first received per symbol and 100 ms bucket."""
    return first_on_grid(inputs.ticks(spark, data_dir))


def merge_ticks_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing ticks from the topic into the archive and return the result."""
    return merge_into_archive(
        spark,
        inputs.path(data_dir, "price_ticks"),
        inputs.topic(data_dir, "tick_messages"),
        new_workspace(spark, "archive"),
    )
