"""Jobs that validate a topic's records and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.operators import routing
from tickladder.operators.messages import (
    decode_ticks,
    rejected_records,
    with_rejected_payloads,
)
from tickladder.sinks.quarantine import entry_quarantine, record_quarantine
from tickladder.sinks.tables import Table
from tickladder.sources.topics import Topic
from tickladder.storage import cached


def split_ticks(spark: SparkSession, topic: Topic, output_dir: str) -> DataFrame:
    """Write valid ticks to `ticks` and the rest to `quarantine`; return the quarantined records."""
    ticks_table = Table(
        f"{output_dir}/ticks",
        "shard_id bigint, msg_offset bigint, appended_at timestamp, "
        "symbol string, price double, ts timestamp",
        partition_by=["utc_date"],
    )
    quarantine = record_quarantine(output_dir)
    with cached(with_rejected_payloads(decode_ticks(topic.read(spark)))) as decoded_df:
        ticks_table.replace(decoded_df.filter(F.col("reason").isNull()))
        quarantine.replace(rejected_records(decoded_df))
    return quarantine.read(spark)


def quarantine_unrouted(
    spark: SparkSession, topic: Topic, routes: routing.Routes, output_dir: str
) -> DataFrame:
    """Write z-score topic entries that the loader would reject to `quarantine` and return them."""
    entries_df = routing.route_entries(topic.read(spark), routes)
    quarantine = entry_quarantine(output_dir)
    quarantine.replace(routing.rejected_entries(entries_df))
    return quarantine.read(spark)
