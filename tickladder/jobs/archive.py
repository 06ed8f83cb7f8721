"""The tick archive: one row per symbol and timestamp, partitioned by UTC date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.operators.messages import (
    RECORD_ORDER,
    decode_ticks,
    rejected_records,
    with_rejected_payloads,
)
from tickladder.operators.ticks import ARRIVAL_ORDER, first_per_key, priced
from tickladder.sinks.quarantine import record_quarantine
from tickladder.sinks.tables import Table
from tickladder.sources.tables import read_table
from tickladder.sources.topics import Topic
from tickladder.storage import cached

_MERGE_KEY = ["symbol", "ts"]


def merge_into_archive(
    spark: SparkSession, ticks_path: str, topic: Topic, output_dir: str
) -> DataFrame:
    """Insert ticks from the topic that are missing from the archive, and return the archive.

    The first run initializes the archive from `ticks_path`. Existing rows are never updated, so
    the merge is idempotent.
    """
    archive = Table(
        f"{output_dir}/archive",
        "symbol string, ts timestamp, price double, origin string",
        partition_by=["utc_date"],
    )
    if not archive.is_complete(spark):
        initial_df = first_per_key(
            priced(read_table(spark, ticks_path, "price_ticks")),
            _MERGE_KEY,
            ARRIVAL_ORDER,
        )
        archive.replace(initial_df.withColumn("origin", F.lit("archive")))
    with cached(with_rejected_payloads(decode_ticks(topic.read(spark)))) as decoded_df:
        record_quarantine(output_dir).replace(rejected_records(decoded_df))
        valid_df = priced(decoded_df).select(*_MERGE_KEY, *RECORD_ORDER, "price")
        deduped_df = first_per_key(valid_df, _MERGE_KEY, RECORD_ORDER)
        archive.insert_missing(
            deduped_df.select(*_MERGE_KEY, "price", F.lit("topic").alias("origin")),
            _MERGE_KEY,
        )
    return archive.read(spark)
