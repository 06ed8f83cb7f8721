"""Maintenance jobs for the score store: compaction, expiry and republishing to the topic.

None of these jobs modifies its input store. Each writes a new copy to switch over to.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions.numbers import is_finite
from tickladder.functions.times import HOUR_S, floor_time
from tickladder.operators.messages import encode_scores, nest_scores
from tickladder.operators.moving_stats import SERIES_KEY, WINDOW_KEY
from tickladder.operators.scores import SCORE_SCHEMA, keep_max_scores
from tickladder.operators.ticks import has_symbol_and_timestamp, timed
from tickladder.sinks.tables import BY_LABEL_AND_DATE, Table
from tickladder.sources.tables import SCHEMAS, read_table
from tickladder.sources.topics import FolderTopic


def compact_store(spark: SparkSession, store_path: str, output_dir: str) -> DataFrame:
    """Write the maximum score per key to `scores` and rows with a missing key to `quarantine`."""
    stored_scores = read_table(spark, store_path, "stored_scores")
    compacted_table = Table(
        f"{output_dir}/scores",
        f"{SCORE_SCHEMA}, copies bigint, first_loaded_at timestamp",
        BY_LABEL_AND_DATE,
    )
    compacted_table.replace(
        timed(stored_scores)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("zscore_price").alias("zscore_price"),
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    Table(f"{output_dir}/quarantine", SCHEMAS["stored_scores"]).replace(
        stored_scores.filter(~has_symbol_and_timestamp())
    )
    return compacted_table.read(spark)


def expire_scores(
    spark: SparkSession, store_path: str, output_dir: str, cutoff: datetime
) -> DataFrame:
    """Roll up scores older than `cutoff` into hourly summaries and return the summaries.

    Summaries are written under `summaries` and retained rows under `store`, each in a subdirectory
    named after the cutoff. A rerun overwrites only its own subdirectories. A later expiry run
    reads the store written by this one and adds its summaries alongside the existing ones.
    """
    stored_scores = read_table(spark, store_path, "stored_scores")
    is_expired = has_symbol_and_timestamp() & (F.col("ts") < F.lit(cutoff))
    cutoff_partition = f"cutoff={cutoff.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    summary_table = Table(
        f"{output_dir}/summaries/{cutoff_partition}",
        "symbol string, window_label string, hour_start timestamp, removed bigint, "
        "instants bigint, min_zscore double, max_zscore double",
    )
    finite_score = F.when(is_finite("zscore_price"), F.col("zscore_price"))
    summary_table.replace(
        stored_scores.filter(is_expired)
        .groupBy(*SERIES_KEY, floor_time("ts", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("removed"),
            F.count_distinct("ts").alias("instants"),
            F.min(finite_score).alias("min_zscore"),
            F.max(finite_score).alias("max_zscore"),
        )
    )
    retained_table = Table(
        f"{output_dir}/store/{cutoff_partition}", SCHEMAS["stored_scores"], ["utc_date"]
    )
    retained_table.replace(stored_scores.filter(~is_expired))
    return summary_table.read(spark)


def republish_store(
    spark: SparkSession, store_path: str, output_dir: str
) -> FolderTopic:
    """Write one z-score message per stored symbol and timestamp to the `zscores` topic."""
    topic = FolderTopic(f"{output_dir}/zscores")
    scores = keep_max_scores(read_table(spark, store_path, "stored_scores"))
    topic.replace(encode_scores(nest_scores(scores)))
    return topic
