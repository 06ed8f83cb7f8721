"""Streams that load z-score messages by appending to targets or upserting into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions.numbers import is_finite
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators import routing
from tickladder.operators.messages import (
    ENTRY_ORDER,
    score_entries,
    with_rejected_payloads,
)
from tickladder.operators.moving_stats import SERIES_KEY, WINDOW_KEY
from tickladder.operators.routing import Routes
from tickladder.operators.scores import SCORE_SCHEMA
from tickladder.operators.ticks import last_per_key, timed
from tickladder.sinks.quarantine import entry_quarantine
from tickladder.sinks.tables import BY_HOUR, ChangeTable, Table
from tickladder.sinks.targets import Targets
from tickladder.sources.tables import read_table
from tickladder.sources.topics import Topic
from tickladder.storage import cached
from tickladder.streaming import runner
from tickladder.streaming.runner import Feed, RunningJob, StreamSettings

logger = logging.getLogger(__name__)

# Log position of a row's source entry.
_POSITION = "position struct<appended_at timestamp, shard_id bigint, msg_offset bigint, entry_no int>"


def shard_consumption_table(output: str) -> Table:
    """Return the table of the loader's counts and offset ranges per shard and micro-batch."""
    return Table(
        f"{output}/receipts",
        "shard_id bigint, consumed bigint, first_offset bigint, last_offset bigint, loaded bigint",
    )


def read_shard_totals(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate counts and offset ranges per shard across all micro-batches."""
    by_shard = shard_consumption_table(output).read(spark).groupBy("shard_id")
    return by_shard.agg(
        F.sum("consumed").alias("consumed"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("loaded").alias("loaded"),
    )


def start_loading(
    spark: SparkSession,
    scores: Topic,
    routes: Routes,
    targets: Targets,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
) -> RunningJob:
    """Append each entry to the target for its label, exactly once across restarts.

    Malformed records and unrouted entries are written to `quarantine` in `output`, and the offsets
    of each micro-batch to `receipts`.
    """
    routing.report_missing_routes(routes, ladder)
    consumed = F.count_if(F.col("entry_no") <= 1).alias("consumed")
    loaded = F.count("target_name").alias("loaded")
    offsets = F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias(
        "last_offset"
    )

    def load_batch(records: DataFrame, step_id: str) -> None:
        with cached(
            with_rejected_payloads(routing.route_entries(records, routes))
        ) as entries:
            summary = entries.agg(
                consumed, loaded, F.count("reason"), F.collect_set("target_name")
            )
            num_consumed, num_accepted, num_rejected, target_names = summary.first()
            logger.info(
                "Batch %s: %d records, %d scores, %d quarantined",
                step_id,
                num_consumed,
                num_accepted,
                num_rejected,
            )
            if num_accepted:
                routed = routing.accepted_entries(entries).withColumn(
                    "source", F.lit(scores.name)
                )
                targets.append(routed, sorted(target_names), step_id)
            if num_rejected:
                entry_quarantine(output).append_step(
                    routing.rejected_entries(entries), step_id
                )
            if num_consumed:
                shard_consumption = entries.groupBy("shard_id").agg(
                    consumed, loaded, *offsets
                )
                shard_consumption_table(output).append_step(shard_consumption, step_id)

    return runner.start_foreach_batch(
        Feed(scores).stream(spark, settings), load_batch, settings
    )


def current_scores_table(output: str) -> ChangeTable:
    schema = f"{SCORE_SCHEMA}, origin string, {_POSITION}"
    return ChangeTable(
        f"{output}/current_scores", schema, BY_HOUR, combine=_get_current_scores
    )


def start_upserting(
    spark: SparkSession,
    scores: Topic,
    routes: Routes,
    store: str,
    output: str,
    settings: StreamSettings,
) -> RunningJob:
    """Upsert scores by symbol, timestamp and label into a table seeded from `store`.

    Each row stores its log position and is overwritten only by a later entry, so the result is
    unaffected by read order or replays. Entries with an incomplete key or no route are quarantined.
    """
    table = current_scores_table(output)
    if not table.is_complete(spark):
        stored_scores = timed(read_table(spark, store, "stored_scores")).filter(
            routing.is_routed(routes)
        )
        latest_scores = last_per_key(
            stored_scores, WINDOW_KEY, ["loaded_at", "score_id"]
        )
        null_position = F.lit(None).cast(_POSITION.removeprefix("position"))
        table.replace(
            latest_scores.withColumns(
                {"origin": F.lit("kept"), "position": null_position}
            )
        )

    missing_key_reason = F.when(F.col("ts").isNull(), "no_time").when(
        F.col("symbol").isNull(), "no_symbol"
    )

    def upsert_batch(records: DataFrame, step_id: str) -> None:
        entries = routing.route_entries(records, routes)
        entries = entries.withColumn("reason", F.coalesce("reason", missing_key_reason))
        with cached(with_rejected_payloads(entries)) as entries:
            if not (rejected := routing.rejected_entries(entries)).isEmpty():
                entry_quarantine(output).append_step(rejected, step_id)
            changes = _with_position(routing.accepted_entries(entries))
            table.add(
                _get_current_scores(changes.withColumn("origin", F.lit("inserted")))
            )

    return runner.start_foreach_batch(
        Feed(scores).stream(spark, settings), upsert_batch, settings
    )


def latest_scores_table(output: str) -> Table:
    return Table(f"{output}/latest_scores", f"{SCORE_SCHEMA}, {_POSITION}", ["label"])


def start_latest_scores(
    spark: SparkSession,
    scores: Topic,
    routes: Routes,
    output: str,
    settings: StreamSettings,
) -> RunningJob:
    """Maintain a lookup table of the latest finite score per symbol and label."""

    def get_latest_scores(df: DataFrame) -> DataFrame:
        return last_per_key(df, SERIES_KEY, ["ts", "position"]).drop("copies")

    def upsert_batch(records: DataFrame, _: str) -> None:
        is_valid = routing.is_routed(routes) & is_finite("zscore_price")
        changes = get_latest_scores(
            _with_position(timed(score_entries(records)).filter(is_valid))
        )
        latest_scores_table(output).upsert(
            changes, lambda old, new: get_latest_scores(old.unionByName(new))
        )

    return runner.start_foreach_batch(
        Feed(scores).stream(spark, settings), upsert_batch, settings
    )


def _with_position(entries: DataFrame) -> DataFrame:
    return entries.select(
        *WINDOW_KEY, "zscore_price", F.struct(*ENTRY_ORDER).alias("position")
    )


def _get_current_scores(versions: DataFrame) -> DataFrame:
    """Return the latest score per key by log position. Seed rows have a null one and sort first."""
    origin = (
        F.when(F.count("position") == 0, "kept")
        .when(F.every(F.col("origin") == "inserted"), "inserted")
        .otherwise("updated")
    )
    grouped = versions.groupBy(*WINDOW_KEY)
    latest = F.max(F.struct("position", "zscore_price"))
    merged = grouped.agg(latest.alias("last"), origin.alias("origin"))
    return merged.select(*WINDOW_KEY, "last.*", "origin")
