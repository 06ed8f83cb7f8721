"""Batch backfill and scheduled incremental updates of the tick archive's score table."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions.times import floor_seconds, add_seconds
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.moving_stats import WINDOW_KEY, join_windows_to_ticks
from tickladder.operators.scores import SCORE_SCHEMA, score_ticks, window_scores
from tickladder.operators.skew import skew_join
from tickladder.operators.ticks import has_symbol_and_timestamp, timed
from tickladder.sinks.tables import BY_LABEL_AND_DATE, Table, upsert_by_key
from tickladder.sources.tables import read_table

logger = logging.getLogger(__name__)


def backfill_scores(
    spark: SparkSession,
    ticks_path: str,
    output_dir: str,
    ladder: Ladder = STANDARD_LADDER,
) -> DataFrame:
    """Score the full tick archive, overwrite the `scores` table, and return it."""
    scores_table = Table(f"{output_dir}/scores", SCORE_SCHEMA, BY_LABEL_AND_DATE)
    scores_table.replace(
        score_ticks(read_table(spark, ticks_path, "price_ticks"), ladder)
    )
    return scores_table.read(spark)


def update_scores(
    spark: SparkSession,
    ticks_path: str,
    output_dir: str,
    until: datetime | None = None,
    ladder: Ladder = STANDARD_LADDER,
) -> DataFrame:
    """Incrementally update `scores` with ticks received since the last run and before `until`.

    Only scores affected by new ticks are computed and upserted, including existing scores changed
    by late-arriving ticks. `last_run` records the run that wrote each score. The high-water mark
    is committed to `runs` last, so an interrupted run can safely be retried.
    """
    scores_table = Table(
        f"{output_dir}/scores", f"{SCORE_SCHEMA}, last_run int", BY_LABEL_AND_DATE
    )
    runs_table = Table(f"{output_dir}/runs", "run int, read_through timestamp")
    progress = runs_table.read(spark).agg(F.max("run"), _latest_micros("read_through"))
    last_run_id, watermark_us = progress.first()
    run_id = (last_run_id or 0) + 1

    received_at = F.col("received_at")
    is_new = (
        received_at > F.timestamp_micros(F.lit(watermark_us))
        if last_run_id
        else F.lit(True)
    )
    ticks = read_table(spark, ticks_path, "price_ticks")
    new_ticks = ticks.filter(
        is_new if until is None else is_new & (received_at < F.lit(until))
    )
    event_time_s = F.when(has_symbol_and_timestamp(), F.unix_seconds("ts"))
    max_received_us, min_event_s, max_event_s = new_ticks.agg(
        _latest_micros("received_at"), F.min(event_time_s), F.max(event_time_s)
    ).first()
    if max_received_us is None and last_run_id:
        logger.info("No ticks have arrived since run %d", last_run_id)
        return scores_table.read(spark)

    new_watermark = F.timestamp_micros(F.lit(max_received_us).cast("long"))
    if min_event_s is not None:
        input_ticks = ticks.filter(received_at <= new_watermark).withColumn(
            "is_new", is_new
        )
        if watermark_us is not None:
            input_ticks = _filter_affected_ticks(
                input_ticks,
                min_event_s,
                max_event_s,
                max(rung.length_s for rung in ladder),
            )
        affected = join_windows_to_ticks(
            input_ticks, ladder, mark=F.col("is_new")
        ).filter("marked")
        updates = window_scores(affected).withColumn("last_run", F.lit(run_id))
        scores_table.upsert(updates, upsert_by_key(WINDOW_KEY))
    single_row = spark.range(1, numPartitions=1)
    runs_table.append(
        single_row.withColumns({"run": F.lit(run_id), "read_through": new_watermark})
    )
    return scores_table.read(spark)


def _latest_micros(column: str) -> Column:
    return F.max(F.unix_micros(column))


def _filter_affected_ticks(
    ticks: DataFrame, min_event_s: int, max_event_s: int, max_window_s: int
) -> DataFrame:
    """Return ticks that may share a window with a new tick or be scored against such a window.

    The time filter is pushed down to the scan to skip old files. The semi join drops unaffected
    symbols.
    """
    lower_bound = F.timestamp_seconds(F.lit(min_event_s - max_window_s))
    upper_bound = F.timestamp_seconds(F.lit(max_event_s + max_window_s + 1))
    candidates = timed(ticks).filter(F.col("ts").between(lower_bound, upper_bound))
    blocks = [
        floor_seconds(add_seconds("ts", shift), max_window_s)
        for shift in (-max_window_s, 0, max_window_s)
    ]
    affected_keys = candidates.filter("is_new").select(
        "symbol", F.explode(F.array(*blocks)).alias("block")
    )
    keyed_ticks = candidates.withColumn("block", floor_seconds("ts", max_window_s))
    return skew_join(
        keyed_ticks, affected_keys.distinct(), ["symbol", "block"], "left_semi"
    )
