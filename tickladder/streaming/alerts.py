"""Maintain a table of score alerts from the z-score stream.

The job stores one state row per series: its latest timestamp and its open alert. Scores after that
timestamp are processed incrementally, so the cost of an in-order micro-batch depends only on its
own size.

A late score can open, extend, split or withdraw a past alert, so the job also stores the score
history. Only series with late scores are recomputed, starting from the earliest late score or from
the start of the alert that was open at that time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions.times import utc_date
from tickladder.operators.alerts import find_alerts
from tickladder.operators.messages import score_entries
from tickladder.operators.moving_stats import SERIES_KEY
from tickladder.operators.scores import SCORE_SCHEMA, finite_scores
from tickladder.operators.skew import skew_join
from tickladder.operators.ticks import last_per_key
from tickladder.sinks.tables import BY_HOUR, ChangeTable
from tickladder.sources.topics import Topic
from tickladder.storage import cached
from tickladder.streaming import runner
from tickladder.streaming.runner import Feed, RunningJob, StreamSettings

_ALERT_KEY = [*SERIES_KEY, "raised_at"]
_CLEARED_KEY = [*_ALERT_KEY, "cleared_at"]
_SERIES_COLUMNS = "symbol string, window_label string, version bigint"


def start_alerts(
    spark: SparkSession, scores: Topic, output: str, settings: StreamSettings
) -> RunningJob:
    """Maintain one current row per alert, regardless of the order in which scores arrive.

    Series state is written last. A replayed batch therefore either repeats its writes or, if they
    all completed, treats its scores as late and recomputes the same alerts.
    """

    def process_batch(records: DataFrame, _: str) -> None:
        labelled = score_entries(records).filter(F.col("window_label").isNotNull())
        with cached(finite_scores(labelled)) as new_scores:
            for table in (_cleared_alerts_table(output), _series_state_table(output)):
                table.recover(records.sparkSession)
            _score_history_table(output).add(new_scores)
            with cached(_get_affected_series(new_scores, output)) as affected_series:
                _update_alerts(new_scores, affected_series, output)

    return runner.start_foreach_batch(
        Feed(scores).stream(spark, settings), process_batch, settings
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return all alerts that have not been withdrawn; `cleared_at` is null for open alerts."""
    open_alerts = (
        _series_state_table(output)
        .read(spark)
        .filter("open IS NOT NULL")
        .select("*", "open.*")
    )
    cleared_alerts = _cleared_alerts_table(output).read(spark).filter("NOT withdrawn")
    alerts = cleared_alerts.unionByName(open_alerts, allowMissingColumns=True)
    columns = [*_CLEARED_KEY, "scores", "peak"]
    return last_per_key(
        alerts.select(*columns, "version"), _ALERT_KEY, ["version"]
    ).select(*columns)


def _score_history_table(output: str) -> ChangeTable:
    return ChangeTable(
        f"{output}/alert_scores", SCORE_SCHEMA, BY_HOUR, combine=finite_scores
    )


def _cleared_alerts_table(output: str) -> ChangeTable:
    return ChangeTable(
        f"{output}/cleared_alerts",
        f"{_SERIES_COLUMNS}, raised_at timestamp, cleared_at timestamp, scores bigint, "
        "peak double, withdrawn boolean",
        BY_HOUR,
        time_column="cleared_at",
        combine=partial(_get_latest_versions, _CLEARED_KEY),
    )


def _series_state_table(output: str) -> ChangeTable:
    return ChangeTable(
        f"{output}/series",
        f"{_SERIES_COLUMNS}, newest timestamp, "
        "open struct<raised_at timestamp, scores bigint, peak double>",
        ["label"],
        combine=partial(_get_latest_versions, SERIES_KEY),
    )


def _get_latest_versions(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    return last_per_key(rows, keys, ["version"])


def _get_affected_series(new_scores: DataFrame, output: str) -> DataFrame:
    """Return each series with new scores, with its `since` time, `is_late` flag and `open` alert."""
    time_ranges = new_scores.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("since"), F.max("ts").alias("until")
    )
    return time_ranges.join(
        _series_state_table(output).read(new_scores.sparkSession), SERIES_KEY, "left"
    ).withColumns(
        {
            "is_late": (F.col("since") <= F.col("newest")).eqNullSafe(True),
            "newest": F.greatest("newest", "until"),
            "version": F.coalesce("version", F.lit(0)) + 1,
        }
    )


def _update_alerts(
    new_scores: DataFrame, affected_series: DataFrame, output: str
) -> None:
    in_order_series = affected_series.filter("NOT is_late")
    # Seed each open alert with a single score, its peak so far, in place of its full history.
    seed_scores = in_order_series.filter("open IS NOT NULL").selectExpr(
        *SERIES_KEY, "open.raised_at AS ts", "open.peak AS zscore_price"
    )
    scores = skew_join(
        new_scores, in_order_series, SERIES_KEY, "left_semi"
    ).unionByName(seed_scores)
    stale_alerts = _get_alerts_to_recompute(affected_series.filter("is_late"), output)
    if stale_alerts is not None:
        scores = scores.unionByName(
            _read_scores_to_replay(
                affected_series.filter("is_late"), stale_alerts, output
            )
        )

    extends_open_alert = ~F.col("is_late") & (
        F.col("raised_at") == F.col("open.raised_at")
    )
    score_count = F.col("scores") + F.when(
        extends_open_alert, F.col("open.scores") - 1
    ).otherwise(0)
    alerts = skew_join(find_alerts(scores), affected_series, SERIES_KEY)
    with cached(
        alerts.withColumns({"scores": score_count, "withdrawn": F.lit(False)})
    ) as current_alerts:
        changes = current_alerts.filter("cleared_at IS NOT NULL")
        if stale_alerts is not None:
            withdrawn_alerts = stale_alerts.join(
                current_alerts, _CLEARED_KEY, "left_anti"
            ).withColumn("withdrawn", F.lit(True))
            changes = changes.unionByName(withdrawn_alerts)
        _cleared_alerts_table(output).add(changes)
        open_alerts = current_alerts.filter("cleared_at IS NULL")
        open_state = open_alerts.select(
            *SERIES_KEY, F.struct("raised_at", "scores", "peak").alias("open")
        )
        _series_state_table(output).add(
            affected_series.drop("open").join(open_state, SERIES_KEY, "left")
        )


def _get_alerts_to_recompute(late_series: DataFrame, output: str) -> DataFrame | None:
    """Return alerts cleared at or after a late score in their series, or None if no score is late.

    Includes alerts withdrawn by an earlier attempt of this batch, since the series state may not
    reflect them yet.
    """
    if (earliest_start := _get_earliest_start(late_series)) is None:
        return None
    recent_alerts = _cleared_alerts_table(output).read(
        late_series.sparkSession, _at_or_after("cleared_at", earliest_start)
    )
    alerts = skew_join(
        recent_alerts.withColumnRenamed("version", "written_in"),
        late_series,
        SERIES_KEY,
    )
    stale_alerts = alerts.filter(
        "cleared_at >= since AND (NOT withdrawn OR written_in = version)"
    )
    return stale_alerts.drop("written_in")


def _read_scores_to_replay(
    late_series: DataFrame, stale_alerts: DataFrame, output: str
) -> DataFrame:
    candidate_starts = late_series.select(
        *SERIES_KEY, F.least("since", "open.raised_at").alias("since")
    )
    candidate_starts = candidate_starts.union(stale_alerts.select(*_ALERT_KEY))
    replay_starts = candidate_starts.groupBy(*SERIES_KEY).agg(
        F.min("since").alias("since")
    )
    scores = _score_history_table(output).read(
        late_series.sparkSession, _at_or_after("ts", _get_earliest_start(replay_starts))
    )
    return (
        skew_join(scores, replay_starts, SERIES_KEY).filter("ts >= since").drop("since")
    )


def _get_earliest_start(series: DataFrame) -> Column | None:
    micros = series.agg(F.min(F.unix_micros("since"))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def _at_or_after(time_column: str, start_ts: Column) -> Column:
    return (F.col("utc_date") >= utc_date(start_ts)) & (F.col(time_column) >= start_ts)
