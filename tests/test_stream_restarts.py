"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import logging
import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_log_rows,
    make_message,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_file,
)
from tickladder.plans import inputs, streams, streams_sql
from tickladder.sinks.tables import ChangeTable, Table
from tickladder.sinks.targets import FolderTargets
from tickladder.sources.topics import FolderTopic
from tickladder.streaming.alerts import read_alerts, start_alerts
from tickladder.streaming.chain import start_chain
from tickladder.streaming.loading import start_loading
from tickladder.streaming.runner import StreamSettings

STREAMED_TABLES = (
    "price_ticks",
    "poll_responses",
    "tick_messages",
    "stats_messages",
    "zscore_messages",
)
NUM_PARTS = 3

# Plans that update their output, each with the sink write after which a replay is riskiest.
UPDATE_CASES = [
    (streams.moving_stats_job, streams_sql.LIVE_WINDOW_STATS, (FolderTopic, "append")),
    (streams.load_zscores_job, streams_sql.LOADED_SCORES, (FolderTargets, "append")),
    (streams.load_zscores_upsert, streams_sql.CURRENT_SCORES, (ChangeTable, "add")),
    (streams.stream_price_bars, streams_sql.MINUTE_BARS, (Table, "upsert")),
    (streams.stream_latest_scores, streams_sql.LATEST_SCORES, (Table, "upsert")),
    (streams.stream_score_alerts, streams_sql.SCORE_ALERTS, (ChangeTable, "add", 2)),
]
APPEND_CASES = [
    (streams.stream_extract_ticks, streams_sql.DISTINCT_POLL_TIMESTAMPS),
    (streams.zscore_job, streams_sql.SCORES_FROM_PUBLISHED_STATS),
    (streams.stream_closed_windows, streams_sql.CLOSED_WINDOW_STATS),
    (streams.stream_zscore_from_ticks, streams_sql.CLOSED_SCORES),
    (streams.stream_unmatched_ticks, streams_sql.UNMATCHED_TICKS),
    (streams.stream_feed_sessions, streams_sql.FEED_SESSIONS),
]


class IncrementalSource:
    """Source tables written in parts. Each part spans the full time range, so most rows arrive late."""

    def __init__(self, folder, tables):
        self.folder = folder
        self.tables = tables
        self.data_dir = str(folder)
        for name in set(tables) - set(STREAMED_TABLES):
            write_file(folder / f"{name}.parquet", name, tables[name])

    def deliver(self, part, readable=True):
        for name in STREAMED_TABLES:
            path = self.folder / f"{name}.parquet" / f"part-{part}.parquet"
            write_file(path, name, self.tables[name][part::NUM_PARTS])
            if not readable:
                # Overwrite the file with dummy bytes to simulate corruption.
                path.write_bytes(b"x" * path.stat().st_size)
            os.utime(path, (1000 + part, 1000 + part))


@pytest.fixture
def inbox(tmp_path, odd_rows, monkeypatch):
    """Return an incremental source and make plan runs resume from their checkpoint, one file per batch."""
    monkeypatch.setattr(streams, "new_workspace", lambda *_: f"{tmp_path}/output")
    monkeypatch.setattr(
        streams, "StreamSettings", partial(StreamSettings, batch_limit=1)
    )
    return IncrementalSource(tmp_path / "inbox", odd_rows)


def names(cases):
    return [case[0].__name__ for case in cases]


@pytest.mark.parametrize(
    ("plan", "statement", "write"), UPDATE_CASES, ids=names(UPDATE_CASES)
)
def test_written_but_uncommitted_batch_is_replayed(
    spark, odd_dir, inbox, plan, statement, write
):
    inbox.deliver(0)
    plan(spark, inbox.data_dir)
    inbox.deliver(1)
    with stopped_at(*write, after=True):
        plan(spark, inbox.data_dir)
    inbox.deliver(2)
    assert_matches_sql(plan(spark, inbox.data_dir), statement, odd_dir)


@pytest.mark.parametrize(("plan", "statement"), APPEND_CASES, ids=names(APPEND_CASES))
def test_backlog_in_small_batches_recovers_from_read_failure(
    spark, odd_dir, inbox, plan, statement
):
    for part in range(NUM_PARTS):
        inbox.deliver(part, readable=part != 1)
    with pytest.raises(StreamingQueryException):
        plan(spark, inbox.data_dir)
    inbox.deliver(1)
    assert_matches_sql(plan(spark, inbox.data_dir), statement, odd_dir)


@pytest.fixture
def follow_scores(spark, tmp_path):
    """Return a helper that writes one series' scores at one-second intervals and runs the alert stream."""
    source = FolderTopic(f"{tmp_path}/scores")
    settings = StreamSettings(f"{tmp_path}/checkpoint", backlog=True, batch_limit=1)

    def run_alert_stream(start_s, scores):
        entry_lists = ([{"window": "1m", "zscore_price": score}] for score in scores)
        payloads = [
            make_message(s, "A", zscores=entries)
            for s, entries in enumerate(entry_lists, start_s)
        ]
        write_file(
            tmp_path / "scores" / f"{start_s}",
            "zscore_messages",
            make_log_rows(payloads),
        )
        start_alerts(spark, source, str(tmp_path), settings).wait()
        return collect_sorted_rows(read_alerts(spark, str(tmp_path)))

    return run_alert_stream


def test_open_alert_persists_across_batches_and_replay(follow_scores):
    with stopped_at(ChangeTable, "add", 3, after=True):
        follow_scores(0, [0, 3, -7, 2])
    expected = [
        ("A", "1m", timestamp_at(1), timestamp_at(5), 4, 7.0),
        ("A", "1m", timestamp_at(6), None, 2, 4.0),
    ]
    assert follow_scores(4, [1.5, 0.5, 4, 2]) == expected


def test_alert_reopens_when_closing_score_is_updated(follow_scores):
    assert follow_scores(0, [3, 2, 0]) == [
        ("A", "1m", timestamp_at(0), timestamp_at(2), 2, 3.0)
    ]
    assert follow_scores(2, [2]) == [("A", "1m", timestamp_at(0), None, 3, 3.0)]


def test_deduplication_state_persists_across_restarts(spark, odd_dir, inbox):
    inbox.deliver(0)
    with stopped_at(Table, "insert_missing", after=True):
        streams.stream_dedup_ticks(spark, inbox.data_dir)
    for part in range(1, NUM_PARTS):
        inbox.deliver(part)
        deduplicated = streams.stream_dedup_ticks(spark, inbox.data_dir)
    expected_keys_sql = (
        f"SELECT symbol, grid_ts FROM ({streams_sql.LIVE_TICKS_ON_GRID})"
    )
    assert_matches_sql(deduplicated.drop("price"), expected_keys_sql, odd_dir)


def test_pipeline_stages_resume_independently(spark, odd_dir, inbox, tmp_path):
    for part in range(NUM_PARTS):
        inbox.deliver(part)
    targets = FolderTargets(f"{tmp_path}/targets")
    start_pipeline = partial(
        start_chain,
        spark,
        inputs.topic(inbox.data_dir, "tick_messages"),
        FolderTopic(f"{tmp_path}/stats"),
        FolderTopic(f"{tmp_path}/scores"),
        inputs.routes(spark, odd_dir),
        targets,
        str(tmp_path),
        StreamSettings(f"{tmp_path}/checkpoint", backlog=True, batch_limit=2),
    )
    start_pipeline(stages=["stats"]).wait()
    with stopped_at(FolderTargets, "append", after=True):
        start_pipeline(stages=["score", "load"]).wait()
    start_pipeline().wait()
    expected_sql = streams_sql.FINAL_PIPELINE_SCORES
    [(max_finalized_ts,)] = collect_sorted_rows(
        run_sql(f"SELECT max(ts) FROM ({expected_sql})", odd_dir)
    )
    loaded = targets.read(spark).filter(F.col("ts") <= max_finalized_ts)
    columns = ["symbol", "ts", "window_label", "target_name", "zscore_price"]
    assert_matches_sql(loaded.select(*columns), expected_sql, odd_dir)


def test_loader_logs_counts_and_skips_empty_targets(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tickladder")
    payloads = [
        make_message(0, "A", zscores=[]),
        make_message(0, "A", zscores=[{"window": "4h"}]),
        None,
    ]
    log_path = write_file(
        tmp_path / "log.parquet", "zscore_messages", make_log_rows(payloads)
    )
    source = FolderTopic(log_path)
    targets = FolderTargets(f"{tmp_path}/targets")
    settings = StreamSettings(f"{tmp_path}/checkpoint", backlog=True)
    start_loading(
        spark, source, {"30s": "fast"}, targets, str(tmp_path), settings
    ).wait()
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")[
        "msg_offset", "reason", "payload"
    ]
    reasons = ["no_entries", "unknown_label", "malformed"]
    assert collect_sorted_rows(quarantine) == list(zip(range(3), reasons, payloads))
    assert not (tmp_path / "targets").exists()
    assert "3 records, 0 scores, 3 quarantined" in caplog.text
    assert "No route for the windows ['1m', '5m', '15m', '30m', '1h']" in caplog.text
