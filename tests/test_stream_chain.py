"""Tests that the three-stage streaming pipeline loses no data, regardless of input rate."""

import os
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_log_rows,
    make_message,
    read_rows,
    write_file,
)
from tickladder.operators.messages import decode_ticks
from tickladder.operators.scores import score_ticks
from tickladder.plans import inputs, streams, streams_sql
from tickladder.sinks.targets import FolderTargets
from tickladder.sources.topics import FolderTopic
from tickladder.streaming.chain import start_chain
from tickladder.streaming.runner import StreamSettings


@pytest.fixture
def session(spark):
    """Return a session that writes multiple files per batch and retains only the last progress update."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 4)
    isolated_session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    return isolated_session


def deliver(folder, parts):
    for index, rows in enumerate(parts):
        path = write_file(folder / f"{index}.parquet", "tick_messages", rows)
        os.utime(path, (1000 + index, 1000 + index))


def test_out_of_order_backlog_loads_idempotently_with_one_file_per_batch(
    session, small_dir, tmp_path, monkeypatch
):
    records = sorted(
        read_rows(small_dir, "tick_messages"), key=lambda row: row["appended_at"]
    )
    rows = [tuple(row.values()) for row in records]
    part_size = len(records) // 3
    deliver(
        tmp_path / "tick_messages.parquet",
        [rows[-part_size:], rows[:part_size], rows[part_size:-part_size]],
    )
    shutil.copy(inputs.path(small_dir, "score_routes"), tmp_path)
    monkeypatch.setattr(streams, "new_workspace", lambda *_: f"{tmp_path}/output")
    monkeypatch.setattr(
        streams, "StreamSettings", partial(StreamSettings, batch_limit=1)
    )
    for _ in range(2):
        loaded = streams.stream_chain_job(session, str(tmp_path))
        assert (
            assert_matches_sql(loaded, streams_sql.FINAL_PIPELINE_SCORES, small_dir) > 0
        )


def test_ordered_live_input_matches_batch_scores_with_one_file_per_batch(
    session, small_dir, tmp_path
):
    rows = make_log_rows(
        [
            make_message(s, symbol, price=s % 7)
            for s in range(0, 600, 5)
            for symbol in "AB"
        ]
    )
    deliver(tmp_path / "ticks", [rows[:120], rows[120:]])
    topics = [
        FolderTopic(f"{tmp_path}/{name}") for name in ("ticks", "stats", "scores")
    ]
    routes = inputs.routes(session, small_dir)
    targets = FolderTargets(f"{tmp_path}/targets")
    settings = StreamSettings(f"{tmp_path}/checkpoint", batch_limit=1)
    start_chain(session, *topics, routes, targets, str(tmp_path), settings).drain()

    expected = score_ticks(decode_ticks(topics[0].read(session)))
    is_finalized = F.col("ts") <= timestamp_at(565)
    loaded = targets.read(session).select(*expected.columns)
    assert_same_rows(loaded.filter(is_finalized), expected.filter(is_finalized))
