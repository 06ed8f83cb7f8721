"""Tests for our Kafka and MongoDB connector integration, using fake data sources."""

import json
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tests import stand_ins
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_log_rows,
    make_message,
    stopped_at,
    make_tick_df,
    write_file,
)
from tickladder.ladder import Rung
from tickladder.operators.messages import decode_scores, encode_ticks, stats_entries
from tickladder.plans import connectors, connectors_sql
from tickladder.session import session_defaults
from tickladder.sinks.targets import CollectionTargets, DocumentFiles, FolderTargets
from tickladder.sources.topics import FolderTopic, KafkaTopic
from tickladder.streaming.chain import start_chain
from tickladder.streaming.loading import start_loading
from tickladder.streaming.runner import StreamSettings
from tickladder.streaming.stats import start_closed_windows

ROUTES = {"30s": "fast", "1m": "slow"}


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    spark.dataSource.register(stand_ins.FakeKafkaDataSource)
    spark.dataSource.register(stand_ins.FakeMongoDataSource)


@pytest.fixture
def load_into(spark, tmp_path):
    entries = [{"window": "30s", "zscore_price": "NaN"}, {"window": "1m"}]
    payloads = [
        make_message(5, "A", zscores=entries),
        make_message(5, "A", zscores=entries[:1]),
    ]
    log_path = write_file(
        tmp_path / "log.parquet", "zscore_messages", make_log_rows(payloads)
    )
    start_job = partial(start_loading, spark, FolderTopic(log_path), ROUTES)
    settings = StreamSettings(f"{tmp_path}/checkpoint", backlog=True)
    return lambda targets: start_job(targets, str(tmp_path), settings).wait()


def document_id(folder, offset, entry_no):
    topic_name = FolderTopic(str(folder / "log.parquet")).name
    return f"{topic_name}:0:{offset}:{timestamp_at(offset).timestamp() * 1000:.0f}:{entry_no}"


def test_kafka_to_kafka_stream_forwards_connector_options(spark, tmp_path):
    options = {"max.poll.records": 500}
    ticks = KafkaTopic(
        str(tmp_path),
        "ticks",
        "earliest",
        True,
        options,
        stand_ins.FakeKafkaDataSource.name(),
    )
    stats = replace(ticks, name="stats")
    ticks.append(
        encode_ticks(make_tick_df(spark, [(1, 1.0), (2, 3.0), (30, 5.0)])).coalesce(1)
    )
    settings = StreamSettings(f"{tmp_path}/checkpoint", batch_limit=2)
    job = start_closed_windows(
        spark, ticks, stats, settings, [Rung("10s", 10, 10)]
    ).drain()

    published = stats_entries(stats.read(spark)).select("symbol", "ts", "avg_price")
    assert_same_rows(published, [("A", timestamp_at(10), 2.0)])
    assert stand_ins.load(tmp_path / "stats")[0]["key"] == "A@1740787210000000"
    assert [batch.numInputRows for batch in job.queries[0].recentProgress][:2] == [2, 1]
    assert json.loads((tmp_path / "ticks.options").read_text()) == {
        "kafka.bootstrap.servers": str(tmp_path),
        "kafka.max.poll.records": "500",
        "subscribe": "ticks",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "2",
        "failondataloss": "false",
    }


def test_recorded_topics_produce_same_results_through_kafka(
    spark, odd_dir, tmp_path, monkeypatch
):
    make_fake_topic = partial(
        KafkaTopic, connector=stand_ins.FakeKafkaDataSource.name()
    )
    monkeypatch.setattr(connectors, "KafkaTopic", make_fake_topic)
    settings = {
        connectors.BROKERS_SETTING: str(tmp_path),
        # Unlike the real connector, a Python data source can't report a backlog's end offset.
        "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
    }
    with session_defaults(spark, settings):
        results = connectors.broker_topic_jobs(spark, odd_dir)
    assert_matches_sql(results, connectors_sql.RESULTS_PER_JOB, odd_dir)


def test_restart_between_collection_writes_does_not_duplicate_documents(
    tmp_path, load_into
):
    options = {"connection.uri": str(tmp_path)}
    targets = CollectionTargets("prices", options, stand_ins.FakeMongoDataSource.name())
    with stopped_at(DataFrameWriter, "save", after=True):
        load_into(targets)
    assert not (tmp_path / "prices" / "slow").exists()
    load_into(targets)
    fast_docs, slow_docs = (
        stand_ins.load(tmp_path / "prices" / name) for name in ("fast", "slow")
    )
    assert sorted(fast_docs) == [document_id(tmp_path, offset, 1) for offset in (0, 1)]
    assert list(slow_docs) == [document_id(tmp_path, 0, 2)]
    assert list(*slow_docs.values()) == [
        "_id",
        "timestamp",
        "symbol",
        "window",
        "zscore_price",
    ]


def test_second_or_recreated_topic_does_not_overwrite_documents(spark, tmp_path):
    options = {"connection.uri": str(tmp_path)}
    targets = CollectionTargets("prices", options, stand_ins.FakeMongoDataSource.name())
    payload = make_message(5, "A", zscores=[{"window": "30s"}])
    for run, (name, appended_at) in enumerate(
        [
            ("one", timestamp_at(0)),
            ("other", timestamp_at(0)),
            ("one", timestamp_at(60)),
        ]
    ):
        log_path = write_file(
            tmp_path / name / "0.parquet",
            "zscore_messages",
            [(0, 0, appended_at, payload)],
        )
        settings = StreamSettings(f"{tmp_path}/checkpoint-{run}", backlog=True)
        start_loading(
            spark, FolderTopic(log_path), ROUTES, targets, str(tmp_path), settings
        ).wait()
    assert len(stand_ins.load(tmp_path / "prices" / "fast")) == 3


def test_chain_loads_duplicate_score_messages_once(spark, tmp_path):
    ticks = KafkaTopic(
        str(tmp_path), "ticks", connector=stand_ins.FakeKafkaDataSource.name()
    )
    stats = replace(ticks, name="stats")
    scores = replace(ticks, name="scores")
    ticks.append(
        encode_ticks(make_tick_df(spark, [(1, 1.0), (30, 3.0), (99, 5.0)])).coalesce(1)
    )
    output = f"{tmp_path}/output"
    targets = FolderTargets(f"{tmp_path}/targets")
    sink_args = (
        ROUTES,
        targets,
        output,
        StreamSettings(f"{output}/checkpoint"),
        [Rung("30s", 30, 30)],
    )
    for _ in range(2):
        start_chain(spark, ticks, stats, scores, *sink_args).drain()
        scores.append(decode_scores(scores.read(spark)))
    assert (stats.read(spark).count(), scores.read(spark).count()) == (2, 4)
    assert_same_rows(targets.read(spark), [("fast", timestamp_at(30), "A", "30s", 0.0)])


def test_starting_offsets_and_client_options_come_from_session_config(spark):
    settings = {
        connectors.BROKERS_SETTING: "broker",
        connectors.START_SETTING: "latest",
        f"{connectors.CLIENT_PREFIX}max.poll.records": "7",
    }
    with session_defaults(spark, settings):
        topic = connectors._build_kafka_topic(spark, "ticks")
    options = {"max.poll.records": "7", "session.timeout.ms": 30_000}
    assert topic == KafkaTopic("broker", "ticks", "latest", client_options=options)


def test_exported_documents_are_extended_json(tmp_path, load_into):
    load_into(DocumentFiles(f"{tmp_path}/export"))

    def read_documents(collection):
        files = (tmp_path / "export" / f"target_name={collection}").rglob("*.json")
        lines = (line for file in files for line in file.read_text().splitlines())
        return [json.loads(line) for line in sorted(lines)]

    common_fields = {"timestamp": {"$date": "2025-03-01T00:00:05.000Z"}, "symbol": "A"}
    score = {"window": "30s", "zscore_price": {"$numberDouble": "NaN"}}
    ids = [document_id(tmp_path, offset, 1) for offset in (0, 1)]
    assert read_documents("fast") == [
        {"_id": doc_id, **common_fields, **score} for doc_id in ids
    ]
    assert read_documents("slow") == [
        {"_id": document_id(tmp_path, 0, 2), **common_fields, "window": "1m"}
    ]


def test_repr_omits_credentials():
    # Dummy password for this test.
    credentials = {"sasl.password": "made-up"}
    assert "made-up" not in repr(
        KafkaTopic("broker", "ticks", client_options=credentials)
    )
    assert "made-up" not in repr(CollectionTargets("prices", credentials))
