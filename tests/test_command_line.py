"""Tests for the CLI and its settings, using the config files in `examples/`."""

import inspect
from pathlib import Path
from unittest.mock import create_autospec

import pytest

from tests.support import MIDNIGHT, assert_matches_sql
from tickladder import commands
from tickladder.cli import main
from tickladder.operators.messages import decode_ticks
from tickladder.plans import ingest_sql, monitoring_sql, streams_sql
from tickladder.settings import Settings, SettingsError
from tickladder.sinks.targets import CollectionTargets, FolderTargets
from tickladder.sources.topics import FolderTopic, KafkaTopic
from tickladder.streaming.runner import StreamSettings

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("DATA", odd_dir)
    monkeypatch.setenv("OUT", str(tmp_path))

    def run_command(name, *overrides):
        override_args = (f"--set={override}" for override in overrides)
        main([name, "--settings", str(EXAMPLES / "folders.toml"), *override_args])

    return run_command


def test_broker_settings_load_from_file_and_environment(monkeypatch):
    # Dummy addresses for this test.
    brokers = "broker.invalid:9092"
    database_uri = "mongodb://store.invalid"
    monkeypatch.setenv("SHARED", "/shared")
    monkeypatch.setenv("BROKERS", brokers)
    monkeypatch.setenv("SCORES_DATABASE_URI", database_uri)
    settings = Settings.load(str(EXAMPLES / "broker.toml"), ["stream.lateness_s=30"])
    assert settings.topic("ticks") == KafkaTopic(
        brokers, "price-ticks", tolerate_loss=True
    )
    assert settings.topic("scores").start_at == "latest"
    assert settings.stream() == StreamSettings(
        "/shared/checkpoints", False, 30, 100_000, 1
    )
    assert settings.targets() == CollectionTargets(
        "prices", {"connection.uri": database_uri}
    )


def test_overrides_parse_as_toml_with_string_fallback():
    overrides = [
        "cutoff=2025-03-01T00:00:00Z",
        'stages=["load"]',
        "output=/a=b",
        "spark.a.b=1",
    ]
    assert Settings.load(overrides=overrides).values == {
        "cutoff": MIDNIGHT,
        "stages": ["load"],
        "output": "/a=b",
        "spark": {"spark.a.b": 1},
    }


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ([], "needs the setting topics.ticks"),
        (["topics.ticks.name=a"], "needs path or servers"),
        (["topics.ticks.path=a", "topics.ticks.start=latest"], "start"),
        (
            ["topics.ticks.path=a", "topics.ticks.start_at=noon"],
            "'earliest' or 'latest'",
        ),
        (["topics.ticks.path=${NO_SUCH_VARIABLE}"], "NO_SUCH_VARIABLE"),
        (["topics"], "NAME=VALUE"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(overrides, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.load(overrides=overrides).topic("ticks")


def test_missing_setting_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("expire")
    assert exc_info.value.code == 2
    assert "needs the setting cutoff" in capsys.readouterr().err


@pytest.mark.parametrize("name", commands.COMMANDS)
def test_each_command_calls_one_job_with_matching_signature(run, monkeypatch, name):
    job_mocks = []
    for _, module in inspect.getmembers(commands, inspect.ismodule):
        for function_name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__:
                job_mocks.append(create_autospec(function))
                monkeypatch.setattr(module, function_name, job_mocks[-1])
    run(name, "cutoff=2025-03-01T00:00:00Z", "routes.30s=fast")
    assert sum(job_mock.call_count for job_mock in job_mocks) == 1


def test_extract_publishes_ticks(spark, run, odd_dir, tmp_path):
    run("extract", "send=true", f"topics.ticks.path={tmp_path}/topic")
    published = decode_ticks(FolderTopic(f"{tmp_path}/topic").read(spark)).select(
        "symbol", "price"
    )
    assert_matches_sql(
        published, f"SELECT symbol, price FROM {ingest_sql.SENT_POLLS}", odd_dir
    )


def test_stream_load_writes_scores_to_targets(spark, run, odd_dir, tmp_path, caplog):
    run("stream-load", f"topics.scores.path={odd_dir}/zscore_messages.parquet")
    loaded = FolderTargets(f"{tmp_path}/targets").read(spark)
    assert_matches_sql(loaded, streams_sql.LOADED_SCORES, odd_dir)
    assert (tmp_path / "checkpoints" / "stream-load" / "commits").exists()
    assert "batch 0: " in caplog.text
    assert caplog.messages[-1].endswith(" ended")


def test_report_writes_parquet_output(spark, odd_dir, tmp_path):
    main(["report", "feed_gaps", "--data", odd_dir, "--output", f"{tmp_path}/gaps"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/gaps"), monitoring_sql.FEED_OUTAGES, odd_dir
    )
