"""Pipeline of statistics, scoring and loading streams, each consuming the previous one's output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.messages import decode_scores, decode_stats
from tickladder.operators.routing import Routes
from tickladder.sinks.targets import Targets
from tickladder.sources.topics import FolderTopic, Topic
from tickladder.streaming.loading import start_loading
from tickladder.streaming.runner import (
    Feed,
    RunningJob,
    StreamSettings,
    start,
    start_stages,
)
from tickladder.streaming.scoring import start_scoring
from tickladder.streaming.stats import start_closed_windows

PIPELINE_STAGES = ("stats", "score", "load")


def start_chain(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    routes: Routes,
    targets: Targets,
    output: str,
    settings: StreamSettings,
    ladder: Ladder = STANDARD_LADDER,
    stages: Sequence[str] = PIPELINE_STAGES,
    console: bool | int = False,
) -> RunningJob:
    """Start the selected stages, each with its own checkpoint.

    Only final statistics are published, and scoring waits for the slower of its two inputs. The
    batch limit throttles the ticks, while a batch of statistics is always read in full. Results
    thus don't depend on the stages' relative speed, and any stage can be stopped and resumed.
    Stages run concurrently on live input and sequentially on a backlog.

    A broker exposes partially written batches and may receive a batch twice. The stages therefore
    exchange messages through a folder in `output`, from which a relay publishes them to the broker.
    """
    if unknown := set(stages) - set(PIPELINE_STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {PIPELINE_STAGES}"
        )
    staged_stats = _get_intermediate_topic(stats, f"{output}/stats")
    staged_scores = _get_intermediate_topic(scores, f"{output}/scores")
    launchers = {
        "stats": lambda stage_settings: start_closed_windows(
            spark, ticks, staged_stats, stage_settings, ladder
        ),
        "score": lambda stage_settings: start_scoring(
            spark, ticks, staged_stats, staged_scores, stage_settings, console, ladder
        ),
        "load": lambda stage_settings: start_loading(
            spark, staged_scores, routes, targets, output, stage_settings, ladder
        ),
    }
    if staged_stats != stats:
        launchers["stats-relay"] = lambda stage_settings: _start_relay(
            spark, staged_stats, decode_stats, stats, stage_settings
        )
    if staged_scores != scores:
        launchers["score-relay"] = lambda stage_settings: _start_relay(
            spark, staged_scores, decode_scores, scores, stage_settings
        )
    selected = {
        name: launcher
        for name, launcher in launchers.items()
        if name.split("-")[0] in stages
    }
    return start_stages(selected, settings, chained=True)


def _get_intermediate_topic(topic: Topic, folder: str) -> FolderTopic:
    return topic if isinstance(topic, FolderTopic) else FolderTopic(folder)


def _start_relay(
    spark: SparkSession,
    source: FolderTopic,
    decode: Callable[[DataFrame], DataFrame],
    destination: Topic,
    settings: StreamSettings,
) -> RunningJob:
    return start(
        spark,
        destination.stream_writer(Feed(source, decode).stream(spark, settings)),
        settings,
    )
