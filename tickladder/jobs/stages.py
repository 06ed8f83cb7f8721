"""Four-stage batch pipeline: ticker responses -> ticks -> statistics -> scores -> targets.

Stages communicate only through the messages they write, and each overwrites its own output. Any
stage can therefore be run independently or retried without creating duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder import storage
from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators import messages, routing
from tickladder.operators.moving_stats import moving_stats
from tickladder.operators.polls import (
    check_polls,
    deduplicate_valid_polls,
    tick_messages,
)
from tickladder.operators.scores import score_against_published
from tickladder.sinks.quarantine import entry_quarantine, poll_quarantine
from tickladder.sinks.targets import FolderTargets
from tickladder.sources.tables import read_table
from tickladder.sources.topics import FolderTopic

STAGES = ("extract", "stats", "score", "load")


@dataclass(frozen=True)
class StageFolders:
    """Output locations of the pipeline stages under a common root directory."""

    root: str

    @property
    def ticks(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/ticks")

    @property
    def stats(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/stats")

    @property
    def scores(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/zscores")

    @property
    def targets(self) -> FolderTargets:
        return FolderTargets(f"{self.root}/targets")


def extract_ticks(
    spark: SparkSession, responses_path: str, output_dir: str
) -> FolderTopic:
    """Write a tick message per valid, deduplicated response and quarantine invalid responses."""
    topic = StageFolders(output_dir).ticks
    polls = read_table(spark, responses_path, "poll_responses", spread=True)
    is_rejected = F.col("reason").isNotNull()
    # Keep the response body only for rejected polls to reduce the cache size.
    pruned_polls = check_polls(polls).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    with storage.cached(pruned_polls) as checked_polls:
        poll_quarantine(output_dir).replace(checked_polls.filter(is_rejected))
        topic.replace(tick_messages(deduplicate_valid_polls(checked_polls)))
    return topic


def run_stages(
    spark: SparkSession,
    responses_path: str,
    routes: routing.Routes,
    output_dir: str,
    stages: Sequence[str] = STAGES,
    ladder: Ladder = STANDARD_LADDER,
) -> DataFrame:
    """Run the selected stages in pipeline order and return the contents of the targets."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    folders = StageFolders(output_dir)
    if "extract" in stages:
        extract_ticks(spark, responses_path, output_dir)
    if "stats" in stages:
        stats = moving_stats(
            messages.decode_ticks(_read_completed_stage(spark, folders.ticks)), ladder
        )
        folders.stats.replace(messages.encode_stats(messages.nest_stats(stats)))
    if "score" in stages:
        ticks = messages.decode_ticks(_read_completed_stage(spark, folders.ticks))
        scores = score_against_published(
            ticks, messages.stats_entries(_read_completed_stage(spark, folders.stats))
        )
        folders.scores.replace(messages.encode_scores(messages.nest_scores(scores)))
    if "load" in stages:
        routing.report_missing_routes(routes, ladder)
        routed = routing.route_entries(
            _read_completed_stage(spark, folders.scores), routes
        )
        with storage.cached(messages.with_rejected_payloads(routed)) as entries:
            folders.targets.replace(routing.accepted_entries(entries))
            entry_quarantine(output_dir).replace(routing.rejected_entries(entries))
    return folders.targets.read(spark)


def _read_completed_stage(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read an upstream stage's output, raising if its `_SUCCESS` marker is missing."""
    if not storage.exists(spark, f"{topic.path}/_SUCCESS"):
        raise RuntimeError(
            f"{topic.path} is incomplete; run the stage that writes it first"
        )
    return topic.read(spark)
