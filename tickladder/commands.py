"""Job commands. Each command reads its inputs, outputs and options from the settings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tickladder.jobs import (
    archive,
    quarantine,
    repair,
    score_table,
    stages,
    store_upkeep,
)
from tickladder.ladder import DEFAULT_LATENESS_S, STANDARD_LADDER, Ladder
from tickladder.operators.messages import decode_scores, decode_ticks
from tickladder.operators.moving_stats import read_ladder
from tickladder.operators.routing import Routes, read_routes
from tickladder.settings import Settings, SettingsError
from tickladder.sources.tables import ParquetSource, read_table
from tickladder.sources.topics import Topic
from tickladder.streaming import (
    alerts,
    chain,
    extraction,
    loading,
    scoring,
    stats,
    ticks,
)
from tickladder.streaming.runner import StreamSettings


@dataclass(frozen=True)
class Run:
    """Context for one job run. Output and checkpoints go to a subdirectory named after the job."""

    name: str
    spark: SparkSession
    settings: Settings

    @property
    def output(self) -> str:
        return f"{self.settings.require('output')}/{self.name}"

    @property
    def stream(self) -> StreamSettings:
        return self.settings.stream().for_stage(self.name)

    @property
    def ladder(self) -> Ladder:
        path = self.settings.get("tables.ladder_rungs")
        if path is None:
            return STANDARD_LADDER
        return read_ladder(read_table(self.spark, path, "ladder_rungs"))

    @property
    def routes(self) -> Routes:
        """Routes from the `routes` config section, falling back to the `score_routes` table."""
        if configured_routes := self.settings.get("routes"):
            return configured_routes
        return read_routes(
            read_table(self.spark, self.table("score_routes"), "score_routes")
        )

    def table(self, kind: str) -> str:
        return self.settings.require(f"tables.{kind}")

    def topic(self, role: str) -> Topic:
        return self.settings.topic(role)

    def moment(self, name: str) -> datetime:
        value = self.settings.require(name)
        if not isinstance(value, datetime) or value.tzinfo is None:
            raise SettingsError(
                f"{name} must be a time with a zone, like 2025-03-01T00:00:00Z"
            )
        return value


Command = Callable[[Run], None]
COMMANDS: dict[str, Command] = {}


def _command(function: Command) -> Command:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def extract(run: Run) -> None:
    """Extract tick messages from stored ticker responses; publish them if `send` is set."""
    output_table = stages.extract_ticks(
        run.spark, run.table("poll_responses"), run.output
    )
    if run.settings.get("send"):
        run.topic("ticks").append(decode_ticks(output_table.read(run.spark)))


@_command
def batch_stages(run: Run) -> None:
    """Run extraction, statistics, scoring and loading in batch, or only the given `stages`."""
    selected_stages = run.settings.get("stages", stages.STAGES)
    responses_path = run.table("poll_responses")
    stages.run_stages(
        run.spark, responses_path, run.routes, run.output, selected_stages, run.ladder
    )


@_command
def split_ticks(run: Run) -> None:
    """Split the tick topic into a table of valid ticks and a quarantine table."""
    quarantine.split_ticks(run.spark, run.topic("ticks"), run.output)


@_command
def find_unrouted(run: Run) -> None:
    """Quarantine the score topic entries that the loader would reject."""
    quarantine.quarantine_unrouted(
        run.spark, run.topic("scores"), run.routes, run.output
    )


@_command
def merge_archive(run: Run) -> None:
    """Insert ticks from the topic that are missing from the archive."""
    archive.merge_into_archive(
        run.spark, run.table("price_ticks"), run.topic("ticks"), run.output
    )


@_command
def backfill(run: Run) -> None:
    """Backfill scores for the entire tick archive."""
    score_table.backfill_scores(
        run.spark, run.table("price_ticks"), run.output, run.ladder
    )


@_command
def update_scores(run: Run) -> None:
    """Update the score table with the ticks received so far, or before `until` if set."""
    until = run.moment("until") if run.settings.get("until") else None
    score_table.update_scores(
        run.spark, run.table("price_ticks"), run.output, until, run.ladder
    )


@_command
def repair_stats(run: Run) -> None:
    """Correct the statistics table with late-arriving ticks."""
    lateness_s = run.settings.get("stream.lateness_s", DEFAULT_LATENESS_S)
    repair.repair_stats(
        run.spark, run.table("price_ticks"), run.output, lateness_s, run.ladder
    )


@_command
def compact(run: Run) -> None:
    """Write a deduplicated copy of the store with one score per key."""
    store_upkeep.compact_store(run.spark, run.table("stored_scores"), run.output)


@_command
def expire(run: Run) -> None:
    """Write a copy of the store with scores before `cutoff` rolled up into hourly summaries."""
    cutoff = run.moment("cutoff")
    store_upkeep.expire_scores(
        run.spark, run.table("stored_scores"), run.output, cutoff
    )


@_command
def republish(run: Run) -> None:
    """Rebuild z-score messages from the store; publish them if `send` is set."""
    output_table = store_upkeep.republish_store(
        run.spark, run.table("stored_scores"), run.output
    )
    if run.settings.get("send"):
        run.topic("scores").append(decode_scores(output_table.read(run.spark)))


@_command
def stream_extract(run: Run) -> None:
    """Publish ticks as the collectors store their responses."""
    source = ParquetSource(run.table("poll_responses"), "poll_responses")
    topic = run.topic("ticks")
    extraction.start_extraction(run.spark, source, topic, run.output, run.stream).wait()


@_command
def stream_stats(run: Run) -> None:
    """Publish moving statistics and update them as ticks arrive."""
    topics = run.topic("ticks"), run.topic("stats")
    stats.start_moving_stats(
        run.spark, *topics, run.output, run.stream, run.ladder
    ).wait()


@_command
def stream_final_stats(run: Run) -> None:
    """Publish each window's statistics once, after the window closes."""
    topics = run.topic("ticks"), run.topic("stats")
    stats.start_closed_windows(run.spark, *topics, run.stream, run.ladder).wait()


@_command
def stream_stats_table(run: Run) -> None:
    """Append each window's statistics to a table after the window closes."""
    source = run.topic("ticks")
    stats.start_final_stats_table(
        run.spark, source, run.output, run.stream, run.ladder
    ).wait()


@_command
def stream_stats_log(run: Run) -> None:
    """Log provisional statistics for the windows updated by each micro-batch."""
    source = run.topic("ticks")
    stats.start_provisional_log(
        run.spark, source, run.output, run.stream, run.ladder
    ).wait()


@_command
def stream_scores(run: Run) -> None:
    """Join ticks with published statistics and publish z-scores; print them if `console` is set."""
    topics = map(run.topic, ("ticks", "stats", "scores"))
    scoring.start_scoring(
        run.spark, *topics, run.stream, run.settings.get("console", False)
    ).wait()


@_command
def stream_archive_scores(run: Run) -> None:
    """Score the tick archive incrementally in a single stream."""
    source = ParquetSource(run.table("price_ticks"), "price_ticks")
    scoring.start_direct_scoring(
        run.spark, source, run.output, run.stream, run.ladder
    ).wait()


@_command
def stream_unmatched(run: Run) -> None:
    """Report ticks on the scoring grid that have no matching statistics."""
    topics = run.topic("ticks"), run.topic("stats")
    scoring.start_unmatched_ticks(
        run.spark, *topics, run.output, run.stream, run.ladder
    ).wait()


@_command
def stream_load(run: Run) -> None:
    """Append each score to the target for its window label."""
    sink_args = run.routes, run.settings.targets(), run.output
    loading.start_loading(
        run.spark, run.topic("scores"), *sink_args, run.stream, run.ladder
    ).wait()


@_command
def stream_chain(run: Run) -> None:
    """Run the statistics, scoring and loading streams together, or only the given `stages`."""
    topics = map(run.topic, ("ticks", "stats", "scores"))
    sink_args = run.routes, run.settings.targets(), run.output
    selected_stages = run.settings.get("stages", chain.PIPELINE_STAGES)
    console = run.settings.get("console", False)
    chain.start_chain(
        run.spark, *topics, *sink_args, run.stream, run.ladder, selected_stages, console
    ).wait()


@_command
def stream_upsert(run: Run) -> None:
    """Upsert the score topic into a copy of the store, keeping one current score per key."""
    source = run.topic("scores")
    store_path = run.table("stored_scores")
    loading.start_upserting(
        run.spark, source, run.routes, store_path, run.output, run.stream
    ).wait()


@_command
def stream_latest(run: Run) -> None:
    """Maintain a lookup table of the latest score per symbol and window label."""
    source = run.topic("scores")
    loading.start_latest_scores(
        run.spark, source, run.routes, run.output, run.stream
    ).wait()


@_command
def stream_alerts(run: Run) -> None:
    """Maintain a table of alerts that open on an extreme score and close on the next normal one."""
    alerts.start_alerts(run.spark, run.topic("scores"), run.output, run.stream).wait()


@_command
def stream_dedup(run: Run) -> None:
    """Deduplicate ticks to one per symbol and 100 ms interval."""
    ticks.start_deduplication(
        run.spark, run.topic("ticks"), run.output, run.stream
    ).wait()


@_command
def stream_bars(run: Run) -> None:
    """Maintain one-minute OHLC (open, high, low, close) bars."""
    ticks.start_price_bars(run.spark, run.topic("ticks"), run.output, run.stream).wait()


@_command
def stream_sessions(run: Run) -> None:
    """Sessionize each symbol's ticks into periods of uninterrupted feed activity."""
    ticks.start_sessions(run.spark, run.topic("ticks"), run.output, run.stream).wait()
