"""Input event feeds for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickladder.operators.messages import STATS_METRICS, decode_ticks, stats_entries
from tickladder.operators.moving_stats import WINDOW_KEY
from tickladder.operators.ticks import timed
from tickladder.sources.topics import Topic
from tickladder.streaming.runner import Feed, Source


def tick_feed(source: Source, filter_ticks: Callable[[DataFrame], DataFrame]) -> Feed:
    """Build a feed from a tick topic or a typed tick table, filtered by `filter_ticks`."""
    if isinstance(source, Topic):
        return Feed(
            source,
            lambda records: filter_ticks(decode_ticks(records)).drop(
                "payload", "reason"
            ),
        )
    return Feed(source, filter_ticks)


def stats_feed(source: Topic) -> Feed:
    """Build a feed of statistics entries. Messages with no entries still advance event time."""

    def parse_entries(records: DataFrame) -> DataFrame:
        return timed(stats_entries(records, keep_empty=True)).select(
            *WINDOW_KEY, *STATS_METRICS
        )

    return Feed(source, parse_entries, paced=False)
