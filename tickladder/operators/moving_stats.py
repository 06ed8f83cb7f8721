"""Moving averages and standard deviations over a ladder of sliding windows, batch or streaming.

In streaming, all rungs share one stateful aggregation. A window is closed and its state evicted
when the watermark passes its end; a late tick only contributes to the windows that are still open.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.times import DAY_S, HOUR_S, MINUTE_S, floor_to
from tickladder.functions.windows import (
    explode_rungs,
    previous_window_end,
    rung_columns,
)
from tickladder.ladder import DEFAULT_SLIDE_S, STANDARD_LADDER, Ladder, Rung
from tickladder.operators.long_windows import long_window_summaries
from tickladder.operators.messages import ENTRY_ORDER
from tickladder.operators.panes import (
    group_by_window,
    merge_quotes,
    explode_panes_to_windows,
)
from tickladder.operators.ticks import priced
from tickladder.sources.tables import collect_settings_rows

logger = logging.getLogger(__name__)

# Windows and their scores are keyed by symbol, window end and label.
WINDOW_KEY = ["symbol", "ts", "window_label"]
SERIES_KEY = ["symbol", "window_label"]
ROLLUP_RESOLUTIONS = {"5s": 5, "1m": MINUTE_S, "1h": HOUR_S, "1d": DAY_S}
_MAX_WINDOWS_PER_PANE = 16


def read_ladder(rungs: DataFrame) -> Ladder:
    """Build a ladder from a table of rungs. Invalid rungs are logged and skipped."""
    ladder = []
    for row in collect_settings_rows(rungs):
        slide_s = DEFAULT_SLIDE_S if row.slide_s is None else row.slide_s
        try:
            ladder.append(Rung(row.window_label, row.length_s, slide_s))
        except ValueError as exc:
            logger.warning("Ignoring %s", exc)
    return tuple(ladder)


def window_summaries(ticks: DataFrame, ladder: Ladder = STANDARD_LADDER) -> DataFrame:
    """Return a mergeable summary of each non-empty window, with the window end as `ts`.

    In batch mode, rungs longer than an hour or with many overlapping windows are computed
    separately, so they do not increase pane replication or the block size of the other rungs.
    """

    def is_long(rung: Rung) -> bool:
        return rung.length_s > min(HOUR_S, _MAX_WINDOWS_PER_PANE * rung.slide_s)

    long_rungs = [] if ticks.isStreaming else [*filter(is_long, ladder)]
    short_rungs = [rung for rung in ladder if rung not in long_rungs]
    summary_dfs = [long_window_summaries(ticks, long_rungs)] if long_rungs else []
    if short_rungs or not long_rungs:
        summary_dfs.append(
            _merge_per_window(
                explode_panes_to_windows(ticks, short_rungs),
                short_rungs,
                moments.merge(),
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)


def join_windows_to_ticks(
    ticks: DataFrame, ladder: Ladder = STANDARD_LADDER, mark: Column | None = None
) -> DataFrame:
    """Return the windows that end exactly at a tick, with the ticks at that timestamp (quotes).

    Each row has the window's `avg_price`, `std_price` and `ticks` (null if it is empty), and the
    number of `quotes` with their `low_price` and `high_price`. `marked` indicates whether any window
    tick or quote matches `mark`. Quotes are aggregated with the panes, which avoids a join.
    """
    in_window = F.col("inside")
    aggregates = [
        *moments.merge(only=in_window),
        *merge_quotes(~in_window),
        F.max(
            F.when(in_window, F.col("marked")).otherwise(F.col("marked_quote"))
        ).alias("marked"),
    ]
    panes = explode_panes_to_windows(ticks, ladder, with_quotes=True, mark=mark)
    windows_with_quotes = _merge_per_window(panes, ladder, aggregates).filter(
        F.col("quotes").isNotNull()
    )
    return windows_with_quotes.select(
        *WINDOW_KEY,
        "ticks",
        *moments.price_stats(),
        "quotes",
        "low_price",
        "high_price",
        "marked",
    )


def moving_stats(ticks: DataFrame, ladder: Ladder = STANDARD_LADDER) -> DataFrame:
    """Compute `ticks`, `avg_price` and `std_price` for each non-empty window."""
    return window_summaries(ticks, ladder).select(
        *WINDOW_KEY, "ticks", *moments.price_stats()
    )


def revised_stats(ticks: DataFrame, ladder: Ladder = STANDARD_LADDER) -> DataFrame:
    """Compute `moving_stats` for an update-mode stream whose rows will be nested by window end.

    Each pane also triggers a no-op update of the other windows with the same end. Whenever one
    window is updated, all windows in the same message are therefore emitted from the state store.
    """
    panes = explode_panes_to_windows(ticks, ladder).withColumnRenamed(
        "rung", "own_rung"
    )
    end = F.unix_seconds("ts")
    replicated_panes = panes.select("*", explode_rungs(ladder)).filter(
        previous_window_end(end) == end
    )
    aggregates = moments.merge(only=F.col("rung") == F.col("own_rung"))
    windows = _merge_per_window(replicated_panes, ladder, aggregates).filter(
        F.col("ticks").isNotNull()
    )
    return windows.select(*WINDOW_KEY, "ticks", *moments.price_stats())


def compute_rollups(
    ticks: DataFrame, resolutions: Mapping[str, int] = ROLLUP_RESOLUTIONS
) -> DataFrame:
    """Compute tumbling window summaries at several resolutions, each of which must divide the next.

    Each resolution is rolled up from the previous one, so only the first aggregates raw ticks.
    """
    rollup = priced(ticks).withColumn("start", F.unix_seconds("ts"))
    aggregates = moments.summarize("price")
    rollups = []
    for name, length_s in resolutions.items():
        start = floor_to(F.col("start"), length_s).alias("start")
        rollup = rollup.groupBy("symbol", start).agg(*aggregates)
        aggregates = moments.merge()
        rollups.append(rollup.withColumn("resolution", F.lit(name)))
    return reduce(DataFrame.unionByName, rollups).select(
        "symbol",
        "resolution",
        F.timestamp_seconds("start").alias("window_start"),
        "ticks",
        F.col("low").alias("min_price"),
        F.col("high").alias("max_price"),
        *moments.price_stats(),
    )


def get_latest_published_stats(entries: DataFrame) -> DataFrame:
    """Deduplicate the entries of a statistics topic, keeping the latest for each window."""
    return (
        entries.dropna(subset=WINDOW_KEY)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max(F.struct(*ENTRY_ORDER, "avg_price", "std_price")).alias("last"),
            F.count_distinct("shard_id", "msg_offset").alias("messages"),
            F.count("*").alias("entries"),
        )
        .select(
            *WINDOW_KEY,
            "last.avg_price",
            "last.std_price",
            F.col("last.appended_at").alias("published_at"),
            "messages",
            "entries",
        )
    )


def _merge_per_window(
    panes: DataFrame, ladder: Ladder, aggregates: Sequence[Column]
) -> DataFrame:
    windows = group_by_window(panes).agg(*aggregates)
    return windows.select("*", *rung_columns(ladder, "window_label")).drop(
        "rung", "block"
    )
