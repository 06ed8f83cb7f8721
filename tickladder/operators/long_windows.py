"""Batch aggregation of long or heavily overlapping windows, linear in the number of windows.

Time is split into segments of the window length, so each window is a suffix of the segment it
starts in plus a prefix of the next. A backward and a forward running aggregate give both parts for
every window start (van Herk, 1992), so each pane is replicated twice instead of once per window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.times import floor_seconds, floor_to
from tickladder.functions.windows import WINDOW_PARAMS, explode_rungs, rung_columns
from tickladder.ladder import Ladder, common_pane_s
from tickladder.operators.skew import repartition_for_compute
from tickladder.operators.ticks import timed

_SEGMENT_KEY = ["symbol", "rung", "segment"]


def long_window_summaries(ticks: DataFrame, ladder: Ladder) -> DataFrame:
    """Return a mergeable summary of each non-empty window, with the window end as `ts`."""
    position = F.col("at")
    is_start = F.col("is_start")
    from_next_segment = F.col("follows")

    def build_running_summary(condition: Column, *order: Column) -> Column:
        segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(*order)
        running_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.struct(
            *moments.merge(condition & ~is_start, lambda agg: agg.over(running_window))
        )

    partials = {
        "rest": build_running_summary(~from_next_segment, position.desc(), is_start),
        "beginning": build_running_summary(
            from_next_segment, position, is_start.desc()
        ),
    }
    return (
        build_segment_rows(ticks, ladder)
        .withColumns(partials)
        .filter(is_start & F.coalesce("rest.ticks", "beginning.ticks").isNotNull())
        .withColumn("whole", moments.merge_structs(*map(F.col, partials)))
        .select(
            "symbol",
            F.timestamp_seconds(position + F.col("length_s")).alias("ts"),
            *rung_columns(ladder, "window_label"),
            "whole.*",
        )
    )


def build_segment_rows(ticks: DataFrame, ladder: Ladder) -> DataFrame:
    """Build the rows of each segment, with `at` as their position in epoch seconds.

    A segment contains its own panes, the next segment's panes shifted back by one window length
    (`follows`), and a marker row (`is_start`) for each window that starts in it.
    """
    pane = F.col("pane")
    length = F.col("length_s")
    slide = F.col("slide_s")
    panes = (
        timed(ticks)
        .groupBy("symbol", floor_seconds("ts", common_pane_s(ladder)).alias("pane"))
        .agg(*moments.summarize("price"))
        .select("*", explode_rungs(ladder))
        .groupBy("symbol", "rung", floor_to(pane, F.col("pane_s")).alias("pane"))
        .agg(*moments.merge())
        .select("*", *rung_columns(ladder, *WINDOW_PARAMS))
        .withColumn("follows", F.explode(F.lit([False, True])))
        .withColumn("at", F.when(F.col("follows"), pane - length).otherwise(pane))
        .withColumn("segment", floor_to(F.col("at"), length))
    )
    segment = F.col("segment")
    pane_placeholder = F.array(F.lit(None))
    first_start = segment + F.pmod(F.col("offset_s") - segment, slide)
    pane_and_starts = F.concat(
        pane_placeholder, F.sequence(first_start, segment + length - 1, slide)
    )
    is_first_row = (
        F.row_number().over(Window.partitionBy(*_SEGMENT_KEY).orderBy("at")) == 1
    )
    return (
        repartition_for_compute(panes, *_SEGMENT_KEY)
        .withColumn("opens", is_first_row)
        .withColumn(
            "start",
            F.explode(
                F.when(F.col("opens"), pane_and_starts).otherwise(pane_placeholder)
            ),
        )
        .withColumns(
            {"at": F.coalesce("start", "at"), "is_start": F.col("start").isNotNull()}
        )
    )
