"""Sliding window boundaries for each ladder rung. Times are in epoch seconds.

`explode_rungs` adds the rung columns to each row; the other functions read those columns.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickladder.ladder import Ladder

WINDOW_PARAMS = ("length_s", "slide_s", "offset_s", "pane_s")


def explode_rungs(ladder: Ladder) -> Column:
    """Generate one row per rung with its index (`rung`), `window_label` and `WINDOW_PARAMS`."""
    return F.inline(_rung_array(ladder))


def rung_columns(ladder: Ladder, *names: str) -> list[Column]:
    """Look up `explode_rungs` columns by the `rung` index, which is a cheaper grouping key."""
    rungs = _rung_array(ladder)
    return [F.get(rungs[name], "rung").alias(name) for name in names]


def slide_for_label(label: Column, ladder: Ladder) -> Column:
    """Return the slide duration of the rung with this label, or null for an unknown label."""
    return F.coalesce(*(F.when(label == rung.label, rung.slide_s) for rung in ladder))


def previous_window_end(epoch_s: Column) -> Column:
    """Return the latest window end at or before `epoch_s`."""
    return epoch_s - F.pmod(
        epoch_s - F.col("offset_s") - F.col("length_s"), F.col("slide_s")
    )


def first_window_end(epoch_s: Column) -> Column:
    """Return the end of the first window that contains `epoch_s`."""
    return previous_window_end(epoch_s) + F.col("slide_s")


def last_window_end(epoch_s: Column) -> Column:
    """Return the end of the last window that contains `epoch_s`."""
    return (
        epoch_s
        - F.pmod(epoch_s - F.col("offset_s"), F.col("slide_s"))
        + F.col("length_s")
    )


def _rung_array(ladder: Ladder) -> Column:
    """Return the ladder as an array of structs, which Spark constant-folds into one literal."""
    rows = [
        {
            "rung": index,
            "window_label": rung.label,
            **{p: getattr(rung, p) for p in WINDOW_PARAMS},
        }
        for index, rung in enumerate(ladder)
    ]
    fields = ", ".join(
        ["rung int", "window_label string", *(f"{p} bigint" for p in WINDOW_PARAMS)]
    )
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
