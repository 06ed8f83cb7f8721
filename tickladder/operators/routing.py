"""Route score entries to their targets."""

import logging
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.ladder import STANDARD_LADDER, Ladder
from tickladder.operators.messages import ENTRY_ORDER, score_entries
from tickladder.sources.tables import collect_settings_rows

logger = logging.getLogger(__name__)

# Window label -> target name.
Routes = Mapping[str, str]


def read_routes(routes_df: DataFrame) -> Routes:
    """Read routes from a table. If a label has several, use the one with the lowest `route_id`."""
    first_target = F.min(F.struct("route_id", "target_name"))["target_name"]
    return dict(
        collect_settings_rows(routes_df.groupBy("window_label").agg(first_target))
    )


def report_missing_routes(
    routes: Routes, ladder: Ladder = STANDARD_LADDER
) -> list[str]:
    """Return the ladder labels that have no route, logging a warning if there are any."""
    missing = [window.label for window in ladder if window.label not in routes]
    if missing:
        logger.warning(
            "No route for the windows %s; their scores will be quarantined", missing
        )
    return missing


def is_routed(routes: Routes) -> Column:
    return F.col("window_label").isin(list(routes))


def route_entries(records: DataFrame, routes: Routes) -> DataFrame:
    """Explode z-score records and assign each entry a `target_name` or a rejection `reason`.

    A record without entries is kept as one row with `entry_no` 0, so every record is accounted for.
    """
    label = F.col("window_label")
    targets = F.create_map(*map(F.lit, chain(*routes.items()))).cast(
        "map<string, string>"
    )
    reason = (
        F.when(~F.col("readable"), "malformed")
        .when(F.col("entry_no") == 0, "no_entries")
        .when(label.isNull(), "no_label")
        .when(~is_routed(routes), "unknown_label")
    )
    entries = score_entries(records, keep_empty=True)
    return entries.withColumns(
        {"target_name": F.try_element_at(targets, label), "reason": reason}
    )


def accepted_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("reason").isNull())


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a rejection `reason`, projected to the quarantine columns."""
    rejected = entries.filter(F.col("reason").isNotNull())
    return rejected.select(*ENTRY_ORDER, "window_label", "reason", "payload")
