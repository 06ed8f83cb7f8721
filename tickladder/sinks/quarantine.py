"""Quarantine tables that store rejected input unchanged, along with the rejection reason."""

from tickladder.sinks.tables import Table
from tickladder.sources.tables import SCHEMAS


def poll_quarantine(output_path: str) -> Table:
    """Return the quarantine table for ticker service responses."""
    return Table(
        f"{output_path}/poll_quarantine", f"{SCHEMAS['poll_responses']}, reason string"
    )


def record_quarantine(output_path: str) -> Table:
    """Return the quarantine table for whole log records."""
    return Table(
        f"{output_path}/quarantine", f"{SCHEMAS['log_records']}, reason string"
    )


def entry_quarantine(output_path: str) -> Table:
    """Return the quarantine table for nested message entries, each with its source record."""
    schema = (
        f"{SCHEMAS['log_records']}, entry_no int, window_label string, reason string"
    )
    return Table(f"{output_path}/quarantine", schema)
