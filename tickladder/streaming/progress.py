"""Log micro-batch progress and record the number of late rows dropped by the watermark."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

from tickladder import storage
from tickladder.streaming.clock import to_real_time_iso

logger = logging.getLogger(__name__)

_LAST_EVENTS_TIMEOUT_S = 10


class ProgressLog(listener.StreamingQueryListener):
    def __init__(self, spark: SparkSession, ledger: str | None) -> None:
        self._session, self._ledger = spark, ledger
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        logger.info("Stream %s started", event.id)
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        num_dropped = sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        )
        if num_dropped and self._ledger:
            storage.make_folder(
                self._session,
                f"{self._ledger}/{progress.id}-{progress.batchId}={num_dropped}",
            )
        watermark = progress.eventTime.get("watermark")
        logger.log(
            logging.WARNING if num_dropped else logging.INFO,
            "Stream %s, batch %d: %d rows in %d ms, watermark %s, %d late drops",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            to_real_time_iso(watermark) if watermark else "none",
            num_dropped,
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        logger.info("Stream %s %s", event.id, "failed" if event.exception else "ended")
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def catch_up(self) -> None:
        """Wait for the final events, which Spark delivers shortly after a query terminates."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _LAST_EVENTS_TIMEOUT_S)


@contextmanager
def logged_progress(spark: SparkSession, ledger: str | None = None) -> Iterator[None]:
    """Log the session's streaming progress and record late-drop counts in the `ledger` folder."""
    progress_listener = ProgressLog(spark, ledger)
    spark.streams.addListener(progress_listener)
    try:
        yield
    finally:
        progress_listener.catch_up()
        spark.streams.removeListener(progress_listener)


def count_late_drops(spark: SparkSession, ledger: str) -> int:
    """Sum the watermark drops reported by stateful operators, counting replayed batches once."""
    drops_by_batch = dict(
        basename(path).split("=") for path in storage.list_subfolders(spark, ledger)
    )
    return sum(map(int, drops_by_batch.values()))
