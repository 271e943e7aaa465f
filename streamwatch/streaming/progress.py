"""Per-batch progress logging for streaming queries, with warnings for dropped late rows."""

from __future__ import annotations

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

_log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs one line per batch and warns about late rows, which Spark drops silently.

    Register it with ``spark.streams.addListener``.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("query %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        prefix = f"query {progress.id} batch {progress.batchId}"
        _log.info(
            "%s read %d rows in %d ms",
            prefix,
            progress.numInputRows,
            progress.batchDuration,
        )
        # Spark counts dropped rows after map-side aggregation, so this is a lower bound.
        if late_count := sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            _log.warning("%s dropped at least %d late rows", prefix, late_count)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info("query %s %s", event.id, "failed" if event.exception else "stopped")
