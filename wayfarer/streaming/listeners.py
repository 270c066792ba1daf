"""Listeners for upload status events and stream progress, without polling.

Status: register a callable; after each micro-batch writes its status rows,
every event of that batch (one per upload and stage, not one per line) is
passed to each listener as a dict.  Rows are fetched partition by partition,
so no batch is collected whole on the driver.

Progress: a ``StreamingQueryListener`` forwards each micro-batch's progress
(batch id, input rows, durations) of every stream to registered callables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

_listeners: list[Callable[[dict], None]] = []


def add_status_listener(listener: Callable[[dict], None]) -> None:
    _listeners.append(listener)


def remove_status_listener(listener: Callable[[dict], None]) -> None:
    if listener in _listeners:
        _listeners.remove(listener)


def notify(events: DataFrame) -> None:
    if not _listeners:
        return
    for row in events.toLocalIterator():
        event = row.asDict()
        for listener in list(_listeners):
            listener(event)


_progress_listeners: list[Callable[[dict], None]] = []


def add_progress_listener(listener: Callable[[dict], None]) -> None:
    """Call ``listener`` with every micro-batch's progress of every stream.

    Needs :func:`attach_progress` once per session.
    """
    _progress_listeners.append(listener)


def remove_progress_listener(listener: Callable[[dict], None]) -> None:
    if listener in _progress_listeners:
        _progress_listeners.remove(listener)


def _progress_forwarder():
    from pyspark.sql.streaming import StreamingQueryListener

    class ProgressForwarder(StreamingQueryListener):
        """Forwards each micro-batch's progress to the registered callables."""

        def onQueryStarted(self, event) -> None:
            return None

        def onQueryProgress(self, event) -> None:
            progress = event.progress
            report = {
                "query": progress.name,
                "run_id": str(progress.runId),
                "batch_id": progress.batchId,
                "input_rows": progress.numInputRows,
                "timestamp": progress.timestamp,
                "duration_ms": dict(progress.durationMs or {}),
            }
            for listener in list(_progress_listeners):
                listener(report)

        def onQueryIdle(self, event) -> None:
            return None

        def onQueryTerminated(self, event) -> None:
            return None

    return ProgressForwarder()


_attached: set[int] = set()


def attach_progress(spark) -> None:
    """Register the progress forwarder with the session's stream manager, once."""
    key = id(spark)
    if key not in _attached:
        spark.streams.addListener(_progress_forwarder())
        _attached.add(key)
