"""Starting and finishing streaming queries.

Jobs take a ``trigger`` argument: ``{"processingTime": "1 second"}`` for a
service that runs until stopped, or ``{"availableNow": True}`` to process
everything present and stop (batch-like runs and tests).  Every query has a
checkpoint location, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
EVERY_SECOND = {"processingTime": "1 second"}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_SECOND))
    if name:
        w = w.queryName(name)
    return w.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process all available input, then stop; raises if the query failed."""
    q = start(writer, checkpoint, AVAILABLE_NOW, name)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return q
