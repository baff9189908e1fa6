"""Starting stream queries with a checkpoint, on a schedule or to catch up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          every: str | None = None, output_mode: str = "append",
          name: str | None = None) -> StreamingQuery:
    """Run ``process`` on every micro-batch of ``stream``.

    ``every`` is a processing-time interval such as ``"10 minutes"``; without
    it the query processes what has landed so far and stops
    (``availableNow``), which is how a scheduled catch-up run works.  The
    checkpoint records offsets and state, so a restart resumes where the
    last committed micro-batch ended.
    """
    writer = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
