"""Running a stream to the end of its input with exact, replayable output.

Each micro-batch is written by a caller's function into a folder named for the
batch id, replacing what a failed earlier attempt of the same batch left there.
With the checkpoint, a stop and restart resumes after the last committed batch,
and a replayed batch overwrites its own folder, so the output holds every input
row exactly once per batch and nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        write_batch: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process everything the source holds now (``availableNow``), then stop."""
    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
