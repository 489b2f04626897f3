"""Triggered runs of file streams.

A run processes every file that has arrived and is not yet recorded in the
checkpoint, then stops (``trigger(availableNow=True)``).  The next run with
the same checkpoint resumes after the last processed file, so nothing is read
twice and a stop between runs loses nothing.  Sinks write each micro-batch to
a folder named by its batch id and overwrite it, so a batch replayed after a
failure replaces its own output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Run ``process`` over every available micro-batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/_batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replay-safe sink: (re)write this micro-batch's folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def fan_out(batch: DataFrame, writers: dict[str, Callable[[DataFrame], None]]) -> None:
    """Compute a micro-batch once and hand it to several writers.

    The batch is persisted for the duration of the writes, so each target
    does not recompute (or re-read) its input.
    """
    from tessera.storage import run_concurrently
    batch = batch.persist()
    try:
        run_concurrently([lambda w=w: w(batch) for w in writers.values()])
    finally:
        batch.unpersist()
