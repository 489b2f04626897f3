"""Running totals over a stream without a watermark.

The aggregation runs in update mode: each micro-batch emits only the groups
it changed, with their totals so far, and the sink stores them under the
batch id.  The current total of a group is its row from the latest batch that
emitted it.  With no watermark no row is ever too late; the state grows with
the number of groups (use the RocksDB state store for many groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.rows import pick_greatest
from tessera.streaming.runs import run_available, write_batch


def run_running_totals(stream: DataFrame, keys: Sequence[str], aggregates: Sequence[Column],
                       target: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run the update-mode aggregation over what has arrived, then stop.

    The number of state partitions is fixed by the checkpoint on the first
    run; ``state_partitions`` sets it then (size it to the number of groups),
    otherwise the session's shuffle partitions are used.
    """
    spark = stream.sparkSession
    totals = stream.groupBy(*keys).agg(*aggregates)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        run_available(totals, lambda df, batch_id: write_batch(df, target, batch_id), checkpoint,
                      output_mode="update")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def current_totals(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Each group's totals from the latest micro-batch that changed it."""
    rows = spark.read.parquet(target)
    return pick_greatest(rows, keys, [F.col("_batch")]).drop("_batch")
