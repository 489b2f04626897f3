"""An SCD type 2 dimension kept current by a stream of change deliveries.

The dimension is stored as what each micro-batch changed in it: new versions, and
earlier ones whose interval a new version closes or splits.  A micro-batch reads
the stored versions of the keys it delivers and writes only those rows; versions
of other keys are neither computed nor written again.  The latest row stored for a
version holds.  Late changes and replays need no special case, and the result does
not depend on how deliveries were grouped into runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.rows import pick_greatest, with_next_in_key
from tessera.operators.scd import END, START
from tessera.streaming.runs import write_batch

#: End of a version as stored by earlier micro-batches; NULL for versions that they did not have.
KNOWN = "_known"


class IncrementalScd2:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sequence_by: str,
                 tie_breakers: Sequence[str] = (), exclude: Sequence[str] = ()):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/versions"
        self.keys, self.sequence_by = list(keys), sequence_by
        self.tie_breakers, self.exclude = list(tie_breakers), list(exclude)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return pick_greatest(rows, [*self.keys, START], ["_batch"]).drop("_batch")

    def _stored(self, keys: DataFrame, batch_id: int) -> DataFrame | None:
        """Versions of ``keys`` as earlier micro-batches left them."""
        try:
            rows = self.spark.read.parquet(self.path)
        except AnalysisException:  # nothing is stored yet
            return None
        return self._latest(rows.where(F.col("_batch") < batch_id).join(keys, self.keys, "left_semi"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store the versions that one micro-batch of change rows adds, replaces, closes or splits."""
        changes = batch.dropna(subset=[*self.keys, self.sequence_by])
        rows = changes.withColumn(KNOWN, F.lit(None).cast("struct<end: timestamp>"))
        stored = self._stored(changes.select(*self.keys).distinct(), batch_id)
        if stored is not None:
            # NULL ranks lowest, so a replayed change leaves the stored version in place.
            rows = rows.unionByName(stored.withColumn(KNOWN, F.struct(F.col(END).alias("end"))).drop(START, END))
        versions = pick_greatest(rows, [*self.keys, self.sequence_by], self.tie_breakers).withColumn(START, F.col(self.sequence_by))
        month = F.date_trunc("month", F.col(START))
        versions = with_next_in_key(versions, self.keys, START, END, month)
        changed = F.col(KNOWN).isNull() | ~F.col(f"{KNOWN}.end").eqNullSafe(F.col(END))
        write_batch(versions.where(changed).drop(KNOWN), self.path, batch_id)

    def table(self) -> DataFrame:
        return self._latest(self.spark.read.parquet(self.path)).drop(*self.exclude)
