"""Where jobs keep the tables they write.

Every job writes under a fresh run folder inside the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster names shared storage.
A local session without that setting gets a private folder, as in tests.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only when unset locally."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


#: Partition column of what one micro-batch added to a partition; readers don't see it.
ARRIVAL = "_arrival"


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse for one run of the named job."""
        return cls(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def save(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
             mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as the table and return the stored rows."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        if partition_by or mode != "overwrite":
            return self.table(table)
        # The writer knows the schema: reading back with it skips footer inference.
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def save_partition(self, df: DataFrame, table: str, column: str, value) -> None:
        """Replace one partition folder (``column=value``) of a table.

        Rewriting the same partition twice leaves the same rows, so a replayed
        batch never doubles data.
        """
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{column}={value}")

    def save_arrival(self, df: DataFrame, table: str, column: str, value, arrival: int) -> DataFrame:
        """Add one micro-batch's rows to a partition and return them as stored.

        The same micro-batch replaces its own rows, so a replay neither doubles
        nor loses any, and later ones add theirs.
        """
        path = f"{self.path(table)}/{column}={value}/{ARRIVAL}={arrival}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).withColumn(column, F.lit(value))

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table)).drop(ARRIVAL)

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False


class RunClock:
    """Run times for loads: UTC, strictly increasing even within one microsecond."""

    def __init__(self):
        self._last: datetime.datetime | None = None

    def tick(self) -> datetime.datetime:
        now = datetime.datetime.now(datetime.timezone.utc)
        if self._last is not None and now <= self._last:
            now = self._last + datetime.timedelta(microseconds=1)
        self._last = now
        return now


def run_concurrently(steps: list) -> list:
    """Run independent steps (each submitting its own Spark jobs) from parallel driver threads.

    Spark schedules jobs from several threads at once, so small independent
    writes share the executors instead of running one after another.
    Results are returned in order; the first error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(steps) <= 1:
        return [s() for s in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]
