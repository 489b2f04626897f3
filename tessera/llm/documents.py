"""What several operators share: input tables, the held-out third, bounded training samples, scratch tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.storage import Warehouse

#: Most labelled rows that a classifier learns from, on average of all ways to draw them.
TRAINING_ROWS = 100_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(key: str) -> Column:
    """Whether a row belongs to the third that nothing is learned from, by its key alone."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def labelled_sample(labelled: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """All rows if there are at most ``rows``, else about that many, drawn by the key's hash.

    The draw depends on the keys alone, so it is the same in every run.
    """
    share = min(1.0, rows / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))


def scratch(spark: SparkSession, name: str) -> Warehouse:
    """A fresh folder for one run's tables in the shared folder ``spark.checkpoint.dir``."""
    return Warehouse.fresh(spark, name)
