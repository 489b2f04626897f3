"""Row changes on stored tables: insert, update, delete, merge and identity keys.

Each change is a function from DataFrames to a DataFrame; the caller writes
the result as a new version of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window

from pyspark.sql import functions as F


class MergeConflictError(Exception):
    """Several source rows match one target row."""


def update(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET c = v WHERE p``: rows where ``p`` is NULL stay unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
         if c in assignments else F.col(c))
        for c in df.columns])


def delete(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE ... WHERE p``: rows where ``p`` is NULL stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def assert_unique_source(source: DataFrame, on: Sequence[str], target: DataFrame | None = None) -> None:
    """Raise when two source rows would update one target row (the merge is ambiguous).

    With ``target`` only source keys present in it count; without, any
    repeated source key does (an insert would duplicate it).
    """
    repeated = source.groupBy(*on).count().filter(F.col("count") > 1)
    if target is not None and repeated.limit(1).count():
        # Only the repeated keys (usually none) are looked up in the target.
        repeated = target.select(*on).join(repeated, list(on))
    dup = repeated.limit(1).collect()
    if dup:
        raise MergeConflictError(f"several source rows match key {dup[0].asDict()}")


def merge(target: DataFrame, source: DataFrame, on: Sequence[str],
          update_columns: Sequence[str], insert: bool = False,
          check_unique: bool = True) -> DataFrame:
    """``MERGE INTO target USING source ON keys``.

    Matched rows take ``update_columns`` from the source and keep their other
    values; with ``insert`` unmatched source rows are added whole.  Unmatched
    target rows stay.  The keys are assumed unique in the target.
    """
    if check_unique:
        assert_unique_source(source, on, None if insert else target)
    src = source.select(*on, *[F.col(c).alias(f"_src_{c}") for c in update_columns],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, list(on), "left")
    merged = joined.select(*[
        (F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
         if c in update_columns else F.col(c))
        for c in target.columns])
    if insert:
        matched = target.select(*on).join(source.select(*on).distinct(), list(on), "left_semi")
        new_rows = source.join(matched, list(on), "left_anti").select(*target.columns)
        merged = merged.unionByName(new_rows)
    return merged


def with_identity(df: DataFrame, column: str, order_by: Sequence[str | Column],
                  start: int = 1, step: int = 1, after: int | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Add a generated id column: ``start, start+step, ...`` in ``order_by`` order.

    Ids continue after ``after`` (the current maximum) when given.  A global
    ``row_number`` would pull every row into one task, and
    ``monotonically_increasing_id`` leaves gaps, so the rows are range
    partitioned by the order, sorted within partitions and checkpointed (so
    the sampled range bounds cannot change between the two passes); then each
    partition's row count gives its offset and a row's id is its partition
    offset plus its position in the partition.  ``order_by`` must be a total
    order for ids to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id())
    # monotonically_increasing_id is (partition index << 33) + position in partition.
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    base = (after - start + step) if after is not None else 0
    return (ranged.join(offsets, "_pid")
            .withColumn(column, F.lit(start + base) + (F.col("_offset") + F.col("_pos")) * F.lit(step))
            .drop("_pid", "_pos", "_offset"))
