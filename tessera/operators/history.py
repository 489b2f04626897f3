"""Table history as ordinary change rows.

A table's versions are recorded as the rows that changed between consecutive
snapshots: ``insert`` (absent before), ``delete`` (absent after, with the old
values) and ``update`` (present in both with some value changed, NULLs equal).
Reading an earlier version takes each key's newest change at or before it.
The history table is partitioned by version, so a read prunes later versions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.rows import pick_greatest


def row_fingerprint(cols: Sequence[str]) -> Column:
    """SHA-256 of a row's values (NULLs and types included), for change detection."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keys whose row was inserted, deleted or updated, with that operation.

    Only narrow (key, fingerprint) projections of the two snapshots are joined.
    ``columns`` are those in which rows of one key can differ, by default all but the
    keys; no others are read.
    """
    values = [c for c in after.columns if c not in keys] if columns is None else columns
    a = after.select(*keys, row_fingerprint(values).alias("_fa"))
    b = before.select(*keys, row_fingerprint(values).alias("_fb"))
    return (a.join(b, list(keys), "full_outer")
            .select(*keys, F.when(F.col("_fb").isNull(), F.lit("insert"))
                    .when(F.col("_fa").isNull(), F.lit("delete"))
                    .when(F.col("_fa") != F.col("_fb"), F.lit("update")).alias("operation"))
            .filter(F.col("operation").isNotNull()))


def change_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], changed: DataFrame,
                version: int, operations: Collection[str] = ("insert", "update", "delete")) -> DataFrame:
    """Full change rows for ``changed`` keys: new values, or old ones for deletes.

    ``operations`` are those that ``changed`` can hold; a snapshot that none of them needs is not read.
    """
    upserted = after.join(changed.filter(F.col("operation") != "delete"), list(keys))
    deleted = before.join(changed.filter(F.col("operation") == "delete"), list(keys))
    if "delete" not in operations:
        rows = upserted
    else:
        rows = deleted if set(operations) == {"delete"} else upserted.unionByName(deleted)
    return rows.select(F.lit(version).cast("int").alias("version"), "operation", *after.columns)


def diff_snapshots(before: DataFrame | None, after: DataFrame, keys: Sequence[str],
                   version: int) -> DataFrame:
    """Change rows turning ``before`` into ``after`` (keys must be unique and non-NULL).

    Two rows count as equal when all values are equal, NULLs included.
    """
    if before is None:
        return after.select(F.lit(version).cast("int").alias("version"), F.lit("insert").alias("operation"),
                            *after.columns)
    return change_rows(before, after, keys, changed_keys(before, after, keys), version)


def as_of(history: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The table as it was at ``version``: each key's newest change up to it, deletes dropped."""
    upto = history.filter(F.col("version") <= version)
    newest = pick_greatest(upto, keys, [F.col("version")])
    return newest.filter(F.col("operation") != "delete").drop("version", "operation")


def summarize_history(history: DataFrame, operations: Mapping[int, str]) -> DataFrame:
    """Rows inserted, updated and deleted per version, with the statement that made it.

    ``operations`` maps each version to its statement name; versions without
    changes still get a row of zeros.
    """
    spark = history.sparkSession
    log = spark.createDataFrame(sorted(operations.items()), "version INT, operation STRING")
    counts = history.groupBy("version").agg(
        F.count_if(F.col("operation") == "insert").alias("rows_inserted"),
        F.count_if(F.col("operation") == "update").alias("rows_updated"),
        F.count_if(F.col("operation") == "delete").alias("rows_deleted"))
    zero = F.lit(0).cast("bigint")
    return (log.join(counts, "version", "left")
            .select("version", "operation",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("rows_inserted", "rows_updated", "rows_deleted")]))
