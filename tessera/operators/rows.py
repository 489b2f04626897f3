"""Row selection helpers shared by the change-capture operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row greatest by ``order``, then by its remaining columns.

    Ties are broken by every other column, so the pick is deterministic.  This
    is a ``max`` of a struct per group: Spark combines it map-side, so a key
    holding a large share of rows never lands whole in one task.  NULLs sort
    lowest.  Keys themselves may be NULL and then form their own group.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(c) for c in rest]).alias("_w")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*df.columns)


def with_next_in_key(df: DataFrame, keys: Sequence[str], seq: str, out: str,
                     coarse: Column) -> DataFrame:
    """Add ``out``: the next greater ``seq`` of the same key (NULL for the last).

    ``seq`` must be unique within a key.  A plain ``lead`` over a window
    partitioned by key puts every row of a key into one task; a key with a third
    of all rows would then stall the job.  Here rows are windowed per key and
    coarse bucket of ``seq`` (e.g. its month), and the last row of each bucket
    takes the first value of the key's next non-empty bucket, found in a small
    per-(key, bucket) table.
    """
    b = "_seq_bucket"
    d = df.withColumn(b, coarse)
    inner = Window.partitionBy(*keys, b).orderBy(F.col(seq))
    d = d.withColumn(out, F.lead(seq).over(inner))
    firsts = d.groupBy(*keys, b).agg(F.min(seq).alias("_bucket_first"))
    outer = Window.partitionBy(*keys).orderBy(F.col(b))
    firsts = firsts.withColumn("_next_first", F.lead("_bucket_first").over(outer)) \
        .select(*keys, b, "_next_first")
    return (d.join(firsts, [*keys, b], "left")
             .withColumn(out, F.coalesce(F.col(out), F.col("_next_first")))
             .select(*df.columns, out))
