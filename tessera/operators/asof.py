"""State of a change feed as of each delivery.

For every key, the version that was current after each delivery that touched
it: the greatest row by ``order`` among all rows delivered up to then.  The
result is a small step table ``(keys, _from, _to, values)`` valid on
deliveries ``_from <= d < _to``.  A key's window covers one row per delivery
holding it, so hot keys stay bounded by the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.rows import pick_greatest


def delivery_steps(rows: DataFrame, keys: Sequence[str], delivery: Column,
                   order: Sequence[str], values: Sequence[str]) -> DataFrame:
    d = rows.withColumn("_delivery", delivery).filter(F.col("_delivery").isNotNull())
    rest = [c for c in d.columns if c not in (*keys, "_delivery", *order)]
    per_delivery = pick_greatest(d, [*keys, "_delivery"], [F.col(o) for o in order])
    packed = F.struct(*[F.col(o) for o in order], *[F.col(c) for c in rest])
    upto = Window.partitionBy(*keys).orderBy("_delivery").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*keys).orderBy("_delivery")
    running = per_delivery.withColumn("_best", F.max(packed).over(upto)) \
        .withColumn("_to", F.lead("_delivery").over(nxt))
    return running.select(*keys, F.col("_delivery").alias("_from"), "_to",
                          *[F.col(f"_best.{v}").alias(v) for v in values if v not in keys])
