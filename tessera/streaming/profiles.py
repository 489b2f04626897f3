"""Column statistics of a growing feed, from what is stored for each delivery.

A run reads only rows that arrived since the last one and stores, for each
delivery date and column, counts, least and greatest value and a HyperLogLog
sketch of the distinct values.  All of these can be merged, so statistics over
everything delivered up to a date come from the stored ones alone, in whatever
order and grouping the deliveries were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches of 2^14 bytes estimate distinct values with a standard error of 0.8%.
SKETCH_BITS = 14


def delivery_profile(df: DataFrame, day: str) -> DataFrame:
    """Mergeable statistics of every column of ``df`` but ``day``, compared as text, for each ``day``."""
    columns = [c for c in df.columns if c != day]
    stats = []
    for i, c in enumerate(columns):
        value = F.col(c).cast("string")
        # Sketches skip empty text, so each value gets a letter in front.
        stats.append(F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_agg(F.concat(F.lit("v"), value), SKETCH_BITS).alias("sketch"),
            F.min(value).alias("min_value"), F.max(value).alias("max_value")).alias(f"c{i}"))
    wide = df.groupBy(day).agg(*stats)
    return wide.select(day, F.explode(F.array(*[f"c{i}" for i in range(len(columns))])).alias("s")).select(day, "s.*")


def profile_so_far(profiles: DataFrame, day: str) -> DataFrame:
    """Statistics over all deliveries up to each ``day``, united from those stored for each delivery."""
    by_day = profiles.groupBy(day, "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    so_far = Window.partitionBy("column_name").orderBy(day)  # a row for each delivery date
    return by_day.select(
        day, "column_name", F.sum("row_count").over(so_far).alias("row_count"), F.sum("null_count").over(so_far).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("approx_distinct"),
        F.min("min_value").over(so_far).alias("min_value"), F.max("max_value").over(so_far).alias("max_value"))
