"""Column statistics of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, TimestampType


def text_column_stats(df: DataFrame) -> DataFrame:
    """Exact statistics per column, comparing values as text.

    Each row is turned into (column, value) pairs; grouping by the pair
    de-duplicates values with a map-side combine, and a second grouping by
    column gives nulls, distinct values, least and greatest value (binary
    UTF-8 order) and the longest text in characters.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])).alias("_p")).select("_p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "ordinal INT, column_name STRING")
    stats = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).alias("max_length"))
    return (stats.join(order, "column_name").orderBy("ordinal")
            .select("column_name", "null_count", "distinct_count", "min_value", "max_value",
                    "max_length"))


def _as_text(df: DataFrame, c: str, value):
    t = df.schema[c].dataType
    if isinstance(t, DecimalType):
        return value.cast("string")
    if isinstance(t, (DateType,)):
        return F.date_format(value, "yyyy-MM-dd")
    if isinstance(t, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(t, StringType):
        return value
    return value.cast("string")


def approx_column_stats(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cheap statistics in one aggregation: exact nulls, HyperLogLog++ distinct counts.

    Least and greatest values compare in each column's own type and are then
    written as text (integers as digits, decimals with their scale, dates as
    ``yyyy-MM-dd``).  ``rsd`` is the relative standard deviation of the
    distinct-count sketch.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.approx_count_distinct(c, rsd).alias(f"d{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"),
                 F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
                 _as_text(df, c, F.col(f"lo{i}")).alias("min_value"),
                 _as_text(df, c, F.col(f"hi{i}")).alias("max_value"))
        for i, c in enumerate(df.columns)])).alias("_s")
    return one.select(rows).select("_s.*")
