"""Column types of delivered CSV files that widen as deliveries come.

Each run reads only files that are new and stores, for each delivery date and
column, which kinds of values occurred.  Kinds unite, so the type after any
delivery comes from what is stored, and the last types equal those inferred from
all files at once, whatever the order in which files arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import delivery_date
from tessera.functions.text import DECIMAL_TEXT, INTEGER_TEXT
from tessera.sources.csv_files import ISO_TIMESTAMP_TEXT, file_name, stream_csv_files
from tessera.streaming.runs import write_batch

#: Bits of the kinds of values that a column has held.
INT, BIGINT, DOUBLE, TIMESTAMP, TEXT = 1, 2, 4, 8, 16
OFFSET_TEXT = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def value_kind(text: Column) -> Column:
    """The narrowest kind that ``text`` fits, outer spaces aside; NULL for blank text."""
    t = F.trim(text)
    return (F.when(t == "", None)
            .when(t.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull(), INT)
            .when(t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull(), BIGINT)
            .when(t.rlike(DECIMAL_TEXT) & t.try_cast("double").isNotNull(), DOUBLE)
            .when(t.rlike(ISO_TIMESTAMP_TEXT) & t.rlike(OFFSET_TEXT) & t.try_cast("timestamp").isNotNull(), TIMESTAMP)
            .when(t.isNotNull(), TEXT))


def type_of_kinds(kinds: Column) -> Column:
    """The first type that fits values of all these kinds; numbers beside timestamps are text."""
    return (F.when(kinds > TIMESTAMP, "STRING").when(kinds == TIMESTAMP, "TIMESTAMP")
            .when(kinds >= DOUBLE, "DOUBLE").when(kinds >= BIGINT, "BIGINT").when(kinds == INT, "INT"))


def delivered_kinds(rows: DataFrame) -> DataFrame:
    """Kinds of values by delivery date and column; ``_path`` names each row's file."""
    columns = [c for c in rows.columns if c != "_path"]
    found = rows.groupBy("_path").agg(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.bit_or(value_kind(F.col(f"`{c}`"))).alias("kinds")) for c in columns]).alias("found"))
    by_file = found.select(delivery_date(file_name("_path")).alias("delivery_date"), F.inline("found")).where("kinds IS NOT NULL")
    return by_file.groupBy("delivery_date", "column_name").agg(F.bit_or("kinds").alias("kinds"))


def track_csv_types(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_run: int | None = None) -> DataFrame:
    """Read the files that are new in ``landing``; return each delivery date on which a column's type became known or changed.

    Files without a date in their name and columns without values give no rows.
    """
    stream_csv_files(spark, landing, checkpoint, lambda rows, batch_id: write_batch(delivered_kinds(rows), target, batch_id), files_per_run)
    return type_changes(spark.read.schema("delivery_date DATE, column_name STRING, kinds INT").parquet(target))


def type_changes(kinds: DataFrame) -> DataFrame:
    by_day = Window.partitionBy("column_name").orderBy("delivery_date")  # a row for each delivery date
    daily = kinds.where("delivery_date IS NOT NULL").groupBy("delivery_date", "column_name").agg(F.bit_or("kinds").alias("kinds"))
    types = daily.withColumn("data_type", type_of_kinds(F.bit_or("kinds").over(by_day)))
    types = types.withColumn("previous_type", F.lag("data_type").over(by_day))
    return types.where(~F.col("previous_type").eqNullSafe(F.col("data_type"))).select("column_name", "delivery_date", "previous_type", "data_type")
