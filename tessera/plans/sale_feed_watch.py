"""Jobs that follow the sale feed from delivery to delivery: corrected totals and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import delivery_date, parse_short_date
from tessera.plans.star import Star
from tessera.plans.streams import SALE_FEED_SCHEMA
from tessera.sources.tables import stream_path
from tessera.storage import Warehouse
from tessera.streaming.corrections import CorrectedTotals
from tessera.streaming.profiles import delivery_profile, profile_so_far
from tessera.streaming.runs import run_available, write_batch


def sale_totals(wh: Warehouse) -> CorrectedTotals:
    """Totals of sales by store and order state, each transaction in its newest state."""
    return CorrectedTotals(wh, "transaction_id", ["store", "order_state"], "sales_amount", {
        "updated": parse_short_date("updated_date"), "source_file": F.col("source_file"), "order_state": F.col("order_state"),
        "sales_amount": F.col("sales_amount"), "store": F.col("store")})


def store_sales_corrected_totals(spark: SparkSession, data_dir: str, dates_per_run: int = 40) -> DataFrame:
    """What each delivery of sales moved in the totals by store and order state, sales delivered again counting once.

    The result does not depend on ``dates_per_run``.
    """
    wh = Warehouse.fresh(spark, "store_sales_corrected_totals")
    silver = Star(spark, data_dir, wh).silver_sale()
    sales = wh.save(silver.withColumn("delivery_date", delivery_date("source_file")), "sale_by_delivery", partition_by=["delivery_date"])
    totals = sale_totals(wh)
    while totals.run(sales, dates_per_run):
        pass
    return totals.report()


def profile_sales(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_run: int | None = None) -> DataFrame:
    """Profile the sale files that arrived in ``landing`` since the last run; return statistics up to each delivery date."""
    reader = spark.readStream.schema(SALE_FEED_SCHEMA)
    if files_per_run:
        reader = reader.option("maxFilesPerTrigger", files_per_run)
    stream = reader.parquet(landing).withColumn("delivery_date", delivery_date("source_file"))
    run_available(stream, lambda df, batch_id: write_batch(delivery_profile(df, "delivery_date"), target, batch_id), checkpoint)
    return profile_so_far(spark.read.parquet(target), "delivery_date")


def sale_profile_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of the sale feed as it stood after each delivery, for watching how the feed drifts."""
    wh = Warehouse.fresh(spark, "sale_profile_by_delivery")
    return profile_sales(spark, stream_path(data_dir, "sale_feed"), wh.path("sale_profile"), wh.path("_checkpoints/sale_profile"))
