"""Reports on the retail star: sales by category path, and store versions that came late or changed code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import delivery_date
from tessera.functions.sums import exact_sum
from tessera.operators.scd import END, START, current
from tessera.plans.star import Star, store_dimension
from tessera.sources.tables import read_table
from tessera.storage import Warehouse

SEPARATOR = " > "


def category_sales(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly sales of every category path and of each shorter path from its root.

    Sales are summed per path before they are repeated for the shorter ones.
    """
    whole = (fact.join(current(dim_product).select("product_id", "categories"), "product_id")
             .join(dim_date.select("date_id", "year_month_number"), "date_id")
             .groupBy("categories", "year_month_number").agg(F.count("*").alias("n"), exact_sum("sales_amount").alias("amount")))
    parts = F.split("categories", SEPARATOR, -1)
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda level: F.struct(
        F.array_join(F.slice(parts, 1, level), SEPARATOR).alias("category"), level.alias("category_level")))
    return (whole.select(F.inline(paths), "year_month_number", "n", "amount")
            .groupBy("category", "category_level", "year_month_number")
            .agg(F.sum("n").alias("sale_rows"), exact_sum("amount").alias("sales_amount")))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales for every level of the product category tree, from the sales fact."""
    star = Star(spark, data_dir, Warehouse.fresh(spark, "category_sales_rollup"))
    return star.wh.save(category_sales(star.fact_sale(), star.dim_product(), star.dim_date()), "category_sales")


def store_gaps(feed: DataFrame) -> DataFrame:
    """Store versions that skipped a delivery they were due in, or came with another business key.

    A version is due from the UTC day of its ``updated_date``.  Each day from then
    until it was delivered is looked up among the deliveries.
    """
    keyed = feed.where("business_key IS NOT NULL")
    versions = store_dimension(keyed).select("store_id", START, END, "business_key")
    before = versions.where(F.col(END).isNotNull()).select(
        "store_id", F.col(END).alias(START), F.col("business_key").alias("previous_business_key"), F.lit(True).alias("follows"))
    arrived = keyed.groupBy("store_id", F.col("updated_date").alias(START)).agg(F.min(delivery_date("source_file")).alias("delivery_date"))
    per_day = feed.select("source_file").distinct().groupBy(delivery_date("source_file").alias("day")).agg(F.count("*").alias("n"))
    due = F.date_from_unix_date(F.floor(F.unix_seconds(START) / 86400).cast("int"))
    skipped = (arrived.where(due < F.col("delivery_date"))
               .select("store_id", START, F.explode(F.sequence(due, F.date_sub("delivery_date", 1))).alias("day"))
               .join(per_day, "day").groupBy("store_id", START).agg(F.sum("n").alias("skipped")))
    changed = F.coalesce(F.col("follows"), F.lit(False)) & ~F.col("business_key").eqNullSafe(F.col("previous_business_key"))
    return (versions.join(before, ["store_id", START], "left").join(arrived, ["store_id", START]).join(skipped, ["store_id", START], "left")
            .select("store_id", START, "business_key", "previous_business_key", changed.alias("business_key_changed"),
                    "delivery_date", F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped_deliveries"))
            .where("skipped_deliveries > 0 OR business_key_changed"))


def dim_store_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and re-coded store versions of the store feed and the later re-coding feed together."""
    return store_gaps(read_table(spark, data_dir, "store_feed").unionByName(read_table(spark, data_dir, "store_recode_feed")))
