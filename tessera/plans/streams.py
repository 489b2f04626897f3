"""Streaming jobs of the retail star.

Tables flow as streams: a job writes its output one file per delivery, and the
next job reads that folder with a file stream in triggered runs that resume
from a checkpoint.  Runs take ``deliveries_per_run`` delivery files each; the
results do not depend on how deliveries are grouped into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.dates import delivery_date, parse_calendar_date, parse_short_date
from tessera.functions.sums import exact_sum
from tessera.operators.asof import delivery_steps
from tessera.plans.star import FACT_COLUMNS, Star, type_sales
from tessera.sources.tables import stream_path
from tessera.storage import Warehouse
from tessera.streaming.runs import run_available, write_batch
from tessera.streaming.scd import IncrementalScd2
from tessera.streaming.totals import current_totals, run_running_totals

DELIVERY = "_delivery"


def write_by_delivery(df: DataFrame, path: str, delivery_col: str = "source_file",
                      spread: int = 1) -> StructType:
    """Write ``df`` in ``_delivery=<file>`` folders, ``spread`` files per delivery; returns the stream schema.

    Rows are hashed over ``spread`` writer tasks per delivery, so one large
    delivery need not be written by a single task; raise it when deliveries
    can be large.
    """
    keys = [F.col(DELIVERY)]
    if spread > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)))
    (df.withColumn(DELIVERY, F.col(delivery_col)).repartition(*keys)
       .write.mode("overwrite").partitionBy(DELIVERY).parquet(path))
    return StructType(df.schema.fields + [StructField(DELIVERY, StringType())])


def delivery_stream(spark: SparkSession, path: str, schema: StructType,
                    deliveries_per_run: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if deliveries_per_run:
        reader = reader.option("maxFilesPerTrigger", deliveries_per_run)
    return reader.parquet(path).drop(DELIVERY)


# ---------------------------------------------------------------- bronze ingest

SALE_FEED_SCHEMA = StructType([StructField(c, StringType()) for c in (
    "transaction_id", "customer_id", "product", "store", "transaction_date", "sales_amount",
    "order_source", "payment_method", "order_state", "created_date", "updated_date", "source_file")])


def ingest_sales(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 deliveries_per_run: int | None = None) -> DataFrame:
    """Type every sale delivery file that has arrived in ``landing`` into bronze, then stop.

    Rerunning with the same checkpoint reads only files that arrived since.
    """
    reader = spark.readStream.schema(SALE_FEED_SCHEMA)
    if deliveries_per_run:
        reader = reader.option("maxFilesPerTrigger", deliveries_per_run)
    stream = reader.parquet(landing)
    run_available(stream, lambda df, batch_id: write_batch(type_sales(df), target, batch_id), checkpoint)
    return spark.read.parquet(target).drop("_batch")


def bronze_sale_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze sales ingested as a stream from the landing folder of the sale feed."""
    wh = Warehouse.fresh(spark, "bronze_sale_stream")
    return ingest_sales(spark, stream_path(data_dir, "sale_feed"), wh.path("bronze_sale"), wh.path("_checkpoints/bronze_sale"))


# ---------------------------------------------------------------- SCD2 kept by a stream

def scd2_incremental(spark: SparkSession, data_dir: str, deliveries_per_run: int = 40) -> DataFrame:
    """Customer SCD2 dimension kept current from a stream of customer deliveries."""
    star = Star(spark, data_dir, Warehouse.fresh(spark, "scd2_incremental"))
    path = star.wh.path("silver_customer_by_delivery")
    schema = write_by_delivery(star.silver_customer(), path)
    dim = IncrementalScd2(spark, star.wh.path("dim_customer"), ["customer_id"], "updated_date",
                          ["source_file", "email"], ["source_file"])
    run_available(delivery_stream(spark, path, schema, deliveries_per_run), dim.apply,
                  star.wh.path("_checkpoints/dim_customer"))
    return dim.table()


# ---------------------------------------------------------------- running totals

def store_sales_running_totals(spark: SparkSession, data_dir: str,
                               deliveries_per_run: int = 40) -> DataFrame:
    """Per-store running totals of the sales fact, updated per micro-batch with no watermark."""
    star = Star(spark, data_dir, Warehouse.fresh(spark, "store_sales_running_totals"))
    path = star.wh.path("fact_sale_by_file")
    schema = write_by_delivery(star.fact_sale_lineage(), path)
    target = star.wh.path("store_sales_totals")
    run_running_totals(
        delivery_stream(spark, path, schema, deliveries_per_run), ["store_id", "store_business_key"],
        [exact_sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("sale_rows"),
         F.min("date_id").alias("first_date_id"), F.max("date_id").alias("last_date_id")],
        target, star.wh.path("_checkpoints/store_sales_totals"),
        # Stores are a small, fixed set of groups: a few state partitions hold them.
        state_partitions=8)
    return current_totals(spark, target, ["store_id", "store_business_key"]).select(
        "store_id", "store_business_key", "sales_amount", "sale_rows", "first_date_id", "last_date_id")


# ---------------------------------------------------------------- fact as of each delivery

class DeliveryDimensions:
    """Dimension state as of each delivery date, from the cleaned feeds."""

    def __init__(self, star: Star):
        cust = star.silver_customer().filter(F.col("updated_date").isNotNull())
        self.customers = cust.groupBy("customer_id").agg(F.min(delivery_date("source_file")).alias("_from"))
        prod = star.silver_product().filter(F.col("updated_date").isNotNull())
        self.products = delivery_steps(prod, ["product_id"], delivery_date("source_file"),
                                       ["updated_date", "source_file", "sku"], ["sku"])
        store = star.silver_store().filter(F.col("store_id").isNotNull() & F.col("updated_date").isNotNull())
        self.stores = delivery_steps(store, ["store_id"], delivery_date("source_file"),
                                     ["updated_date", "source_file", "name"], ["business_key"])
        cal = star.silver_date()
        self.dates = (cal.withColumn("_d", delivery_date("source_file")).groupBy(*[c for c in cal.columns if c != "source_file"])
                      .agg(F.min("_d").alias("_from"))
                      .select("date_id", parse_calendar_date("date").alias("_cday"), "_from"))

    def resolve(self, sales: DataFrame) -> DataFrame:
        s = (sales.withColumn("delivery_date", delivery_date("source_file"))
             .withColumn("_day", parse_short_date("transaction_date"))
             .withColumn("customer_id", F.col("customer_id").cast("bigint")))
        d = F.col("delivery_date")
        dates = self.dates.withColumnRenamed("_from", "_df")
        custs = self.customers.select(F.col("customer_id").alias("_cid"), F.col("_from").alias("_cf"))
        prods = self.products.select("product_id", F.col("sku").alias("_sku"), F.col("_from").alias("_pf"), F.col("_to").alias("_pt"))
        stores = self.stores.select("store_id", F.col("business_key").alias("_bk"), F.col("_from").alias("_sf"), F.col("_to").alias("_st"))

        def within(start: str, end: str):
            return (F.col(start) <= d) & (F.col(end).isNull() | (d < F.col(end)))
        return (s.join(dates, (F.col("_day") == F.col("_cday")) & (F.col("_df") <= d))
                 .join(custs, (F.col("customer_id") == F.col("_cid")) & (F.col("_cf") <= d), "left_semi")
                 .join(prods, (F.col("product") == F.col("_sku")) & within("_pf", "_pt"))
                 .join(stores, (F.col("store") == F.col("_bk")) & within("_sf", "_st"))
                 .select("transaction_id", "date_id", "customer_id", "product_id", "store_id",
                         F.col("_bk").alias("store_business_key"), "sales_amount", "delivery_date"))


def fact_sale_by_delivery(spark: SparkSession, data_dir: str, deliveries_per_run: int = 40) -> DataFrame:
    """Sales fact built delivery by delivery against the dimensions current at each delivery.

    Clean sales stream in by delivery file; each micro-batch is resolved
    against dimension state as of its deliveries' dates and appended, so rows
    already produced are never rewritten and a late dimension change cannot
    alter them.
    """
    star = Star(spark, data_dir, Warehouse.fresh(spark, "fact_sale_by_delivery"))
    dims = DeliveryDimensions(star)
    path = star.wh.path("silver_sale_by_delivery")
    schema = write_by_delivery(star.silver_sale(), path)
    target = star.wh.path("fact_sale_by_delivery")
    run_available(delivery_stream(spark, path, schema, deliveries_per_run),
                  lambda df, batch_id: write_batch(dims.resolve(df), target, batch_id),
                  star.wh.path("_checkpoints/fact_sale_by_delivery"))
    return spark.read.parquet(target).select(*FACT_COLUMNS, "delivery_date")


def recovered_sales(sales: DataFrame, dims: DeliveryDimensions) -> DataFrame:
    """Clean sales that matched no dimension rows when delivered, with those they match first later on.

    Each dimension row holds for an interval of delivery dates.  A sale matches
    where the intervals of its day, customer, product and store overlap, so the
    first date on which all match is the least start of such an overlap.
    Sales that look up the same rows on the same date are resolved once.  What
    never matches keeps NULL keys.
    """
    lookup = ["delivery_date", "_day", "_customer", "product", "store"]
    rows = (sales.withColumn("delivery_date", delivery_date("source_file")).withColumn("_day", parse_short_date("transaction_date"))
            .withColumn("_customer", F.col("customer_id").cast("bigint")).select("transaction_id", "sales_amount", *lookup))
    met = (rows.select(*lookup).distinct()
           .join(dims.dates.select("date_id", F.col("_cday").alias("_day"), F.col("_from").alias("_df")), "_day")
           .join(dims.customers.select(F.col("customer_id").alias("_customer"), F.col("_from").alias("_cf")), "_customer")
           .join(dims.products.select("product_id", F.col("sku").alias("product"), F.col("_from").alias("_pf"), F.col("_to").alias("_pt")), "product")
           .join(dims.stores.select("store_id", F.col("business_key").alias("store"), F.col("_from").alias("_sf"), F.col("_to").alias("_st")), "store")
           .withColumns({"_start": F.greatest("_df", "_cf", "_pf", "_sf"), "_end": F.least("_pt", "_st")})
           .where(F.col("_end").isNull() | (F.col("_start") < F.col("_end"))))
    at_once = (F.col("_start") <= F.col("delivery_date")) & (F.col("_end").isNull() | (F.col("delivery_date") < F.col("_end")))
    # An overlap that began before the delivery and holds no longer is of no use to the sale.
    found = met.groupBy(*lookup).agg(
        F.bool_or(at_once).alias("_at_once"), F.min(F.when(F.col("_start") > F.col("delivery_date"), F.col("_start"))).alias("matched_date"),
        F.collect_list(F.struct("_start", "date_id", "product_id", "store_id")).alias("_met"))
    keys = F.filter("_met", lambda m: m["_start"] == F.col("matched_date"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in lookup]
    return (rows.alias("s").join(found.alias("f"), same, "left").where("NOT coalesce(_at_once, false)")
            .select("s.*", "matched_date", F.explode_outer(keys).alias("m"))
            .select("transaction_id", "delivery_date", "matched_date", "m.date_id", F.when(F.col("m").isNotNull(), F.col("_customer")).alias("customer_id"),
                    "m.product_id", "m.store_id", F.when(F.col("m").isNotNull(), F.col("store")).alias("store_business_key"), "sales_amount"))


def fact_sale_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that arrived before their customer, product, store or day, resolved at the first delivery that completes them.

    Recovered rows are appended to the sales fact built by delivery; the others
    are stored as waiting for the next delivery.
    """
    star = Star(spark, data_dir, Warehouse.fresh(spark, "fact_sale_recovered"))
    dims, sales = DeliveryDimensions(star), star.silver_sale()
    star.wh.save(dims.resolve(sales), "fact_sale")
    found = star.wh.save(recovered_sales(sales, dims), "fact_sale_recovered")
    matched = F.col("matched_date").isNotNull()
    star.wh.save(found.where(matched).withColumn("delivery_date", F.col("matched_date")).select(*FACT_COLUMNS, "delivery_date"), "fact_sale", mode="append")
    star.wh.save(found.where(~matched).select("transaction_id", "delivery_date", "sales_amount"), "sale_waiting")
    return found
