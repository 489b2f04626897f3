"""The retail star continued from CSV deliveries, run by run.

A run takes the files of the next delivery dates, oldest first, and adds its rows
to every table under its own number.  Its line in the ledger is written last.  So
a run that stopped between any two writes is done again as a whole, replaces what
it had written, and no delivery counts twice or gets lost.

Sales find the dimension rows that were current when they were delivered, so fact
rows never change later and don't depend on how many dates a run takes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.dates import delivery_date
from tessera.plans.star import (SALE_COLUMNS, Star, customer_dimension, daily_sales, daily_store_sales, date_dimension, product_dimension,
                                silver_sales, store_dimension, type_sales)
from tessera.plans.streams import DeliveryDimensions
from tessera.sources.csv_files import cast_text, file_name, read_csv_by_header
from tessera.storage import Warehouse, run_concurrently

#: Columns of the feeds' files; sales stay text until they are typed strictly.
FEED_COLUMNS = {
    "customer": "customer_id BIGINT, name STRING, email STRING, address STRING, created_date TIMESTAMP, updated_date TIMESTAMP",
    "product": "product_id BIGINT, type STRING, sku STRING, name STRING, published INT, is_featured INT, visibility_in_catalog STRING, "
               "short_description STRING, description STRING, weight_lbs DOUBLE, created_date TIMESTAMP, updated_date TIMESTAMP, length_in DOUBLE, "
               "width_in DOUBLE, height_in DOUBLE, sale_price DOUBLE, regular_price DOUBLE, categories STRING",
    "store": "store_id BIGINT, business_key STRING, name STRING, email STRING, city STRING, address STRING, phone_number STRING, "
             "created_date TIMESTAMP, updated_date TIMESTAMP",
    "calendar": "date_id BIGINT, date_num INT, date STRING, year_month_number INT, calendar_quarter STRING, month_num INT, month_name STRING",
    "sale": ", ".join(f"{c} STRING" for c in SALE_COLUMNS if c != "source_file"),
}
REPORT = ["sales_read", "sales_rescued", "silver_sale_rows", "dim_customer_rows", "dim_product_rows", "dim_store_rows", "fact_sale_rows",
          "fact_daily_sale_rows", "fact_daily_store_sale_rows"]


class _BronzeStar(Star):
    """The star's layers over bronze tables that runs have filled."""

    def bronze(self, name: str) -> DataFrame:
        return self.wh.table(f"bronze_{name}").drop("_run")

    def bronze_sale(self) -> DataFrame:
        return self.bronze("sale")


class DeliveryRuns:
    """Runs over the folders ``<landing>/<feed>`` that delivery files arrive in, with tables in ``wh``."""

    def __init__(self, spark: SparkSession, landing: str, wh: Warehouse):
        self.spark, self.landing, self.wh = spark, landing, wh

    def _finished(self) -> tuple[int, dt.date | None]:
        """How many runs are finished, and the last delivery date that they took."""
        if not self.wh.exists("runs"):
            return 0, None
        return tuple(self.wh.table("runs").agg(F.count("*"), F.max("through")).first())

    def _files(self, after: dt.date | None) -> list[tuple[dt.date, str, str]]:
        """Date, feed and path of all files delivered later; only names reach the Spark driver."""
        found = None
        for feed in FEED_COLUMNS:
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{self.landing}/{feed}").select(
                delivery_date(file_name("path")).alias("day"), F.lit(feed).alias("feed"), "path")
            found = files if found is None else found.unionByName(files)
        return sorted(tuple(r) for r in found.where("day IS NOT NULL" if after is None else F.col("day") > F.lit(after)).collect())

    def _add(self, df: DataFrame, table: str, run: int) -> None:
        self.wh.save_partition(df, table, "_run", run)

    def _ingest(self, feed: str, paths: Sequence[str], run: int) -> None:
        schema = StructType.fromDDL(FEED_COLUMNS[feed])
        if paths:
            rows, cached = read_csv_by_header(self.spark, paths)
        else:
            rows = cached = self.spark.createDataFrame([], StructType.fromDDL("_path STRING"))
        typed = cast_text(rows, schema).withColumn("source_file", file_name("_path")).drop("_path")
        self._add(type_sales(typed) if feed == "sale" else typed, f"bronze_{feed}", run)
        cached.unpersist()

    def run(self, dates: int = 1) -> bool:
        """Take the next ``dates`` delivery dates that have arrived; false if there are none."""
        number, last = self._finished()
        files = self._files(last)
        days = sorted({day for day, _, _ in files})[:dates]
        if not days:
            return False
        run_concurrently([lambda f=feed: self._ingest(f, [path for day, own, path in files if own == f and day <= days[-1]], number)
                          for feed in FEED_COLUMNS])
        star = _BronzeStar(self.spark, "", self.wh)
        sales = silver_sales(self.wh.table("bronze_sale").where(F.col("_run") == number).drop("_run"))
        run_concurrently([
            lambda: self._add(sales, "silver_sale", number),
            lambda: self._add(DeliveryDimensions(star).resolve(sales), "fact_sale", number),
            lambda: self.wh.save(date_dimension(star.silver_date()), "dim_date"),
            lambda: self.wh.save(customer_dimension(star.silver_customer()), "dim_customer"),
            lambda: self.wh.save(product_dimension(star.silver_product()), "dim_product"),
            lambda: self.wh.save(store_dimension(star.silver_store()), "dim_store")])
        fact = self.wh.table("fact_sale")
        run_concurrently([lambda: self.wh.save(daily_sales(fact), "fact_daily_sale"),
                          lambda: self.wh.save(daily_store_sales(fact), "fact_daily_store_sale")])
        self._add(self.spark.range(1).select(F.lit(days[-1]).alias("through")), "runs", number)
        return True

    def report(self) -> DataFrame:
        """One row for each delivery date: what its sales held, and what all tables held after it."""
        star, day = _BronzeStar(self.spark, "", self.wh), delivery_date("source_file")
        fact, sales = self.wh.table("fact_sale"), star.bronze_sale()

        def added(name: str, rows: DataFrame) -> DataFrame:
            return (rows.where("delivery_date IS NOT NULL").groupBy("delivery_date").agg(F.sum("n").alias("n"))
                    .withColumn("name", F.lit(name)))

        def by_file(df: DataFrame) -> DataFrame:
            """How many rows came in on which dates; a date is parsed once for each file, not for each row."""
            return df.groupBy("source_file").agg(F.count("*").alias("n")).select(day.alias("delivery_date"), "n")

        def firsts(df: DataFrame, *keys: str) -> DataFrame:
            """Each combination of keys counts from its first date."""
            return df.groupBy(*keys).agg(F.min("delivery_date").alias("delivery_date")).select("delivery_date", F.lit(1).alias("n"))

        versions = lambda df, key: df.where(F.col(key).isNotNull() & F.col("updated_date").isNotNull()).select(key, "updated_date", day.alias("delivery_date"))
        store_day = ["date_id", "store_id", "store_business_key"]
        sold = fact.groupBy("delivery_date").agg(F.count("*").alias("n"), F.sum(F.col("sales_amount").try_cast("decimal(38,10)")).alias("amount"))
        parts = [
            added("sales_read", by_file(sales)), added("sales_rescued", by_file(sales.where("_rescued_data IS NOT NULL"))),
            added("silver_sale_rows", by_file(self.wh.table("silver_sale"))),
            *[added(f"dim_{feed}_rows", firsts(versions(df, f"{feed}_id"), f"{feed}_id", "updated_date")) for feed, df in (
                ("customer", star.silver_customer()), ("product", star.silver_product()), ("store", star.silver_store()))],
            sold.where("delivery_date IS NOT NULL").withColumn("name", F.lit("fact_sale_rows")),
            added("fact_daily_sale_rows", firsts(fact.where("sales_amount IS NOT NULL"), "customer_id", "product_id", *store_day)),
            added("fact_daily_store_sale_rows", firsts(fact, *store_day)),
            *[added("any", by_file(star.bronze(feed))) for feed in FEED_COLUMNS]]
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.unionByName(part, allowMissingColumns=True)
        by_date = counts.groupBy("delivery_date").agg(*[F.coalesce(F.sum(F.when(F.col("name") == c, F.col("n"))), F.lit(0)).alias(c) for c in REPORT],
                                                      F.sum("amount").alias("amount"))
        so_far = Window.orderBy("delivery_date")  # a row for each delivery date
        return by_date.select(
            "delivery_date", *REPORT[:2], *[F.sum(c).over(so_far).alias(c) for c in REPORT[2:]],
            F.sum("amount").over(so_far).cast("double").alias("sales_amount"))


def star_delivery_runs(spark: SparkSession, landing: str, dates_per_run: int = 1) -> DataFrame:
    """Run the star over all deliveries in ``landing`` and report what its tables held after each date."""
    runs = DeliveryRuns(spark, landing, Warehouse.fresh(spark, "star_delivery_runs"))
    while runs.run(dates_per_run):
        pass
    return runs.report()
