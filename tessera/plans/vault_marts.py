"""Marts that count every order and line once, and helper tables of the vault.

The vault keeps each landing of a row.  These jobs pick the newest: the row of
the greatest load batch, then the greatest whole row, so that landing the same
rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import hash_key
from tessera.operators import vault as V
from tessera.operators.rows import pick_greatest
from tessera.plans.vault import BATCH, RawVault
from tessera.storage import Warehouse


def _landed(spark: SparkSession, data_dir: str, name: str, entities: list[str], reference: bool = False) -> RawVault:
    vault = RawVault(spark, data_dir, Warehouse.fresh(spark, name))
    vault.run(entities, [], reference=reference)
    return vault


def newest_orders(orders: DataFrame) -> DataFrame:
    return pick_greatest(orders.where("o_orderkey IS NOT NULL"), ["o_orderkey"], [BATCH, *V.ORDER_COLUMNS])


def newest_lines(lines: DataFrame) -> DataFrame:
    return pick_greatest(lines, ["l_orderkey", "l_linenumber"], [BATCH, *V.LINEITEM_COLUMNS])


def newest_customers(customers: DataFrame) -> DataFrame:
    return pick_greatest(customers.where("c_custkey IS NOT NULL"), ["c_custkey"], [BATCH, "source_system", *V.CUSTOMER_COLUMNS])


def region_revenue(orders: DataFrame, customers: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Orders, customers and exact revenue per nation, month and priority tier.

    Orders of unknown customers are left out; those of customers without a known
    nation count under NULL.
    """
    homes = V.with_geography(customers.select("c_custkey", "c_nationkey"), nation, region).select(
        "c_custkey", F.col("_nrk").alias("dim_region_key"), "region_name", F.col("_nk").alias("dim_nation_key"), "nation_name")
    tiered = orders.select("o_custkey", "o_totalprice", (F.year("o_orderdate") * 100 + F.month("o_orderdate")).alias("order_month"),
                           V.priority_tier(F.col("o_orderpriority"), F.col("o_totalprice")).alias("order_priority_tier"))
    return (tiered.join(homes, F.col("o_custkey") == F.col("c_custkey"))
            .groupBy("dim_region_key", "region_name", "dim_nation_key", "nation_name", "order_month", "order_priority_tier")
            .agg(F.count("*").alias("order_count"), F.count_distinct("o_custkey").alias("customer_count"),
                 F.sum("o_totalprice").cast("decimal(28,2)").alias("total_price")))


def mart_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per nation, month and priority tier, each order in its newest state."""
    wh = _landed(spark, data_dir, "mart_region_revenue", ["customer", "orders"], reference=True).wh
    return wh.save(region_revenue(newest_orders(wh.table("raw_orders")), newest_customers(wh.table("raw_customer")),
                                  wh.table("ref_nation"), wh.table("ref_region")), "mart_region_revenue")


def order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with their order's date and customer, net price and days late; lines without an order stay."""
    placed = orders.select("o_orderkey", hash_key("o_custkey").alias("dim_customer_key"), F.col("o_orderdate").alias("order_date"))
    return lines.join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "left").select(
        "l_orderkey", "l_linenumber", hash_key("l_orderkey").alias("dim_order_key"), "dim_customer_key", "order_date",
        "l_quantity", "l_extendedprice", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(38,4)").alias("net_price"),
        "l_returnflag", "l_linestatus", "l_shipmode", "l_shipdate", F.datediff("l_receiptdate", "l_commitdate").alias("days_late"))


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart fact of order lines in their newest state."""
    wh = _landed(spark, data_dir, "fact_order_lines", ["orders", "lineitem"]).wh
    return wh.save(order_lines(newest_lines(wh.table("raw_lineitem")), newest_orders(wh.table("raw_orders"))), "fact_order_lines")


def safe_links(staged: DataFrame) -> DataFrame:
    """Link rows with a key whose parts are separated; ``was_shared`` marks old keys that several pairs had."""
    old = "sha1_lnk_customer_order_key"
    shared = (staged.select(old, "o_orderkey", "o_custkey").distinct().groupBy(old).count().where("count > 1")
              .select(old, F.lit(True).alias("shared")))
    return staged.join(shared, old, "left").select(
        hash_key("o_orderkey", "o_custkey", sep="|").alias(old), F.col(old).alias("old_link_key"),
        F.coalesce("shared", F.lit(False)).alias("was_shared"), "sha1_hub_orderkey", "sha1_hub_custkey", "load_ts", "source")


def vault_link_safe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-order link of all orders, counter orders included, under keys that no two pairs share."""
    wh = _landed(spark, data_dir, "vault_link_safe_keys", ["orders", "counter_orders"]).wh
    staged = V.stage_orders(wh.table("raw_orders").unionByName(wh.table("raw_counter_orders")))
    return wh.save(safe_links(staged), "lnk_customer_orders_safe")


def point_in_time(orders: DataFrame, customers: DataFrame, loads: list[int]) -> DataFrame:
    """For every load and each order landed by then: the newest batches of the order and of its customer.

    A key holds one number for each load that delivered it, and a pair becomes
    one row for each load since its first.
    """
    landings = lambda rows, key, name: rows.groupBy(F.col(key).alias(f"_{key}")).agg(F.collect_set(BATCH).alias(name))
    newest = lambda name: F.array_max(F.filter(name, lambda b: b <= F.col("snapshot_batch"))).cast("int")
    pairs = orders.groupBy("o_orderkey", "o_custkey").agg(F.min(BATCH).alias("first"))
    return (pairs.join(landings(orders, "o_orderkey", "order_loads"), F.col("o_orderkey") == F.col("_o_orderkey"))
            .join(landings(customers, "c_custkey", "customer_loads"), F.col("o_custkey") == F.col("_c_custkey"), "left")
            .withColumn("snapshot_batch", F.explode(F.filter(F.lit(loads), lambda b: b >= F.col("first"))))
            .select(F.col("snapshot_batch").cast("int").alias("snapshot_batch"), hash_key("o_orderkey").alias("sha1_hub_orderkey"),
                    hash_key("o_custkey").alias("sha1_hub_custkey"), newest("order_loads").alias("order_load_batch"),
                    newest("customer_loads").alias("customer_load_batch")))


def vault_pit_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time table of orders and their customers, for reading the vault as of any load."""
    vault = _landed(spark, data_dir, "vault_pit_customer_orders", ["customer", "orders"])
    loads = sorted(vault.landed_batches("raw_customer") | vault.landed_batches("raw_orders"))
    return vault.wh.save(point_in_time(vault.wh.table("raw_orders"), vault.wh.table("raw_customer"), loads), "pit_customer_orders")
