"""Data Vault modelling: staging, hubs, links, satellites and their loaders.

Staging adds hash keys, a fingerprint (``hash_diff``) of descriptive
attributes and load metadata to landed rows.  Hubs, links and satellites are
projections of staged rows appended per load, as landed, without
de-duplication; :func:`new_keys` and :func:`changed_rows` are the
de-duplicating loaders that check existence by hash key and change by
fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import hash_diff, hash_key

CUSTOMER_COLUMNS = ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
                    "c_mktsegment", "c_comment"]
ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                 "o_orderpriority", "o_clerk", "o_shippriority", "o_comment"]
LINEITEM_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity",
                    "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus",
                    "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstructs", "l_shipmode",
                    "l_comment"]

# Source labels written into every vault row.
CUSTOMER_SOURCE = "Customer Source"
ORDER_SOURCE = "Order Source"
LINEITEM_SOURCE = "LineItem Source"
NATION_SOURCE = "Nation Source"
REGION_SOURCE = "Region Source"

CUSTOMER_DIFF = ["c_name", "c_address", "c_phone", "c_mktsegment"]
ORDER_DIFF = ["o_orderstatus", "o_totalprice", "o_orderpriority", "o_shippriority"]


def stage_customer(raw: DataFrame, source: str = CUSTOMER_SOURCE, key_suffix: str | None = None) -> DataFrame:
    """Customer rows with ``sha1_hub_custkey``, ``hash_diff``, ``load_ts`` and ``source``."""
    return raw.select(hash_key("c_custkey", suffix=key_suffix).alias("sha1_hub_custkey"),
                      hash_diff(*CUSTOMER_DIFF).alias("hash_diff"),
                      "load_ts", F.lit(source).alias("source"), *CUSTOMER_COLUMNS)


def stage_orders(raw: DataFrame, source: str = ORDER_SOURCE) -> DataFrame:
    """Order rows with order, customer and link hash keys and ``hash_diff``."""
    return raw.select(hash_key("o_orderkey").alias("sha1_hub_orderkey"),
                      hash_key("o_orderkey", "o_custkey").alias("sha1_lnk_customer_order_key"),
                      hash_key("o_custkey").alias("sha1_hub_custkey"),
                      hash_diff(*ORDER_DIFF).alias("hash_diff"),
                      "load_ts", F.lit(source).alias("source"), *ORDER_COLUMNS)


def stage_lineitem(raw: DataFrame, source: str = LINEITEM_SOURCE) -> DataFrame:
    """Order lines with a line hash key (order key then line number) and the order's hash key."""
    return raw.select(hash_key("l_orderkey", "l_linenumber").alias("sha1_hub_lineitem"),
                      hash_key("l_orderkey").alias("sha1_hub_orderkey"),
                      "load_ts", F.lit(source).alias("source"), *LINEITEM_COLUMNS)


def hub_customer(staged: DataFrame) -> DataFrame:
    return (staged.filter(F.col("c_custkey").isNotNull() & F.col("sha1_hub_custkey").isNotNull())
            .select("sha1_hub_custkey", "c_custkey", "load_ts", "source"))


def sat_customer(staged: DataFrame) -> DataFrame:
    return (staged.filter(F.col("c_custkey").isNotNull())
            .select("sha1_hub_custkey", "c_name", "c_address", "c_nationkey", "c_phone",
                    "c_acctbal", "c_mktsegment", "hash_diff", "load_ts", "source"))


def hub_orders(staged: DataFrame) -> DataFrame:
    return staged.select("sha1_hub_orderkey", "o_orderkey", "load_ts", "source")


def lnk_customer_orders(staged: DataFrame) -> DataFrame:
    return staged.select("sha1_lnk_customer_order_key", "sha1_hub_orderkey", "sha1_hub_custkey",
                         "load_ts", "source")


def sat_orders(staged: DataFrame) -> DataFrame:
    return staged.select("sha1_hub_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                         "o_orderpriority", "o_clerk", "o_shippriority", "load_ts", "source")


def hub_lineitem(staged: DataFrame) -> DataFrame:
    return staged.select("sha1_hub_lineitem", "sha1_hub_orderkey", "l_linenumber", "load_ts", "source")


def sat_lineitem(staged: DataFrame) -> DataFrame:
    return staged.select("sha1_hub_lineitem", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
                         "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate",
                         "l_receiptdate", "l_shipinstructs", "l_shipmode", "load_ts", "source")


def ref_region(raw: DataFrame) -> DataFrame:
    return raw.select("r_regionkey", "r_name", "load_ts", F.lit(REGION_SOURCE).alias("source"))


def ref_nation(raw: DataFrame) -> DataFrame:
    return raw.select("n_nationkey", "n_name", "n_regionkey", "load_ts",
                      F.lit(NATION_SOURCE).alias("source"))


def priority_tier(priority: Column, price: Column) -> Column:
    """Order tier: the first matching rule wins; NULLs and unknown priorities give Tier-3."""
    return (F.when(priority.isin("1-URGENT", "2-HIGH") & (price >= 225000), F.lit("Tier-1"))
            .when(priority.isin("1-URGENT", "2-HIGH", "3-MEDIUM") & price.between(120000, 225000),
                  F.lit("Tier-2"))
            .otherwise(F.lit("Tier-3")))


def sat_orders_bv(sat: DataFrame) -> DataFrame:
    """Business-vault order satellite: adds ``order_priority_tier``, drops ``load_ts``."""
    return sat.select("sha1_hub_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                      "o_orderpriority", "o_clerk", "o_shippriority",
                      priority_tier(F.col("o_orderpriority"), F.col("o_totalprice"))
                      .alias("order_priority_tier"), "source")


def with_geography(df: DataFrame, nation: DataFrame, region: DataFrame,
                   nation_key: str = "c_nationkey") -> DataFrame:
    """Left join nation and region names (and keys) through ``nation_key``."""
    n = nation.select(F.col("n_nationkey").alias("_nk"), F.col("n_name").alias("nation_name"),
                      F.col("n_regionkey").alias("_nrk"))
    r = region.select(F.col("r_regionkey").alias("_rk"), F.col("r_name").alias("region_name"))
    return (df.join(n, F.col(nation_key) == F.col("_nk"), "left")
              .join(r, F.col("_nrk") == F.col("_rk"), "left"))


def sat_customer_bv(sat: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customer satellite with nation and region names, without ``load_ts`` and ``hash_diff``."""
    return with_geography(sat, nation, region).select(
        "sha1_hub_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
        "c_mktsegment", "nation_name", "region_name", "source")


def dim_customer(hub: DataFrame, sat: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Mart customer dimension: every hub row paired with every satellite row of its key."""
    h = hub.select(F.col("sha1_hub_custkey").alias("dim_customer_key"), "source")
    s = sat.select(F.col("sha1_hub_custkey").alias("dim_customer_key"), "c_name", "c_address",
                   "c_phone", "c_acctbal", "c_mktsegment", "c_nationkey",
                   F.col("load_ts").alias("c_effective_ts"))
    return with_geography(h.join(s, "dim_customer_key"), nation, region).select(
        "dim_customer_key", "source", "c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment",
        "c_nationkey", "c_effective_ts", "nation_name", "region_name")


def dim_orders(hub: DataFrame, sat_bv: DataFrame) -> DataFrame:
    """Mart order dimension: every hub row paired with every business-satellite row of its key."""
    h = hub.select(F.col("sha1_hub_orderkey").alias("dim_order_key"))
    return h.join(sat_bv, h["dim_order_key"] == sat_bv["sha1_hub_orderkey"]).select(
        "dim_order_key", "sha1_hub_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate",
        "o_orderpriority", "o_clerk", "o_shippriority", "order_priority_tier", "source")


def fact_customer_orders(link: DataFrame, orders_dim: DataFrame, customer_dim: DataFrame,
                         nation: DataFrame, region: DataFrame) -> DataFrame:
    """Mart fact: one row per link row and matching order and customer dimension rows."""
    l = link.select("sha1_hub_orderkey", "sha1_hub_custkey")
    o = orders_dim.select("dim_order_key", F.col("o_totalprice").alias("total_price"),
                          F.col("o_orderdate").alias("order_date"))
    c = customer_dim.select("dim_customer_key", "c_nationkey")
    n = nation.select(F.col("n_nationkey").alias("dim_nation_key"), "n_regionkey")
    r = region.select(F.col("r_regionkey").alias("dim_region_key"))
    return (l.join(o, l["sha1_hub_orderkey"] == o["dim_order_key"])
             .join(c, l["sha1_hub_custkey"] == c["dim_customer_key"])
             .join(n, F.col("c_nationkey") == F.col("dim_nation_key"), "left")
             .join(r, F.col("n_regionkey") == F.col("dim_region_key"), "left")
             .select("dim_customer_key", "dim_order_key", "dim_nation_key", "dim_region_key",
                     "total_price", "order_date"))


def new_keys(batch: DataFrame, existing: DataFrame | None, key: str,
             columns: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose hash ``key`` is not yet stored, once per key."""
    rows = batch.filter(F.col(key).isNotNull()).dropDuplicates([key]).select(*columns)
    if existing is None:
        return rows
    return rows.join(existing.select(key), key, "left_anti")


def changed_rows(batch: DataFrame, latest: DataFrame | None, key: str, order: Sequence[str],
                 diff: str = "hash_diff") -> DataFrame:
    """Rows whose fingerprint differs from the key's previous row.

    ``batch`` rows are ordered per key by ``order``; the first row of a key is
    compared with ``latest`` (the key's newest stored ``diff``), later rows
    with the row before them.  NULL fingerprints compare equal.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    prev = F.lag(diff).over(w)
    first = F.row_number().over(w) == 1
    tagged = batch.withColumn("_prev", prev).withColumn("_first", first)
    if latest is not None:
        stored = latest.select(F.col(key).alias("_sk"), F.col(diff).alias("_stored"),
                               F.lit(True).alias("_known"))
        tagged = tagged.join(stored, F.col(key) == F.col("_sk"), "left")
        prev_diff = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev"))
        is_new = F.col("_first") & F.col("_known").isNull()
    else:
        prev_diff = F.col("_prev")
        is_new = F.col("_first")
    keep = is_new | ~F.col(diff).eqNullSafe(prev_diff)
    return tagged.filter(keep).select(*batch.columns)
