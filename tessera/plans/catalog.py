"""Star tables registered in the session catalog with comments and declared keys.

Parquet tables do not enforce (or even accept) ``PRIMARY KEY`` and
``FOREIGN KEY`` clauses, so the declared keys are kept as table properties
for readers and BI tools, and checked by the audit jobs instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.star import Star
from tessera.storage import Warehouse

# Per table: layer, description, primary key, foreign keys (column -> table.column).
STAR_TABLES = {
    "dim_date": ("gold", "Calendar dimension, one row per day", ["date_id"], {}),
    "dim_customer": ("gold", "Customer dimension, one row per version (SCD type 2)",
                     ["customer_id", "__START_AT"], {}),
    "dim_product": ("gold", "Product dimension, one row per version (SCD type 2)",
                    ["product_id", "__START_AT"], {}),
    "dim_store": ("gold", "Store dimension, one row per version (SCD type 2)", ["store_id", "__START_AT"], {}),
    "fact_sale": ("gold", "Sales fact resolved against current dimension rows", [],
                  {"date_id": "dim_date.date_id", "customer_id": "dim_customer.customer_id",
                   "product_id": "dim_product.product_id", "store_id": "dim_store.store_id"}),
    "fact_daily_sale": ("gold", "Daily sales per date, customer, product and store",
                        ["date_id", "customer_id", "product_id", "store_id", "store_business_key"],
                        {"date_id": "dim_date.date_id", "customer_id": "dim_customer.customer_id",
                         "product_id": "dim_product.product_id", "store_id": "dim_store.store_id"}),
    "fact_daily_store_sale": ("gold", "Daily sales per store",
                              ["date_id", "store_id", "store_business_key"],
                              {"date_id": "dim_date.date_id", "store_id": "dim_store.store_id"}),
    "silver_sale": ("silver", "Clean sales: transaction id, store and no rescued value", [], {}),
    "bronze_sale": ("bronze", "Sale deliveries typed, with rescued values", [], {}),
}

COLUMN_COMMENTS = {
    "__START_AT": "Start of the version's validity (inclusive)",
    "__END_AT": "End of the version's validity (exclusive); NULL for the current version",
    "_rescued_data": "JSON object of values that failed their type, by column",
    "store_business_key": "Store code as delivered with the sale",
    "sales_amount": "Sale amount",
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_star_tables(spark: SparkSession, star: Star, database: str) -> list[str]:
    """Create catalog tables over the star job's stored tables; returns their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote(star.wh.path('_catalog'))}")
    names = []
    for table, (layer, comment, pk, fks) in STAR_TABLES.items():
        df = star.stored(table)  # the catalog table points at its files
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT {_quote(COLUMN_COMMENTS[f.name])}" if f.name in COLUMN_COMMENTS else "")
            for f in df.schema.fields)
        props = {"quality": layer, "primary_key": ",".join(pk),
                 "foreign_keys": ",".join(f"{c}->{ref}" for c, ref in fks.items())}
        props_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
        spark.sql(f"CREATE TABLE {database}.{table} ({cols}) USING parquet COMMENT {_quote(comment)} "
                  f"TBLPROPERTIES ({props_sql}) LOCATION {_quote(star.wh.path(table))}")
        names.append(table)
    return names


def table_create_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star tables in the catalog and list their columns, comments and declared keys."""
    star = Star(spark, data_dir, Warehouse.fresh(spark, "table_create_metadata"))
    database = f"star_{uuid.uuid4().hex[:8]}"
    rows, counts = [], None
    for table in register_star_tables(spark, star, database):
        layer, comment, pk, fks = STAR_TABLES[table]
        # Catalog metadata is small: one entry per column.
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{table}")):
            rows.append((table, i + 1, c.name, c.dataType, c.description, comment, layer,
                         ",".join(pk), fks.get(c.name)))
        n = spark.table(f"{database}.{table}").agg(F.lit(table).alias("table_name"),
                                                   F.count(F.lit(1)).alias("row_count"))
        counts = n if counts is None else counts.unionByName(n)
    meta = spark.createDataFrame(rows, "table_name STRING, ordinal INT, column_name STRING, data_type STRING, "
                                       "column_comment STRING, table_comment STRING, quality STRING, "
                                       "primary_key STRING, references STRING")
    return meta.join(counts, "table_name")
