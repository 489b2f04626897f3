"""Table upkeep jobs: identity keys, update, delete, merge, history, layout, statistics.

The order-line table goes through four versions:

1. insert: the load-batch-1 rows of ``src_lineitem``, one for each line;
2. update: ``l_discount = 0.00`` where ``l_shipmode = 'MAIL'``;
3. delete: rows with ``l_returnflag = 'R' AND l_shipmode = 'AIR'``;
4. merge: matched lines take ``l_linestatus`` from the batch-2 rows.

Each version is written as a snapshot, and the rows it changed are appended
to a history table partitioned by version, from which any earlier version can
be read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_short_date
from tessera.functions.text import strict_decimal_text, strict_integer_text
from tessera.operators import dml
from tessera.operators.history import as_of, change_rows, changed_keys, diff_snapshots, summarize_history
from tessera.operators.layout import bloom_write, zorder_write
from tessera.operators.profile import approx_column_stats, text_column_stats
from tessera.operators.rows import pick_greatest
from tessera.plans.star import FACT_COLUMNS, Star, delivery_runs
from tessera.sources.tables import LINEITEM_DDL, conform, read_table
from tessera.storage import Warehouse

LINE_KEYS = ["l_orderkey", "l_linenumber"]
OPERATIONS = {1: "insert", 2: "update", 3: "delete", 4: "merge"}


#: Order lines that a task sorts at once while versions are compared.
BUCKET_ROWS = 50_000


def bucket_count(rows: int, partitions: int) -> int:
    """The fewest buckets of at most ``BUCKET_ROWS`` rows that divide the shuffle partitions evenly.

    Rows shuffled by key then fill each bucket from few tasks, so small tables get few files.
    """
    return next((n for n in range(1, partitions) if partitions % n == 0 and rows <= n * BUCKET_ROWS), partitions)


class VersionedTable:
    """A table kept as one snapshot per version plus a history of changed rows.

    Everything is stored in buckets by key, so comparing versions, merging and
    reading the history back join and group by key without shuffling the table
    again.  Spark keeps buckets in its catalog: the table has a database of its own.
    ``rows`` is about how many rows are expected; without it, there is a bucket for
    each shuffle partition.
    """

    def __init__(self, wh: Warehouse, name: str, keys: list[str], rows: int | None = None):
        self.wh, self.name, self.keys = wh, name, keys
        self.version = 0
        self.operations: dict[int, str] = {}
        partitions = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = partitions if rows is None else bucket_count(rows, partitions)
        self.database = f"{name}_{uuid.uuid4().hex[:8]}"
        wh.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{wh.path(f'_catalog_{name}')}'")

    def snapshot(self, version: int | None = None) -> DataFrame:
        v = self.version if version is None else version
        return self.wh.spark.table(f"{self.database}.{self.name}_v{v}")

    def history(self) -> DataFrame:
        return self.wh.spark.table(f"{self.database}.{self.name}_history")

    def columns_as_of(self, version: int, columns: Sequence[str]) -> DataFrame:
        """The keys and ``columns`` of an earlier version, read from the history.

        A key has one change at most in each version, so no other column decides which is newest.
        """
        return as_of(self.history().select("version", "operation", *self.keys, *columns), self.keys, version)

    def store(self, rows: DataFrame, table: str, path: str | None = None) -> DataFrame:
        """Write ``rows`` beside the versions, in the same buckets, and return them as stored."""
        (rows.write.mode("overwrite").bucketBy(self.buckets, *self.keys)
         .option("path", self.wh.path(path or table)).saveAsTable(f"{self.database}.{table}"))
        return self.wh.spark.table(f"{self.database}.{table}")

    def commit(self, rows: DataFrame, operation: str, assigned: Sequence[str] | None = None) -> DataFrame:
        """Write ``rows`` as the next version and append its change rows to the history.

        ``assigned`` names the columns that the statement sets in rows of the last version
        (none for a delete), so that versions are compared in these alone; by default all are.

        History is kept per key, so the key must be unique in every version;
        one that repeats a key stays unpublished.  A large first version should come
        grouped or repartitioned by key, or every task writes a file for each bucket.
        """
        before = self.snapshot() if self.version else None
        v = self.version + 1
        after = self.store(rows, f"{self.name}_v{v}", f"{self.name}/version={v}")
        repeated = after.groupBy(*self.keys).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"{self.name} needs a unique key for its history; "
                             f"{repeated[0].asDict()} in version {v} ({operation})")
        if before is None:
            changes = diff_snapshots(None, after, self.keys, v)
        else:
            # The changed keys are stored first: a small table that later steps read cheaply.
            keys = self.store(changed_keys(before, after, self.keys, assigned), f"{self.name}_changed_keys_v{v}")
            found = [row["operation"] for row in keys.select("operation").distinct().collect()]
            changes = change_rows(before, after, self.keys, keys, v, found)
        (changes.write.mode("append").partitionBy("version").bucketBy(self.buckets, *self.keys)
         .option("path", self.wh.path(f"{self.name}_history")).saveAsTable(f"{self.database}.{self.name}_history"))
        self.version = v
        self.operations[v] = operation
        return after


def _lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "src_lineitem"), LINEITEM_DDL, ("load_batch",))


def lineitem_batch(spark: SparkSession, data_dir: str, batch: int) -> DataFrame:
    """One row for each order line of a load batch: the greatest, where rows of a line differ."""
    rows = _lineitem(spark, data_dir).filter(F.col("load_batch") == batch).drop("load_batch")
    return pick_greatest(rows, LINE_KEYS, [])


def lineitem_versions(spark: SparkSession, data_dir: str, name: str, upto: int = 4) -> VersionedTable:
    """Build versions 1..``upto`` of the order-line table."""
    table = VersionedTable(Warehouse.fresh(spark, name), "lineitem", LINE_KEYS, _lineitem(spark, data_dir).count())
    v = table.commit(lineitem_batch(spark, data_dir, 1), "insert")
    if upto >= 2:
        v = table.commit(dml.update(v, F.col("l_shipmode") == "MAIL",
                                    {"l_discount": F.lit(0).cast("decimal(18,2)")}), "update", ["l_discount"])
    if upto >= 3:
        v = table.commit(dml.delete(v, (F.col("l_returnflag") == "R") & (F.col("l_shipmode") == "AIR")),
                         "delete", [])
    if upto >= 4:
        table.commit(dml.merge(v, lineitem_batch(spark, data_dir, 2), LINE_KEYS, ["l_linestatus"], check_unique=False), "merge",
                     ["l_linestatus"])
    return table


def dml_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 2: discount set to 0.00 on MAIL lines; version 1 stays readable."""
    return lineitem_versions(spark, data_dir, "dml_update", 2).snapshot(2)


def dml_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 3: returned AIR lines deleted."""
    return lineitem_versions(spark, data_dir, "dml_delete", 3).snapshot(3)


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 4: re-delivered lines update their status; unmatched source lines are ignored."""
    return lineitem_versions(spark, data_dir, "merge_update", 4).snapshot(4)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 3 upserted with batch 2: matched lines take the new status, missing lines are inserted."""
    table = lineitem_versions(spark, data_dir, "merge_upsert", 3)
    source = table.store(lineitem_batch(spark, data_dir, 2), "redelivered")
    merged = dml.merge(table.snapshot(3), source, LINE_KEYS,
                       ["l_linestatus"], insert=True, check_unique=False)
    return table.commit(merged, "merge", ["l_linestatus"])


def history_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of versions 1 to 4 of the order-line table."""
    table = lineitem_versions(spark, data_dir, "history_record")
    h = table.history()
    return h.select(F.col("version").cast("int").alias("version"), "operation",
                    *[c for c in h.columns if c not in ("version", "operation")])


def history_as_of(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The order-line table as it was at an earlier version, read from the history."""
    table = lineitem_versions(spark, data_dir, "history_as_of")
    h = table.history()
    return as_of(h.select("version", "operation", *[c for c in h.columns if c not in ("version", "operation")]),
                 LINE_KEYS, version)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, updated and deleted per version."""
    table = lineitem_versions(spark, data_dir, "history_summary")
    return summarize_history(table.history(), table.operations)


def merge_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore ``l_discount`` from version 1 into the current table (matched rows only)."""
    table = lineitem_versions(spark, data_dir, "merge_restore", 4)
    v1 = table.columns_as_of(1, ["l_discount"])
    return table.commit(dml.merge(table.snapshot(), v1, LINE_KEYS, ["l_discount"], check_unique=False), "merge", ["l_discount"])


# ---------------------------------------------------------------- identity keys and typed inserts

def append_with_identity(wh: Warehouse, table: str, rows: DataFrame, column: str,
                         order_by: list) -> DataFrame:
    """Append ``rows`` with ids continuing after the stored maximum, in ``order_by`` order."""
    after = None
    if wh.exists(table):
        after = wh.table(table).agg(F.max(column)).first()[0]
    keyed = dml.with_identity(rows, column, order_by, after=after)
    keyed.write.mode("append").parquet(wh.path(table))
    return wh.table(table)


def identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate ``line_id`` 1..N for batch-1 order lines, ordered by order key then line number."""
    wh = Warehouse.fresh(spark, "identity_keys")
    rows = lineitem_batch(spark, data_dir, 1).select(*LINE_KEYS)
    return append_with_identity(wh, "lineitem_keys", rows, "line_id", LINE_KEYS)


SALE_TEXT_ORDER = ["source_file", "transaction_id", "updated_date", "customer_id", "product", "store",
                   "transaction_date", "sales_amount", "order_source", "payment_method", "order_state",
                   "created_date"]


def dml_insert(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Insert sale text into a typed table with a generated key, rejecting rows that do not cast.

    Deliveries are inserted in file order, a run at a time; each run's ids
    continue after the stored maximum.  Rejected rows go to ``sales_rejected``.
    """
    wh = Warehouse.fresh(spark, "dml_insert")
    feed = read_table(spark, data_dir, "sale_feed")
    cust, cust_failed = strict_integer_text("customer_id", "bigint")
    amount, amount_failed = strict_decimal_text("sales_amount", "double")
    day = parse_short_date("transaction_date")
    day_text = F.col("transaction_date")
    day_failed = day_text.isNotNull() & (day_text != "") & day.isNull()
    typed = feed.select(*SALE_TEXT_ORDER, cust.alias("_cust"), amount.alias("_amount"), day.alias("_day"),
                        (cust_failed | amount_failed | day_failed).alias("_rejected"))
    table = None
    for files in delivery_runs(feed, runs):
        batch = typed.filter(F.col("source_file").isin(files))
        batch.filter("_rejected").drop("_cust", "_amount", "_day", "_rejected") \
            .write.mode("append").parquet(wh.path("sales_rejected"))
        accepted = batch.filter(~F.col("_rejected"))
        table = append_with_identity(wh, "sales_keyed", accepted, "sale_key", SALE_TEXT_ORDER)
    return table.select("sale_key", "transaction_id", F.col("_cust").alias("customer_id"), "product", "store",
                        F.col("_day").alias("sale_date"), F.col("_amount").alias("sales_amount"),
                        "order_state", "updated_date", "source_file")


# ---------------------------------------------------------------- layout and statistics

def layout_zorder(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Rewrite the sales fact as ``files`` files along the Z-order of customer and product ids.

    The fact is a catalog table; the rewrite goes to a new folder and the
    table is then pointed at it in one catalog change, so readers of the table
    see the old layout or the new one, never a half-written folder.
    """
    star = Star(spark, data_dir, Warehouse.fresh(spark, "layout_zorder"))
    fact = star.fact_sale()
    database = f"layout_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{star.wh.path('_catalog')}'")
    star.fact_sale_lineage()
    spark.sql(f"CREATE TABLE {database}.fact_sale USING parquet LOCATION '{star.wh.path('fact_sale')}'")
    target = star.wh.path(f"fact_sale_zorder_{uuid.uuid4().hex[:8]}")
    zorder_write(spark.table(f"{database}.fact_sale"), ["customer_id", "product_id"], target, files)
    spark.sql(f"ALTER TABLE {database}.fact_sale SET LOCATION '{target}'")
    spark.sql(f"REFRESH TABLE {database}.fact_sale")
    return spark.table(f"{database}.fact_sale").select(*fact.columns)


def layout_bloom(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Write the fact with a bloom filter on the store key and read one store's sales through it.

    Without ``key``, the store with the most fact rows (ties: smallest key) is looked up.
    """
    star = Star(spark, data_dir, Warehouse.fresh(spark, "layout_bloom"))
    fact = star.fact_sale()
    target = star.wh.path("fact_sale_bloom")
    bloom_write(fact, ["store_business_key"], target)
    if key is None:
        top = (fact.groupBy("store_business_key").count()
               .orderBy(F.col("count").desc(), F.col("store_business_key").asc()).limit(1).collect())
        key = top[0][0] if top else None
    return spark.read.parquet(target).filter(F.col("store_business_key") == F.lit(key)).select(*FACT_COLUMNS)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-column statistics of the raw sale feed, stored beside it."""
    wh = Warehouse.fresh(spark, "column_statistics")
    return wh.save(text_column_stats(read_table(spark, data_dir, "sale_feed")), "sale_feed_statistics")


def column_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column statistics of the order lines with sketch-based distinct counts."""
    return approx_column_stats(read_table(spark, data_dir, "src_lineitem"))
