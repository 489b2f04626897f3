"""The order/customer Data Vault job.

Raw vault: every load batch of ``src_customer``, ``src_orders`` and
``src_lineitem`` is landed in its own run, in batch order, with the declared
column types and the run's time as ``load_ts``; each run then appends that
batch's staged rows to the hubs, the link and the satellites.  ``src_nation``
and ``src_region`` are landed whole in the first run, and the reference tables
are rebuilt on every run.  Batches already landed are skipped, so a rerun
resumes where the last one stopped.  Business vault and mart tables are then
rebuilt from the whole raw vault.

Per-run work is a distributed job over that batch's rows; the Spark driver only
loops over the (few) batch numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import hash_diff, hash_key
from tessera.operators import vault as V
from tessera.operators.quality import require_not_null
from tessera.operators.rows import pick_greatest
from tessera.sources.tables import (CUSTOMER_DDL, LINEITEM_DDL, NATION_DDL, ORDERS_DDL, REGION_DDL,
                                    conform, read_table, stream_path)
from tessera.storage import RunClock, Warehouse
from tessera.streaming.runs import fan_out, run_available

BATCH = "load_batch"


@dataclass
class Entity:
    source: str
    ddl: str
    raw: str
    stage: Callable[[DataFrame], DataFrame]
    targets: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    keep: tuple[str, ...] = (BATCH,)


ENTITIES = {
    "customer": Entity("src_customer", CUSTOMER_DDL, "raw_customer", V.stage_customer,
                       {"hub_customer": V.hub_customer, "sat_customer": V.sat_customer},
                       ("source_system", BATCH)),
    "orders": Entity("src_orders", ORDERS_DDL, "raw_orders", V.stage_orders,
                     {"hub_orders": V.hub_orders, "lnk_customer_orders": V.lnk_customer_orders,
                      "sat_orders": V.sat_orders}),
    "counter_orders": Entity("src_counter_orders", ORDERS_DDL, "raw_counter_orders", V.stage_orders),
    "lineitem": Entity("src_lineitem", LINEITEM_DDL, "raw_lineitem", V.stage_lineitem,
                       {"hub_lineitem": V.hub_lineitem, "sat_lineitem": V.sat_lineitem}),
}


class RawVault:
    """Lands load batches and appends hubs, links and satellites, one run per batch.

    Each source is read as a file stream with its declared schema.  A
    micro-batch may hold several load batches; they are landed one at a time,
    in batch order, each stamped with the time of its own run (shared by all
    sources of that batch).  Each micro-batch adds to a load batch under its own
    number, in the raw table and in every target.  One that was stopped halfway
    is replayed and replaces what it had written, rows of a load batch that
    arrive later are added, and a rerun with no new input changes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, wh: Warehouse | None = None,
                 clock: RunClock | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.wh = wh or Warehouse.fresh(spark, "vault")
        self.clock = clock or RunClock()
        self.run_times: dict[int, object] = {}

    def source(self, name: str) -> DataFrame:
        e = ENTITIES[name]
        return conform(read_table(self.spark, self.data_dir, e.source), e.ddl, e.keep)

    def source_stream(self, name: str) -> DataFrame:
        e = ENTITIES[name]
        schema = self.source(name).schema
        return self.spark.readStream.schema(schema).parquet(stream_path(self.data_dir, e.source))

    def landed_batches(self, raw: str) -> set[int]:
        if not self.wh.exists(raw):
            return set()
        return {r[0] for r in self.wh.table(raw).select(BATCH).distinct().collect()}

    def run_time(self, batch: int):
        """The time of the run landing ``batch``; later batches get later times."""
        if batch not in self.run_times:
            self.run_times[batch] = self.clock.tick()
        return self.run_times[batch]

    def land_batch(self, entity: str, rows: DataFrame, batch: int, targets: Sequence[str], arrival: int) -> None:
        e = ENTITIES[entity]
        stamped = rows.drop(BATCH).withColumn("load_ts", F.lit(self.run_time(batch)))
        staged = e.stage(self.wh.save_arrival(stamped, e.raw, BATCH, batch, arrival))
        writers = {t: (lambda df, t=t: self.wh.save_arrival(e.targets[t](df), t, BATCH, batch, arrival))
                   for t in targets if t in e.targets}
        if writers:
            fan_out(staged, writers)

    def land_micro_batch(self, entity: str, rows: DataFrame, targets: Sequence[str], arrival: int = 0) -> None:
        # One value per load batch in this micro-batch reaches the Spark driver.  Each
        # batch is then read again with a pushed-down filter on its number,
        # rather than caching the whole micro-batch.
        present = sorted(r[0] for r in rows.select(BATCH).distinct().collect() if r[0] is not None)
        for b in present:
            self.land_batch(entity, rows.filter(F.col(BATCH) == b), b, targets, arrival)

    def land_reference(self, batch: int) -> None:
        for name, ddl in (("nation", NATION_DDL), ("region", REGION_DDL)):
            rows = conform(read_table(self.spark, self.data_dir, f"src_{name}"), ddl)
            self.wh.save_partition(rows.withColumn("load_ts", F.lit(self.run_time(batch))), f"raw_{name}", BATCH, batch)

    def build_reference(self) -> None:
        """Rebuild ref_region and ref_nation from the landed sources, stamped with this run."""
        ts = F.lit(self.clock.tick())
        self.wh.save(V.ref_region(self.wh.table("raw_region").withColumn("load_ts", ts)), "ref_region")
        self.wh.save(V.ref_nation(self.wh.table("raw_nation").withColumn("load_ts", ts)), "ref_nation")

    def run(self, entities: Sequence[str] = ("customer", "orders", "lineitem"),
            targets: Sequence[str] | None = None, reference: bool = True) -> None:
        """One triggered run: land what has arrived for each source, then rebuild references."""
        if targets is None:
            targets = [t for e in entities for t in ENTITIES[e].targets]
        if reference:
            self.land_reference(1)
        for e in entities:
            run_available(self.source_stream(e),
                          lambda df, batch_id, e=e: self.land_micro_batch(e, df, targets, batch_id),
                          self.wh.path(f"_checkpoints/{ENTITIES[e].raw}"))
        if reference:
            self.build_reference()


# ---------------------------------------------------------------- business vault and mart

def build_business_vault(wh: Warehouse) -> DataFrame:
    """Rebuild sat_orders_bv from the whole order satellite."""
    return wh.save(V.sat_orders_bv(wh.table("sat_orders")), "sat_orders_bv")


def customer_dimension(wh: Warehouse) -> DataFrame:
    return V.dim_customer(wh.table("hub_customer"), wh.table("sat_customer"),
                          wh.table("ref_nation"), wh.table("ref_region"))


def orders_dimension(wh: Warehouse) -> DataFrame:
    return V.dim_orders(wh.table("hub_orders"), wh.table("sat_orders_bv"))


def build_mart(wh: Warehouse) -> DataFrame:
    """Rebuild fact_customer_orders from the whole vault (dimensions stay views)."""
    fact = V.fact_customer_orders(wh.table("lnk_customer_orders"), orders_dimension(wh),
                                  customer_dimension(wh), wh.table("ref_nation"), wh.table("ref_region"))
    return wh.save(fact, "fact_customer_orders")


# ---------------------------------------------------------------- jobs

def _raw(spark, data_dir, entities, targets=(), reference=False, name="vault") -> RawVault:
    rv = RawVault(spark, data_dir, Warehouse.fresh(spark, name))
    rv.run(entities, list(targets), reference=reference)
    return rv


STAGE_CUSTOMER_COLUMNS = ["sha1_hub_custkey", "hash_diff", "load_ts", "source", *V.CUSTOMER_COLUMNS]


def stage_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customer rows: hash key, fingerprint and load metadata per landed row."""
    rv = _raw(spark, data_dir, ["customer"], name="stage_customer")
    return V.stage_customer(rv.wh.table("raw_customer"))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order rows: order, customer and link hash keys, fingerprint, load metadata."""
    rv = _raw(spark, data_dir, ["orders"], name="stage_orders")
    return V.stage_orders(rv.wh.table("raw_orders"))


def stage_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order lines: line and order hash keys and load metadata."""
    rv = _raw(spark, data_dir, ["lineitem"], name="stage_lineitem")
    return V.stage_lineitem(rv.wh.table("raw_lineitem"))


def _target(spark, data_dir, entity, target, columns) -> DataFrame:
    rv = _raw(spark, data_dir, [entity], [target], name=target)
    return rv.wh.table(target).select(*columns)


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer hub appended per load batch, NULL keys dropped, no de-duplication."""
    return _target(spark, data_dir, "customer", "hub_customer",
                   ["sha1_hub_custkey", "c_custkey", "load_ts", "source"])


def hub_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order hub appended per load batch."""
    return _target(spark, data_dir, "orders", "hub_orders",
                   ["sha1_hub_orderkey", "o_orderkey", "load_ts", "source"])


def hub_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line hub appended per load batch."""
    return _target(spark, data_dir, "lineitem", "hub_lineitem",
                   ["sha1_hub_lineitem", "sha1_hub_orderkey", "l_linenumber", "load_ts", "source"])


def lnk_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-customer link appended per load batch."""
    return _target(spark, data_dir, "orders", "lnk_customer_orders",
                   ["sha1_lnk_customer_order_key", "sha1_hub_orderkey", "sha1_hub_custkey",
                    "load_ts", "source"])


def sat_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer satellite appended per load batch; rows with a NULL fingerprint are reported."""
    rv = _raw(spark, data_dir, ["customer"], ["sat_customer"], name="sat_customer")
    sat = rv.wh.table("sat_customer")
    rv.wh.save(sat.groupBy(BATCH).agg(F.count_if(F.col("hash_diff").isNull()).alias("null_hash_diff_rows"),
                                      F.count(F.lit(1)).alias("rows")), "sat_customer_null_hash_diff")
    return sat.select("sha1_hub_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
                      "c_mktsegment", "hash_diff", "load_ts", "source")


def sat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order satellite appended per load batch (fingerprint not stored)."""
    return _target(spark, data_dir, "orders", "sat_orders",
                   ["sha1_hub_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                    "o_orderpriority", "o_clerk", "o_shippriority", "load_ts", "source"])


def sat_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line satellite appended per load batch."""
    return _target(spark, data_dir, "lineitem", "sat_lineitem",
                   ["sha1_hub_lineitem", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
                    "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate",
                    "l_shipinstructs", "l_shipmode", "load_ts", "source"])


def ref_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region reference table, rebuilt on every run."""
    rv = _raw(spark, data_dir, [], reference=True, name="ref_region")
    return rv.wh.table("ref_region")


def ref_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nation reference table, rebuilt on every run."""
    rv = _raw(spark, data_dir, [], reference=True, name="ref_nation")
    return rv.wh.table("ref_nation")


def sat_orders_bv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-vault order satellite with the order priority tier."""
    rv = _raw(spark, data_dir, ["orders"], ["sat_orders"], name="sat_orders_bv")
    return build_business_vault(rv.wh)


def sat_customer_bv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-vault customer satellite with nation and region names."""
    rv = _raw(spark, data_dir, ["customer"], ["sat_customer"], reference=True, name="sat_customer_bv")
    bv = V.sat_customer_bv(rv.wh.table("sat_customer"), rv.wh.table("ref_nation"),
                           rv.wh.table("ref_region"))
    return rv.wh.save(bv, "sat_customer_bv")


def mart_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart customer dimension: hub and satellite rows of each key paired, with geography."""
    rv = _raw(spark, data_dir, ["customer"], ["hub_customer", "sat_customer"], reference=True,
              name="mart_dim_customer")
    return customer_dimension(rv.wh)


def mart_dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart order dimension: order hub joined to the business-vault order satellite."""
    rv = _raw(spark, data_dir, ["orders"], ["hub_orders", "sat_orders"], name="mart_dim_orders")
    build_business_vault(rv.wh)
    return orders_dimension(rv.wh)


def fact_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart fact of customer orders, rebuilt from the whole vault."""
    rv = _raw(spark, data_dir, ["customer", "orders"],
              ["hub_customer", "sat_customer", "hub_orders", "lnk_customer_orders", "sat_orders"],
              reference=True, name="fact_customer_orders")
    build_business_vault(rv.wh)
    return build_mart(rv.wh)


FULL_REFRESH_TABLES = ["raw_customer", "raw_orders", "raw_lineitem", "raw_nation", "raw_region",
                       "hub_customer", "hub_orders", "hub_lineitem", "lnk_customer_orders",
                       "sat_customer", "sat_orders", "sat_lineitem", "ref_region", "ref_nation",
                       "sat_orders_bv", "fact_customer_orders"]


def table_report(wh: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Rows and distinct non-NULL first-column values of each stored table."""
    parts = []
    for t in tables:
        df = wh.table(t)
        first = df.columns[0]
        parts.append(df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(F.col(first)).alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_vault(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> Warehouse:
    """The whole vault: raw vault streamed per batch, then business vault and mart."""
    rv = RawVault(spark, data_dir, wh or Warehouse.fresh(spark, "vault_full_refresh"))
    rv.run()
    build_business_vault(rv.wh)
    build_mart(rv.wh)
    return rv.wh


def vault_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole vault job and report what each of its sixteen tables holds."""
    return table_report(run_vault(spark, data_dir), FULL_REFRESH_TABLES)


def vault_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sources per load batch and report landed and NULL-key rows per table and batch."""
    rv = _raw(spark, data_dir, ["customer", "orders", "lineitem"], reference=True, name="vault_raw_ingest")
    parts = []
    for t in ("raw_customer", "raw_orders", "raw_lineitem", "raw_nation", "raw_region"):
        df = rv.wh.table(t)
        parts.append(df.groupBy(BATCH).agg(F.count(F.lit(1)).alias("landed_rows"),
                                           F.count_if(F.col(df.columns[0]).isNull()).alias("null_key_rows"))
                     .select(F.lit(t).alias("table_name"), F.col(BATCH).cast("int").alias(BATCH),
                             "landed_rows", "null_key_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vault_not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the staged columns that hubs, links and satellites declare NOT NULL."""
    rv = _raw(spark, data_dir, ["customer", "orders"], name="vault_not_null_audit")
    c = require_not_null(V.stage_customer(rv.wh.table("raw_customer")),
                         ["c_custkey", "sha1_hub_custkey", "hash_diff"], "stage_customer")
    o = require_not_null(V.stage_orders(rv.wh.table("raw_orders")),
                         ["o_orderkey", "o_custkey", "sha1_hub_orderkey", "sha1_hub_custkey",
                          "sha1_lnk_customer_order_key"], "stage_orders")
    return c.unionByName(o)


def vault_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer hub without duplicates: each batch inserts only keys not yet in the hub."""
    rv = _raw(spark, data_dir, ["customer"], name="vault_new_keys")
    wh = rv.wh
    cols = ["sha1_hub_custkey", "c_custkey", "first_load_batch", "load_ts", "source"]
    for b in sorted(rv.landed_batches("raw_customer")):
        staged = V.stage_customer(wh.table("raw_customer").filter(F.col(BATCH) == b)) \
            .withColumn("first_load_batch", F.lit(b).cast("int"))
        existing = wh.table("hub_customer_unique") if wh.exists("hub_customer_unique") else None
        wh.save_partition(V.new_keys(staged, existing, "sha1_hub_custkey", cols),
                          "hub_customer_unique", BATCH, b)
    return wh.table("hub_customer_unique").select(*cols)


CHANGED_ORDER = ["source_system", *V.CUSTOMER_COLUMNS]


def vault_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer satellite loaded with only rows whose fingerprint changed."""
    rv = _raw(spark, data_dir, ["customer"], name="vault_changed_rows")
    wh = rv.wh
    table = "sat_customer_changes"
    for b in sorted(rv.landed_batches("raw_customer")):
        raw = wh.table("raw_customer").filter((F.col(BATCH) == b) & F.col("c_custkey").isNotNull()) \
            .dropDuplicates([*V.CUSTOMER_COLUMNS, "source_system", BATCH])
        staged = (raw.withColumn("sha1_hub_custkey", hash_key("c_custkey"))
                  .withColumn("hash_diff", hash_diff(*V.CUSTOMER_DIFF))
                  .withColumn("source", F.lit(V.CUSTOMER_SOURCE)))
        latest = None
        if wh.exists(table):
            stored = wh.table(table)
            latest = pick_greatest(stored.select("sha1_hub_custkey", "hash_diff", BATCH, *CHANGED_ORDER),
                                   ["sha1_hub_custkey"], [F.col(BATCH), *[F.col(c) for c in CHANGED_ORDER]])
        kept = V.changed_rows(staged, latest, "sha1_hub_custkey", CHANGED_ORDER)
        wh.save_partition(kept.drop(BATCH), table, BATCH, b)
    return wh.table(table).select(
        "sha1_hub_custkey", "c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
        "c_mktsegment", "hash_diff", F.col(BATCH).cast("int").alias(BATCH), "load_ts", "source")


def customer_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of two source systems staged into one union, keys kept apart per source."""
    rv = _raw(spark, data_dir, ["customer"], name="customer_source_union")
    wh = rv.wh
    for b in sorted(rv.landed_batches("raw_customer")):
        raw = wh.table("raw_customer").filter(F.col(BATCH) == b)
        a = V.stage_customer(raw.filter(F.col("source_system") == "SYS-A"), "Customer Source A")
        bb = V.stage_customer(raw.filter(F.col("source_system") == "SYS-B"), "Customer Source B",
                              key_suffix="B")
        union = a.unionByName(bb).distinct()
        wh.save_partition(union, "stage_customer_union", BATCH, b)
        staged = wh.table("stage_customer_union").filter(F.col(BATCH) == b)
        wh.save_partition(V.hub_customer(staged), "hub_customer_union", BATCH, b)
        wh.save_partition(V.sat_customer(staged), "sat_customer_union", BATCH, b)
    return wh.table("stage_customer_union").select(*STAGE_CUSTOMER_COLUMNS)


def customer_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer number, the hub key each source system gives it."""
    src = read_table(spark, data_dir, "src_customer").filter(F.col("c_custkey").isNotNull())
    per = src.groupBy("c_custkey").agg(
        F.bool_or(F.col("source_system") == "SYS-A").alias("_a"),
        F.bool_or(F.col("source_system") == "SYS-B").alias("_b"))
    return per.select(
        "c_custkey",
        F.when(F.col("_a"), hash_key("c_custkey")).alias("key_a"),
        F.when(F.col("_b"), hash_key("c_custkey", suffix="B")).alias("key_b"),
        (F.coalesce(F.col("_a"), F.lit(False)) & F.coalesce(F.col("_b"), F.lit(False))).alias("in_both"))


def link_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order-customer pairs sharing one link hash key (no separator between keys)."""
    pairs = read_table(spark, data_dir, "src_orders").select("o_orderkey", "o_custkey").distinct() \
        .withColumn("sha1_lnk_customer_order_key", hash_key("o_orderkey", "o_custkey"))
    shared = pairs.groupBy("sha1_lnk_customer_order_key").agg(F.count(F.lit(1)).alias("pair_count")) \
        .filter(F.col("pair_count") > 1)
    hit = pairs.join(shared, "sha1_lnk_customer_order_key")
    return hit.groupBy("sha1_lnk_customer_order_key", "pair_count").agg(
        F.array_sort(F.collect_list(F.struct("o_orderkey", "o_custkey"))).alias("_p"),
        F.count_distinct(hash_key("o_orderkey", "o_custkey", sep="|")).alias("_safe")
    ).select("sha1_lnk_customer_order_key", "pair_count",
             F.transform("_p", lambda p: F.concat_ws("|", p["o_orderkey"].cast("string"),
                                                    p["o_custkey"].cast("string"))).alias("pairs"),
             (F.col("_safe") == F.col("pair_count")).alias("safe_keys_distinct"))


def mart_dim_customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with one row per customer: the newest landed row with geography."""
    rv = _raw(spark, data_dir, ["customer"], reference=True, name="mart_dim_customer_current")
    raw = rv.wh.table("raw_customer").filter(F.col("c_custkey").isNotNull())
    newest = pick_greatest(raw, ["c_custkey"], [F.col(BATCH), F.col("source_system"),
                                               *[F.col(c) for c in V.CUSTOMER_COLUMNS]])
    dim = newest.select(hash_key("c_custkey").alias("dim_customer_key"), "c_custkey", "c_name",
                        "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_nationkey",
                        F.col("load_ts").alias("c_effective_ts"))
    return V.with_geography(dim, rv.wh.table("ref_nation"), rv.wh.table("ref_region")).select(
        "dim_customer_key", "c_custkey", "c_name", "c_address", "c_phone", "c_acctbal",
        "c_mktsegment", "c_nationkey", "c_effective_ts", "nation_name", "region_name")


def vault_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: its newest landed state with the priority tier.

    The order counterpart of :func:`mart_dim_customer_current`: instead of
    pairing every hub row with every satellite row, pick the row of the
    greatest load batch (then the greatest whole row) per order key.
    """
    rv = _raw(spark, data_dir, ["orders"], name="vault_orders_current")
    raw = rv.wh.table("raw_orders").filter(F.col("o_orderkey").isNotNull())
    newest = pick_greatest(raw, ["o_orderkey"], [F.col(BATCH), *[F.col(c) for c in V.ORDER_COLUMNS]])
    return newest.select(hash_key("o_orderkey").alias("dim_order_key"), "o_orderkey", "o_custkey",
                         "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority",
                         V.priority_tier(F.col("o_orderpriority"), F.col("o_totalprice")).alias("order_priority_tier"),
                         F.col(BATCH).cast("int").alias("load_batch"), F.col("load_ts").alias("o_effective_ts"))
