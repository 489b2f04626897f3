"""The retail star job: bronze, silver, SCD2 dimensions, sales fact and roll-ups.

Bronze keeps every delivered row; the sale feed is typed there, with values
that fail their type recorded in ``_rescued_data``.  Silver applies the
expectations (NULL counts as a violation).  Dimensions are SCD type 2 over all
change rows; the fact resolves each clean sale against the *current*
dimension rows, and sales that match nothing are dropped (and can be listed by
:func:`sale_orphan_audit`).  Dimensions are written before the fact reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import delivery_date, parse_calendar_date, parse_short_date
from tessera.functions.sums import exact_sum
from tessera.functions.text import rescued_json, strict_decimal_text, strict_integer_text
from tessera.operators.quality import (check_violations, clamp, expect, expectation_metrics,
                                       failed_rules, pk_violations, quarantine, violates)
from tessera.operators.scd import as_of, current, late_changes, scd1, scd2, upsert_latest
from tessera.sources.tables import read_table
from tessera.storage import Warehouse, run_concurrently

SALE_COLUMNS = ["transaction_id", "customer_id", "product", "store", "transaction_date",
                "sales_amount", "order_source", "payment_method", "order_state", "created_date",
                "updated_date", "source_file"]
FACT_COLUMNS = ["transaction_id", "date_id", "customer_id", "product_id", "store_id",
                "store_business_key", "sales_amount"]
FEEDS = {"customer": "customer_feed", "sale": "sale_feed", "product": "product_feed",
         "store": "store_feed", "calendar": "calendar_feed"}



def silver_sale_rules() -> list[tuple[str, Column]]:
    """Expectations a bronze sale must meet to reach silver, in rule order."""
    return [("valid_transaction_id", F.col("transaction_id").isNotNull()),
            ("valid_store", F.col("store").isNotNull()),
            ("no_rescued_data", F.col("_rescued_data").isNull())]


def sale_rules() -> list[tuple[str, Column]]:
    """The silver expectations plus a positive amount, as monitored on every load."""
    return [*silver_sale_rules(), ("positive_amount", F.col("sales_amount") > 0)]


def type_sales(feed: DataFrame) -> DataFrame:
    """Bronze typing of sale text: ``customer_id`` INT, ``sales_amount`` DOUBLE, ``_rescued_data``."""
    cust, cust_failed = strict_integer_text("customer_id", "int")
    amount, amount_failed = strict_decimal_text("sales_amount", "double")
    rescued = rescued_json([("customer_id", cust_failed, F.col("customer_id")),
                            ("sales_amount", amount_failed, F.col("sales_amount"))])
    return feed.select(*[
        cust.alias(c) if c == "customer_id" else amount.alias(c) if c == "sales_amount" else F.col(c)
        for c in SALE_COLUMNS], rescued.alias("_rescued_data"))


def silver_sales(bronze: DataFrame) -> DataFrame:
    return expect(bronze, silver_sale_rules(), "drop").drop("_rescued_data")


def date_dimension(silver_date: DataFrame) -> DataFrame:
    return silver_date.drop("source_file").distinct()


def customer_dimension(silver_customer: DataFrame) -> DataFrame:
    return scd2(silver_customer, ["customer_id"], "updated_date", ["source_file", "email"], ["source_file"])


def product_dimension(silver_product: DataFrame) -> DataFrame:
    return scd2(silver_product, ["product_id"], "updated_date", ["source_file", "sku"], ["source_file"])


def store_dimension(silver_store: DataFrame) -> DataFrame:
    return scd2(silver_store, ["store_id"], "updated_date", ["source_file", "name"], ["source_file"])


def resolve_sales(sales: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                  dim_product: DataFrame, dim_store: DataFrame,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Join clean sales to the date and to current customer, product and store rows.

    Dates match as days (sale ``M/d/yy`` text against calendar ``M/d/yyyy``);
    customers by id, products by exact SKU, stores by exact business key.
    Adaptive execution chooses each join from measured bytes, and splits a hot
    customer's partition if both sides are shuffled.
    """
    dates = dim_date.select("date_id", parse_calendar_date("date").alias("_day"))
    customers = current(dim_customer).select(F.col("customer_id").alias("_cid"))
    products = current(dim_product).select("product_id", F.col("sku").alias("_sku"))
    stores = current(dim_store).select("store_id", F.col("business_key").alias("_bk"))
    s = sales.withColumn("_day", parse_short_date("transaction_date")) \
        .withColumn("customer_id", F.col("customer_id").cast("bigint"))
    return (s.join(dates, "_day")
             .join(customers, F.col("customer_id") == F.col("_cid"), "left_semi")
             .join(products, F.col("product") == F.col("_sku"))
             .join(stores, F.col("store") == F.col("_bk"))
             .select("transaction_id", "date_id", "customer_id", "product_id", "store_id",
                     F.col("_bk").alias("store_business_key"), "sales_amount", *keep))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Sum per day, customer, product and store; drops NULL dates and NULL sums."""
    keys = ["date_id", "customer_id", "product_id", "store_id", "store_business_key"]
    return (fact.groupBy(*keys).agg(exact_sum("sales_amount").alias("sales_amount"))
            .filter(F.col("date_id").isNotNull() & F.col("sales_amount").isNotNull()))


def daily_store_sales(fact: DataFrame) -> DataFrame:
    """Sum per day and store; drops NULL dates but keeps NULL sums."""
    keys = ["date_id", "store_id", "store_business_key"]
    return (fact.groupBy(*keys).agg(exact_sum("sales_amount").alias("sales_amount"))
            .filter(F.col("date_id").isNotNull()))


class Star:
    """One run of the star job over a data folder, writing into a warehouse.

    Each step writes its table once and later steps read the stored table, so
    lineage stays short and dimensions exist before the fact reads them.
    Layers that are plain filters or copies of a feed (bronze copies, the
    silver customer, product, store and calendar rows) stay lazy views unless
    ``write_all`` is set or the caller asks for that table itself.
    """

    VIEWS = {"bronze_customer", "bronze_product", "bronze_store", "bronze_date", "bronze_sale",
             "silver_customer", "silver_product", "silver_store", "silver_date"}

    def __init__(self, spark: SparkSession, data_dir: str, wh: Warehouse | None = None,
                 write_all: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.wh = wh or Warehouse.fresh(spark, "star")
        self.write_all = write_all
        self._built: dict[str, DataFrame] = {}

    def feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, FEEDS[name])

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._built:
            lazy = name in self.VIEWS and not self.write_all
            self._built[name] = build() if lazy else self.wh.save(build(), name)
        return self._built[name]

    def stored(self, name: str) -> DataFrame:
        """The named layer, written as a table even if it is normally a view."""
        df = getattr(self, name)()
        if name in self.VIEWS and not self.write_all:
            df = self.wh.save(df, name)
            self._built[name] = df
        return df

    # bronze
    def bronze_sale(self) -> DataFrame:
        return self._once("bronze_sale", lambda: type_sales(self.feed("sale")))

    def bronze(self, name: str) -> DataFrame:
        if name == "sale":
            return self.bronze_sale()
        return self._once(f"bronze_{'date' if name == 'calendar' else name}", lambda: self.feed(name))

    # silver
    def silver_sale(self) -> DataFrame:
        return self._once("silver_sale", lambda: silver_sales(self.bronze_sale()))

    def silver_customer(self) -> DataFrame:
        return self._once("silver_customer",
                          lambda: self.bronze("customer").filter(F.col("customer_id").isNotNull()))

    def silver_product(self) -> DataFrame:
        return self._once("silver_product",
                          lambda: self.bronze("product").filter(F.col("product_id").isNotNull()))

    def silver_store(self) -> DataFrame:
        return self._once("silver_store",
                          lambda: self.bronze("store").filter(F.col("business_key").isNotNull()))

    def silver_date(self) -> DataFrame:
        return self._once("silver_date",
                          lambda: self.bronze("calendar").filter(F.col("date_id").isNotNull()))

    # gold dimensions
    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: date_dimension(self.silver_date()))

    def dim_customer(self) -> DataFrame:
        return self._once("dim_customer", lambda: customer_dimension(self.silver_customer()))

    def dim_product(self) -> DataFrame:
        return self._once("dim_product", lambda: product_dimension(self.silver_product()))

    def dim_store(self) -> DataFrame:
        return self._once("dim_store", lambda: store_dimension(self.silver_store()))

    def dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The four dimensions, built concurrently (they are independent) and stored."""
        return tuple(run_concurrently([self.dim_date, self.dim_customer, self.dim_product, self.dim_store]))

    # facts
    def fact_sale_lineage(self) -> DataFrame:
        """The stored sales fact, with each row's delivery file kept for audits and checked loads."""
        return self._once("fact_sale", lambda: resolve_sales(self.silver_sale(), *self.dimensions(),
                                                             keep=["source_file"]))

    def fact_sale(self) -> DataFrame:
        """The sales fact's columns (the table is written once, with its lineage column)."""
        return self.fact_sale_lineage().select(*FACT_COLUMNS)

    def fact_daily_sale(self) -> DataFrame:
        return self._once("fact_daily_sale", lambda: daily_sales(self.fact_sale()))

    def fact_daily_store_sale(self) -> DataFrame:
        return self._once("fact_daily_store_sale", lambda: daily_store_sales(self.fact_sale()))

    def run_all(self) -> None:
        """Every layer in dependency order; tables within a layer are written concurrently."""
        run_concurrently([lambda n=n: self.bronze(n) for n in ("customer", "sale", "product", "store", "calendar")])
        run_concurrently([self.silver_sale, self.silver_customer, self.silver_product, self.silver_store,
                          self.silver_date])
        self.dimensions()
        self.fact_sale()
        run_concurrently([self.fact_daily_sale, self.fact_daily_store_sale])


def _star(spark, data_dir, name, write_all: bool = False) -> Star:
    return Star(spark, data_dir, Warehouse.fresh(spark, name), write_all)


# ---------------------------------------------------------------- jobs: layers

def bronze_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze sales with rescued values and each row's delivery file."""
    return _star(spark, data_dir, "bronze_sale").stored("bronze_sale")


def silver_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales: a transaction id, a store and nothing rescued (dropped rows counted per rule)."""
    star = _star(spark, data_dir, "silver_sale")
    star.wh.save(expectation_metrics(star.bronze_sale(), silver_sale_rules()), "silver_sale_drops")
    return star.silver_sale()


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer feed rows that carry a customer id."""
    return _star(spark, data_dir, "silver_customer").stored("silver_customer")


def silver_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product feed rows that carry a product id."""
    return _star(spark, data_dir, "silver_product").stored("silver_product")


def silver_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store feed rows that carry a business key."""
    return _star(spark, data_dir, "silver_store").stored("silver_store")


def silver_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows that carry a date id."""
    return _star(spark, data_dir, "silver_date").stored("silver_date")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: distinct clean calendar rows."""
    return _star(spark, data_dir, "dim_date").dim_date()


def _scd2_report(star: Star, silver: DataFrame, dim_name: str, keys: list[str], tie: list[str]) -> None:
    """Record rows skipped for a NULL key or sequence and key/sequence ties broken."""
    seq = "updated_date"
    skipped = F.lit(False)
    for k in [*keys, seq]:
        skipped = skipped | F.col(k).isNull()
    valid = silver.filter(~skipped)
    ties = (valid.drop("source_file").distinct().groupBy(*keys, seq).count()
            .filter(F.col("count") > 1).count())
    report = silver.agg(F.count_if(skipped).alias("skipped_rows")) \
        .withColumn("ties_resolved", F.lit(ties).cast("bigint")) \
        .withColumn("tie_breakers", F.lit(", ".join(tie)))
    star.wh.save(report, f"{dim_name}_load_report")


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension, SCD type 2 by customer id ordered by updated date."""
    star = _star(spark, data_dir, "dim_customer")
    _scd2_report(star, star.silver_customer(), "dim_customer", ["customer_id"], ["source_file", "email"])
    return star.dim_customer()


def dim_product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension, SCD type 2 by product id; SKUs may change between versions."""
    return _star(spark, data_dir, "dim_product").dim_product()


def dim_store_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension, SCD type 2 by store id."""
    return _star(spark, data_dir, "dim_store").dim_store()


def fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact against current dimension rows; drops per dimension are reported."""
    star = _star(spark, data_dir, "fact_sale")
    fact = star.fact_sale()
    star.wh.save(orphan_flags(star).groupBy().agg(
        *[F.count_if(F.col(c)).alias(c) for c in ("no_date", "no_customer", "no_product", "no_store")]),
        "fact_sale_drops")
    return fact


def fact_daily_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per date, customer, product and store."""
    return _star(spark, data_dir, "fact_daily_sale").fact_daily_sale()


def fact_daily_store_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per store; a NULL sum is kept."""
    return _star(spark, data_dir, "fact_daily_store_sale").fact_daily_store_sale()


STAR_TABLES = ["bronze_sale", "bronze_customer", "bronze_product", "bronze_store", "bronze_date",
               "silver_sale", "silver_customer", "silver_product", "silver_store", "silver_date",
               "dim_date", "dim_customer", "dim_product", "dim_store", "fact_sale",
               "fact_daily_sale", "fact_daily_store_sale"]


def star_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole star job in one run and report each written table."""
    star = _star(spark, data_dir, "star_full_refresh", write_all=True)
    star.run_all()
    parts = []
    for t in STAR_TABLES:
        df = star.wh.table(t)
        cur = (F.count_if(F.col("__END_AT").isNull()) if t in ("dim_customer", "dim_product", "dim_store")
               else F.lit(None)).cast("bigint")
        amt = (exact_sum("sales_amount") if t.startswith("fact_") else F.lit(None)).cast("double")
        parts.append(df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            cur.alias("current_rows"), amt.alias("amount_sum")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with dimension attributes, prefixed so names do not clash."""
    star = _star(spark, data_dir, "star_join_report")
    fact = star.fact_sale()
    d = star.dim_date().select("date_id", "date", "month_name")
    c = current(star.dim_customer()).select("customer_id", F.col("name").alias("customer_name"),
                                            F.col("email").alias("customer_email"))
    p = current(star.dim_product()).select("product_id", F.col("sku").alias("product_sku"),
                                           F.col("name").alias("product_name"))
    s = current(star.dim_store()).select("store_id", F.col("name").alias("store_name"),
                                         F.col("city").alias("store_city"))
    return (fact.join(d, "date_id").join(c, "customer_id")
            .join(p, "product_id").join(s, "store_id")
            .select("transaction_id", "date_id", "date", "month_name", "customer_id", "customer_name",
                    "customer_email", "product_id", "product_sku", "product_name", "store_id",
                    "store_name", "store_city", "sales_amount"))


# ---------------------------------------------------------------- jobs: audits

def orphan_flags(star: Star) -> DataFrame:
    """Every clean sale with one flag per dimension it fails to match."""
    s = star.silver_sale().withColumn("_day", parse_short_date("transaction_date"))
    dim_date, dim_customer, dim_product, dim_store = star.dimensions()
    days = (dim_date.select(parse_calendar_date("date").alias("_day"))
            .filter(F.col("_day").isNotNull()).distinct().withColumn("_hd", F.lit(True)))
    custs = current(dim_customer).select(F.col("customer_id").alias("_cid")).distinct().withColumn("_hc", F.lit(True))
    prods = current(dim_product).select(F.col("sku").alias("_sku")).distinct().withColumn("_hp", F.lit(True))
    stores = current(dim_store).select(F.col("business_key").alias("_bk")).distinct().withColumn("_hs", F.lit(True))
    j = (s.join(days, "_day", "left")
          .join(custs, F.col("customer_id").cast("bigint") == F.col("_cid"), "left")
          .join(prods, F.col("product") == F.col("_sku"), "left")
          .join(stores, F.col("store") == F.col("_bk"), "left"))
    return j.select("transaction_id", "source_file",
                    F.col("_hd").isNull().alias("no_date"), F.col("_hc").isNull().alias("no_customer"),
                    F.col("_hp").isNull().alias("no_product"), F.col("_hs").isNull().alias("no_store"))


def sale_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales the fact join drops, flagged by the dimension each fails to match."""
    flags = orphan_flags(_star(spark, data_dir, "sale_orphan_audit"))
    return flags.filter(F.col("no_date") | F.col("no_customer") | F.col("no_product") | F.col("no_store"))


def check_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would block adding each CHECK constraint to the star tables."""
    star = _star(spark, data_dir, "check_constraint_audit")
    stores = check_violations(star.dim_store(), [
        ("valid_store_id", (F.col("store_id") > 0) & (F.col("store_id") < 9999))], "dim_store")
    facts = check_violations(star.fact_sale(), [("positive_amount", F.col("sales_amount") > 0)], "fact_sale")
    return stores.unionByName(facts)


def checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fact rows per delivery only when every row passes ``sales_amount > 0`` (NULL passes)."""
    star = _star(spark, data_dir, "checked_append")
    fact = star.fact_sale_lineage()
    per_delivery = fact.groupBy("source_file").agg(
        F.count_if(F.coalesce(~(F.col("sales_amount") > 0), F.lit(False))).alias("violating_rows"),
        F.count(F.lit(1)).alias("rows"))
    star.wh.save(per_delivery.filter(F.col("violating_rows") > 0)
                 .withColumn("constraint_name", F.lit("positive_amount")), "fact_sale_rejected_deliveries")
    accepted = per_delivery.filter(F.col("violating_rows") == 0).select("source_file")
    rows = fact.join(accepted, "source_file", "left_semi").select(*FACT_COLUMNS, "source_file")
    path = star.wh.path("fact_sale_checked")
    rows.repartition("source_file").write.mode("append").partitionBy("source_file").parquet(path)
    # Every delivery may have been refused, so the schema can't come from files.
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def amount_clamp(spark: SparkSession, data_dir: str, lo: float = 1.0, hi: float = 500.0) -> DataFrame:
    """Clean sales with amounts moved into ``[lo, hi]``; ``clamped`` marks changed values."""
    s = _star(spark, data_dir, "amount_clamp").silver_sale()
    fixed = clamp("sales_amount", lo, hi)
    return s.select("transaction_id", "source_file", fixed.alias("sales_amount"),
                    F.coalesce(fixed != F.col("sales_amount"), F.lit(False)).alias("clamped"))


def sale_expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze sale tagged with the expectations it violates; counts are recorded."""
    star = _star(spark, data_dir, "sale_expect_warn")
    bronze = star.bronze_sale()
    star.wh.save(expectation_metrics(bronze, sale_rules()), "sale_expectation_counts")
    return bronze.select("transaction_id", "source_file", "sales_amount",
                         failed_rules(sale_rules()).alias("failed_rules"))


class ExpectationsFailed(Exception):
    """Deliveries were refused.  ``report`` has every delivery's status."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def load_or_fail(star: Star) -> DataFrame:
    """Load sale deliveries, and raise :class:`ExpectationsFailed` if any had to be refused.

    Each delivery is validated whole before anything is written.  One that
    breaks an expectation is not written and does not keep others from being
    loaded; its failed rules are kept in ``sale_load_errors``.  The error comes
    last and names the failed rules with their rows.
    """
    bronze = star.bronze_sale()
    any_bad = F.lit(False)
    for _, p in silver_sale_rules():
        any_bad = any_bad | violates(p)
    per = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_bad).alias("violating_rows"),
        *[F.count_if(violates(p)).alias(n) for n, p in silver_sale_rules()])
    per = star.wh.save(per, "sale_delivery_checks")
    errors = per.filter(F.col("violating_rows") > 0).select(
        "source_file", F.concat(F.lit("expectations failed in "), F.col("source_file"), F.lit(": "),
                                F.concat_ws(", ", F.array_compact(F.array(*[
                                    F.when(F.col(n) > 0, F.concat(F.lit(n), F.lit(" ("), F.col(n).cast("string"),
                                                                   F.lit(" rows)")))
                                    for n, _ in silver_sale_rules()])))).alias("error"))
    star.wh.save(errors, "sale_load_errors")
    passed = per.filter(F.col("violating_rows") == 0).select("source_file")
    bronze.join(passed, "source_file", "left_semi").repartition("source_file").write.mode("overwrite") \
        .partitionBy("source_file").parquet(star.wh.path("bronze_sale_checked"))
    report = per.select("source_file", "rows", "violating_rows",
                        F.when(F.col("violating_rows") > 0, F.lit("failed")).otherwise(F.lit("written"))
                        .alias("status"))
    totals = per.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n, _ in silver_sale_rules()]).first().asDict()
    failed = [f"{n} ({rows} rows)" for n, rows in totals.items() if rows]
    if failed:
        raise ExpectationsFailed(f"sale deliveries refused: {', '.join(failed)}", report)
    return report


def sale_expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries under a fail policy and report which were written and which refused."""
    try:
        return load_or_fail(_star(spark, data_dir, "sale_expect_fail"))
    except ExpectationsFailed as refused:
        return refused.report


def sale_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad sales go to a quarantine table with their reasons; good ones become silver."""
    star = _star(spark, data_dir, "sale_quarantine")
    good, bad = quarantine(star.bronze_sale(), silver_sale_rules())
    star.wh.save(good.drop("_rescued_data"), "silver_sale")
    q = star.wh.save(bad, "sale_quarantine")
    return q.select("transaction_id", "customer_id", "store", "sales_amount", "source_file",
                    "_rescued_data", "failed_rules")


def sale_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per delivery and expectation rule."""
    bronze = _star(spark, data_dir, "sale_expectation_metrics").bronze_sale()
    return expectation_metrics(bronze, sale_rules(), ["source_file"])


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and duplicate natural keys, and exact repeats, in each raw feed."""
    keys = {
        "customer_feed": ["customer_id", "updated_date"], "sale_feed": ["transaction_id", "updated_date"],
        "product_feed": ["product_id", "updated_date"], "store_feed": ["store_id", "updated_date"],
        "calendar_feed": ["date_id"], "src_customer": ["c_custkey", "load_batch", "source_system"],
        "src_orders": ["o_orderkey", "load_batch"],
        "src_lineitem": ["l_orderkey", "l_linenumber", "load_batch"],
    }
    out = None
    for t, k in keys.items():
        part = pk_violations(read_table(spark, data_dir, t), k, t)
        out = part if out is None else out.unionByName(part)
    return out


def delivery_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct whole rows per delivery file of each retail feed."""
    out = None
    for feed, table in FEEDS.items():
        df = read_table(spark, data_dir, table)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = per_row.groupBy("source_file").agg(
            F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")) \
            .select(F.lit(feed).alias("feed"), "source_file",
                    delivery_date("source_file").alias("delivery_date"), "row_count", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def sale_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale date text, parsed as ``M/d/yy``, and whether the calendar has it."""
    sales = read_table(spark, data_dir, "sale_feed")
    days = (read_table(spark, data_dir, "calendar_feed").select(parse_calendar_date("date").alias("_day"))
            .filter(F.col("_day").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    per_text = sales.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("sale_rows")) \
        .withColumn("sale_date", parse_short_date("transaction_date"))
    return (per_text.join(days, F.col("sale_date") == F.col("_day"), "left")
            .select("transaction_date", "sale_date", F.col("_hit").isNotNull().alias("in_calendar"),
                    "sale_rows"))


# ---------------------------------------------------------------- jobs: change capture

def scd1_customer_latest(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """SCD type 1 customers: deliveries upserted by customer id, newest version wins."""
    star = _star(spark, data_dir, "scd1_customer_latest")
    feed = star.feed("customer").filter(F.col("customer_id").isNotNull() & F.col("updated_date").isNotNull())
    order = [F.col("updated_date"), F.col("source_file"), F.col("email")]
    table = None
    for i, files in enumerate(delivery_runs(feed, runs)):
        delivery = feed.filter(F.col("source_file").isin(files))
        table = star.wh.save(upsert_latest(table, delivery, ["customer_id"], order), f"customer_scd1_v{i + 1}")
    return table if table is not None else scd1(feed, ["customer_id"], "updated_date", ["source_file", "email"])


def delivery_runs(df: DataFrame, runs: int, column: str = "source_file") -> list[list[str]]:
    """Delivery file names in order, split into ``runs`` consecutive groups.

    Only the distinct names reach the driver: one per delivery, not per row.
    """
    names = sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
    if not names:
        return []
    size = -(-len(names) // max(1, runs))
    return [names[i:i + size] for i in range(0, len(names), size)]


def dim_customer_as_of(spark: SparkSession, data_dir: str,
                       instant: str = "2024-07-01T00:00:00+00:00") -> DataFrame:
    """Customer versions valid at an instant (ISO-8601 text with its offset)."""
    dim = _star(spark, data_dir, "dim_customer_as_of").dim_customer()
    t = F.to_timestamp(F.lit(instant))
    return as_of(dim, t).select("customer_id", "name", "email", "address", "__START_AT", "__END_AT")


def fact_sale_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales joined to the customer and product versions valid on the sale day.

    The interval condition is evaluated on distinct (customer, day) and
    (product, day) pairs rather than on every sale, so a hot customer's sales
    are not multiplied by its versions; sales then take their version by an
    equi-join on the pair.
    """
    star = _star(spark, data_dir, "fact_sale_point_in_time")
    dim_date, dim_customer, dim_product, dim_store = star.dimensions()
    s = (star.silver_sale().withColumn("_day", parse_short_date("transaction_date"))
         .withColumn("customer_id", F.col("customer_id").cast("bigint")))
    # The last microsecond of the sale day in UTC, whatever the session time zone.
    s = s.withColumn("_t", F.make_timestamp(F.year("_day"), F.month("_day"), F.dayofmonth("_day"), F.lit(23),
                                            F.lit(59), F.lit(59.999999).cast("decimal(8,6)"), F.lit("UTC")))
    dates = dim_date.select("date_id", parse_calendar_date("date").alias("_day"))
    cust = dim_customer.select(F.col("customer_id").alias("_cid"), F.col("__START_AT").alias("_cs"),
                               F.col("__END_AT").alias("_ce"))
    prod = dim_product.select("product_id", F.col("sku").alias("_sku"), F.col("__START_AT").alias("_ps"), F.col("__END_AT").alias("_pe"))
    stores = current(dim_store).select("store_id", F.col("business_key").alias("_bk"))
    valid_c = (F.col("_cs") <= F.col("_t")) & (F.col("_ce").isNull() | (F.col("_ce") > F.col("_t")))
    valid_p = (F.col("_ps") <= F.col("_t")) & (F.col("_pe").isNull() | (F.col("_pe") > F.col("_t")))
    customer_at = (s.select("customer_id", "_t").distinct()
                   .join(cust, (F.col("customer_id") == F.col("_cid")) & valid_c)
                   .select("customer_id", "_t", "_cs"))
    product_at = (s.select("product", "_t").distinct()
                  .join(prod, (F.col("product") == F.col("_sku")) & valid_p)
                  .select("product", "_t", "product_id", "_ps"))
    return (s.join(dates, "_day")
             .join(customer_at, ["customer_id", "_t"])
             .join(product_at, ["product", "_t"])
             .join(stores, F.col("store") == F.col("_bk"))
             .select("transaction_id", "date_id", "customer_id", F.col("_cs").alias("customer_version_start"),
                     "product_id", F.col("_ps").alias("product_version_start"), "store_id",
                     F.col("_bk").alias("store_business_key"), "sales_amount"))


def customer_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer changes delivered after a newer change of the same customer."""
    feed = read_table(spark, data_dir, "customer_feed")
    return late_changes(feed, ["customer_id"], "updated_date", "source_file",
                        delivery_date("source_file")).select(
        "customer_id", "updated_date", "source_file", "newer_updated_date",
        F.col("delay_days").cast("int").alias("delay_days"))


def sale_upsert_latest(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Sales merged per delivery by transaction id; a re-delivered sale replaces its older state."""
    star = _star(spark, data_dir, "sale_upsert_latest")
    silver = star.silver_sale()
    order = [F.coalesce(parse_short_date("updated_date"), F.lit("0001-01-01").cast("date")),
             F.col("source_file"), F.col("order_state")]
    table = None
    for i, files in enumerate(delivery_runs(silver, runs)):
        delivery = silver.filter(F.col("source_file").isin(files))
        table = star.wh.save(upsert_latest(table, delivery, ["transaction_id"], order), f"sale_latest_v{i + 1}")
    return table


def monthly_store_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sum and count of fact rows per calendar month and store; NULL sums kept."""
    months = dim_date.select("date_id", "year_month_number")
    return (fact.join(months, "date_id")
            .groupBy("year_month_number", "store_id", "store_business_key")
            .agg(exact_sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("sale_rows")))


def fact_monthly_store_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per store from the sales fact, for month-over-month store reporting."""
    star = _star(spark, data_dir, "fact_monthly_store_sale")
    return star.wh.save(monthly_store_sales(star.fact_sale(), star.dim_date()), "fact_monthly_store_sale")


def sale_delivery_lateness(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per sale delivery: rows, rows with a readable date, rows more than ``late_after_days``
    older than the delivery, rows dated after it, and the greatest lag in days.

    A monitoring view of late and inconsistent feeds, one aggregation over the feed.
    """
    sales = read_table(spark, data_dir, "sale_feed")
    day = parse_short_date("transaction_date")
    lag = F.datediff(delivery_date("source_file"), day)
    return sales.groupBy("source_file").agg(
        F.first(delivery_date("source_file")).alias("delivery_date"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.count(day).alias("dated_rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.count_if(lag < 0).alias("future_rows"),
        F.max(lag).alias("max_lag_days"))
