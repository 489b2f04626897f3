"""Vault jobs whose rows carry run times: values against SQL, and the run-time rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import vault, vault_marts
from tessera.plans.sql import reference_sql
from tessera.storage import Warehouse
from tests.conftest import duckdb_rows, spark_rows

TIMED = {
    "stage_customer": (vault.stage_customer, ["load_ts"]), "stage_orders": (vault.stage_orders, ["load_ts"]),
    "stage_lineitem": (vault.stage_lineitem, ["load_ts"]), "hub_customer": (vault.hub_customer, ["load_ts"]),
    "hub_orders": (vault.hub_orders, ["load_ts"]), "hub_lineitem": (vault.hub_lineitem, ["load_ts"]),
    "lnk_customer_orders": (vault.lnk_customer_orders, ["load_ts"]),
    "sat_customer": (vault.sat_customer, ["load_ts"]), "sat_orders": (vault.sat_orders, ["load_ts"]),
    "sat_lineitem": (vault.sat_lineitem, ["load_ts"]), "ref_region": (vault.ref_region, ["load_ts"]),
    "ref_nation": (vault.ref_nation, ["load_ts"]), "mart_dim_customer": (vault.mart_dim_customer, ["c_effective_ts"]),
    "vault_new_keys": (vault.vault_new_keys, ["load_ts"]), "vault_changed_rows": (vault.vault_changed_rows, ["load_ts"]),
    "vault_orders_current": (vault.vault_orders_current, ["o_effective_ts"]),
    "vault_link_safe_keys": (vault_marts.vault_link_safe_keys, ["load_ts"]),
}


def test_source_union_matches_sql(spark, small_dir):
    df = vault.customer_source_union(spark, small_dir).drop("load_ts")
    assert spark_rows(df) == duckdb_rows(reference_sql("untimed/customer_source_union"), small_dir, df.columns)


def test_load_times_follow_batches(spark, small_dir):
    rv = vault.RawVault(spark, small_dir, Warehouse.fresh(spark, "test_times"))
    rv.run()
    per = {}
    for raw in ("raw_customer", "raw_orders", "raw_lineitem"):
        for r in rv.wh.table(raw).groupBy("load_batch").agg(F.count_distinct("load_ts").alias("n"),
                                                            F.min("load_ts").alias("t")).collect():
            assert r.n == 1
            per.setdefault(r.load_batch, set()).add(r.t)
    assert all(len(v) == 1 for v in per.values())
    times = [next(iter(per[b])) for b in sorted(per)]
    assert times == sorted(times) and len(set(times)) == len(times)
    before = {t: rv.wh.table(t).count() for t in ("raw_customer", "hub_customer", "sat_orders")}
    vault.RawVault(spark, small_dir, rv.wh).run()  # a rerun with no new batch lands nothing
    assert {t: rv.wh.table(t).count() for t in before} == before


def test_current_dimension_takes_newest_batch(spark, small_dir):
    df = vault.mart_dim_customer_current(spark, small_dir)
    assert df.groupBy("dim_customer_key").count().filter("count > 1").count() == 0
    rows = df.drop("c_effective_ts")
    assert spark_rows(rows) == duckdb_rows(reference_sql("untimed/mart_dim_customer_current"), small_dir, rows.columns)
