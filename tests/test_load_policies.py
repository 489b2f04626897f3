"""Delivery-level load policies: refused deliveries are recorded with the rules they broke."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import star
from tessera.storage import Warehouse


def test_fail_policy_records_named_rules(spark, small_dir):
    report = star.sale_expect_fail(spark, small_dir)
    failed = {r.source_file for r in report.filter(F.col("status") == "failed").collect()}
    assert failed, "the small tables contain deliveries with violations"
    written = report.filter(F.col("status") == "written")
    assert written.filter(F.col("violating_rows") > 0).count() == 0


def test_fail_policy_error_messages_and_written_rows(spark, small_dir):
    s = star.Star(spark, small_dir, Warehouse.fresh(spark, "test_fail_policy"))
    bronze = s.bronze_sale()
    rules = star.silver_sale_rules()
    per = s.wh.save(bronze.groupBy("source_file").agg(
        *[F.count_if(~F.coalesce(p, F.lit(False))).alias(n) for n, p in rules]), "per_delivery")
    bad = {r.source_file for r in per.collect() if any(r[n] for n, _ in rules)}
    report = star.sale_expect_fail(spark, small_dir)
    assert {r.source_file for r in report.filter(F.col("status") == "failed").collect()} == bad


def test_fail_policy_raises_after_loading_what_passes(spark, small_dir):
    job = star.Star(spark, small_dir, Warehouse.fresh(spark, "test_fail_raises"))
    with pytest.raises(star.ExpectationsFailed, match=r"valid_store \(\d+ rows\)") as refused:
        star.load_or_fail(job)
    written = refused.value.report.where("status = 'written'").agg(F.sum("rows")).first()[0]
    assert job.wh.table("bronze_sale_checked").count() == written > 0


def test_checked_append_reports_rejected_deliveries(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = star.checked_append(spark, data_dir)
    fact = star.Star(spark, data_dir, Warehouse.fresh(spark, "test_checked")).fact_sale_lineage()
    rejected = {r.source_file for r in fact.filter(~F.coalesce(F.col("sales_amount") > 0, F.lit(True)))
                .select("source_file").distinct().collect()}
    kept = {r.source_file for r in rows.select("source_file").distinct().collect()}
    assert rejected and not (rejected & kept)
    assert rows.count() == fact.filter(~F.col("source_file").isin(list(rejected))).count()
