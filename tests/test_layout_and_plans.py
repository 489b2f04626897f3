"""Layout jobs keep every row, and plans stay inside the JVM with pushed-down filters."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators.layout import bloom_write, interleave, zorder_write
from tessera.plans.star import Star
from tessera.storage import Warehouse


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_interleave_orders_along_z_curve(spark):
    df = spark.createDataFrame([(x, y) for x in range(4) for y in range(4)], "x long, y long")
    z = {(r.x, r.y): r.z for r in df.select("x", "y", interleave([F.col("x"), F.col("y")], 2).alias("z")).collect()}
    assert sorted(z.values()) == list(range(16))
    assert z[(1, 0)] == 1 and z[(0, 1)] == 2 and z[(1, 1)] == 3


def test_zorder_rewrite_keeps_rows_and_narrows_files(spark, tmp_path):
    df = spark.range(0, 20000).select((F.col("id") % 997).alias("a"), (F.col("id") % 101).alias("b"), "id")
    target = str(tmp_path / "z")
    zorder_write(df, ["a", "b"], target, files=8)
    back = spark.read.parquet(target)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    files = glob.glob(os.path.join(target, "*.parquet"))
    assert 1 < len(files) <= 8
    spans = []
    for f in files:
        stats = pq.ParquetFile(f).metadata.row_group(0).column(0).statistics
        spans.append(stats.max - stats.min)
    assert min(spans) < 996  # at least one file covers a narrow stretch of ``a``


def test_zorder_stays_narrow_and_even_with_an_outlier_and_a_hot_pair(spark, tmp_path):
    spread = spark.range(20000).select((F.col("id") * 7919 % 5000).alias("a"), (F.col("id") * 104729 % 4999).alias("b"), "id")
    hot = spark.range(20000, 30000).select(F.lit(77).cast("long").alias("a"), F.lit(78).cast("long").alias("b"), "id")
    odd = spark.createDataFrame([(10**13, 5, 30000), (None, None, 30001)], "a long, b long, id long")
    df = spread.union(hot).union(odd)
    target = str(tmp_path / "z")
    zorder_write(df, ["a", "b"], target, files=16)
    files = (spark.read.parquet(target).groupBy(F.input_file_name())
             .agg(F.count("*").alias("n"), *[(F.percentile(c, 0.99) - F.percentile(c, 0.01)).alias(c) for c in "ab"]).collect())
    assert len(files) == 16 and sum(f.n for f in files) == 30002
    assert max(f.n for f in files) < 2 * 30002 / 16
    # A lookup by either column skips more than half of the files.
    for column in "ab":
        assert sum(f[column] for f in files) / 5000 < len(files) / 2


def test_bloom_write_and_lookup_pushes_filter(spark, tmp_path):
    df = spark.range(0, 5000).select(F.concat(F.lit("K"), (F.col("id") % 50).cast("string")).alias("key"), "id")
    target = str(tmp_path / "b")
    bloom_write(df, ["key"], target)
    hit = spark.read.parquet(target).filter(F.col("key") == "K7")
    assert hit.count() == 100
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "K7" in plan


def test_fact_plan_has_no_python_and_no_cartesian(spark, small_dir):
    star = Star(spark, small_dir, Warehouse.fresh(spark, "plan_test"))
    plan = star.fact_sale_lineage()._jdf.queryExecution().executedPlan().toString()
    plan_src = star.dim_customer()._jdf.queryExecution().executedPlan().toString()
    from tessera.plans.star import resolve_sales
    built = resolve_sales(star.silver_sale(), *star.dimensions())
    text = built._jdf.queryExecution().executedPlan().toString()
    for p in (plan, plan_src, text):
        assert "CartesianProduct" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_prunes_columns(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/sale_feed.parquet").filter(F.col("store") == "ABC01").select("transaction_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transaction_id:string,store:string>" in plan
    assert "PushedFilters: [IsNotNull(store), EqualTo(store,ABC01)]" in plan
