"""No row or value is lost to size, file layout, settings, or a stop and rerun."""

from __future__ import annotations

import csv
import shutil

import pytest
from pyspark.sql import functions as F

from tessera.functions.sums import exact_sum
from tessera.plans import catalog, streams, vault
from tessera.storage import Warehouse
from tessera.streaming.scd import IncrementalScd2


def test_sum_keeps_large_and_fine_amounts(spark):
    total = lambda *v: spark.createDataFrame([(x,) for x in v], "v double").agg(exact_sum("v")).first()[0]
    assert total(1e30, 5.0) == 1e30
    assert total(1e-12, 1e-12) == 2e-12
    assert total(0.1, 0.2, None) == 0.3
    assert total(None, None) is None


def test_history_survives_another_partition_setting(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for turn, partitions in enumerate(("40", "80")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = spark.createDataFrame([(k, turn, f"v{turn}") for k in range(50)], "k int, seq int, v string").withColumn("seq", F.timestamp_seconds("seq"))
            IncrementalScd2(spark, str(tmp_path / "dim"), ["k"], "seq").apply(rows, turn)
        versions = IncrementalScd2(spark, str(tmp_path / "dim"), ["k"], "seq").table()
        assert versions.count() == 100 and versions.where("__END_AT IS NULL").count() == 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def folder_inputs(small_dir, spark, tmp_path):
    """The same tables, each a folder of part files."""
    for name in ("src_customer", "src_nation", "src_region", "sale_feed"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    return str(tmp_path / "data")


def test_streams_read_folders_of_part_files(spark, small_dir, folder_inputs):
    assert vault.hub_customer(spark, folder_inputs).count() == vault.hub_customer(spark, small_dir).count()
    assert streams.bronze_sale_stream(spark, folder_inputs).count() == spark.read.parquet(f"{small_dir}/sale_feed.parquet").count()


def test_load_batch_in_two_arrivals_and_a_stop_between_targets(spark, folder_inputs, monkeypatch):
    source = f"{folder_inputs}/src_customer.parquet"
    whole = spark.read.parquet(source)
    expected = vault.hub_customer(spark, folder_inputs).count()
    rows = whole.collect()
    part = lambda n: spark.createDataFrame(rows[n::2], whole.schema).coalesce(1)
    wh = Warehouse.fresh(spark, "test_arrivals")
    data = folder_inputs.replace("/data", "/later")
    shutil.copytree(folder_inputs, data, ignore=shutil.ignore_patterns("src_customer.parquet"))
    part(0).write.parquet(f"{data}/src_customer.parquet")
    run = lambda: vault.RawVault(spark, data, wh).run(["customer"])

    save = Warehouse.save_arrival
    def stopped(self, df, table, *rest):
        if table == "hub_customer":
            raise RuntimeError("stopped for the test")
        return save(self, df, table, *rest)
    monkeypatch.setattr(Warehouse, "save_arrival", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.setattr(Warehouse, "save_arrival", save)
    run()
    part(1).write.mode("append").parquet(f"{data}/src_customer.parquet")
    run()
    assert wh.table("raw_customer").count() == len(rows)
    assert wh.table("hub_customer").count() == expected


def test_catalog_counts_the_sales(spark, small_dir):
    found = catalog.table_create_metadata(spark, small_dir).where("table_name = 'bronze_sale'").select("row_count").first()
    assert found.row_count == spark.read.parquet(f"{small_dir}/sale_feed.parquet").agg(F.count("*")).first()[0]
