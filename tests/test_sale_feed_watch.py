"""Totals and profiles that follow the sale feed by delivery. All sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans.sale_feed_watch import profile_sales, sale_profile_by_delivery, sale_totals
from tessera.plans.streams import SALE_FEED_SCHEMA
from tessera.storage import Warehouse
from tests.conftest import spark_rows

SALES = "transaction_id string, store string, order_state string, sales_amount double, updated_date string, source_file string, delivery_date date"


def made_up_sales(seed: int) -> list[tuple]:
    pick, rows = random.Random(seed), []
    for i in range(120):
        day = dt.date(2024, 1, pick.randint(1, 6))
        rows.append((f"t{pick.randint(0, 25)}", pick.choice("AB"), pick.choice(["new", "paid", None]), pick.choice([None, 0.1, 2.5, 3e20]),
                     pick.choice(["1/1/24", "1/2/24", "13/40/24", None]), f"s_{day:%Y%m%d}.csv", day))
    return rows + rows[:10]  # exact repeats


def by_hand(rows: list[tuple]) -> dict:
    """Replay the deliveries one by one over a plain dictionary of newest states."""
    def rank(r):
        low = lambda v: (v is not None, v if v is not None else 0)
        updated = r[4] if r[4] in ("1/1/24", "1/2/24") else None
        return low(updated), r[5], (r[2] is not None, r[2] or ""), low(r[3]), r[1]
    newest, out = {}, {}
    for day in sorted({r[6] for r in rows}):
        before = dict(newest)
        for r in rows:
            if r[6] == day and (r[0] not in newest or rank(r) > rank(newest[r[0]])):
                newest[r[0]] = r
        moved = {}
        for t, r in newest.items():
            old = before.get(t)
            if old is None or old[1:4] != r[1:4]:
                moved.setdefault(r[1:3], [0, 0])[0] += 1
                if old is not None:
                    moved.setdefault(old[1:3], [0, 0])[1] += 1
        for group, counts in moved.items():
            members = [r[3] for r in newest.values() if r[1:3] == group]
            amounts = [a for a in members if a is not None]
            out[day, *group] = (*counts, len(members), pytest.approx(sum(amounts)) if amounts else None)
    return out


@pytest.mark.parametrize("dates", [1, 4, 10])
def test_corrected_totals_equal_a_replay(spark, dates):
    rows = made_up_sales(dates)
    sales, totals = spark.createDataFrame(rows, SALES), sale_totals(Warehouse.fresh(spark, "corrected"))
    while totals.run(sales, dates):
        pass
    got = {tuple(r[:3]): tuple(r[3:]) for r in totals.report().collect()}
    assert got == by_hand(rows)


def test_a_stopped_run_counts_once(spark, monkeypatch):
    sales = spark.createDataFrame(made_up_sales(5), SALES)
    whole, wh = sale_totals(Warehouse.fresh(spark, "whole")), Warehouse.fresh(spark, "stopped")
    while whole.run(sales, 2):
        pass
    save, stops = Warehouse.save_partition, iter(["newest", "totals", "newest", "totals"])
    stop_after = [next(stops)]

    def save_then_stop(self, df, table, column, value):
        save(self, df, table, column, value)
        if table == stop_after[0]:
            stop_after[0] = next(stops, None)
            raise RuntimeError("stopped for the test")
    monkeypatch.setattr(Warehouse, "save_partition", save_then_stop)
    going, failures = True, 0
    while going:
        try:
            going = sale_totals(wh).run(sales, 2)
        except RuntimeError:
            failures += 1
    assert failures == 4
    assert spark_rows(sale_totals(wh).report()) == spark_rows(whole.report())


def test_no_sales_make_no_run(spark):
    assert not sale_totals(Warehouse.fresh(spark, "empty")).run(spark.createDataFrame([], SALES))


def exact_profile(rows: list[dict]) -> dict:
    day = lambda r: dt.datetime.strptime(r["source_file"][-12:-4], "%Y%m%d").date()
    out, seen = {}, {c: [0, 0, set()] for c in SALE_FEED_SCHEMA.names}
    for d in sorted({day(r) for r in rows}):
        for r in (r for r in rows if day(r) == d):
            for c, counts in seen.items():
                counts[0] += 1
                counts[1] += r[c] is None
                counts[2] |= {r[c]} - {None}
        for c, (n, nulls, values) in seen.items():
            ordered = sorted(values, key=lambda v: v.encode())
            out[d, c] = (n, nulls, len(values), *((ordered[0], ordered[-1]) if ordered else (None, None)))
    return out


def check_profile(df, rows):
    expected, got = exact_profile(rows), {(r.delivery_date, r.column_name): r for r in df.collect()}
    assert got.keys() == expected.keys()
    for key, (n, nulls, distinct, least, greatest) in expected.items():
        r = got[key]
        assert (r.row_count, r.null_count, r.min_value, r.max_value) == (n, nulls, least, greatest)
        assert r.approx_distinct == pytest.approx(distinct, rel=0.05)


def test_profile_of_the_feed(spark, small_dir):
    check_profile(sale_profile_by_delivery(spark, small_dir), [r.asDict() for r in spark.read.parquet(f"{small_dir}/sale_feed.parquet").collect()])


def test_profile_reads_only_new_files_in_any_order(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "profile", "checkpoint"))
    names, rows = SALE_FEED_SCHEMA.names, []
    for run, day in enumerate(("20240115", "20240101", "20240108", "20240115")):
        new = [{c: None for c in names} | {"transaction_id": f"{run}-{i % 40}", "store": "", "product": "é" if i % 2 else "Z", "source_file": f"s_{day}.csv"}
               for i in range(50)]
        rows += new
        spark.createDataFrame([tuple(r[c] for c in names) for r in new], SALE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        check_profile(profile_sales(spark, landing, target, checkpoint), rows)
    assert spark.read.parquet(target).groupBy("_batch").agg(F.sum(F.when(F.col("column_name") == "store", F.col("row_count"))).alias("n")).where("n != 50").count() == 0
