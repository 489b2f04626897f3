"""Recovered sales against a search through all delivery dates, one after another."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from tessera.plans.star import Star
from tessera.plans.streams import DeliveryDimensions, fact_sale_recovered, recovered_sales
from tessera.storage import Warehouse

COLUMNS = ["transaction_id", "delivery_date", "matched_date", "date_id", "customer_id", "product_id", "store_id", "store_business_key", "sales_amount"]


def _delivered(row) -> dt.date:
    return dt.datetime.strptime(re.search(r"([0-9]{8})", row.source_file)[1], "%Y%m%d").date()


def _day(text: str, pattern: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, pattern).date()
    except ValueError:
        return None


def _searched(star: Star) -> tuple[list[tuple], int]:
    """Expected rows, and how many sales match when delivered."""
    sales, customers, products, stores, dates = ([(_delivered(r), r) for r in df.collect()] for df in (
        star.silver_sale(), star.silver_customer(), star.silver_product(), star.silver_store(), star.silver_date()))
    waiting, found, at_once = [], [], 0
    known, skus, codes, days = set(), {}, {}, {}
    for today in sorted({d for feed in (sales, customers, products, stores, dates) for d, _ in feed}):
        known |= {r.customer_id for d, r in customers if d == today and r.updated_date}
        for feed, state, key, value, tie in ((products, skus, "product_id", "sku", "sku"), (stores, codes, "store_id", "business_key", "name")):
            for d, r in feed:
                if d == today and r.updated_date and r[key] is not None:
                    state[r[key]] = max(state.get(r[key], ((dt.datetime.min, "", ""), "")), ((r.updated_date, r.source_file, r[tie] or ""), r[value]))
        for d, r in dates:
            if d == today:
                days.setdefault(_day(r.date, "%m/%d/%Y"), set()).add(r.date_id)
        matches = lambda r: [(i, r.customer_id, p, s, r.store) for i in days.get(_day(r.transaction_date, "%m/%d/%y"), ()) if r.customer_id in known
                             for p, (_, sku) in skus.items() if sku == r.product for s, (_, code) in codes.items() if code == r.store]
        still = []
        for d, r in waiting:
            rows = matches(r)
            found += [(r.transaction_id, d, today, *keys, r.sales_amount) for keys in rows]
            still += [] if rows else [(d, r)]
        for d, r in sales:
            if d == today:
                at_once += bool(matches(r))
                still += [] if matches(r) else [(d, r)]
        waiting = still
    return found + [(r.transaction_id, d, *[None] * 6, r.sales_amount) for d, r in waiting], at_once


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_against_a_search_date_by_date(spark, data_root, scale):
    expected, at_once = _searched(Star(spark, f"{data_root}/{scale}", Warehouse.fresh(spark, "searched")))
    found = fact_sale_recovered(spark, f"{data_root}/{scale}")
    assert found.columns == COLUMNS
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)
    assert any(row[2] for row in expected) and at_once


def test_a_product_known_for_a_while_only(spark):
    """A SKU that is renamed before its store opens never matches; one that comes back does. Rows are made up."""
    class Dims(DeliveryDimensions):
        def __init__(self):
            day = lambda n: dt.date(2024, 1, n)
            table = spark.createDataFrame
            self.dates = table([(20240101, day(1), day(1))], "date_id long, _cday date, _from date")
            self.customers = table([(1, day(3))], "customer_id long, _from date")
            self.products = table([(7, "a", day(1), day(4)), (7, "b", day(4), day(8)), (7, "a", day(8), None)], "product_id long, sku string, _from date, _to date")
            self.stores = table([(5, "S", day(5), None)], "store_id long, business_key string, _from date, _to date")

    rows = [("x", 1, "a", "S", "1/1/24", 2.0, "sales_20240102.csv"), ("y", 1, "b", "S", "1/1/24", None, "sales_20240102.csv"),
            ("z", None, "b", "S", "1/1/24", 1.0, "sales_20240102.csv"), ("now", 1, "b", "S", "1/1/24", 1.0, "sales_20240106.csv")]
    sales = spark.createDataFrame(rows, "transaction_id string, customer_id int, product string, store string, transaction_date string, sales_amount double, source_file string")
    assert {r.transaction_id: r.matched_date and r.matched_date.day for r in recovered_sales(sales, Dims()).collect()} == {"x": 8, "y": 5, "z": None}
