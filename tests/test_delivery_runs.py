"""Runs of the star over CSV deliveries written by the test. All customers, stores and sales are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import delivery_runs
from tessera.plans.delivery_runs import DeliveryRuns
from tessera.storage import Warehouse

PRODUCT = ("product_id,type,sku,name,published,is_featured,visibility_in_catalog,short_description,description,weight_lbs,created_date,updated_date,"
           "length_in,width_in,height_in,sale_price,regular_price,categories")
SALE = "transaction_id,customer_id,product,store,transaction_date,sales_amount,order_source,payment_method,order_state,created_date,updated_date"
FILES = {
    "calendar/dates_20240101.csv": "date_id,date_num,date,year_month_number,calendar_quarter,month_num,month_name\n"
                                   "20240101,20240101,1/1/2024,202401,Qtr 1,1,January\n",
    "customer/customers_20240101.csv": 'customer_id,name,email,address,created_date,updated_date\n1,Ann,a@x,"1 Road\nTown",2024-01-01T00:00:00Z,2024-01-01T00:00:00Z\n',
    "customer/customers_20240115.csv": "customer_id,name,email,created_date,updated_date\n1,Ann,b@x,2024-01-01T00:00:00Z,2024-01-10T00:00:00Z\n"
                                       "2,Bo,c@x,2024-01-01T00:00:00Z,2024-01-10T00:00:00Z\n",
    "product/products_20240101.csv": f"{PRODUCT}\n7,simple,A1,Pen,1,0,visible,s,d,,2024-01-01T00:00:00Z,2024-01-01T00:00:00Z,1,1,1,,2.5,Pens\n",
    "product/products_20240115.csv": f"{PRODUCT}\n7,simple,A2,Pen,1,0,visible,s,d,,2024-01-01T00:00:00Z,2024-01-12T00:00:00Z,1,1,1,,2.5,Pens\n",
    "store/stores_20240101.csv": "store_id,business_key,name,email,city,address,phone_number,created_date,updated_date\n"
                                 "5,S1,Shop,s@x,Town,1 Road,01,2024-01-01T00:00:00Z,2024-01-01T00:00:00Z\n",
    "sale/sales_20240108.csv": f"{SALE}\nt1,1,A1,S1,1/1/24,10.50,web,card,done,1/1/24,1/1/24\nt2,1,A1,S1,1/1/24,N/A,web,card,done,1/1/24,1/1/24\n"
                               "t3,2,A1,S1,1/1/24,5,web,card,done,1/1/24,1/1/24\n",
    "sale/sales_20240115.csv": f"{SALE}\nt4,2,A2,S1,1/1/24,,web,card,done,1/1/24,1/1/24\nt5,1,A1,S1,1/1/24,9,web,card,done,1/1/24,1/1/24\n"
                               't6,1,A2,"",1/1/24,9,web,card,done,1/1/24,1/1/24\n',
}
#: After each date: sales read and rescued, clean sales, versions of customers, products and stores, fact rows, daily rows, amount.
EXPECTED = [(dt.date(2024, 1, 1), 0, 0, 0, 1, 1, 1, 0, 0, 0, None),
            (dt.date(2024, 1, 8), 3, 1, 2, 1, 1, 1, 1, 1, 1, 10.5),
            (dt.date(2024, 1, 15), 3, 0, 5, 3, 2, 1, 2, 1, 1, 10.5)]


@pytest.fixture
def landing(tmp_path) -> str:
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    return str(tmp_path)


def test_all_dates_in_one_run(spark, landing):
    assert [tuple(r) for r in delivery_runs.star_delivery_runs(spark, landing, 10).orderBy("delivery_date").collect()] == EXPECTED


def test_stops_between_any_two_tables_change_nothing(spark, landing, monkeypatch):
    """Every table's write fails once; the run is repeated until it gets through."""
    wh, failed, add = Warehouse.fresh(spark, "stopped"), set(), DeliveryRuns._add

    def write_then_stop(self, df, table, run):
        add(self, df, table, run)
        if table != "runs" and table not in failed:
            failed.add(table)
            raise RuntimeError("stopped")

    monkeypatch.setattr(DeliveryRuns, "_add", write_then_stop)
    going = True
    while going:
        try:
            going = DeliveryRuns(spark, landing, wh).run()
        except RuntimeError:
            assert len(failed) <= 7
    runs = DeliveryRuns(spark, landing, wh)
    assert len(failed) == 7 and wh.table("runs").count() == 3 and not runs.run()
    assert [tuple(r) for r in runs.report().orderBy("delivery_date").collect()] == EXPECTED


def test_report_counts_rows_by_file_before_it_reads_dates(spark, landing):
    """Sales read, rescued and clean, and the rows of all five feeds: each date is parsed once for a file."""
    report = delivery_runs.star_delivery_runs(spark, landing, 10)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [source_file") == 8


def test_report_sums_sales_in_the_pass_that_counts_them(spark, landing):
    """Amounts that were summed apart would have to be joined to the counts of their date."""
    report = delivery_runs.star_delivery_runs(spark, landing, 10)
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
