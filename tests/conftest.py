"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["customer_feed", "sale_feed", "product_feed", "store_feed", "calendar_feed", "src_customer",
          "src_orders", "src_lineitem", "src_nation", "src_region", "src_counter_orders", "store_recode_feed"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def _norm(v):
    import datetime as dt
    from decimal import Decimal
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def sorted_rows(records, cols):
    rows = [tuple(_norm(r[c]) for c in cols) for r in records]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql: str, data_dir: str, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    pdf = con.execute(sql).fetchdf()
    assert list(pdf.columns) == list(cols)
    return sorted_rows([dict(zip(cols, r)) for r in pdf.itertuples(index=False, name=None)], cols)


def spark_rows(df):
    return sorted_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)
