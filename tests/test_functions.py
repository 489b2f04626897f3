"""Scalar functions: hash keys, strict casts, rescued data and dates, on odd values."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tessera.functions import (delivery_date, exact_sum, hash_key, parse_calendar_date, parse_short_date,
                               rescued_json, strict_decimal_text, strict_integer_text)


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def test_hash_key_normalises_and_propagates_null(spark):
    df = spark.createDataFrame([(" ab c ", 7, None)], "s string, n bigint, z string")
    row = df.select(hash_key("s").alias("a"), hash_key("n").alias("b"), hash_key("s", "n").alias("c"),
                    hash_key("s", "z").alias("d"), hash_key("n", suffix="B").alias("e"),
                    hash_key("s", "z", sep="|", null_token="").alias("f")).first()
    assert row.a == sha1("AB C") and row.b == sha1("7") and row.c == sha1("AB C7")
    assert row.d is None
    assert row.e == sha1("7B")
    assert row.f == sha1("AB C|")


def test_unseparated_link_keys_collide_and_separated_ones_do_not(spark):
    df = spark.createDataFrame([(11415, 1863), (114151, 863)], "o bigint, c bigint")
    plain = {r[0] for r in df.select(hash_key("o", "c")).collect()}
    safe = {r[0] for r in df.select(hash_key("o", "c", sep="|")).collect()}
    assert len(plain) == 1 and len(safe) == 2


def test_decimal_text_keeps_scale(spark):
    df = spark.createDataFrame([("120000.00",)], "p string").select(F.col("p").cast("decimal(18,2)").alias("p"))
    assert df.select(hash_key("p")).first()[0] == sha1("120000.00")


def test_strict_casts_and_rescued_json(spark):
    # Made-up dirty values of the kind delivered feeds contain.
    rows = [("12", "3.50"), (" 12 ", "-40.00"), ("C-12", "N/A"), ("", "12,50"), (None, None),
            ("2147483648", "1e3"), ("+5", "-"), ("007", " 7 ")]
    df = spark.createDataFrame(rows, "c string, a string")
    c, cf = strict_integer_text("c", "int")
    a, af = strict_decimal_text("a", "double")
    out = df.select(c.alias("c"), a.alias("a"),
                    rescued_json([("customer_id", cf, F.col("c")), ("sales_amount", af, F.col("a"))]).alias("r")
                    ).collect()
    assert [(r.c, r.a, r.r) for r in out] == [
        (12, 3.5, None), (12, -40.0, None),
        (None, None, '{"customer_id":"C-12","sales_amount":"N/A"}'),
        (None, None, '{"sales_amount":"12,50"}'), (None, None, None),
        (None, 1000.0, '{"customer_id":"2147483648"}'), (5, None, '{"sales_amount":"-"}'),
        (7, 7.0, None)]


def test_dates(spark):
    df = spark.createDataFrame([("1/5/24", "1/5/2024", "sales_20240108.csv"),
                                ("2/30/24", "2/30/2024", "dates.csv"),
                                ("001/5/24", "13/1/2024", None), ("2024-01-05", "1/5/24", "x_2024.csv"),
                                ("1/5/99", "12/31/2023", "customers_20231231.csv")], "s string, c string, f string")
    out = df.select(parse_short_date("s").alias("s"), parse_calendar_date("c").alias("c"),
                    delivery_date("f").alias("f")).collect()
    assert [tuple(r) for r in out] == [
        (dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 8)),
        (None, None, None), (None, None, None), (None, None, None),
        (dt.date(2099, 1, 5), dt.date(2023, 12, 31), dt.date(2023, 12, 31))]


def test_exact_sum_does_not_depend_on_partitioning(spark):
    values = [0.1 * i for i in range(1, 2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    sums = {df.repartition(n).agg(exact_sum("v")).first()[0] for n in (1, 3, 7, 16)}
    assert len(sums) == 1
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] is None


def test_number_text_has_no_line_break_and_begins_with_a_digit(spark):
    texts = ["12", " +12 ", "12\n", ".5", "0.5", "-1.50e2", "5.", "\n12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    whole, not_whole = strict_integer_text("t")
    amount, not_amount = strict_decimal_text("t")
    rows = df.select("t", whole.alias("i"), not_whole.alias("ni"), amount.alias("d"), not_amount.alias("nd")).collect()
    assert {r.t: r.i for r in rows if not r.ni} == {"12": 12, " +12 ": 12}
    assert {r.t: r.d for r in rows if not r.nd} == {"12": 12.0, " +12 ": 12.0, "0.5": 0.5, "-1.50e2": -150.0}
