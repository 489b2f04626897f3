"""Hot keys take the same answers as the brute force, and sketch statistics stay within bounds."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F

from tessera.operators.profile import approx_column_stats
from tessera.operators.rows import pick_greatest, with_next_in_key


def test_next_in_key_with_one_hot_key(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2023, 1, 1)
    # Key 1 holds most rows, spread over two years; keys 2..20 hold a few each.
    rows = [(1, t0 + dt.timedelta(minutes=rnd.randrange(0, 2 * 365 * 24 * 60))) for _ in range(3000)]
    rows += [(k, t0 + dt.timedelta(days=rnd.randrange(0, 700))) for k in range(2, 21) for _ in range(5)]
    rows = list({r: None for r in rows})  # the sequence is unique within a key
    df = spark.createDataFrame(rows, "k int, seq timestamp")
    out = with_next_in_key(df, ["k"], "seq", "nxt", F.date_trunc("month", F.col("seq")))
    got = sorted((r.k, r.seq, r.nxt) for r in out.collect())
    expected = []
    for k in sorted({r[0] for r in rows}):
        seqs = sorted(s for kk, s in rows if kk == k)
        expected += [(k, s, seqs[i + 1] if i + 1 < len(seqs) else None) for i, s in enumerate(seqs)]
    assert got == sorted(expected)


def test_pick_greatest_with_one_hot_key(spark):
    rows = [(1, i % 97, f"v{i}") for i in range(5000)] + [(2, 3, "a"), (2, 3, "b"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k int, o int, v string").repartition(8)
    got = {r.k: (r.o, r.v) for r in pick_greatest(df, ["k"], [F.col("o")]).collect()}
    best1 = max((o, v) for k, o, v in rows if k == 1)
    assert got == {1: best1, 2: (3, "b"), None: (1, "n")}


def test_approximate_distinct_counts_within_five_percent(spark, data_root):
    path = f"{data_root}/sf0.01/src_lineitem.parquet"
    stats = {r.column_name: r for r in approx_column_stats(spark.read.parquet(path)).collect()}
    con = duckdb.connect()
    cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    exact = con.execute("SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols) + f" FROM '{path}'").fetchone()
    for c, n in zip(cols, exact):
        assert abs(stats[c].approx_distinct - n) <= 0.05 * n, c
    assert stats["l_discount"].min_value == "0.00"
    assert stats["l_shipdate"].min_value.count("-") == 2
