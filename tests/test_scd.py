"""SCD type 2 properties, checked against a brute-force construction."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.scd import as_of, current, late_changes, scd1, scd2
from tessera.streaming.scd import IncrementalScd2

T0 = dt.datetime(2024, 1, 1)


def changes(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice([1, 2, 3, 4, 5, None])
        seq = T0 + dt.timedelta(days=rnd.randrange(0, 400)) if rnd.random() > 0.05 else None
        rows.append((key, rnd.choice(["a", "b", None]), seq, f"f_{rnd.randrange(5)}.csv"))
    rows += rows[:20]  # exact replays
    return rows


SCHEMA = "k int, v string, seq timestamp, source_file string"


def brute_force(rows):
    best = {}
    for k, v, seq, f in rows:
        if k is None or seq is None:
            continue
        cand = (f, v or "")
        if (k, seq) not in best or cand > best[(k, seq)][0]:
            best[(k, seq)] = (cand, v)
    out = []
    for (k, seq), (_, v) in best.items():
        later = sorted(s for (kk, s) in best if kk == k and s > seq)
        out.append((k, v, seq, later[0] if later else None))
    return sorted(out, key=str)


def test_scd2_matches_brute_force_and_has_one_open_row_per_key(spark):
    rows = changes(7)
    dim = scd2(spark.createDataFrame(rows, SCHEMA), ["k"], "seq", ["source_file", "v"], ["source_file"])
    got = sorted(((r["k"], r["v"], r["__START_AT"], r["__END_AT"]) for r in dim.collect()), key=str)
    assert got == brute_force(rows)
    open_rows = current(dim).groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in open_rows)


def test_intervals_never_overlap(spark):
    dim = scd2(spark.createDataFrame(changes(11), SCHEMA), ["k"], "seq", ["source_file"], ["source_file"])
    a, b = dim.alias("a"), dim.alias("b")
    overlaps = a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.__START_AT") < F.col("b.__START_AT"))
                      & (F.col("a.__END_AT").isNull() | (F.col("a.__END_AT") > F.col("b.__START_AT"))))
    assert overlaps.count() == 0


def test_incremental_runs_equal_all_at_once(spark, tmp_path):
    rows = changes(3)
    df = spark.createDataFrame(rows, SCHEMA)
    whole = scd2(df, ["k"], "seq", ["source_file", "v"], ["source_file"])
    inc = IncrementalScd2(spark, str(tmp_path / "dim"), ["k"], "seq", ["source_file", "v"], ["source_file"])
    # Deliveries applied in reverse order, one per run: late changes split intervals.
    for i, f in enumerate(sorted({r[3] for r in rows}, reverse=True)):
        inc.apply(df.filter(F.col("source_file") == f), i)
    inc.apply(df.filter(F.col("source_file") == "f_0.csv"), 99)  # a replayed delivery
    assert inc.table().select(*whole.columns).exceptAll(whole).count() == 0
    assert whole.exceptAll(inc.table().select(*whole.columns)).count() == 0


def test_a_delivery_writes_only_versions_next_to_its_changes(spark, tmp_path):
    at = lambda day: T0 + dt.timedelta(days=day)
    inc = IncrementalScd2(spark, str(tmp_path / "dim"), ["k"], "seq", ["source_file"], ["source_file"])
    inc.apply(spark.createDataFrame([(k, "a", at(d), "f_0.csv") for k in (1, 2) for d in (0, 40, 80)], SCHEMA), 0)
    inc.apply(spark.createDataFrame([(1, "b", at(50), "f_1.csv"), (1, "a", at(80), "f_0.csv"), (None, "c", at(1), "f_1.csv")], SCHEMA), 1)
    written = spark.read.parquet(inc.path).where("_batch = 1").orderBy("__START_AT").collect()
    assert [(r.k, r.v, r["__START_AT"], r["__END_AT"]) for r in written] == [(1, "a", at(40), at(50)), (1, "b", at(50), at(80))]
    assert inc.table().count() == 7


def test_as_of_and_scd1(spark):
    rows = [(1, "old", T0, "a.csv"), (1, "new", T0 + dt.timedelta(days=10), "b.csv"),
            (2, "late", T0 + dt.timedelta(days=20), "c.csv")]
    df = spark.createDataFrame(rows, SCHEMA)
    dim = scd2(df, ["k"], "seq", ["source_file"], ["source_file"])
    at = {r.k: r.v for r in as_of(dim, F.lit(T0 + dt.timedelta(days=5))).collect()}
    assert at == {1: "old"}
    assert {r.k: r.v for r in scd1(df, ["k"], "seq", ["source_file"]).collect()} == {1: "new", 2: "late"}


def test_late_changes(spark):
    rows = [(1, "x", T0 + dt.timedelta(days=10), "c_20240101.csv"),
            (1, "y", T0 + dt.timedelta(days=3), "c_20240108.csv"),
            (2, "z", T0, "c_20240108.csv")]
    df = spark.createDataFrame(rows, "customer_id int, v string, updated_date timestamp, source_file string")
    from tessera.functions import delivery_date
    late = late_changes(df, ["customer_id"], "updated_date", "source_file", delivery_date("source_file")).collect()
    assert [(r.customer_id, r.delay_days) for r in late] == [(1, 7)]
