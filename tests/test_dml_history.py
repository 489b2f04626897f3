"""Update, delete, merge, identity keys and history on a small hand-built star."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import dml
from tessera.operators.history import as_of, change_rows, changed_keys, diff_snapshots, summarize_history
from tessera.plans.upkeep import VersionedTable
from tessera.storage import Warehouse

LOANS = "copy string, shelf string, days int"


def test_versions_of_a_changing_table(spark):
    # Library loans, made up for this test.
    table = VersionedTable(Warehouse.fresh(spark, "test_loans"), "loans", ["copy"])
    loans = table.commit(spark.createDataFrame(
        [("atlas", "maps", 7), ("globe", "maps", 7), ("ferns", "plants", 14), ("moss", "plants", 14), ("tuba", "music", 3), ("oboe", None, 3)],
        LOANS), "insert")
    days = lambda df: {r.copy: r.days for r in df.collect()}

    loans = table.commit(dml.delete(loans, F.col("shelf") == "music"), "delete")
    assert days(loans) == {"atlas": 7, "globe": 7, "ferns": 14, "moss": 14, "oboe": 3}
    loans = table.commit(dml.update(loans, F.col("days") > 10, {"days": F.col("days") + 7}), "update")
    assert days(loans) == {"atlas": 7, "globe": 7, "ferns": 21, "moss": 21, "oboe": 3}
    loans = table.commit(dml.merge(loans, as_of(table.history(), ["copy"], 1), ["copy"], ["days"]), "merge")
    assert days(loans) == {"atlas": 7, "globe": 7, "ferns": 14, "moss": 14, "oboe": 3}
    summary = {r.version: (r.operation, r.rows_inserted, r.rows_updated, r.rows_deleted)
               for r in summarize_history(table.history(), table.operations).collect()}
    assert summary == {1: ("insert", 6, 0, 0), 2: ("delete", 0, 0, 1), 3: ("update", 0, 2, 0), 4: ("merge", 0, 2, 0)}
    for n in summary:
        snap = table.snapshot(n)
        back = as_of(table.history(), ["copy"], n).select(*snap.columns)
        assert snap.exceptAll(back).count() == 0 and back.exceptAll(snap).count() == 0


def test_null_conditions_leave_rows_alone(spark):
    df = spark.createDataFrame([(1, None), (2, "MAIL")], "k int, mode string")
    assert dml.delete(df, F.col("mode") == "MAIL").count() == 1
    upd = dml.update(df, F.col("mode") == "MAIL", {"mode": F.lit("AIR")})
    assert sorted((r.k, r.mode) for r in upd.collect()) == [(1, None), (2, "AIR")]


def test_merge_rejects_ambiguous_source(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    with pytest.raises(dml.MergeConflictError):
        dml.merge(target, source, ["k"], ["v"])


def test_upsert_inserts_unmatched(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    out = sorted(tuple(r) for r in dml.merge(target, source, ["k"], ["v"], insert=True).collect())
    assert out == [(1, "a"), (2, "B"), (3, "C")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_identity_is_dense_ordered_and_continues(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    keyed = dml.with_identity(df, "sid", ["k"], partitions=partitions)
    got = [(r.k, r.sid) for r in keyed.orderBy("k").collect()]
    assert got == [(k, k + 1) for k in range(1000)]
    more = dml.with_identity(spark.range(1000, 1010).withColumnRenamed("id", "k"), "sid", ["k"], after=1000)
    assert sorted(r.sid for r in more.collect()) == list(range(1001, 1011))


def test_diff_snapshots_ignores_unchanged_rows(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "y"), (3, "z")], "k int, v string")
    ops = sorted((r.k, r.operation) for r in diff_snapshots(a, b, ["k"], 2).collect())
    assert ops == [(2, "update"), (3, "insert")]


@pytest.fixture
def shelves(spark):
    """Two versions of a made-up table, with joins that may not broadcast, as for large tables."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    table = VersionedTable(Warehouse.fresh(spark, "test_shelves"), "shelves", ["k"])
    first = table.commit(spark.range(50).selectExpr("id AS k", "id % 3 AS v"), "insert")
    table.commit(dml.update(first, F.col("v") == 1, {"v": F.lit(7)}), "update")
    yield table
    spark.conf.set(threshold, before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_restoring_an_earlier_version_shuffles_nothing(shelves):
    restored = dml.merge(shelves.snapshot(), as_of(shelves.history(), ["k"], 1), ["k"], ["v"], check_unique=False)
    assert shuffles(restored) == 0
    assert {(r.k, r.v) for r in restored.collect()} == {(k, k % 3) for k in range(50)}


def test_reading_an_earlier_version_shuffles_nothing(shelves):
    assert shuffles(as_of(shelves.history(), ["k"], 1)) == 0


def test_upsert_shuffles_neither_table_nor_stored_source(spark, shelves):
    source = shelves.store(spark.range(49, 52).selectExpr("id AS k", "9L AS v"), "arrived")
    merged = dml.merge(shelves.snapshot(), source, ["k"], ["v"], insert=True, check_unique=False)
    assert shuffles(merged) == 0
    assert {r.k: r.v for r in merged.where("k > 47").collect()} == {48: 0, 49: 9, 50: 9, 51: 9}


def test_recording_changes_shuffles_nothing(shelves):
    before, after = shelves.snapshot(1), shelves.snapshot(2)
    changed = shelves.store(changed_keys(before, after, ["k"]), "changed")
    assert shuffles(change_rows(before, after, ["k"], changed, 2)) == 0


def test_merge_shuffles_only_the_source(spark, shelves):
    source = spark.range(3).selectExpr("id AS k", "8L AS v")
    assert shuffles(dml.merge(shelves.snapshot(), source, ["k"], ["v"], check_unique=False)) == 1


def test_finding_changed_keys_shuffles_nothing(shelves):
    assert shuffles(changed_keys(shelves.snapshot(1), shelves.snapshot(2), ["k"])) == 0


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_reads_assigned_columns_and_needed_versions_only(spark):
    """Made-up notes, one with a NULL key; the history is that of comparing whole rows."""
    notes = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "c", "y"), (None, "d", "z")], "k int, v string, remark string")
    histories = []
    for updated, deleted in ((["v"], []), (None, None)):
        table = VersionedTable(Warehouse.fresh(spark, "test_notes"), "notes", ["k"])
        rows = table.commit(notes, "insert")
        rows = table.commit(dml.update(rows, F.col("k") < 3, {"v": F.lit("a")}), "update", updated)
        rows = table.commit(dml.delete(rows, F.col("k") == 3), "delete", deleted)
        table.commit(rows, "update", updated)
        histories.append(sorted((r.version, r.operation, r.k or 0, r.v, r.remark or "") for r in table.history().collect()))
    assert histories[0] == histories[1]
    assert histories[0][4:] == [(2, "update", 2, "a", "x"), (3, "delete", 3, "c", "y")]

    one, two, three = (table.snapshot(n) for n in (1, 2, 3))
    assert "remark" in plan(changed_keys(one, two, ["k"])) and "remark" not in plan(changed_keys(one, two, ["k"], ["v"]))
    changed = table.store(changed_keys(two, three, ["k"], []), "changed")
    assert "notes_v3" not in plan(change_rows(two, three, ["k"], changed, 3, ["delete"]))
    assert "notes_v1" not in plan(change_rows(one, two, ["k"], changed, 2, ["update"]))


def test_columns_of_an_earlier_version_are_read_alone(spark):
    """Made-up notes that were changed and deleted, one with a NULL key and some with NULL values."""
    notes = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "c", "y"), (None, "d", "z")], "k int, v string, remark string")
    table = VersionedTable(Warehouse.fresh(spark, "test_earlier_notes"), "notes", ["k"])
    rows = table.commit(notes, "insert")
    rows = table.commit(dml.update(rows, F.col("k") < 3, {"v": F.lit("new")}), "update")
    table.commit(dml.delete(rows, F.col("k") == 3), "delete")
    for version in (1, 2):
        earlier = table.columns_as_of(version, ["v"])
        assert "remark" not in plan(earlier)
        whole = as_of(table.history(), ["k"], version).select("k", "v")
        assert sorted(map(str, earlier.collect())) == sorted(map(str, whole.collect())) and earlier.count() == 4
    assert sorted((r.k or 0, r.v) for r in table.columns_as_of(3, ["v"]).collect()) == [(0, "d"), (1, "new"), (2, "new")]
