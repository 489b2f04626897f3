"""Expectations, CHECK constraints and key audits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.quality import (ConstraintError, ExpectationError, check_violations, checked_append,
                                       clamp, expect, expectation_metrics, fk_orphans, pk_violations,
                                       quarantine)


def rules():
    return [("has_id", F.col("id").isNotNull()), ("positive", F.col("v") > 0)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(1, 5.0), (None, 3.0), (3, None), (4, -1.0), (4, -1.0)], "id int, v double")


def test_policies_treat_null_as_violation(rows):
    assert expect(rows, rules(), "drop").count() == 1
    warned = {(r.id, tuple(r.failed_rules)) for r in expect(rows, rules(), "warn").collect()}
    assert warned == {(1, ()), (None, ("has_id",)), (3, ("positive",)), (4, ("positive",))}
    with pytest.raises(ExpectationError, match="has_id"):
        expect(rows, rules(), "fail")


def test_quarantine_partitions_the_input(rows):
    good, bad = quarantine(rows, rules())
    assert good.count() + bad.count() == rows.count()
    assert good.unionByName(bad.drop("failed_rules")).exceptAll(rows).count() == 0


def test_metrics_count_each_rule_alone(rows):
    m = {r.rule_name: (r.passed_records, r.failed_records) for r in expectation_metrics(rows, rules()).collect()}
    assert m == {"has_id": (4, 1), "positive": (2, 3)}


def test_constraint_scenario(spark, tmp_path):
    # Greenhouse humidity, made up for this test: three of eight readings are outside what the sensor can show.
    table = spark.createDataFrame([("north", h, float(v)) for h, v in enumerate([41, -3, 55, 101, 0, 100, 250, 62])],
                                  "bed string, hour int, humidity double")
    check = [("possible_humidity", F.col("humidity").between(0, 100))]
    assert check_violations(table, check, "readings").first().violating_rows == 3
    fixed = table.withColumn("humidity", clamp("humidity", 0, 100))
    assert [r.humidity for r in fixed.orderBy("hour").collect()] == [41, 0, 55, 100, 0, 100, 100, 62]
    assert check_violations(fixed, check, "readings").first().can_add
    target = str(tmp_path / "readings")
    fixed.write.parquet(target)
    with pytest.raises(ConstraintError):
        checked_append(spark.createDataFrame([("south", 0, 33.0), ("south", 1, -0.5), ("south", 2, 40.0)], table.schema), target, check)
    assert spark.read.parquet(target).count() == 8


def test_check_passes_null(spark):
    df = spark.createDataFrame([(None,), (5,)], "x int")
    assert check_violations(df, [("pos", F.col("x") > 0)], "t").first().violating_rows == 0


def test_pk_audit(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")], "k int, v string")
    r = pk_violations(df, ["k"], "t").first()
    assert (r.null_key_rows, r.duplicate_keys, r.duplicate_rows, r.exact_repeat_rows) == (2, 1, 3, 2)


def test_fk_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in fk_orphans(child, parent, ["k"]).collect()] == [2]


def test_key_audit_tells_rows_apart_without_carrying_their_text(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1, 'a', 0.0D, TIMESTAMP'2024-01-01 00:00:00.000001'), (1, 'a', -0.0D, TIMESTAMP'2024-01-01 00:00:00.000001'),
                        (1, 'a', 0.0D, TIMESTAMP'2024-01-01 00:00:00.000002'), (2, NULL, NULL, NULL), (2, NULL, NULL, NULL), (2, '', NULL, NULL),
                        (NULL, 'b', 1.5D, NULL) AS t(k, note, amount, at)""")
    audit = pk_violations(rows, ["k"], "t")
    assert tuple(audit.first()) == ("t", 1, 2, 6, 2)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and "hashpartitioning(k#" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "note#" in line]
