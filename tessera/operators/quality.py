"""Expectations, constraints and audits.

Expectations are named row predicates.  As in a ``WHERE`` clause, a NULL
result is a violation.  CHECK constraints follow standard SQL instead: a NULL
result passes.  Declared primary and foreign keys are not enforced by Parquet,
so they are re-aimed as audits that report the rows that break them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class ExpectationError(Exception):
    """Raised by the ``fail`` policy; names the violated rules and their counts."""

    def __init__(self, counts: dict[str, int], where: str = ""):
        self.counts = counts
        names = ", ".join(f"{n} ({c} rows)" for n, c in counts.items())
        super().__init__(f"expectations failed{(' in ' + where) if where else ''}: {names}")


class ConstraintError(Exception):
    """Raised when rows violate a CHECK constraint at write time."""


def violates(pred: Column) -> Column:
    """Expectation violation: the predicate is false or NULL."""
    return ~F.coalesce(pred, F.lit(False))


def check_violates(pred: Column) -> Column:
    """CHECK violation: the predicate is false; NULL passes."""
    return F.coalesce(~pred, F.lit(False))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of violated rules, in rule order; empty when none."""
    return F.array_compact(F.array(*[F.when(violates(p), F.lit(n)) for n, p in rules]))


def passes_all(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for _, p in rules:
        cond = cond & F.coalesce(p, F.lit(False))
    return cond


def expect(df: DataFrame, rules: Sequence[Rule], policy: str = "drop",
           where: str = "") -> DataFrame:
    """Apply expectations with a violation policy.

    ``warn`` keeps every row and adds ``failed_rules``; ``drop`` keeps passing
    rows; ``fail`` counts violations in one pass and raises
    :class:`ExpectationError` before anything downstream is written.
    """
    if policy == "warn":
        return df.withColumn("failed_rules", failed_rules(rules))
    if policy == "drop":
        return df.filter(passes_all(rules))
    if policy == "fail":
        counts = violation_counts(df, rules)
        bad = {n: c for n, c in counts.items() if c}
        if bad:
            raise ExpectationError(bad, where)
        return df
    raise ValueError(f"unknown policy {policy!r}")


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Violations per rule, computed in a single aggregation."""
    row = df.agg(*[F.count_if(violates(p)).alias(f"r{i}") for i, (_, p) in enumerate(rules)]).first()
    return {n: int(row[f"r{i}"]) for i, (n, _) in enumerate(rules)}


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad); bad rows carry ``failed_rules``."""
    tagged = df.withColumn("failed_rules", failed_rules(rules))
    good = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    bad = tagged.filter(F.size("failed_rules") > 0)
    return good, bad


def expectation_metrics(df: DataFrame, rules: Sequence[Rule],
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Passed and failed row counts per group and rule (one aggregation, then unpivot)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(violates(p)).alias(f"_f{i}") for i, (_, p) in enumerate(rules)]
    per_group = df.groupBy(*group_by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule_name"), F.col(f"_f{i}").alias("failed"))
        for i, (n, _) in enumerate(rules)])).alias("_r")
    return (per_group.select(*group_by, "_rows", stacked)
            .select(*group_by, F.col("_r.rule_name").alias("rule_name"),
                    (F.col("_rows") - F.col("_r.failed")).alias("passed_records"),
                    F.col("_r.failed").alias("failed_records")))


def check_violations(df: DataFrame, checks: Sequence[Rule], table_name: str) -> DataFrame:
    """Rows violating each CHECK, and whether the constraint could be added now."""
    counted = df.agg(*[F.count_if(check_violates(p)).alias(f"c{i}")
                       for i, (_, p) in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.lit(table_name).alias("table_name"),
                 F.col(f"c{i}").alias("violating_rows"))
        for i, (n, _) in enumerate(checks)])).alias("_c")
    return (counted.select(rows).select("_c.*")
            .withColumn("can_add", F.col("violating_rows") == 0))


def clamp(c, lo, hi) -> Column:
    """Move values below ``lo`` or above ``hi`` to that bound; NULL stays NULL."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)


def require_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """NULL counts of columns declared NOT NULL, with the table's row count."""
    counted = df.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(columns)])).alias("_n")
    return counted.select(F.lit(table_name).alias("table_name"), rows, "_total").select(
        "table_name", "_n.column_name", "_n.null_rows", F.col("_total").alias("total_rows"))


def pk_violations(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Audit of an unenforced primary key.

    ``null_key_rows``: rows with a NULL key part.  Among the rest,
    ``duplicate_keys`` counts key values held by several rows and
    ``duplicate_rows`` the rows holding them.  ``exact_repeat_rows`` counts
    rows beyond the first of identical whole rows, told apart by their SHA-256,
    so that a task holds 32 bytes for each row instead of all its text.  All are
    aggregations that combine map-side, so a hot key costs no more than any other.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    zero = F.lit(0).cast("bigint")
    nulls = df.agg(F.count_if(any_null).alias("null_key_rows"), zero.alias("duplicate_keys"),
                   zero.alias("duplicate_rows"), zero.alias("exact_repeat_rows"))
    per_key = df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    dups = per_key.agg(zero.alias("null_key_rows"),
                       F.count_if(F.col("n") > 1).alias("duplicate_keys"),
                       F.sum(F.when(F.col("n") > 1, F.col("n"))).cast("bigint").alias("duplicate_rows"),
                       zero.alias("exact_repeat_rows"))
    # Zero and minus zero are equal; adding zero makes them the same text.
    values = [F.col(f.name) + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in df.schema.fields]
    text = F.to_json(F.struct(*[v.alias(f"c{i}") for i, v in enumerate(values)]),
                     {"ignoreNullFields": "false", "timestampFormat": MICROSECONDS + "XXX", "timestampNTZFormat": MICROSECONDS})
    repeats = (df.groupBy(F.unhex(F.sha2(text, 256)).alias("_row")).agg(F.count(F.lit(1)).alias("n"))
               .agg(zero.alias("null_key_rows"), zero.alias("duplicate_keys"),
                    zero.alias("duplicate_rows"),
                    F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeat_rows")))
    parts = nulls.unionByName(dups).unionByName(repeats)
    return parts.agg(F.lit(table_name).alias("table_name"),
                     *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
                       for c in ("null_key_rows", "duplicate_keys", "duplicate_rows",
                                 "exact_repeat_rows")])


def fk_orphans(child: DataFrame, parent_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    cond = F.lit(True)
    for k in on:
        cond = cond & F.col(k).isNotNull()
    return child.filter(cond).join(parent_keys.select(*on).distinct(), list(on), "left_anti")


def validate_checks(df: DataFrame, checks: Sequence[Rule]) -> None:
    """Raise :class:`ConstraintError` if any row violates a CHECK (NULL passes).

    Used before a write so that one bad row rejects the whole insert.
    """
    row = df.agg(*[F.count_if(check_violates(p)).alias(f"c{i}") for i, (_, p) in enumerate(checks)]).first()
    bad = {n: int(row[f"c{i}"]) for i, (n, _) in enumerate(checks) if row[f"c{i}"]}
    if bad:
        raise ConstraintError("CHECK constraints violated: " + ", ".join(f"{n} ({c} rows)" for n, c in bad.items()))


def checked_append(df: DataFrame, target: str, checks: Sequence[Rule]) -> None:
    """Append ``df`` to the Parquet table at ``target`` only if every row passes the CHECKs."""
    validate_checks(df, checks)
    df.write.mode("append").parquet(target)
