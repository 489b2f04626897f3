"""Slowly changing dimensions.

SCD type 2 keeps one row per key version with the interval
``[__START_AT, __END_AT)``; the current version has ``__END_AT`` NULL.  The
result is computed from the whole set of change rows, so the order and
grouping in which deliveries arrived does not matter: a late change simply
splits the interval it falls into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.rows import pick_greatest, with_next_in_key

START, END = "__START_AT", "__END_AT"


def _month(c: str) -> Column:
    return F.date_trunc("month", F.col(c))


def scd2(changes: DataFrame, keys: Sequence[str], sequence_by: str,
         tie_breakers: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Build an SCD type 2 dimension from change rows.

    Rows with a NULL key or sequence value are skipped.  Each (key, sequence)
    pair gives one version; when several rows share it, the one greatest by
    ``tie_breakers`` (then by all other columns) supplies the values, so exact
    replays collapse.  A row differing only in the sequence value still opens
    a version, and NULL attributes overwrite earlier values.  ``exclude`` names
    ingest columns left out of the result (they may still break ties).
    """
    valid = F.lit(True)
    for k in [*keys, sequence_by]:
        valid = valid & F.col(k).isNotNull()
    rows = changes.filter(valid)
    versions = pick_greatest(rows, [*keys, sequence_by], [F.col(t) for t in tie_breakers])
    versions = versions.drop(*exclude).withColumn(START, F.col(sequence_by))
    return with_next_in_key(versions, keys, START, END, _month(START))


def current(dim: DataFrame) -> DataFrame:
    """Open versions of an SCD2 dimension."""
    return dim.filter(F.col(END).isNull())


def as_of(dim: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: ``__START_AT <= t < __END_AT`` (open end allowed)."""
    return dim.filter((F.col(START) <= instant) & (F.col(END).isNull() | (F.col(END) > instant)))


def scd1(changes: DataFrame, keys: Sequence[str], sequence_by: str,
         tie_breakers: Sequence[str] = ()) -> DataFrame:
    """SCD type 1: the newest row per key (by sequence, then tie-breakers)."""
    valid = F.lit(True)
    for k in [*keys, sequence_by]:
        valid = valid & F.col(k).isNotNull()
    return pick_greatest(changes.filter(valid), keys,
                         [F.col(sequence_by), *[F.col(t) for t in tie_breakers]])


def upsert_latest(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Merge change rows into a keyed table, keeping the greatest row per key.

    Because the winner depends only on ``order`` (then the whole row), merging
    deliveries one at a time or all at once gives the same table.  Target rows
    whose key the changes do not touch pass through untouched.
    """
    if target is None:
        return pick_greatest(changes, keys, order)
    touched_keys = changes.select(*keys).distinct()
    untouched = target.join(touched_keys, list(keys), "left_anti")
    touched = target.join(touched_keys, list(keys), "left_semi")
    return untouched.unionByName(pick_greatest(touched.unionByName(changes), keys, order))


def late_changes(changes: DataFrame, keys: Sequence[str], sequence_by: str,
                 delivery: str, delivery_date: Column) -> DataFrame:
    """Changes delivered after a newer change of the same key was delivered.

    A row is late when some row of the same key in a strictly earlier delivery
    has a greater sequence value.  Reports the greatest such value and the
    whole days from the earliest earlier delivery holding it to this one.
    """
    valid = F.lit(True)
    for k in [*keys, sequence_by]:
        valid = valid & F.col(k).isNotNull()
    rows = (changes.filter(valid).select(*keys, sequence_by, delivery)
            .withColumn("_ddate", delivery_date).distinct())
    # Per key and delivery: the newest sequence delivered in it, and the delivery's date.
    per_delivery = rows.groupBy(*keys, delivery).agg(
        F.max(sequence_by).alias("_dmax"), F.first("_ddate").alias("_ddate"))
    w = Window.partitionBy(*keys).orderBy(delivery).rowsBetween(Window.unboundedPreceding, -1)
    # Running maximum over strictly earlier deliveries of the key; one row per
    # (key, delivery), so a key's window is bounded by its number of deliveries.
    prior = per_delivery.withColumn("newer_updated_date", F.max("_dmax").over(w))
    late = (rows.join(prior.select(*keys, delivery, "newer_updated_date"), [*keys, delivery])
            .filter(F.col(sequence_by) < F.col("newer_updated_date")))
    # The earliest earlier file holding the newer value: the first delivery
    # (in delivery order) containing a row with that value.
    holders = rows.groupBy(*keys, F.col(sequence_by).alias("newer_updated_date")).agg(
        F.min(F.struct(delivery, "_ddate")).alias("_h"))
    return (late.join(holders, [*keys, "newer_updated_date"], "left")
            .select(*keys, sequence_by, delivery, "newer_updated_date",
                    F.datediff(F.col("_ddate"), F.col("_h._ddate")).alias("delay_days")))
