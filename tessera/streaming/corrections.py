"""Running totals that stay right when a row is delivered again in a newer state.

Every key counts once, in its newest state so far.  A delivery that changes that
state takes the key out of the group it was in, with its old amount, and puts it
into the new one.

Work goes in runs over delivery dates.  A run adds the states and group totals
that it changed under its own number, and its line in the ledger last: a run that
stopped anywhere is done again and replaces what it had written, so no delivery
counts twice.  Only keys and groups that the deliveries touch are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.sums import LARGEST_EXACT
from tessera.operators.rows import pick_greatest
from tessera.storage import Warehouse

DAY, RUN = "delivery_date", "_run"


class CorrectedTotals:
    """Totals of ``amount`` and the number of keys per ``groups``, kept in ``wh``.

    ``rank`` orders the states of a key, NULL lowest; it has to name the groups and
    the amount among its columns, so that equal ranks mean equal states.  A NULL key
    is left out.  Amounts are summed to ten decimal places.
    """

    def __init__(self, wh: Warehouse, key: str, groups: Sequence[str], amount: str, rank: dict[str, Column]):
        if missing := {*groups, amount} - set(rank):
            raise ValueError(f"rank lacks {sorted(missing)}")
        self.wh, self.key, self.groups, self.amount = wh, key, list(groups), amount
        self.state = F.struct(*[c.alias(name) for name, c in rank.items()])

    def _finished(self) -> tuple[int, set[dt.date]]:
        """How many runs are finished and the dates they took (one value for each date)."""
        if not self.wh.exists("runs"):
            return 0, set()
        ledger = self.wh.table("runs").collect()
        return 1 + max(r[RUN] for r in ledger), {r[DAY] for r in ledger}

    def _newest(self, rows: DataFrame, run: int) -> DataFrame:
        """States by delivery date that became the newest of their key, with the one before."""
        key = self.key
        states = rows.where(F.col(key).isNotNull()).groupBy(key, DAY).agg(F.max(self.state).alias("now"))
        if run:
            known = self.wh.table("newest").where(F.col(RUN) < run).join(states.select(key).distinct(), key, "left_semi")
            states = states.unionByName(known.groupBy(key).agg(F.max("now").alias("now")).withColumn(DAY, F.lit(None).cast("date")))
        # A row for each delivery of the key in this run; what earlier runs knew has no date and so comes first.
        by_day = Window.partitionBy(key).orderBy(DAY)
        states = states.withColumn("before", F.max("now").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        return states.where(F.col(DAY).isNotNull() & (F.col("before").isNull() | (F.col("now") > F.col("before"))))

    def _moves(self, newest: DataFrame) -> DataFrame:
        """Keys and amounts that entered and left each group, by delivery date."""
        parts = [*self.groups, self.amount]
        same = F.col("before").isNotNull()
        for c in parts:
            same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))

        def side(name: str, enters: bool) -> Column:
            return F.struct(F.lit(enters).alias("enters"), *[F.col(f"{name}.{c}").alias(c) for c in parts])
        moves = (newest.where(~same)
                 .select(DAY, F.explode(F.array(side("now", True), F.when(F.col("before").isNotNull(), side("before", False)))).alias("m"))
                 .where("m IS NOT NULL").select(DAY, "m.*"))
        value, enters = F.col(self.amount), F.col("enters")
        exact = F.when(F.abs(value) < LARGEST_EXACT, value).try_cast("decimal(38,10)")
        vast = F.when(exact.isNull(), value)  # summed apart, so that taking one back leaves no rounding in the others

        def net(c: Column) -> Column:
            return F.coalesce(F.sum(F.when(enters, c).otherwise(-c)), F.lit(0))
        one = F.lit(1).cast("bigint")
        return moves.groupBy(DAY, *self.groups).agg(
            F.count_if(enters).alias("entered_count"), F.count_if(~enters).alias("left_count"), net(one).alias("members"),
            net(F.when(value.isNotNull(), one)).alias("amounts"), net(exact).cast("decimal(38,10)").alias("exact"),
            net(F.when(vast.isNotNull(), one)).alias("vasts"), net(vast).alias("vast"))

    def _totals(self, moves: DataFrame, run: int) -> DataFrame:
        """The changed groups as they stand after each delivery date."""
        sums = ["members", "amounts", "exact", "vasts", "vast"]
        if run:
            known = pick_greatest(self.wh.table("totals").where(F.col(RUN) < run), self.groups, [RUN, DAY]).drop(RUN)
            moves = moves.unionByName(known.withColumn(DAY, F.lit(None).cast("date")))
        by_day = Window.partitionBy(*self.groups).orderBy(DAY)
        return (moves.withColumns({c: F.sum(c).over(by_day).cast(moves.schema[c].dataType) for c in sums})
                .withColumn("vast", F.when(F.col("vasts") > 0, F.col("vast")).otherwise(0.0)).where(F.col(DAY).isNotNull()))

    def run(self, rows: DataFrame, dates: int = 1) -> bool:
        """Take the next ``dates`` dates of ``rows`` by its column ``delivery_date``; false if there are none.

        All rows of a date have to be there when its run starts.  An older date that
        turns up later is taken then, on top of what is known.
        """
        number, done = self._finished()
        days = sorted({r[0] for r in rows.select(DAY).where(F.col(DAY).isNotNull()).distinct().collect()} - done)[:dates]
        if not days:
            return False
        self.wh.save_partition(self._newest(rows.where(F.col(DAY).isin(days)), number), "newest", RUN, number)
        newest = self.wh.table("newest").where(F.col(RUN) == number)
        self.wh.save_partition(self._totals(self._moves(newest), number), "totals", RUN, number)
        self.wh.save_partition(rows.sparkSession.createDataFrame([(d,) for d in days], f"{DAY} date"), "runs", RUN, number)
        return True

    def report(self) -> DataFrame:
        """What each delivery moved: one row for each date and group that a key entered or left."""
        finished = self.wh.table("runs").select(RUN).distinct()
        return self.wh.table("totals").join(finished, RUN, "left_semi").select(
            DAY, *self.groups, "entered_count", "left_count", F.col("members").alias("transactions"),
            F.when(F.col("amounts") > 0, F.col("exact").cast("double") + F.col("vast")).alias(self.amount))
