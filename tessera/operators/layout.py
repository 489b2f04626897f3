"""Layout jobs: Z-order clustering and Parquet bloom filters.

Z-ordering interleaves the bits of several columns so rows close in all of
them land in the same file; each file then holds a narrow min/max range per
column and a filter on any of them skips most files.  Bloom filters let a
point lookup on a high-cardinality column skip row groups that cannot hold
the value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def quantile_ranks(df: DataFrame, cols: Sequence[str], bits: int) -> list[Column]:
    """Each column's rank among ``2**bits`` stretches that hold about as many rows each; NULL ranks lowest.

    Borders are approximate percentiles, found in one pass.  However far a value
    lies from the others, it takes up no more of the scale than any other row.
    """
    levels = 1 << bits
    shares = F.lit([i / levels for i in range(1, levels)])
    borders = df.agg(*[F.percentile_approx(c, shares, max(10000, 16 * levels)).alias(f"_b{i}") for i, c in enumerate(cols)]).first()

    def rank(c: str, found) -> Column:
        ordered = F.lit(sorted(set(found or [])) or [0])
        # Binary search for the number of borders that the value has reached.
        steps = F.lit([1 << b for b in reversed(range(bits))])
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step - 1) <= F.col(c), at + step).otherwise(at))
    return [rank(c, borders[i]) for i, c in enumerate(cols)]


def interleave(cols: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) value: bit ``i`` of column ``k`` goes to bit ``i*len+k``."""
    n = len(cols)
    z = F.lit(0).cast("bigint")
    for i in range(bits):
        for k, c in enumerate(cols):
            bit = F.shiftright(c, i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + k))
    return z


def zorder(df: DataFrame, cols: Sequence[str], files: int) -> DataFrame:
    """Rows range-partitioned into ``files`` stretches of the Z-order curve, sorted within.

    The curve runs over ranks, with many more cells than files.  Rows of one cell,
    such as a pair of values that a third of all rows share, are spread by their
    other columns; only rows equal in every column stay together.
    """
    bits = 4 + math.ceil(math.log2(max(files, 2)) / len(cols))
    keyed = df.withColumns({"_z": interleave(quantile_ranks(df, cols, bits), bits), "_spread": F.xxhash64(*df.columns)})
    return keyed.repartitionByRange(files, "_z", "_spread").sortWithinPartitions("_z").drop("_z", "_spread")


def zorder_write(df: DataFrame, cols: Sequence[str], target: str, files: int = 16) -> None:
    """Rewrite ``df`` at ``target`` as at most ``files`` Z-ordered files."""
    zorder(df, cols, files).write.mode("overwrite").parquet(target)


def bloom_write(df: DataFrame, cols: Sequence[str], target: str, fpp: float = 0.01) -> None:
    """Write Parquet with bloom filters on ``cols``.

    Dictionary encoding is turned off for those columns: a column chunk that is
    fully dictionary-encoded gets no bloom filter from the Parquet writer.
    """
    writer = df.write.mode("overwrite")
    for c in cols:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
                  .option(f"parquet.bloom.filter.fpp#{c}", str(fpp))
                  .option(f"parquet.enable.dictionary#{c}", "false"))
    writer.parquet(target)
