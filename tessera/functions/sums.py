"""Order-independent sums of DOUBLE money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Beyond this an amount isn't summed as a decimal; sums of 10^12 smaller ones still fit one.
LARGEST_EXACT = 1e15


def exact_sum(c, scale: int = 10) -> Column:
    """Sum DOUBLE amounts so that the total does not depend on row order.

    Floating-point addition is not associative: the same rows summed over a
    different partitioning can differ in the last bits.  Amounts that a decimal
    of ``scale`` places holds to twelve digits are summed as decimals.  Very large or fine
    ones, infinities and NaN are summed as they are.  NULL if all are NULL.
    """
    v = F.col(c) if isinstance(c, str) else c
    as_decimal = F.when(F.abs(v) < LARGEST_EXACT, v).try_cast(f"decimal(38,{scale})")
    holds = F.coalesce(F.abs(as_decimal.cast("double") - v) <= F.abs(v) * 1e-12, F.lit(False))
    total = F.sum(F.when(holds, as_decimal)).cast("double")
    rest = F.sum(F.when(~holds, v))
    return F.when(rest.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + rest)
