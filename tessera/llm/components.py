"""Connected components of graphs of any size, as joins and aggregations over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.documents import scratch


def _hang_below_least(edges: DataFrame) -> DataFrame:
    """Give each node's greater neighbours the least of its neighbourhood as their neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
    greater = edges.select(F.col("low").alias("node"), "high")
    return (greater.join(least, "node").select("high", F.col("least").alias("low"))
            .unionByName(edges).distinct())


def _join_lesser(edges: DataFrame) -> DataFrame:
    """Replace each node's lesser neighbours by the least of them, and tie those to it as well."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (edges.join(least, "high")
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                      F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge"))
            .select("edge.*").where("high > low").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (its least reachable node) for every node of an edge ``a``-``b``.

    A node alone in its component has no row.  Each pass at least joins every
    node's lesser neighbours, and passes end when the edges stay as they are,
    after about the logarithm of the longest path.  Each pass is a written table.
    """
    store = scratch(edges.sparkSession, "components")
    current = store.save(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .distinct(), "edges0")
    before, turn = None, 0
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.countDistinct("high")).first()
        if state[0] == 0 or state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component_id")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component_id")).distinct())
        before, turn = state, turn + 1
        current = store.save(_join_lesser(_hang_below_least(current)), f"edges{turn}")
