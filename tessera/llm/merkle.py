"""Merkle manifests: digests that prove which rows a table had.

Each row's digest is a leaf.  The leaves of a group stand in order of their key,
and every run of eight makes a node, whose digest covers theirs, until one is
left: the group's.  The groups' digests make one more tree, whose top is the
digest of the whole table.

Every node carries the interval of leaf ranks that it covers.  A node's parent is
the one in the same bucket of its level whose interval contains its own, and its
siblings are what the parent covers besides it.  So each level takes one join on
keys of at most eight rows, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.documents import scratch
from tessera.operators.dml import with_identity
from tessera.storage import Warehouse

#: Nodes that make one of the next level.
FAN_OUT = 8


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 (lower-case hex) of the fields' values: ``-`` for null, else the number of bytes, ``:`` and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def fold(leaf: Column, path: Column) -> Column:
    """The digest at the top of a tree, computed from a leaf and its siblings on the way up."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(rows: DataFrame, store: Warehouse, name: str) -> DataFrame:
    """Leaves from rows of ``row``, ``group``, ``key`` and ``digest``: their tree, its leaves, and the interval of their rank."""
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    placed = with_identity(store.save(rows, f"{name}_rows"), "place", order, start=0)
    trees = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("total"))
    rank = F.col("place") - F.col("tree")
    return store.save(placed.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "tree", "total", rank.alias("lo"), (rank + 1).alias("hi"), "digest"), f"{name}_0")


def _levels(leaves: DataFrame, store: Warehouse, name: str) -> list[DataFrame]:
    """The nodes of all trees, a table for each level from the leaves up; a tree ends at the level of its one last node."""
    levels, covered = [leaves], 1
    most = leaves.agg(F.max("total")).first()[0] or 0
    while covered < most:
        below, covered = levels[-1].where(F.col("total") > covered), covered * FAN_OUT
        runs = below.groupBy("tree", "total", F.floor(F.col("lo") / covered).alias("bucket")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("parts"))
        nodes = runs.select("tree", "total", "lo", "hi", F.sha2(_joined(F.col("parts")), 256).alias("digest"), "parts")
        levels.append(store.save(nodes, f"{name}_{len(levels)}"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Each tree's last node."""
    found = [nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("total"))).select("tree", "total", "digest", F.lit(i).alias("level"))
             for i, nodes in enumerate(levels)]
    tops = found[0]
    for more in found[1:]:
        tops = tops.unionByName(more)
    return tops


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``proof``, whose ``path`` goes on with that of their tree's top in ``tops``."""
    above = None
    for level in range(len(levels) - 1, -1, -1):
        covered = FAN_OUT ** (level + 1)
        # What lies above a top is known; it has no siblings in its own tree.
        parents = tops.where(F.col("level") == level).select(
            "tree", F.lit(0).cast("long").alias("lo"), F.col("total").alias("hi"),
            F.array().cast("array<struct<lo:long,hi:long,digest:string>>").alias("parts"), "proof")
        if above is not None:
            parents = parents.unionByName(above.select("tree", "lo", "hi", "parts", "proof"))
        parents = parents.select(F.col("tree").alias("in_tree"), F.floor(F.col("lo") / covered).alias("bucket"), F.col("lo").alias("from"),
                                 F.col("hi").alias("to"), F.col("parts").alias("runs"), "proof")
        nodes = levels[level]
        met = nodes.join(parents, (F.col("tree") == F.col("in_tree")) & (F.floor(F.col("lo") / covered) == F.col("bucket"))
                         & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to")))
        step = F.struct(_joined(F.filter("runs", lambda n: n["hi"] <= F.col("lo"))).alias("left"),
                        _joined(F.filter("runs", lambda n: n["lo"] >= F.col("hi"))).alias("right"))
        path = F.when(F.size("runs") > 0, F.concat(F.array(step), "proof.path")).otherwise(F.col("proof.path"))
        above = met.select(*nodes.columns, F.col("proof").withField("path", path).alias("proof"))
    return above


def with_proofs(rows: DataFrame, digest: str, key: str, group: str) -> DataFrame:
    """Add ``proof`` to rows that have a digest: the ``subroot`` of their group, the ``root``, and the ``path`` between.

    The path has a step for each level, with the digests of the siblings to the
    ``left`` and to the ``right``.  Null is a group of its own and comes first, as
    do null keys.  Equal keys stand in order of their digests, and repeated rows
    are leaves of their own.  A column named ``proof`` is replaced.  No rows give none.
    """
    store = scratch(rows.sparkSession, "merkle")
    groups = _levels(_ranked(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"),
                                         F.col(digest).alias("digest")), store, "group"), store, "group")
    subroots = _tops(groups)
    table = _levels(_ranked(subroots.select(F.struct("*").alias("row"), F.lit(0).alias("group"), F.col("tree").alias("key"), "digest"),
                            store, "table"), store, "table")
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(table).withColumn("proof", F.struct(no_steps.alias("path"), F.col("digest").alias("root")))
    tops = _with_paths(table, root).select("row.*", "proof").withColumn("proof", F.col("proof").withField("subroot", F.col("digest")))
    return _with_paths(groups, store.save(tops, "tops")).select(*[F.col("row")[c].alias(c) for c in rows.columns if c != "proof"], "proof")


def verify_rows(rows: DataFrame, fields: Sequence[str], key: str, group: str, delivered: dict[str, str]) -> DataFrame:
    """Check delivered rows against the manifest of the original ones.

    ``fields`` are the columns that digests cover.  ``delivered`` names, for each
    field that may differ, the column with its delivered value.  Returns a row for
    each: its key, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of the
    original, the ``folded_root`` that the delivered values lead to, and whether
    that is the root (``verified``).
    """
    leaves = rows.select(key, group, row_digest(*fields).alias("leaf"), row_digest(*[delivered.get(f, f) for f in fields]).alias("now"))
    path = F.col("proof.path")
    return with_proofs(leaves, "leaf", key, group).select(
        key, "leaf", "proof.subroot", "proof.root", path_digest(path).alias("proof_sha256"), fold(F.col("now"), path).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
