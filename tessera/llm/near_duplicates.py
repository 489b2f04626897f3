"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its word shingles.  Under each hash function both the
least and the greatest value of the set are kept, so one evaluation gives two
entries of the signature.  Documents that agree in all entries of one band are
candidates.  Candidates are linked only if their full sets are similar enough,
and linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.documents import scratch, table
from tessera.llm.text_arrays import SpanKeys, mix, runs, text_slices

#: Two sets with a similarity of 0.8 share a band of 7 entries with probability 0.21,
#: and one band or more of 36 with 0.9998.
BAND_ROWS, BANDS = 7, 36
FUNCTIONS = BAND_ROWS * BANDS // 2
#: Set members hashed at once, and most documents in one side of a tile of comparisons.
TILE, BLOCK = 4096, 1024


@cache
def _hash_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odd factors and offsets for 32-bit keys, and factors that join a band's entries."""
    draw = np.random.default_rng(1997)
    return (draw.integers(0, 1 << 31, (FUNCTIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            draw.integers(0, 1 << 32, (FUNCTIONS, 1), dtype=np.uint32), draw.integers(0, 1 << 63, (1, BAND_ROWS), dtype=np.uint64))


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted keys of its distinct shingles of so many words.

    Words are what stands between spaces, tabs and line breaks, with A to Z in
    lower case.  A text with fewer words is one shingle; one without any has none.
    """
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    starts, ends = runs((data != 32) & ((data < 9) | (data > 13)))
    keys = SpanKeys(mix(data.astype(np.uint64) + np.uint64(1)))(starts, ends)
    edges = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    padded, joined = np.concatenate([keys, np.zeros(words, np.uint64)]), np.zeros(len(keys), np.uint64)
    factors = [np.uint64(pow(0xD1342543DE82EF95, i + 1, 1 << 64)) for i in range(words)]
    with np.errstate(over="ignore"):
        for i, factor in enumerate(factors):
            joined += padded[i:i + len(keys)] * factor
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a >= words:
                yield np.unique(mix(joined[a:b - words + 1]))
            else:
                yield mix(np.array([sum((k * f for k, f in zip(keys[a:b], factors)), np.uint64(b - a))], np.uint64)[:b - a])


def _entries(members: np.ndarray) -> np.ndarray:
    """The signature of a set: the least and the greatest value under each hash function, by turns."""
    factor, offset, _ = _hash_functions()
    low, high = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32), np.zeros(FUNCTIONS, np.uint32)
    short = (members.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), TILE):
        values = short[start:start + TILE] * factor + offset
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def _band_keys(entries: np.ndarray) -> np.ndarray:
    entries = entries.view(np.uint32).reshape(BANDS, BAND_ROWS).astype(np.uint64)
    with np.errstate(over="ignore"):
        return mix((entries * _hash_functions()[2]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


def signature(text: str, words: int) -> Column:
    """``n_shingles``, a key of the whole set in two halves, and band keys (none for an empty set) of a text column."""

    @F.arrow_udf("struct<n_shingles:long,set_a:long,set_b:long,bands:array<long>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            sizes, halves, bands = [], [], []
            for members in shingle_sets(texts, words):
                sizes.append(len(members))
                halves.append((members.sum(dtype=np.uint64), mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)))
                bands.append(_band_keys(_entries(members)) if len(members) else members)
            halves = np.array(halves, np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["n_shingles", "set_a", "set_b", "bands"])

    return sign(text)


def shingles(text: str, words: int) -> Column:
    """The sorted keys of a text column's distinct shingles."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            sets = list(shingle_sets(texts, words))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))

    return keys(text)


def _set_entries(members: str) -> Column:
    """The signature of a column of shingle keys."""

    @F.arrow_udf("array<int>")
    def entries(batch: pa.Array) -> pa.Array:
        flat, ends = batch.flatten().to_numpy(), np.cumsum(batch.value_lengths().to_numpy())
        found = [_entries(flat[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * 2 * FUNCTIONS),
                                        pa.array(np.concatenate([np.zeros(0, np.uint32), *found]).view(np.int32)))

    return entries(members)


def _likely_pairs(similarity: float):
    """Pairs of one tile in different components whose signatures and distances leave a link open.

    A pair that meets in several bands is returned in the first of them.
    """
    # The share of equal entries strays from the similarity by this much in fewer than one pair of 30,000.
    least = 2 * FUNCTIONS * (similarity - 4 * (similarity * (1 - similarity) / (2 * FUNCTIONS)) ** 0.5)

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        ids, parts, away, block = (group.column(c).to_numpy() for c in ("doc_id", "component_id", "away", "block"))
        entries = group.column("entries").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        crossing, found = key[1].as_py() != key[2].as_py(), [np.zeros((2, 0), np.int64)]
        turn = int(np.flatnonzero(_band_keys(entries[0]).view(np.int64) == key[0].as_py())[0])
        bands = entries.reshape(len(ids), BANDS, BAND_ROWS)[:, :turn]
        for i in range(len(ids)):
            open_to = (ids > ids[i]) & (parts != parts[i]) & (np.abs(away - away[i]) <= 1 - similarity + 1e-9)
            if crossing:
                open_to &= block != block[i]
            others = np.flatnonzero(open_to)
            others = others[(entries[others] == entries[i]).sum(axis=1) >= least]
            others = others[~(bands[others] == bands[i]).all(axis=2).any(axis=1)]
            found.append(np.stack([np.full(len(others), ids[i]), ids[others]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return compare


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with the number of shingles they share and have in all."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("members_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("members_b"))
    shared = F.size(F.array_intersect("members_a", "members_b"))
    return (pairs.join(second, "b").join(first, "a")
            .select("a", "b", shared.alias("shared"), (F.size("members_a") + F.size("members_b") - shared).alias("total")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``doc_id`` and ``text``.

    Documents are linked if they share ``percent`` of all their shingles or more.
    ``component_id`` is the least id that links reach, and ``kept`` marks the
    document with that id.  Null and empty texts are linked with nothing.

    In each band's group every document is first compared with the one of least
    id.  Most groups are then one component.  Where some aren't, only documents of
    different components are compared, and of those only pairs that both their
    signatures and the triangle inequality for their distances to the first
    document leave open.
    """
    store = scratch(docs.sparkSession, "near-duplicates")
    signed = store.save(docs.select("doc_id", signature("text", words).alias("s")).select("doc_id", "s.*"), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    distinct = store.save(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first")).select(*same, "first.*"), "distinct")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    groups = store.save(banded.join(leaders, "band").select("band", "leader", "doc_id"), "groups")
    alike = groups.select("doc_id").distinct()
    sets = store.save(docs.join(alike, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                      .select("doc_id", shingles("text", words).alias("members")), "sets")

    near = F.col("shared") * 100 >= F.col("total") * percent
    stars = groups.where("leader < doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    measured = store.save(_measure(stars, sets), "stars")
    links = measured.where(near).select("a", "b")
    classes = connected_components(links)

    away = F.coalesce(1 - F.col("shared") / F.col("total"), F.lit(0.0))
    placed = (groups.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component_id", F.coalesce("component_id", "doc_id"))
              .join(measured.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), "shared", "total"), ["leader", "doc_id"], "left")
              .select("band", "leader", "doc_id", "component_id", away.alias("away")))
    sizes = placed.groupBy("band").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"),
                                       F.ceil(F.count("*") / BLOCK).alias("blocks")).where("x < y").select("band", "blocks")
    open_groups = store.save(placed.join(sizes, "band").where("leader < doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "open")
    entries = sets.join(open_groups.select("doc_id").distinct(), "doc_id").select("doc_id", _set_entries("members").alias("entries"))
    across = (open_groups.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("band", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "doc_id", "component_id", "away", "block")
              .join(entries, "doc_id").groupBy("band", "first", "second").applyInArrow(_likely_pairs(percent / 100), "a long, b long").distinct())
    more = store.save(_measure(across, sets).where(near).select("a", "b"), "more")
    if not more.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component_id").alias("b")).unionByName(more))

    members = distinct.select(*same, F.col("doc_id").alias("first")).join(
        classes.select(F.col("node").alias("first"), "component_id"), "first", "left").select(
        *same, F.coalesce("component_id", "first").alias("component_id"))
    return (signed.select("doc_id", *same).join(members, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents by four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"), words=4)
