"""Embedding tables: usable vectors, near-duplicates by sign hashing, and exact top-k search by tiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.documents import scratch, table

#: Vectors that a hash bucket holds on average, and most rows in one side of a tile.
BUCKET, BLOCK = 1024, 2048
#: Share of pairs right at the threshold that meet in one table or more.
RECALL = 0.998
#: Candidates and queries in one tile of the search, and tiles whose lists are merged at once.
SHARD, QUERIES, FAN_IN = 8192, 2048, 32


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors without null or non-finite components.

    Rows with the same id are one vector: the greatest of theirs.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
            .where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _hash_tables(rows: int, similarity: float) -> tuple[int, int]:
    """Bits of a key, so that buckets keep their size as the input grows, and tables needed for RECALL."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / BUCKET)))
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, 1 if meet == 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - meet))


def _sign_keys(bits: int, tables: int):
    """For each vector its key in every table: on which sides of random hyperplanes it lies."""

    @F.arrow_udf("array<int>")
    def keys(batch: pa.Array) -> pa.Array:
        out = np.zeros((len(batch), tables), np.int32)
        sizes = batch.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([size, bits, tables]).standard_normal((size, tables * bits))
            sides = (_matrix(pa.chunked_array([batch.take(pa.array(own))]), len(own)) @ planes > 0).reshape(len(own), tables, bits)
            out[own] = sides @ (1 << np.arange(bits, dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables), pa.array(out.ravel()))

    return keys


def _tile_links(similarity: float):
    """Counts each row's links in one tile and names the least id that they reach within it."""

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        turn, crossing = key[0].as_py(), key[3].as_py() != key[4].as_py()
        group = group.sort_by("vec_id")
        ids, copies, block = (group.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        x = _matrix(group.column("embedding"), len(ids))
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        keys = np.stack(group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :turn], axis=1) if turn else None
        linked, links = np.zeros((len(ids), len(ids)), bool), np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 512):
            part = slice(start, start + 512)
            linked[part] = x[part] @ x.T >= similarity
        np.fill_diagonal(linked, False)
        if crossing:
            linked &= block[:, None] != block[None, :]
        for start in range(0, len(ids), 512):  # a pair counts in the first table where it meets
            fresh = linked[start:start + 512].copy()
            if turn and fresh.any():
                for earlier in keys:
                    fresh &= earlier[start:start + 512, None] != earlier[None, :]
            links[start:start + 512] = fresh @ copies
        some = np.flatnonzero(linked.any(axis=1))
        linked, least = linked[np.ix_(some, some)], np.arange(len(some))
        while len(some):
            reached = np.minimum(least, np.array([least[row].min() for row in linked], np.int64))
            reached = reached[reached]
            if (reached == least).all():
                break
            least = reached
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[some][least]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each id of ``vec_id`` and ``embedding``.

    Vectors link when their cosine is ``similarity`` or more.  Those that are null,
    zero, or hold null or non-finite components link with nothing, nor do vectors
    of different lengths.  Equal vectors are compared once.  A bucket too large for
    one task is cut into blocks, and every two blocks make a tile.
    """
    store = scratch(vectors.sparkSession, "vectors")
    good = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0)).select(
        "*", F.xxhash64("embedding").alias("hash_a"), F.xxhash64(F.lit(1), "embedding").alias("hash_b"))
    same = ["hash_a", "hash_b"]
    distinct = store.save(good.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                                  F.first("embedding").alias("embedding")), "distinct")
    bits, tables = _hash_tables(distinct.count(), similarity)
    signed = store.save(distinct.withColumn("keys", _sign_keys(bits, tables)("embedding")), "signed")
    bucket = ["turn", "key", "width"]
    places = signed.select("vec_id", F.size("embedding").alias("width"), F.posexplode("keys").alias("turn", "key"))
    blocks = places.groupBy(*bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    tiles = (places.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    found = store.save(tiles.join(signed.drop(*same), "vec_id").groupBy(*bucket, "first", "second").applyInArrow(
        _tile_links(similarity), "vec_id long, links long, root long"), "links")
    classes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).distinct())
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    members = (distinct.select(*same, "vec_id", "copies").join(counts, "vec_id", "left")
               .join(classes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "vec_id").alias("component_id")))
    return (vectors.select("vec_id").distinct().join(good.select("vec_id", *same).join(members, same), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _tile_best(k: int):
    """Each query's best candidates in one tile."""

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        owners, ids = queries.column("query_id").to_numpy(), candidates.column("vec_id").to_numpy()
        rows: list[np.ndarray] = []
        if len(owners) and len(ids):
            q, c = (column.combine_chunks().flatten().to_numpy().reshape(n, -1)
                    for column, n in ((queries.column("query"), len(owners)), (candidates.column("embedding"), len(ids))))
            exact = float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < 2 ** 53
            q, c = (m.astype(np.float64 if exact else object) for m in (q, c))
            for start in range(0, len(owners), 256):
                scores = q[start:start + 256] @ c.T
                scores = scores.astype(np.int64) if exact else np.clip(scores, -2 ** 63 + 1, 2 ** 63 - 1).astype(np.int64)
                own = owners[start:start + 256]
                scores[own[:, None] == ids[None, :]] = -2 ** 63
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -2 ** 63)
                row, column = np.nonzero((scores >= least[:, None]) & (scores > -2 ** 63))
                value = scores[row, column]
                order = np.lexsort((column, -value, row))
                row, column, value = row[order], column[order], value[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                rows.append(np.stack([own[row], ids[column], value])[:, place < k])
        query, vector, score = np.concatenate([np.zeros((3, 0), np.int64), *rows], axis=1)
        shard = candidates.column("shard")[0].as_py() if candidates.num_rows else 0
        return pa.table({"query_id": query, "shard": np.full(len(query), shard, np.int64), "vec_id": vector, "score": score})

    return best


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` greatest inner products.

    Both tables have ``vec_id`` and whole-number vectors ``embedding``.  A query's
    own id is no candidate, ties go to the smaller id, and vectors of different
    lengths aren't compared.  Scores beyond a long's range stay at its ends.
    Queries and candidates are spread over blocks and shards, each pair of which is
    one matrix product; the lists are then merged some shards at a time.
    """
    shards, blocks = (max(1, -(-t.count() // size)) for t, size in ((candidates, SHARD), (queries, QUERIES)))
    number = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).select(
        "*", F.size("query").alias("query_width"), number("query_id", blocks).alias("query_block"), every(shards).alias("query_shard"))
    held = candidates.select("vec_id", "embedding", F.size("embedding").alias("width"), number("vec_id", shards).alias("shard"),
                             every(blocks).alias("block"))
    best = (asked.groupBy("query_block", "query_shard", "query_width").cogroup(held.groupBy("block", "shard", "width"))
            .applyInArrow(_tile_best(k), "query_id long, shard long, vec_id long, score long"))
    while True:
        best = best.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        shards = -(-shards // FAN_IN)
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, on components in 1024ths."""
    whole = store_quantized(usable_vectors(table(spark, data_dir, "embeddings")))
    return top_k(whole.where(F.col("vec_id") % 100 == 0), whole, 10)


def store_quantized(vectors: DataFrame, steps: int = 1024) -> DataFrame:
    """The vectors in whole steps, written once because a search reads them several times."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return scratch(vectors.sparkSession, "search").save(vectors.select("vec_id", whole.alias("embedding")), "quantized")
