"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has room for so many tokens, so many documents and so much attention
cost (the sum of its pieces' squared lengths).  Pieces are placed from the
longest to the shortest, each into the open sequence that suits it best among
those with room in every respect.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import scratch, table
from tessera.llm.word_tokens import document_tokens

#: Pieces packed together; one sequence of each such group may stay partly empty.
GROUP_PIECES = 20_000


def best_fit(lengths: np.ndarray, room: tuple[float, float, float], rule: str = "norm",
             weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each piece.

    ``room`` has a sequence's tokens, documents and attention cost.  All are
    measured as shares of it.  ``rule`` is ``norm`` for the least weighted norm
    of what would stay free, or ``dot`` for the greatest weighted product of what
    the piece needs and what is free.  Ties go to the sequence opened first.  A
    piece that exceeds the room by itself gets a sequence of its own.
    """
    scale, weight = np.array(room, dtype=float), np.array(weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = np.array([lengths.min(initial=0), 1, lengths.min(initial=0) ** 2]) / scale
    free, number, filled = np.empty((3, 1024)), np.empty(1024, np.int64), np.empty(1024, np.int64)
    is_open = opened = 0
    for turn, i in enumerate(order.tolist()):
        length = int(lengths[i])
        need = np.array([length, 1, length * length]) / scale
        if turn % 256 == 0:  # forget sequences without room for even the shortest piece
            keep = np.flatnonzero((free[:, :is_open] >= least[:, None] - 1e-12).all(axis=0))
            free[:, :len(keep)], number[:len(keep)], filled[:len(keep)] = free[:, keep], number[keep], filled[keep]
            is_open = len(keep)
        left = free[:, :is_open] - need[:, None]
        fits = np.flatnonzero((left >= -1e-12).all(axis=0))
        if len(fits):
            cost = weight @ left[:, fits] ** 2 if rule == "norm" else -(weight * need) @ free[:, fits]
            at = fits[cost.argmin()]
        else:
            if is_open == len(number):
                free, number, filled = np.hstack([free, free]), np.tile(number, 2), np.tile(filled, 2)
            at = is_open
            free[:, at], number[at], filled[at] = 1, opened, 0
            is_open, opened = is_open + 1, opened + 1
        sequence[i], offset[i] = number[at], filled[at]
        free[:, at] -= need
        filled[at] += length
    return sequence, offset


def cut(tokens: DataFrame, size: int) -> DataFrame:
    """Rows of ``piece``, ``start`` and ``ids`` for documents with binary ``ids``, each of ``size`` tokens at most."""
    pieces = F.transform(F.sequence(F.lit(0), ((F.octet_length("ids") / 4 - 1) / size).cast("int")),
                         lambda i: F.expr("ids").substr(i * (4 * size) + 1, F.lit(4 * size)))
    return (tokens.select(*[c for c in tokens.columns if c != "ids"], F.posexplode(pieces).alias("piece", "ids"))
            .withColumn("start", F.col("piece").cast("long") * size))


def assign_sequences(pieces: DataFrame, groups: int, tokens: int = 2048, documents: int | None = None,
                     attention: int | None = None, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Without ``documents`` and ``attention``, only tokens limit a sequence.
    Pieces are spread over ``groups`` by their keys and packed group by group.
    """
    room = (tokens, documents or tokens, attention or tokens * tokens)
    spread = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = spread.drop("sequence_id", "offset").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(group.column("length").to_numpy(), room, rule)
        first = group.column("pack_group")[0].as_py() << 32
        return group.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    return spread.drop("sequence_id", "offset").groupBy("pack_group").applyInArrow(pack, schema).drop("pack_group")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, documents: int | None = None,
                   attention: int | None = None) -> DataFrame:
    """Tokenize ``text`` and pack every document: a row for each piece with its place.

    Each document's ids end with ``end_id``, so a null or empty text is one token.
    Only documents of more than ``size`` tokens are cut.  ``documents`` and ``attention``
    limit a sequence's pieces and the sum of their squared lengths.
    """
    tokens = docs.select("doc_id", document_tokens("text", tokenizer, end_id).alias("ids"))
    pieces = cut(tokens, size).select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                                      F.crc32("ids").alias("ids_crc32"))
    pieces = scratch(docs.sparkSession, "packing").save(pieces, "pieces")  # numbers only, counted and then packed
    return assign_sequences(pieces, max(1, -(-pieces.count() // GROUP_PIECES)), size, documents, attention)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of up to 2048 tokens; the tokenizer folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
