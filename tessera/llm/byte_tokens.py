"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Long texts are encoded in parts.  They are cut only between a word character and
the space or line break after it: no match of the split pattern spans such a
place, so the parts' ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import table
from tessera.llm.text_arrays import text_slices

#: The pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Least length of a part, and of white space that is encoded apart from the pattern, whose matching needs memory for each.
PART, LONG_SPACE = 100_000, 10_000
SAFE_CUT = re.compile(r"(?<=\w)[ \n]")
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


@cache
def _encoding(path: str):
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """The text in order, each part with whether it is one match of the pattern by itself."""
    at = 0
    for run in SPACES.finditer(text):
        # The last white space before a word belongs to what follows.
        end = run.end() - (run.end() < len(text))
        yield from ((p, False) for p in _cut(text[at:run.start()]))
        yield text[run.start():end], True
        at = end
    yield from ((p, False) for p in _cut(text[at:]))


def _cut(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART and (place := SAFE_CUT.search(text, at + PART)):
        yield text[at:place.start()]
        at = place.start()
    if at < len(text):
        yield text[at:]


def encode(text: str, path: str) -> np.ndarray:
    """The ids of one text."""
    encoding = _encoding(path)
    found = [np.array(encoding._encode_single_piece(part), np.uint32) if single
             else encoding.encode_to_numpy(part, disallowed_special=()) for part, single in parts(text)]
    return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint32), *found])


def encoded(text: str, path: str) -> Column:
    """The ids of a text column as an array; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            found = [encode(t, path) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in found])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)))

    return ids(text)


def decoded(ids: str, path: str) -> Column:
    """The raw bytes of a column of id arrays; they need not be valid text."""

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(path)
        for batch in batches:
            flat, at = batch.flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch.value_lengths().fill_null(0).to_numpy())])
            yield pa.array([encoding.decode_bytes(flat[a:b].tolist()) for a, b in zip(at[:-1], at[1:])], pa.binary())

    return raw(ids)


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to.

    The tokenizer folder defaults to ``TOKENIZER_DIR``.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    tokens = table(spark, data_dir, "documents").select("doc_id", encoded("text", path).alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2(decoded("ids", path), 256).alias("decoded_sha256"))
