"""Token ids by a vocabulary file of the tokenizers library, with each distinct word encoded once.

The file's tokenizer must drop white space, lower the case and never join what a
space, a tab or a line break parts.  A text's ids are then those of its words one
after another, and the words' ids are kept for the next time they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.text_arrays import SpanKeys, code_points, mix, text_slices

#: Words whose ids are kept; beyond that the store starts anew.
KEPT_WORDS = 1_000_000
#: Words that are encoded in one call.
CALL = 64


class WordTokenizer:
    """Encodes lists of texts and remembers the ids of words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids: np.ndarray = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words of letters alone end in one known kind of token and can share a call."""
        found: list[np.ndarray | None] = [None] * len(words)
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        calls = [plain[i:i + CALL] for i in range(0, len(plain), CALL)]
        for own, out in zip(calls, self._encode([" ".join([words[i] for i in own]) for own in calls])):
            ends = np.flatnonzero(self._ends_word[out]) + 1
            if len(ends) == len(own):
                for i, part in zip(own, np.split(out, ends[:-1])):
                    found[i] = part
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._encode([words[i] for i in rest])):
            found[i] = ids
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = self._encode_words(words)
        sizes = np.array([len(i) for i in ids], np.int64)
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.concatenate([self._ids, *ids])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._starts, self._sizes = (np.insert(old, at, new) for old, new in (
            (self._keys, keys), (self._starts, starts), (self._sizes, sizes)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        points, owner = code_points(texts)
        upper = (points >= 65) & (points <= 90)
        points = np.where(upper, points + 32, points)
        space = (points == 32) | (points == 9) | (points == 10) | (points == 13)
        # A full stop or comma after a Latin letter is a word of its own for any such tokenizer.
        letter = ((points >= 97) & (points <= 122)) | ((points >= 0xDF) & (points <= 0xFF) & (points != 0xF7))
        apart = np.zeros(len(points), dtype=bool)
        apart[1:] = ((points[1:] == 46) | (points[1:] == 44)) & letter[:-1]
        begins = ~space
        begins[1:] &= space[:-1] | apart[1:]
        starts = np.flatnonzero(begins)
        stops = space | begins
        ends = np.flatnonzero(stops[1:] & ~space[:-1]) + 1
        keys = SpanKeys(mix(points))(starts, ends)
        distinct, first, word = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self._keys, distinct).clip(0, max(0, len(self._keys) - 1))
        new = self._keys[at] != distinct if len(self._keys) else np.ones(len(distinct), bool)
        if new.any():
            joined = "".join([t + "\n" for t in texts])
            self._learn(distinct[new], [joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self._keys, distinct)
        sizes = self._sizes[at][word]
        before = np.cumsum(sizes) - sizes
        ids = self._ids[np.repeat(self._starts[at][word] - before, sizes) + np.arange(sizes.sum())]
        return ids, np.bincount(owner[starts], weights=sizes, minlength=len(texts)).astype(np.int64)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def document_tokens(text: str, path: str, end_id: int) -> Column:
    """The ids of a text column, then ``end_id``, as binary: four bytes each, the lowest first. Null counts as empty."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches, most_items=4096, most_size=1_000_000):
            ids, counts = _tokenizer(path).encode(texts)
            data = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            offsets = (np.concatenate([[0], np.cumsum(counts + 1)]) * 4).astype(np.int32)
            yield pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return encode(text)
