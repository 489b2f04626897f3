"""SentencePiece BPE encoding and decoding by vectorised merge rounds over whole slices of text.

A text is cut wherever no piece of the vocabulary has its two neighbouring
characters side by side, as no merge can cross such a place.  What lies between
cuts is a word here, and each distinct word is merged once.  A round finds the
best pair of every word at once, merges all its occurrences from the left, and
leaves out the words that have no pair left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import table
from tessera.llm.text_arrays import CODE_POINTS, SpanKeys, mix, slices, text_slices

#: Stands for a space in pieces.
SPACE = "▁"
#: Rank of what is no piece.
NONE = np.int64(1) << 40
#: Characters in a word from which it is merged by itself, one pair after another.
LONG_WORD = 256
#: Bits that tell which characters can stand side by side in a piece; a false yes only spares a cut.
NEIGHBOURS = 1 << 24


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = number() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
        yield tag >> 3, data[at:at + size]
        at += size


def _space_runs(pieces: dict[int, int]) -> list[list[int]]:
    """The pieces of a run of each number of spaces up to the longest piece's, by that piece's length and id.

    All rank alike, so the leftmost two that make a piece merge next.
    """
    found = []
    for size in range(max(pieces) + 1):
        parts = [1] * size
        while at := [i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in pieces][:1]:
            parts[at[0]:at[0] + 2] = [parts[at[0]] + parts[at[0] + 1]]
        found.append([pieces[part] for part in parts])
    return found


class PieceTokenizer:
    """A BPE model file of the sentencepiece library that has byte pieces and doesn't normalise.

    Texts begin with an added space, as such models are trained.  Runs of spaces
    may be pieces if they share the last rank.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            parts = list(_fields(file.read()))
        pieces = [dict(_fields(value)) for number, value in parts if number == 1]
        trained, normal = (dict(_fields(next(value for number, value in parts if number == n))) for n in (2, 3))
        kinds = [piece.get(3, 1) for piece in pieces]
        names = [piece[1].decode() for piece in pieces]
        if trained.get(3) != 2 or normal.get(2) or not normal.get(3, 1) or normal.get(4, 1) or not set(kinds) <= {1, 2, 3, 6} or kinds.count(6) != 256:
            raise ValueError(f"{path} is no byte-fallback BPE model without normalisation")
        scores = np.array([np.frombuffer(piece.get(2, bytes(4)), "<f4")[0] for piece in pieces])
        self._size = len(pieces)
        self._end = next((i for i, name in enumerate(names) if name == "</s>"), None)
        own = {name: i for i, name in enumerate(names) if kinds[i] == 1}
        runs = sorted((name for name in own if len(name) > 1 and not name.strip(SPACE)), key=len)
        rest = [i for name, i in own.items() if len(name) > 1 and name.strip(SPACE)]
        if (len(set(scores[rest])) < len(rest) or len({scores[own[name]] for name in runs}) > 1
                or (runs and scores[own[runs[0]]] >= scores[rest].min()) or any(SPACE in names[i][1:] for i in rest)):
            raise ValueError(f"{path} has pieces that share a score or hold a space inside")
        self._space = own[SPACE]
        self._space_runs = _space_runs({1: self._space} | {len(name): own[name] for name in runs})

        # A symbol is a piece's id, or the vocabulary's size and the code point of a character that is no piece.
        self._of_point = np.arange(CODE_POINTS, dtype=np.int64) + self._size
        for name, i in own.items():
            if len(name) == 1:
                self._of_point[ord(name)] = i
        self._rank = np.full(self._size, NONE)
        self._rank[rest] = np.argsort(np.argsort(-scores[rest], kind="stable"))
        symbol = lambda part: int(self._of_point[ord(part)]) if len(part) == 1 else own.get(part)
        splits = [(symbol(name[:k]), symbol(name[k:]), i) for name, i in own.items() if name.strip(SPACE) for k in range(1, len(name))]
        left, right, made = np.array([s for s in splits if s[0] is not None and s[1] is not None], np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self._pairs, self._made = (left << 32 | right)[order], made[order]
        # After a merge into one of these, a pair that ranks before it can arise beside it.
        self._risky = np.zeros(self._size, dtype=bool)
        for part in (left, right):
            known = part < self._size
            self._risky[part[known][self._rank[made[known]] < self._rank[part[known]]]] = True
        self._beside = np.zeros(NEIGHBOURS, dtype=bool)
        beside = np.array([(ord(a), ord(b)) for name in own if name.strip(SPACE) for a, b in zip(name, name[1:])], np.int64).reshape(-1, 2)
        self._beside[self._neighbours(beside[:, 0], beside[:, 1])] = True

        self._byte = np.zeros(256, np.int64)
        texts = [b""] * self._size
        for i, (name, kind) in enumerate(zip(names, kinds)):
            if kind == 6:
                self._byte[int(name[3:5], 16)] = i
                texts[i] = bytes([int(name[3:5], 16)])
            elif kind == 1:
                texts[i] = name.replace(SPACE, " ").encode()
            elif kind == 2:
                texts[i] = trained.get(44, " ⁇ ".encode())
        self._text_size = np.array([len(t) for t in texts])
        self._text_start = np.cumsum(self._text_size) - self._text_size
        self._text = np.frombuffer(b"".join(texts), np.uint8)

    @staticmethod
    def _neighbours(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 40503 + right) % NEIGHBOURS

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair merges into, and its rank (``NONE`` if nothing)."""
        key = left << 32 | right
        at = np.searchsorted(self._pairs, key).clip(0, len(self._pairs) - 1)
        made = self._made[at]
        return made, np.where(self._pairs[at] == key, self._rank[made], NONE)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words, which stand one after another; give the symbols left and their words."""
        done = []
        made, rank = np.zeros(len(symbols), np.int64), np.full(len(symbols), NONE)
        changed = np.arange(len(symbols))
        while len(symbols):
            last = np.ones(len(word), dtype=bool)
            last[:-1] = word[1:] != word[:-1]
            rank[changed] = NONE
            changed = changed[~last[changed]]
            made[changed], rank[changed] = self._pair(symbols[changed], symbols[changed + 1])
            starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            going = best < NONE
            done.append((symbols[~going], word[~going]))
            at = np.flatnonzero(going & (rank == best))
            first = np.ones(len(at), dtype=bool)
            first[1:] = word[at[1:]] != word[at[:-1]]
            # Of occurrences that overlap, every other one merges, from the left.
            begins = np.ones(len(at), dtype=bool)
            begins[1:] = (np.diff(at) > 1) | first[1:]
            order = np.arange(len(at))
            even = (order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0
            at = at[first | (even & ~self._risky[made[at]])]
            symbols = symbols.copy()
            symbols[at] = made[at]
            beside = np.zeros(len(symbols), dtype=bool)
            beside[at] = beside[np.maximum(at - 1, 0)] = True
            going[at + 1] = False
            symbols, word, made, rank, changed = symbols[going], word[going], made[going], rank[going], np.flatnonzero(beside[going])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word, always the best pair next, in time that grows little faster than its length."""
        made, rank = self._pair(symbols[:-1], symbols[1:])
        some = np.flatnonzero(rank < NONE)
        waiting = list(zip(rank[some].tolist(), some.tolist(), made[some].tolist(), (some + 1).tolist()))
        heapq.heapify(waiting)
        known = dict(zip(self._pairs.tolist(), self._made.tolist()))
        own, after, before = symbols.tolist(), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        while waiting:
            _, a, piece, b = heapq.heappop(waiting)
            if own[a] is None or after[a] != b or b == len(own) or known.get(own[a] << 32 | own[b]) != piece:
                continue
            own[a], own[b], after[a] = piece, None, after[b]
            if after[b] < len(own):
                before[after[b]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y < len(own) and (new := known.get(own[x] << 32 | own[y])) is not None:
                    heapq.heappush(waiting, (int(self._rank[new]), x, new, y))
        return np.array([s for s in own if s is not None], np.int64)

    def _merge_words(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of each word, one after another, and how many each has."""
        word = np.repeat(np.arange(len(starts)), sizes)
        taken = symbols[np.arange(len(word)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]
        long = sizes >= LONG_WORD
        found = [self._merge(taken[~long[word]], word[~long[word]])]
        for i in np.flatnonzero(long).tolist():
            out = self._merge_long(symbols[starts[i]:starts[i] + sizes[i]])
            found.append((out, np.full(len(out), i)))
        left, word = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(word, kind="stable")
        return left[order], np.bincount(word, minlength=len(starts))

    def _join_spaces(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put spaces that no word took together, from the left, into the longest runs that are pieces."""
        longest = len(self._space_runs) - 1
        single = ids == self._space
        if longest == 1 or not single.any():
            return ids, owner
        begins = single.copy()
        begins[1:] &= ~single[:-1] | (owner[1:] != owner[:-1])
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(begins, np.arange(len(ids)), 0))
        heads = ~single | (place % longest == 0)
        size = np.diff(np.append(np.flatnonzero(heads), len(ids)))
        ids, owner, size = ids[heads], owner[heads], np.where(single[heads], size, 0)
        counts = np.array([1, *map(len, self._space_runs[1:])])[size]
        starts = np.cumsum(counts) - counts
        ids, owner = np.repeat(ids, counts), np.repeat(owner, counts)
        for n in np.unique(size[size > 1]).tolist():
            at = starts[size == n]
            for k, piece in enumerate(self._space_runs[n]):
                ids[at + k] = piece
        return ids, owner

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        points = np.frombuffer("".join([SPACE + t for t in texts if t]).encode("utf-32-le"), np.uint32).astype(np.int64)
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        points[points == 32] = ord(SPACE)
        lengths = np.array([len(t) + 1 if t else 0 for t in texts])
        owner = np.repeat(np.arange(len(texts)), lengths)
        cut = np.ones(len(points), dtype=bool)
        cut[1:] = (owner[1:] != owner[:-1]) | ~self._beside[self._neighbours(points[:-1], points[1:])]
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(points))
        _, first, word = np.unique(SpanKeys(mix(points))(starts, ends), return_index=True, return_inverse=True)
        left, sizes = self._merge_words(self._of_point[points], starts[first], (ends - starts)[first])
        offsets = np.cumsum(sizes) - sizes
        taken = sizes[word]
        ids = left[np.arange(taken.sum()) + np.repeat(offsets[word] - (np.cumsum(taken) - taken), taken)]
        ids, owner = self._join_spaces(ids, np.repeat(owner[starts], taken))
        unknown = ids >= self._size
        if unknown.any():
            own = ids[unknown] - self._size
            data = np.frombuffer("".join(map(chr, own.tolist())).encode(), np.uint8)
            width = np.ones(len(ids), np.int64)
            width[unknown] = 1 + (own >= 0x80) + (own >= 0x800) + (own >= 0x10000)
            unknown, ids, owner = (np.repeat(column, width) for column in (unknown, ids, owner))
            ids[unknown] = self._byte[data]
        return ids, np.bincount(owner, minlength=len(texts))

    @property
    def end_id(self) -> int:
        return self._end

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The text of each list of ids; ``counts`` says how many each has."""
        sizes = self._text_size[ids]
        data = self._text[np.arange(sizes.sum()) + np.repeat(self._text_start[ids] - (np.cumsum(sizes) - sizes), sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a + (data[a:a + 1] == b" " and a < b):b] for a, b in zip(ends, ends[1:])]  # without the added space


@cache
def _tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def piece_ids(text: str, path: str) -> Column:
    """The ids of a text column and the end id after them; a null text counts as empty and has the end id alone."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(path)
        for texts in text_slices(batches, most_items=4096, most_size=500_000):
            ids, counts = tokenizer.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts + 1)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.insert(ids, np.cumsum(counts), tokenizer.end_id).astype(np.int32)))

    return encode(text)


def piece_text(ids: str, path: str) -> Column:
    """The text of a column of id arrays, as UTF-8 bytes; a null array has none."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch.value_lengths().fill_null(0).to_pylist(), most_items=4096, most_size=200_000):
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.array(_tokenizer(path).decode(own.flatten().to_numpy(), own.value_lengths().fill_null(0).to_numpy()), pa.binary())

    return decode(ids)


def document_piece_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to.

    The tokenizer folder defaults to ``TOKENIZER_DIR``.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    tokens = table(spark, data_dir, "documents").select("doc_id", piece_ids("text", path).alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2(piece_text("ids", path), 256).alias("decoded_sha256"))
