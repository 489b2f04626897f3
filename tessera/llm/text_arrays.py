"""Whole Arrow batches of text as flat numpy arrays, cut into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Code points beyond the last one that Unicode assigns.
CODE_POINTS = 0x110000


def slices(sizes: list[int], most_items: int = 512, most_size: int = 500_000) -> Iterator[slice]:
    """Consecutive slices of at most ``most_items`` items and ``most_size`` in total.

    An item larger than ``most_size`` gets a slice of its own.
    """
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and (i - start >= most_items or total + size > most_size):
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_slices(batches: Iterator[pa.Array], most_items: int = 512, most_size: int = 500_000) -> Iterator[list[str]]:
    """The texts of all batches in slices of bounded size, so that memory doesn't grow with a batch; null becomes empty."""
    for batch in batches:
        for part in slices(pc.fill_null(pc.binary_length(batch), 0).to_pylist(), most_items, most_size):
            yield [t or "" for t in batch.slice(part.start, part.stop - part.start).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each ended by a line break, and the text each belongs to."""
    points = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le"), dtype=np.uint32)
    return points, np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])


@cache
def lower_letters() -> np.ndarray:
    """For each code point: its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(CODE_POINTS, dtype=np.uint32)
    for i in range(CODE_POINTS):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit keys evenly over all 64 bits."""
    x = x.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


class SpanKeys:
    """64-bit keys for spans of a sequence, equal for equal spans wherever they stand."""

    def __init__(self, symbols: np.ndarray):
        self._size = 1 << max(10, int(len(symbols) + 1).bit_length())
        with np.errstate(over="ignore"):
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * _powers(BASE, self._size)[:len(symbols)])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[ends] - self._sums[starts]) * _powers(BASE_INVERSE, self._size)[starts])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the stretches where ``inside`` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edges[::2], edges[1::2]
