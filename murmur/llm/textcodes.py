"""Vectorised word and piece hashes over Arrow string arrays.

Texts are hashed as one block of UTF-8 bytes: a polynomial prefix sum modulo
2**64 gives the hash of any byte range by one subtraction, so no Python object
is made for a word. Words are the runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a block of texts; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray  # all bytes
    offsets: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray  # one 64-bit hash per word
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        m = min(done, n - done)
        np.multiply(out[:m], np.uint64(pow(base, done, 1 << 64)), out=out[done:done + m])
        done += m
    return out


class Hasher:
    """Hashes ranges of an integer sequence; keeps its tables of powers."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)
        self.letters = mix(np.arange(1, 257, dtype=np.uint64))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values) + 1:
            n = max(len(values) + 1, 2 * len(self.up))
            self.up, self.down = powers(BASE, n), powers(INVERSE, n)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=out[1:])
        return out

    def ranges(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def words(self, texts: pa.Array) -> Words:
        data, offsets = raw_bytes(texts)
        inside = ~white_space()[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        codes = self.ranges(self.prefix(self.letters[data]), starts, ends)
        return Words(data, offsets, starts, ends, codes, np.searchsorted(starts, offsets))


def white_space() -> np.ndarray:
    """True at the bytes that part words: blank, tab, line feed, VT, FF, CR."""
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and each text's offsets; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.diff(raw_bytes(batch.column(column))[1]))
        at = 0
        while at < batch.num_rows:
            reach = (sizes[at - 1] if at else 0) + most
            end = max(at + 1, int(np.searchsorted(sizes, reach, side="right")))
            yield batch.slice(at, end - at)
            at = end


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True at the positions 0..n-1 that lie in any of the ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values over consecutive ranges, empty ones included."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
