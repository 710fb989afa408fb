"""Document fingerprints that tell how much two versions differ.

A fingerprint is an invertible Bloom lookup sketch: every paragraph piece of a
text is hashed into three cells, each holding a count and two sums. The
difference of two sketches holds only the pieces that the versions do not
share. Peeling cells with a single piece left recovers their digests; where
that fails, both sketches are built anew with four times the cells.
"""

from __future__ import annotations

from binascii import b2a_base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.textcodes import Hasher, mix

CELLS = 12
WAYS = 3
SALT = np.uint64(0xD6E8FEB86659FD93)
WAY_SALTS = np.arange(1, WAYS + 1, dtype=np.uint64) * SALT


def digests(texts: pa.Array, hasher: Hasher, piece_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all pieces, and the bounds of each text's own.

    A line is cut after every word whose hash divides by ``piece_words``, so
    an edit changes the pieces it touches and no others. The n-th copy of a
    piece in a text has a digest of its own.
    """
    words = hasher.words(texts)
    n = len(words.codes)
    feeds = np.concatenate([[0], np.cumsum(words.data == 10)])[words.starts]
    last = np.ones(n, bool)
    last[:-1] = (words.codes[:-1] % np.uint64(piece_words) == 0) | (feeds[1:] != feeds[:-1])
    last[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
    codes = hasher.ranges(hasher.prefix(words.codes), starts, ends)
    bounds = np.searchsorted(starts, words.bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((codes, text))
    new = np.ones(len(codes), bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])
    turn = np.arange(len(codes)) - np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    codes[order] = mix(codes[order] + turn.astype(np.uint64) * SALT)
    return codes, bounds


class Sketch:
    """Sketches of n texts with ``cells`` cells each."""

    def __init__(self, n: int, cells: int) -> None:
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, np.int64)
        self.total = np.zeros(n * cells, np.uint64)
        self.check = np.zeros(n * cells, np.uint64)

    def add(self, keys: np.ndarray, text: np.ndarray, times: np.ndarray | int) -> None:
        """Add each digest ``times`` times (negative: take it out)."""
        part = self.cells // WAYS
        factor = np.asarray(times, np.int64).astype(np.uint64)
        check = mix(keys ^ SALT)
        for way in range(WAYS):
            spot = mix(keys + WAY_SALTS[way]) % np.uint64(part)
            at = text * self.cells + way * part + spot.astype(np.int64)
            np.add.at(self.count, at, times)
            np.add.at(self.total, at, keys * factor)
            np.add.at(self.check, at, check * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Digests recovered per text, and whether that was all of them."""
        found = np.zeros(self.n, np.int64)
        at = np.flatnonzero(np.abs(self.count) == 1)
        while len(at):
            sign = self.count[at]
            keys = self.total[at] * sign.astype(np.uint64)
            pure = self.check[at] == mix(keys ^ SALT) * sign.astype(np.uint64)
            text, keys, sign = at[pure] // self.cells, keys[pure], sign[pure]
            order = np.lexsort((keys, text))
            text, keys, sign = text[order], keys[order], sign[order]
            first = np.ones(len(keys), bool)
            first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            text, keys, sign = text[first], keys[first], sign[first]
            if not len(keys):
                break
            self.add(keys, text, -sign)
            found += np.bincount(text, minlength=self.n)
            at = np.flatnonzero(np.abs(self.count) == 1)
        left = (self.count != 0) | (self.total != 0) | (self.check != 0)
        return found, ~left.reshape(self.n, self.cells).any(axis=1)

    def strings(self) -> list[str]:
        cell = np.zeros((self.n, self.cells), [("count", "<u2"), ("total", "<u8"), ("check", "<u4")])
        for name in cell.dtype.names:
            cell[name] = getattr(self, name).reshape(self.n, self.cells)
        return [b2a_base64(row.tobytes(), newline=False).decode() for row in cell]


def pieces_of(bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pieces of the texts ``rows``, and which of these each belongs to."""
    sizes = bounds[rows + 1] - bounds[rows]
    text = np.repeat(np.arange(len(rows)), sizes)
    skip = np.cumsum(sizes) - sizes
    return np.arange(len(text)) + (bounds[rows] - skip)[text], text


def likeness(one, one_rows: np.ndarray, other, other_rows: np.ndarray) -> np.ndarray:
    """Shared pieces of two lists of texts as a share of all their pieces; 1 for two empty texts."""
    size = lambda side, rows: side[1][rows + 1] - side[1][rows]
    total = size(one, one_rows) + size(other, other_rows)
    apart = np.zeros(len(one_rows), np.int64)
    left, cells = np.arange(len(one_rows)), CELLS
    while len(left):
        sketch = Sketch(len(left), cells)
        for (keys, bounds), rows, times in ((one, one_rows, 1), (other, other_rows, -1)):
            at, text = pieces_of(bounds, rows[left])
            sketch.add(keys[at], text, times)
        found, whole = sketch.peel()
        apart[left[whole]] = found[whole]
        left, cells = left[~whole], cells * 4
    shared = (total - apart) // 2
    return np.where(total > 0, shared / np.maximum(shared + apart, 1), 1.0)


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Each document with the text of the one after it, from rows sorted by range; a range ends in borrowed rows."""
    codec, held = pa.Codec("zstd"), None
    for batch in batches:
        for part, borrowed, doc_id, size, data in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc_id", "size", "data"))):
            text = codec.decompress(data, size, asbytes=True).decode() if size else ""
            if held and held[0] == part:
                yield held[1], held[2], text
            held = None if borrowed else (part, doc_id, text)


def fingerprint_versions(docs: DataFrame, *, piece_words: int = 4, edit_share: int = 4) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare.

    The edited version has its last ``n_chars // edit_share`` code points
    replaced by the first as many (or all) of the next document by ascending
    ``doc_id``; the last document takes from the first. Returns ``doc_id``,
    ``n_chars``, ``edited_text``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the shares of pieces shared with the
    edited version and with the next document.

    A null text counts as empty; two empty texts are alike (1.0). Null ids come
    first and equal ids come in an order that only their texts decide. Repeated rows stay,
    other columns are not read, an empty table gives an empty result.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, cuts = ids.agg(F.min("place"), F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).first()
    cuts = np.array(sorted({x for x in cuts or [] if x > low}), np.int64)

    def deal(batches):
        """Send each document to its range, and the first of a range also to the end of the one before."""
        codec = pa.Codec("zstd")
        for batch in batches:
            place = batch.column("place").to_numpy()
            part = np.searchsorted(cuts, place, side="right")
            opens = np.flatnonzero((place == low) | np.isin(place, cuts))
            rows = np.concatenate([np.arange(len(place)), opens])
            to = np.concatenate([part, (part[opens] - 1) % (len(cuts) + 1)])
            raw = [(x or "").encode() for x in batch.column("text").to_pylist()]
            small = pa.array([codec.compress(x, asbytes=True) if x else b"" for x in raw], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(to), pa.array(np.arange(len(rows)) >= len(place)), *(x.take(pa.array(rows)) for x in (
                    batch.column("place"), batch.column("doc_id"), pa.array([len(x) for x in raw], pa.int64()), small))],
                names=["part", "borrowed", "place", "doc_id", "size", "data"])

    def compare(batches):
        hasher, held, size = Hasher(), [], 0
        for row in neighbours(batches):
            held.append(row)
            size += len(row[1])
            if size > 1 << 20:
                yield describe(held, hasher)
                held, size = [], 0
        if held:
            yield describe(held, hasher)

    def describe(rows, hasher):
        edited, pool, own = [], [], []
        for i, (_, text, after) in enumerate(rows):
            cut = len(text) // edit_share
            edited.append(text[:len(text) - cut] + after[:cut])
            own.append(len(pool))
            pool.append(text)
            if i + 1 == len(rows) or rows[i + 1][1] is not after:
                pool.append(after)  # so the next document always follows in the pool
        own, every = np.array(own), np.arange(len(rows))
        texts, versions = (digests(pa.array(x, pa.string()), hasher, piece_words) for x in (pool, edited))
        prints = []
        for (keys, bounds), at in ((texts, own), (versions, every)):
            sketch = Sketch(len(rows), CELLS)
            spots, text = pieces_of(bounds, at)
            sketch.add(keys[spots], text, 1)
            prints.append(pa.array(sketch.strings()))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int64()), pa.array(edited, pa.string()),
             *prints,
             pa.array(likeness(texts, own, versions, every)), pa.array(likeness(texts, own, texts, own + 1))],
            names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return (
        docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"), "text")
        .mapInArrow(deal, "part long, borrowed boolean, place long, doc_id long, size long, data binary")
        .repartition("part").sortWithinPartitions("part", "borrowed", "place", "data")
        .mapInArrow(compare, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double")
    )
