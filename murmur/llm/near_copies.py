"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint of 64 bits is cut into ``distance + 2`` segments laid out as a
ring. Two fingerprints that differ in at most ``distance`` bits agree on two
whole segments at least, so only those that share a pair of segments meet.
From one of these on, such a pair also keeps every chain of consecutive
segments within its share of the allowed differences (the pigeonring
principle); pairs whose chains of up to half the ring exceed it are dropped
before the full Hamming distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import star_centres
from murmur.llm.textcodes import blocks
from murmur.runtime import cut_lineage

SEED = 42
GROUP = 4096  # fingerprints compared in one group
PAIR = 0xFFF  # the bits of a group's key that tell its pair of segments


def simhash(text: str | None, shingle: int) -> bytes:
    """Fingerprint of a text, eight bytes: the majority of each bit over the hashes of all word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(8)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, from the lowest bit on."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chains(distance: int) -> list[tuple[np.ndarray, int]]:
    """Masks of the chains of 2, 3, ... segments, up to half the ring, by the segment they start at; and the bits that may differ in each."""
    parts = [((1 << w) - 1) << a for a, w in segments(distance)]
    ring = len(parts)
    return [(np.array([sum(parts[(start + i) % ring] for i in range(length)) for start in range(ring)], np.uint64), length * distance // ring)
            for length in range(2, ring // 2 + 1)]


def alike(differences: np.ndarray, pair: np.ndarray, distance: int) -> np.ndarray:
    """True where a XOR of two fingerprints that agree on a pair of segments passes the ring filter and the Hamming check.

    ``pair`` codes the two segments. Chains start at these only: one that keeps
    its budget from its first segment on has no difference there, and the same
    two fingerprints also meet at every other pair they agree on.
    """
    passed = np.zeros(len(differences), bool)
    for start in np.divmod(pair, distance + 2):
        at = np.flatnonzero(~passed)
        for masks, budget in chains(distance):
            at = at[np.bitwise_count(differences[at] & masks[start if start.ndim == 0 else start[at]]) <= budget]
        passed[at] = True
    at = np.flatnonzero(passed)
    passed[at] = np.bitwise_count(differences[at]) <= distance
    return passed


def links(prints: np.ndarray, pair: int, distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a group as all its links would: each new one is found once."""
    out, rest, pair = [], prints, np.asarray(pair)
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = alike(rest ^ one, pair, distance)
            found = rest[near]
            out += [(int(one), int(x)) for x in found]
            front.extend(found)
            rest = rest[~near]
    return out


def small_groups(keys: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All links within runs of equal keys, by comparing each row with the one d places on."""
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[alike(prints[at] ^ prints[at + step], keys[at] & PAIR, distance)]
        yield prints[near], prints[near + step]
        step += 1


def near_copy_classes(docs: DataFrame, *, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint every document and find its class of near copies.

    Texts are lower-cased (A-Z) and hashed by shingles of ``shingle`` words,
    repeats included. Fingerprints link at ``distance`` or fewer differing
    bits; a class is all that links reach. Returns ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the class.

    A text without words, null or empty, has fingerprint zero and is linked
    like any other; one with fewer words than a shingle has one shingle.
    Repeated rows stay and share a class. A null id is returned and never
    names a class unless all ids in it are null. Other columns are not read;
    an empty table gives an empty result. Exact copies meet once: everything
    after the first step runs on distinct fingerprints.
    """

    def fingerprints(batches):
        for batch in blocks(batches, "text", 1 << 24):
            codes = b"".join(simhash(x, shingle) for x in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.frombuffer(codes, ">i8").astype(np.int64))],
                                             names=["doc_id", "print"])

    marked = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fingerprints, "doc_id long, print long"))
    distinct = cut_lineage(marked.groupBy("print").agg(F.min("doc_id").alias("first")))

    def value(part: tuple[int, int]):
        return F.shiftrightunsigned("print", part[0]).bitwiseAND((1 << part[1]) - 1)

    parts = list(enumerate(segments(distance)))
    keys = [F.struct(F.lit(i * len(parts) + j).alias("pair"), value(one).alias("x"), value(other).alias("y"))
            for (i, one), (j, other) in combinations(parts, 2)]
    keyed = distinct.select("print", F.explode(F.array(*keys)).alias("k")).select("print", "k.*")
    crowds = keyed.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A crowd beyond one group is cut into slices, and every two slices meet in a group of their own.
    slices = F.ceil(F.col("n") / (GROUP // 2)).cast("int")
    mine = F.when(slices > 2, F.pmod(F.xxhash64("print"), slices)).otherwise(0).cast("int")
    met = F.when(slices > 2, F.sequence(F.lit(0), slices - 1)).otherwise(F.array(F.lit(0)))
    groups = (
        keyed.join(crowds, ["pair", "x", "y"])
        .select("print", "pair", "x", "y", mine.alias("mine"), F.explode(met).alias("other"))
        .select("print", F.shiftleft(F.xxhash64("x", "y", F.least("mine", "other"), F.greatest("mine", "other")), 12).bitwiseOR(
            F.col("pair").cast("long")).alias("key"))
    )

    def link(batches):
        keys = prints = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy()])
            if len(keys) and keys[0] != keys[-1]:
                whole = int(np.searchsorted(keys, keys[-1]))
                yield from found(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield from found(keys, prints)

    def found(keys, prints):
        prints = prints.view(np.uint64)
        _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
        large = np.repeat(sizes > 64, sizes)
        pairs = list(small_groups(keys[~large], prints[~large], distance))
        for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
            if near := links(prints[start:start + size], keys[start] & PAIR, distance):
                pairs.append(tuple(np.array(near, np.uint64).T))
        for a, b in pairs:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    edges = groups.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    centres = star_centres(edges)
    classes = distinct.join(centres.withColumnRenamed("node", "print"), "print", "left").withColumn("centre", F.coalesce("centre", "print"))
    names = classes.groupBy("centre").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "centre").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
