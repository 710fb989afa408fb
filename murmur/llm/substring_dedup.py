"""Removal of passages that occur more than once, by relative Lempel-Ziv parsing.

The corpus itself is the reference. Its index holds a fingerprint of every
passage of ``window`` words and is cut into blocks by fingerprint range, so a
document meets the blocks that can hold its passages and no others. Parsing is
greedy: a factor starts at the first word whose passage the index knows from
another place and grows while the passage at the next word is known too. A
factor is at least ``window`` words long; passages that lie across the border
of two factors are looked up like all others, so none is missed.

Shuffled are fingerprints (one per distinct passage and text block) and, on the
way back, one bit for each. Texts move once, compressed. A passage shared by a
third of all documents costs one fingerprint per text block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.textcodes import Hasher, blocks, covered
from murmur.runtime import cut_lineage

UNIT_BYTES = 1 << 23  # text parsed together
BLOCK_PASSAGES = 1 << 21  # passages in an index block, on average


def pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def passages(rows: pa.Table, window: int, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all passages, the word each starts at, and the word bounds of the texts."""
    codes, starts, bounds, base = [], [], [np.zeros(1, np.int64)], 0
    for batch in blocks(rows.to_batches(), "text"):
        words = hasher.words(batch.column("text"))
        n = len(words.codes)
        end = np.repeat(words.bounds[1:], np.diff(words.bounds))
        at = np.flatnonzero(np.arange(n) + window <= end)
        codes.append(hasher.ranges(hasher.prefix(words.codes), at, at + window))
        starts.append(at + base)
        bounds.append(words.bounds[1:] + base)
        base += n
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(codes, np.uint64), join(starts, np.int64), np.concatenate(bounds)


def remove_repeated_passages(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Drop every word that lies in a passage of ``window`` words found elsewhere too.

    Returns one row per document: ``doc_id``, ``n_words``, ``factors`` (array
    of ``start``, ``end``: removed word ranges, end exclusive, ascending) and
    ``kept_text`` (the words left, joined by one space). "Elsewhere" is another
    document or another place in the same one. All copies go, the first
    included.

    Null and empty texts have no words and an empty ``kept_text``. Repeated
    rows are copies of each other, whatever their id; null ids are kept. Other
    columns are not read, and an empty table gives an empty result. Passages
    are told apart by 64-bit fingerprints: of n distinct passages about
    n**2 / 2**65 pairs are taken for equal by chance.
    """

    def units(batches):
        task, held, size, count = TaskContext.get().partitionId(), [], 0, 0

        def row():
            table = pa.Table.from_batches(held)
            return pa.RecordBatch.from_pydict({"unit": [task << 32 | count], "rows": [pack(table)],
                                               "bytes": [sum(b.column("text").nbytes for b in held)]})

        for batch in blocks(batches, "text"):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= UNIT_BYTES:
                yield row()
                held, size, count = [], 0, count + 1
        if held:
            yield row()

    texts = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        units, "unit long, rows binary, bytes long"))
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    bits = max(6, int(total / 6 / BLOCK_PASSAGES).bit_length())  # about six bytes a word

    def cut(codes: np.ndarray) -> np.ndarray:
        """Bounds of the index blocks in sorted fingerprints."""
        return np.searchsorted(codes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))

    def fingerprints(batches):
        hasher = Hasher()
        for batch in batches:
            for unit, data in zip(batch.column("unit").to_pylist(), batch.column("rows")):
                codes = np.unique(passages(unpack(data.as_buffer()), window, hasher)[0])
                at = cut(codes)
                full = np.flatnonzero(np.diff(at))
                # byte planes: in sorted numbers the high bytes hardly change and compress well
                planes = [codes[at[b]:at[b + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for b in full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int64()), pa.array(np.full(len(full), unit), pa.int64()),
                     pa.array(planes, pa.binary())], names=["block", "unit", "codes"])

    def look_up(table: pa.Table) -> pa.Table:
        parts = [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]
                 for x in table.column("codes")]
        codes = np.concatenate(parts)
        order = np.argsort(codes, kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        known = np.zeros(len(codes), bool)
        known[order[1:][same]] = True
        known[order[:-1][same]] = True
        ends = np.cumsum([len(p) for p in parts])
        found = [np.packbits(x).tobytes() for x in np.split(known, ends[:-1])]
        return pa.table({"unit": table.column("unit"), "block": table.column("block"), "known": pa.array(found, pa.binary())})

    answers = (
        texts.select("unit", "rows").mapInArrow(fingerprints, "block long, unit long, codes binary")
        .groupBy("block").applyInArrow(look_up, "unit long, block long, known binary")
        .groupBy("unit").agg(F.sort_array(F.collect_list(F.struct("block", "known"))).alias("answers"))
    )

    def parse(batches):
        hasher = Hasher()
        for batch in batches:
            for data, found in zip(batch.column("rows"), batch.column("answers").to_pylist()):
                rows = unpack(data.as_buffer())
                codes, starts, bounds = passages(rows, window, hasher)
                distinct, place, times = np.unique(codes, return_inverse=True, return_counts=True)
                sizes = np.diff(cut(distinct))
                known = times > 1
                if found:
                    known |= np.concatenate([np.unpackbits(np.frombuffer(x["known"], np.uint8), count=sizes[x["block"]])
                                             for x in found]).astype(bool)
                hits = starts[known[place]] if len(codes) else starts
                yield from describe(rows, bounds, covered(hits, hits + window, int(bounds[-1])))

    def describe(rows, bounds, gone):
        """Factors and the words left, for a bounded number of documents at a time."""
        row = 0
        for batch in blocks(rows.to_batches(), "text"):
            kept, factors = [], []
            for text in batch.column("text"):
                text = text.as_py()
                mask = gone[bounds[row]:bounds[row + 1]]
                words = text.encode().split() if text else []
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]))).reshape(-1, 2).tolist()
                kept.append(b" ".join(compress(words, ~mask) if edges else words))
                factors.append([{"start": a, "end": b} for a, b in edges])
                row += 1
            first = row - batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds[first:row + 1])),
                 pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "factors", "kept_text"])

    return texts.select("unit", "rows").join(answers, "unit", "left").select("rows", "answers").mapInArrow(
        parse, "doc_id long, n_words long, factors array<struct<start: long, end: long>>, kept_text string")
