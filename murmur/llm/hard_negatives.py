"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are integer inner products, so equal scores are really equal. Anchors
and candidates are dealt into blocks and every pair of blocks is searched by
Fagin's threshold algorithm: candidates lie sorted by each component, an anchor
walks every list from the end that its component's sign favours, scores each
row it meets in full, and stops once no unmet row can reach a place.

Positives are found first; their scores then bound the windows in which the
negatives are searched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.runtime import cut_lineage

CANDIDATES, ANCHORS = 1 << 16, 1 << 14  # rows of a block
FIRST_DEPTH = 16
FOUND = "anchor long, place int, vec_id long, score long"


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer lists as rows of a matrix, short ones filled with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - starts] = vectors.flatten().to_numpy()
    return out


class SortedLists:
    """Candidates sorted by every component."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows, self.n = rows, len(rows)
        self.order = np.argsort(rows, axis=0, kind="stable").astype(np.int32).T.copy()
        self.values = np.sort(rows, axis=0)

    def search(self, anchor: np.ndarray, enough: Callable[[np.ndarray, np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the rows met until ``enough(places, scores, threshold)``; no other row scores above the threshold."""
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores = np.zeros(self.n, bool), np.zeros(self.n, self.rows.dtype)
        done, depth = 0, min(FIRST_DEPTH, self.n)
        while True:
            now = np.zeros(self.n, bool)
            now[self.order[up, self.n - depth:self.n - done]] = True
            now[self.order[down, done:depth]] = True
            new = np.flatnonzero(now & ~met)
            scores[new] = self.rows[new] @ anchor
            met[new] = True
            threshold = anchor[up] @ self.values[self.n - depth, up] + anchor[down] @ self.values[depth - 1, down]
            places = np.flatnonzero(met)
            if enough(places, scores[places], threshold):
                return places, scores[places]
            if depth == self.n:  # an anchor of zeros meets nobody on its way, and all score 0
                return np.arange(self.n), scores
            done, depth = depth, min(4 * depth, self.n)


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def searcher(k: int, low: int, high: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Search of one block of candidates for one block of anchors.

    Anchors with ``windows`` (scores of their positives) look for the first k
    rows of other labels in each window, others for the first k of their label.
    """
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and candidates.num_rows:
            width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (anchors, candidates))
            queries, rows = matrix(anchors["vector"], width), matrix(candidates["vector"], width)
            largest = [float(np.abs(m).max(initial=0)) for m in (queries, rows)]
            if largest[0] * largest[1] * max(width, 1) < 2.0 ** 52:  # exact as doubles, which are multiplied faster
                queries, rows = queries.astype(float), rows.astype(float)
            lists = SortedLists(rows)
            numbers, ids, labels = (candidates[c].to_numpy() for c in ("row", "vec_id", "label"))
            windows = anchors["windows"].to_pylist()
            for i, (number, label) in enumerate(zip(anchors["row"].to_pylist(), anchors["label"].to_pylist())):
                fits = (labels == label) & (numbers != number) if windows[i] is None else labels != label
                spans = [(None, None)] if windows[i] is None else [(-(-low * s // 100), high * s // 100) for s in windows[i]]

                def inside(places, scores, span):
                    chosen = fits[places]
                    if span[0] is not None:
                        chosen &= (scores >= span[0]) & (scores <= span[1])
                    return np.flatnonzero(chosen)

                def settled(places, scores, threshold, span):
                    if span[0] is not None and (span[0] > span[1] or threshold < span[0]):
                        return True
                    held = scores[inside(places, scores, span)]
                    return len(held) >= k and threshold < np.partition(held, len(held) - k)[len(held) - k]

                places, scores = lists.search(queries[i], lambda p, s, t: all(settled(p, s, t, span) for span in spans))
                for place, span in enumerate(spans):
                    held = inside(places, scores, span)
                    best = held[first(ids[places[held]], scores[held], k)]
                    found += [(number, place, int(ids[places[x]]), int(scores[x])) for x in best]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor", "place", "vec_id", "score"])

    return search


def best_rows(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], k: int, low: int = 0, high: int = 0) -> DataFrame:
    """The first k rows of each anchor and window over all blocks, with their ``rank``."""
    part = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", part(blocks[0]).alias("a"), every(blocks[1]).alias("b")).groupBy("a", "b")
    own_columns = [F.col(c).alias(c) for c in candidates.columns]  # both sides come from one table
    right = candidates.select(*own_columns).select("*", part(blocks[1]).alias("b"), every(blocks[0]).alias("a")).groupBy("a", "b")
    found = left.cogroup(right).applyInArrow(searcher(k, low, high), FOUND)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256,
                        block_rows: tuple[int, int] = (ANCHORS, CANDIDATES)) -> DataFrame:
    """Hard negatives for each positive of every row that fits the condition ``anchors``.

    ``vectors`` has ``vec_id``, ``embedding``, ``label`` and any other columns.
    Components x become floor(scale * x). An anchor's positives are its first
    ``positives`` other rows of the same label by score, ties by smaller
    ``vec_id``; its negatives for one of them are the first ``negatives`` rows
    of other labels that score ``low`` to ``high`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Rows without id, label or vector,
    or with a null or non-finite component, take no part; repeated rows are
    rows of their own; short vectors count as filled with zeros. Empty tables
    and anchors without positives or negatives give no rows. Scores must fit
    into 64 bits.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = cut_lineage(vectors.filter("vec_id is not null and label is not null and embedding is not null").filter(~F.exists("embedding", bad)).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", numbers.alias("vector"), anchors.alias("is_anchor")))
    chosen = rows.filter("is_anchor").drop("is_anchor")
    n, n_anchors = rows.count(), chosen.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n_anchors // block_rows[0])), max(1, -(-n // block_rows[1]), min(cores, n // 1024))
    rows = rows.drop("is_anchor")

    near = cut_lineage(best_rows(chosen.withColumn("windows", F.lit(None).cast("array<long>")), rows, blocks, positives))
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("windows"))
    found = best_rows(chosen.join(windows.withColumnRenamed("anchor", "row"), "row"), rows, blocks, negatives, low, high)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "place"]).join(
        chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
