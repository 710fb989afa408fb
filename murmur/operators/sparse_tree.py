"""Decision trees over sparse vectors, such as TF-IDF weights.

MLlib's tree stores and counts every dimension of every row. Here only the
weights a row has are counted; what is left of a node's rows has weight 0. The
tree is otherwise grown as MLlib does it: level by level, on up to ``maxBins``
bins a dimension, with the same impurities, limits and pruning.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD_ROWS = 10_000  # rows whose weights give the thresholds, as in MLlib
ROWS_A_TASK = 100_000


class SparseTreeModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, the class shares of the leaf that ``features`` lead to."""

    tree = Param(Params._dummy(), "tree", "nodes as JSON lists", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, tree="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        nodes = json.loads(self.getOrDefault(self.tree))
        used = sorted({f for f in nodes["feature"] if f >= 0})
        share = F.lit(nodes["share"])
        if not used:
            return dataset.withColumn("probability", array_to_vector(F.array(1 - share[0], share[0])))
        place = {f: i for i, f in enumerate(used)}
        feature = F.lit([place.get(f, -1) for f in nodes["feature"]])
        threshold, left = F.lit(nodes["threshold"]), F.lit(nodes["left"])
        sliced = VectorSlicer(inputCol="features", outputCol="_used", indices=used).transform(dataset)

        def leaf(weights):
            step = lambda at, _: F.when(feature[at] < 0, at).otherwise(left[at] + (weights[feature[at]] > threshold[at]).cast("int"))
            return F.aggregate(F.sequence(F.lit(1), F.lit(nodes["depth"])), F.lit(0), step)

        # Bound as lambda variables, so that neither is worked out anew at every use.
        shares = F.transform(F.transform(F.array(vector_to_array("_used")), leaf), lambda at: share[at])
        return sliced.withColumn("probability", array_to_vector(F.transform(shares, lambda p: F.array(1 - p, p))[0])).drop("_used")


def thresholds(values: np.ndarray, n_rows: int, most: int) -> list[float]:
    """At most ``most`` thresholds between the weights of one dimension, by MLlib's rule; other rows have weight 0."""
    found, counts = np.unique(values, return_counts=True)
    if len(values) < n_rows:
        found, counts = np.append(0.0, found), np.append(n_rows - len(values), counts)
    between = ((found[:-1] + found[1:]) / 2).tolist()
    if len(between) <= most:
        return between
    stride = n_rows / (most + 1)
    target, before, out = stride, int(counts[0]), []
    for middle, count in zip(between, counts[1:].tolist()):
        if abs(before - target) < abs(before + count - target):
            out.append(middle)
            target += stride
        before += count
    return out


def impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Gini impurity or entropy of class counts on the last axis."""
    share = counts / np.maximum(counts.sum(-1, keepdims=True), 1)
    if kind == "gini":
        return 1.0 - share[..., 0] * share[..., 0] - share[..., 1] * share[..., 1]
    parts = share * (np.log(np.where(share > 0, share, 1)) / np.log(2))
    return 0.0 - parts[..., 0] - parts[..., 1]


def stored_weights(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and weight of all weights of sparse vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    indices, values = column.field("indices"), column.field("values")
    row = np.repeat(np.arange(len(column)), np.diff(indices.offsets.to_numpy()))
    index, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
    return row[value != 0], index[value != 0].astype(np.int64), value[value != 0]


def _find_thresholds(data: DataFrame, n_rows: int, most: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dimensions that have thresholds, where each one's begin, and all thresholds."""
    part = data.select("features")
    _, index, value = stored_weights((part if n_rows <= THRESHOLD_ROWS else part.sample(THRESHOLD_ROWS / n_rows, seed)).toArrow()["features"])
    expected = min(n_rows, THRESHOLD_ROWS)
    order = np.argsort(index, kind="stable")
    dims, starts = np.unique(index[order], return_index=True)
    found = [thresholds(x, expected, most) for x in np.split(value[order], starts[1:])] if len(dims) else []
    sizes = np.array([len(x) for x in found], np.int64)
    return dims[sizes > 0], np.append(0, np.cumsum(sizes[sizes > 0])), np.array([t for x in found for t in x])


def fit_sparse_tree(data: DataFrame, n_rows: int, settings: DecisionTreeClassifier) -> SparseTreeModel:
    """Grow a tree on ``data`` (features: sparse vectors without negative weights, label 0/1).

    Each level is one pass: tasks lead their rows down the tree so far and count
    labels by node, dimension and bin; the counts of a node and dimension then
    meet and give its best split. The driver holds the tree and the thresholds.
    """
    bins = min(settings.getMaxBins(), n_rows)
    dims, starts, limits = _find_thresholds(data, n_rows, bins - 1, settings.getSeed())
    n_dims, kind = len(dims), settings.getImpurity()
    least = max(settings.getMinInstancesPerNode(), settings.getMinWeightFractionPerNode() * n_rows)
    least_gain, deepest = settings.getMinInfoGain(), settings.getMaxDepth()

    def to_bins(batches):
        for batch in batches:
            row, index, value = stored_weights(batch.column("features"))
            dim = np.searchsorted(dims, index)
            known = dim < n_dims
            known[known] = dims[dim[known]] == index[known]
            row, dim, value = row[known], dim[known], value[known]
            low, high = starts[dim], starts[dim + 1]
            while (low < high).any():
                middle = (low + high) // 2
                above = (low < high) & (limits[np.minimum(middle, len(limits) - 1)] < value)
                low, high = np.where(above, middle + 1, low), np.where(above, high, np.minimum(high, middle))
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int32()), pa.ListArray.from_arrays(ends, pa.array(dim * bins + low - starts[dim]))], names=["label", "cells"])

    tasks = max(data.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_A_TASK)
    binned = data.select("features", "label").repartition(tasks).mapInArrow(to_bins, "label int, cells array<long>").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_label = dict(binned.groupBy("label").count().collect())
        counts = [[by_label.get(0, 0), by_label.get(1, 0)]]  # of each node
        feature, split, left = [-1], [0], [0]  # right follows left
        open_nodes, depth = [0] if n_dims and min(counts[0]) else [], 0
        while open_nodes and depth < deepest:
            best = _best_splits(binned, (np.array(feature), np.array(split), np.array(left)), depth, np.array(open_nodes),
                                np.array(counts, float), np.diff(starts), bins, kind, least, least_gain)
            open_nodes, depth = [], depth + 1
            for node, dim, at, *below in best:
                feature[node], split[node], left[node] = dim, at, len(feature)
                for child in (below, [a - b for a, b in zip(counts[node], below)]):
                    if min(child):
                        open_nodes.append(len(feature))
                    counts.append(child)
                    feature.append(-1)
                    split.append(0)
                    left.append(0)
    finally:
        binned.unpersist()

    # Two leaves of the same verdict are one; children come after their parent.
    for node in range(len(feature) - 1, -1, -1):
        a, b = left[node], left[node] + 1
        if feature[node] >= 0 and feature[a] < 0 and feature[b] < 0 and (counts[a][1] > counts[a][0]) == (counts[b][1] > counts[b][0]):
            feature[node] = -1
    return SparseTreeModel(tree=json.dumps({
        "feature": [int(dims[f]) if f >= 0 else -1 for f in feature], "left": left, "depth": max(depth, 1),
        "threshold": [float(limits[starts[f] + s]) if f >= 0 else 0.0 for f, s in zip(feature, split)],
        "share": [b / max(a + b, 1) for a, b in counts]}))


def _best_splits(binned, tree, depth, open_nodes, counts, n_limits, bins, kind, least, least_gain) -> list[tuple]:
    """(node, dimension, last bin to the left, labels 0 and 1 to the left) of the open nodes worth a split."""
    feature, split, left = tree
    n_dims = len(n_limits)
    is_open = np.zeros(len(feature), bool)
    is_open[open_nodes] = True

    def count(batches):
        for batch in batches:
            cells = batch.column("cells")
            row = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
            cell, label = cells.flatten().to_numpy(), batch.column("label").to_numpy()
            dim, bin_ = cell // bins, cell % bins
            node = np.zeros(len(cells), np.int64)
            places = row * n_dims + dim  # ascending, as a vector's dimensions are
            for _ in range(depth if len(places) else 0):
                wanted = np.arange(len(cells)) * n_dims + feature[node]
                at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
                right = np.where(places[at] == wanted, bin_[at], 0) > split[node]
                node = np.where(feature[node] >= 0, left[node] + right, node)
            kept = is_open[node][row]
            row = row[kept]
            code, n = np.unique(((node[row] * n_dims + dim[kept]) * bins + bin_[kept]) * 2 + label[row], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code // (2 * bins)), pa.array(code % (2 * bins)), pa.array(n)], names=["key", "cell", "n"])

    def choose(batches):
        for batch in batches:
            key, cells = batch.column("key").to_numpy(), batch.column("cells")
            row = np.repeat(np.arange(len(key)), np.diff(cells.offsets.to_numpy()))
            cell, n = cells.flatten().to_numpy(), batch.column("ns").flatten().to_numpy()
            table = np.bincount(row * 2 * bins + cell, n, len(key) * 2 * bins).reshape(-1, bins, 2)
            node, dim = key // n_dims, key % n_dims
            table[:, 0] += counts[node] - table.sum(1)  # rows without this dimension
            lower = table.cumsum(1)[:, :-1]
            upper = counts[node][:, None] - lower
            a, b = lower.sum(-1), upper.sum(-1)
            gain = impurity(counts[node], kind)[:, None] - a / (a + b) * impurity(lower, kind) - b / (a + b) * impurity(upper, kind)
            fits = (np.arange(bins - 1) < n_limits[dim][:, None]) & (a >= least) & (b >= least) & (gain >= least_gain) & (gain > 0)
            gain = np.where(fits, gain, -1.0)
            at = gain.argmax(1)
            top = gain[np.arange(len(key)), at]
            order = np.lexsort((dim, -top, node))
            order = order[np.append(True, np.diff(node[order]) > 0)] if len(order) else order
            order = order[top[order] > 0]
            chosen = lower[order, at[order]].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[order], top[order], -dim[order], at[order], chosen[:, 0], chosen[:, 1])],
                                             names=["node", "gain", "dim", "at", "n0", "n1"])

    met = binned.mapInArrow(count, "key long, cell long, n long").groupBy("key").agg(
        F.collect_list("cell").alias("cells"), F.collect_list("n").alias("ns"))
    best = met.mapInArrow(choose, "node long, gain double, dim long, at long, n0 long, n1 long").groupBy("node").agg(
        F.max(F.struct("gain", "dim", "at", "n0", "n1")).alias("b"))
    return sorted((r.node, -r.b.dim, r.b["at"], r.b.n0, r.b.n1) for r in best.collect())
