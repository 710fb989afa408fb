"""Batch clustering and its evaluation: k-means, DBSCAN, silhouette,
Davies-Bouldin and cluster labelling by common terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators import vectors as vx
from murmur.runtime import cut_lineage, number_rows


def _dist(a, b):
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x))


def kmeans_fit(vectors: DataFrame, k: int, max_iter: int = 300, seed: int = 42):
    """MLlib k-means with k capped by the number of distinct vectors."""
    n_distinct = vectors.select("v").distinct().count()
    k_eff = max(1, min(int(k), n_distinct))
    data = vectors.select("id", array_to_vector("v").alias("features")).persist()
    model = None
    if k_eff >= 2:
        model = KMeans(k=k_eff, maxIter=max_iter, seed=seed, tol=1e-12, initMode="k-means||").fit(data)
    return model, data, k_eff


def kmeans_assign(vectors: DataFrame, k: int = 200, max_iter: int = 300, seed: int = 42) -> DataFrame:
    """(vec_id, cluster, dist to its centroid)."""
    model, data, k_eff = kmeans_fit(vectors, k, max_iter, seed)
    spark = vectors.sparkSession
    if model is None:
        centroid = vectors.agg(F.array(*[F.avg(F.col("v")[i]) for i in range(len(vectors.first()["v"]))]).alias("c")).first()["c"]
        out = vectors.select(F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), _dist(F.col("v"), F.lit(centroid)).alias("dist"))
        data.unpersist()
        return out
    centers = [c.tolist() for c in model.clusterCenters()]
    # k centroids of the model's dimension: a small table.
    cdf = spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, c array<double>")
    pred = model.transform(data).select("id", F.col("prediction").cast("int").alias("cluster"), vector_to_array("features").alias("v"))
    out = pred.join(F.broadcast(cdf), "cluster").select(F.col("id").alias("vec_id"), "cluster", _dist(F.col("v"), F.col("c")).alias("dist"))
    out = cut_lineage(out)
    data.unpersist()
    return out


def kmeans_elbow(vectors: DataFrame, ks=range(100, 900, 100), max_iter: int = 800, seed: int = 42) -> DataFrame:
    """Within-cluster squared error of k-means for each k."""
    rows = []
    n_distinct = vectors.select("v").distinct().count()
    data = vectors.select("id", array_to_vector("v").alias("features")).persist()
    try:
        for k in ks:
            k_eff = max(1, min(int(k), n_distinct))
            if k_eff >= n_distinct:
                # Every distinct vector is its own centroid.
                rows.append((int(k), 0.0, int(n_distinct)))
                continue
            model = KMeans(k=k_eff, maxIter=max_iter, seed=seed, tol=1e-12).fit(data)
            pred = model.transform(data)
            n_clusters = pred.select("prediction").distinct().count()
            rows.append((int(k), float(model.summary.trainingCost), int(n_clusters)))
    finally:
        data.unpersist()
    return vectors.sparkSession.createDataFrame(rows, "k int, sse double, n_clusters int")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    ``edges`` (src, dst) are undirected; ``nodes`` (id). Every round takes the
    smallest label among the neighbours and then that label's own label, so
    long chains shrink quickly; it ends when no label changes.
    """
    und = cut_lineage(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = cut_lineage(nodes.select("id", F.col("id").alias("comp")))
    while True:
        nearby = und.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("comp").alias("_near"))
        lower = cut_lineage(labels.join(nearby, "id", "left").select(
            "id", F.col("comp").alias("_was"), F.least("comp", F.coalesce("_near", "comp")).alias("comp")))
        own = lower.select(F.col("id").alias("comp"), F.col("comp").alias("_own"))
        jumped = cut_lineage(lower.join(own, "comp").select("id", F.col("_own").alias("comp"), (F.col("_own") != F.col("_was")).alias("_changed")))
        labels = jumped.select("id", "comp")
        if jumped.filter("_changed").isEmpty():
            return labels


class Neighbourhoods(NamedTuple):
    """Distinct vectors, the rows that repeat them, and the distinct pairs within the radius."""

    distinct: DataFrame
    copies: DataFrame
    pairs: DataFrame


def neighbourhoods(vectors: DataFrame, eps: float) -> Neighbourhoods:
    distinct, copies = vx.distinct_vectors(vectors)
    return Neighbourhoods(distinct, copies, cut_lineage(vx.radius_join(distinct, eps)))


def dbscan(vectors: DataFrame, eps: float = 0.83, min_samples: int = 400, near: Neighbourhoods | None = None) -> DataFrame:
    """(vec_id, cluster, is_core); noise is -1. Every point is its own neighbour.

    Identical rows share their neighbours, so pairs are only formed between
    distinct vectors, each counting as many times as it occurs.
    """
    distinct, copies, pairs = near or neighbourhoods(vectors, eps)
    sym = pairs.select(F.col("a_id").alias("id"), F.col("b_id").alias("other")).unionByName(
        pairs.select(F.col("b_id").alias("id"), F.col("a_id").alias("other")))
    weights = distinct.select("id", "w")
    deg = sym.join(weights.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.sum("w").alias("deg"))
    pts = cut_lineage(weights.join(deg, "id", "left").select(
        "id", ((F.coalesce("deg", F.lit(0.0)) + F.col("w")) >= min_samples).alias("is_core")))
    core = pts.filter("is_core").select("id")
    core_edges = pairs.join(core.withColumnRenamed("id", "a_id"), "a_id", "left_semi").join(
        core.withColumnRenamed("id", "b_id"), "b_id", "left_semi").select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))
    comps = connected_components(core_edges, core)
    # Border points take the smallest adjacent cluster id.
    border = sym.join(comps.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("comp").alias("bc"))
    labels = cut_lineage(pts.join(comps, "id", "left").join(border, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("comp", "bc", F.lit(-1)).cast("bigint").alias("cluster"), "is_core"))
    repeats = copies.join(labels.withColumnRenamed("vec_id", "first_id"), "first_id")
    return labels.unionByName(repeats.select(F.col("id").alias("vec_id"), "cluster", "is_core"))


def dbscan_summary(labels: DataFrame) -> DataFrame:
    return labels.agg(
        F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).alias("n_noise"),
        F.count(F.lit(1)).alias("n_points"),
    )


def silhouette(labelled: DataFrame) -> DataFrame:
    """Mean silhouette on Euclidean distance over (id, v, label) rows.

    Rows equal in vector and label count as one row with a weight. All rows
    stream past each block of rows label by label, so a task keeps a few numbers
    per row of its block, however many labels there are.
    """
    df = labelled.filter(F.col("label").isNotNull()).groupBy("v", F.col("label").cast("long").alias("label")).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).cast("double").alias("w"))
    df = cut_lineage(df)

    def score(batches):
        own, others = vx.split_own(batches)
        if own is None or not len(own):
            return
        A, mine = vx._matrix(own), own["label"].to_numpy()
        inner, own_n = np.zeros(len(A)), np.zeros(len(A))
        b = np.full(len(A), np.inf)  # mean distance to the nearest other label
        label, total, count = None, np.zeros(len(A)), 0.0

        def close():
            same = mine == label
            inner[same], own_n[same] = total[same], count - 1
            b[~same] = np.minimum(b[~same], total[~same] / count)

        for pdf in others:
            labels, w = pdf["label"].to_numpy(), pdf["w"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], labels[1:] != labels[:-1]]))
            sums, counts = vx.distance_sums(A, vx._matrix(pdf), w, starts), np.add.reduceat(w, starts)
            for x, at in enumerate(starts):
                if count and labels[at] != label:
                    close()
                    total, count = np.zeros(len(A)), 0.0
                label, total, count = labels[at], total + sums[:, x], count + counts[x]
        close()
        a = inner / np.maximum(own_n, 1)
        top = np.maximum(a, b)
        s = np.where((own_n > 0) & np.isfinite(b) & (top > 0), (b - a) / np.where(top > 0, top, 1), 0.0)
        yield pd.DataFrame({"s": s, "paired": own_n > 0, "w": own["w"]})

    s = vx.facing_blocks(df, "label").mapInPandas(score, "s double, paired boolean, w double")
    stats = df.agg(F.sum("w").alias("n"), F.count_distinct("label").alias("n_labels"))
    agg = s.agg((F.sum(F.col("s") * F.col("w")) / F.sum("w")).alias("score"), F.max(F.col("paired").cast("int")).alias("any_pair"))
    return agg.crossJoin(stats).select(
        F.when((F.col("n_labels") >= 2) & (F.col("any_pair") == 1), F.col("score")).alias("score"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("n_labels").cast("bigint"))


def davies_bouldin(labelled: DataFrame) -> DataFrame:
    """Mean over labels of the worst (s_i + s_j) / d(c_i, c_j)."""
    df = labelled.filter(F.col("label").isNotNull()).select("id", "v", F.col("label").cast("long").alias("label"))
    dim = len(df.first()["v"]) if df.first() is not None else 0
    cent = df.groupBy("label").agg(F.array(*[F.avg(F.col("v")[i]) for i in range(dim)]).alias("c"))
    cent = cut_lineage(cent)
    spread = df.join(F.broadcast(cent), "label").groupBy("label").agg(F.avg(_dist(F.col("v"), F.col("c"))).alias("s"))
    cs = cent.join(spread, "label")
    # Labels are clusters: the per-label table has one row per cluster.
    rows = cs.select("label", "c", "s").collect()
    spark = labelled.sparkSession
    if len(rows) < 2:
        return spark.createDataFrame([(None, len(rows))], "db_index double, n_labels bigint")
    C = np.array([r["c"] for r in rows], dtype=float)
    S = np.array([r["s"] for r in rows], dtype=float)
    D = np.sqrt(((C[:, None, :] - C[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    if np.any(D == 0):
        return spark.createDataFrame([(None, len(rows))], "db_index double, n_labels bigint")
    R = (S[:, None] + S[None, :]) / D
    return spark.createDataFrame([(float(R.max(axis=1).mean()), len(rows))], "db_index double, n_labels bigint")


def cluster_label_counts(labels: DataFrame, label: str = "label") -> DataFrame:
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    ranked = number_rows(counts, [F.col("n").desc(), F.col(label).asc_nulls_last()], "rank")
    return ranked.select(F.col("rank").cast("int"), F.col(label).alias("label"), "n")


def cluster_common_terms(docs: DataFrame, cluster: str, terms: str) -> DataFrame:
    """Terms present in every document of a cluster, sorted and space-joined."""
    d = docs.select(F.col(cluster).alias("cluster"), F.array_distinct(terms).alias("t"))
    sizes = d.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_docs"))
    per = d.select("cluster", F.explode_outer("t").alias("term")).filter(F.col("term").isNotNull()).groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("c"))
    common = per.join(sizes, "cluster").filter(F.col("c") == F.col("n_docs")).groupBy("cluster").agg(
        F.array_join(F.sort_array(F.collect_list("term")), " ").alias("terms"))
    return sizes.join(common, "cluster", "left").select("cluster", "n_docs", F.coalesce("terms", F.lit("")).alias("terms"))
