"""Vector joins, clustering, evaluation and topic jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.functions import dictionaries as dic
from murmur.functions import text as tx
from murmur.operators import cluster, explore, topics
from murmur.operators import features as ft
from murmur.operators import vectors as vx
from murmur.plans.common import table
from murmur.runtime import cut_lineage


def valid(spark, tables_dir):
    return ft.valid_vectors(table(spark, tables_dir, "embeddings"))


def knn_join(spark, tables_dir, k=100):
    return vx.knn_join(valid(spark, tables_dir), k)


def approx_knn_join(spark, tables_dir, k=10):
    return vx.approx_knn_join(valid(spark, tables_dir), k)


def cosine_pairs(spark, tables_dir, max_dist=0.2):
    return vx.cosine_pairs(valid(spark, tables_dir), max_dist)


def radius_join(spark, tables_dir, eps=0.83):
    return vx.radius_join(valid(spark, tables_dir), eps)


def k_distance_curve(spark, tables_dir):
    return vx.k_distance_curve(valid(spark, tables_dir))


def estimate_eps(spark, tables_dir):
    return vx.estimate_eps(vx.k_distance_curve(valid(spark, tables_dir)))


def dbscan(spark, tables_dir, eps=0.83, min_samples=400):
    return cluster.dbscan(valid(spark, tables_dir), eps, min_samples)


def dbscan_summary(spark, tables_dir, eps=0.83, min_samples=400):
    return cluster.dbscan_summary(cluster.dbscan(valid(spark, tables_dir), eps, min_samples))


def dbscan_sweep(spark, tables_dir, eps=0.83, min_samples=range(100, 900, 100)):
    """Density clustering for each min_samples on one cached radius join.

    A higher min_samples only takes core points away, so as many core points
    mean the same clusters, which are scored once.
    """
    vecs = cut_lineage(valid(spark, tables_dir).select("id", "v"))
    near = cluster.neighbourhoods(vecs, eps)
    rows, scores = [], {}
    for m in min_samples:
        labels = cluster.dbscan(vecs, eps, m, near)
        summ = cluster.dbscan_summary(labels).first()
        n_core = labels.filter("is_core").count()
        if n_core not in scores:
            lab = vecs.join(labels.select(F.col("vec_id").alias("id"), F.col("cluster").alias("label")), "id")
            scores[n_core] = cluster.silhouette(lab).first()["score"]
        rows.append((int(m), int(summ["n_clusters"]), int(summ["n_noise"]), scores[n_core]))
    best = [r for r in rows if r[3] is not None]
    chosen = max(best, key=lambda r: (r[3], -r[0]))[0] if best else None
    out = [(m, c, n, s, m == chosen) for m, c, n, s in rows]
    return spark.createDataFrame(out, "min_samples int, n_clusters bigint, n_noise bigint, score double, chosen boolean")


def silhouette(spark, tables_dir):
    return cluster.silhouette(valid(spark, tables_dir))


def davies_bouldin(spark, tables_dir):
    return cluster.davies_bouldin(valid(spark, tables_dir))


def kmeans_assign(spark, tables_dir, k=200, max_iter=300, seed=42):
    return cluster.kmeans_assign(valid(spark, tables_dir), k, max_iter, seed)


def kmeans_elbow(spark, tables_dir, ks=range(100, 900, 100), max_iter=800, seed=42):
    return cluster.kmeans_elbow(valid(spark, tables_dir), ks, max_iter, seed)


def cluster_label_counts(spark, tables_dir):
    return cluster.cluster_label_counts(table(spark, tables_dir, "embeddings"))


def _user_docs(spark, tables_dir):
    msgs = table(spark, tables_dir, "message_index")
    return msgs.filter(F.col("username").isNotNull() & F.col("mex").isNotNull()).select(
        "username", tx.tokenize_words("mex").alias("terms"))


def cluster_common_terms(spark, tables_dir):
    """Common terms per cluster, with each author standing in for a cluster."""
    return cluster.cluster_common_terms(_user_docs(spark, tables_dir), "username", "terms")


def attach_cluster_labels(spark, tables_dir):
    labels = cluster_common_terms(spark, tables_dir).select(F.col("cluster").alias("_c"), F.col("terms").alias("cluster_terms"))
    msgs = table(spark, tables_dir, "message_index")
    return msgs.join(labels, msgs["username"] == labels["_c"], "left").select(
        "doc_id", F.col("username").alias("cluster"), F.when(F.col("mex").isNotNull(), F.col("cluster_terms")).alias("cluster_terms"))


def _topic_docs(spark, tables_dir):
    stops = dic.load_stop_words(table(spark, tables_dir, "stop_words"))
    lemmas = dic.load_lemmas(table(spark, tables_dir, "word_forms"))
    return table(spark, tables_dir, "message_index").filter(F.col("mex").isNotNull()).select(
        "doc_id", explore.topic_tokens(F.col("mex"), stops, lemmas).alias("tokens"))


def lda_topics(spark, tables_dir, num_topics=4, passes=10, seed=42):
    return topics.lda_topics(_topic_docs(spark, tables_dir), num_topics, passes, seed)


def lda_topic_summary(spark, tables_dir, num_topics=4, passes=10, seed=42):
    return topics.lda_topic_summary(_topic_docs(spark, tables_dir), num_topics, passes, seed)


# Reference SQL (DuckDB).
CLUSTER_LABEL_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, n
FROM (SELECT label, COUNT(*) AS n FROM embeddings GROUP BY label)
"""
