"""Whole exploration and clustering jobs that write report tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from murmur.operators import cluster, explore, hierarchy
from murmur.plans.common import table
from murmur.plans.model_jobs import clustering_feature_table
from murmur.runtime import cut_lineage, work_dir


def corpus_profile_report(spark, tables_dir, out_dir=None):
    """Profiles, class balance, lengths, frequent words and n-grams of the corpus.

    Each section is written as its own Parquet table under ``out_dir``; the
    returned index lists the sections with their row counts.
    """
    corpus = table(spark, tables_dir, "sentiment_corpus")
    stops = table(spark, tables_dir, "stop_words")
    out = out_dir or work_dir(spark, "corpus_profile")
    sections = {
        "null_counts": explore.null_counts(corpus),
        "distinct_counts": explore.distinct_counts(corpus),
        "class_balance": corpus.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n")),
        "top_users": explore.top_users(corpus, 10),
        "word_count_histogram": explore.word_count_histogram(corpus),
        "length_histogram": explore.length_histogram(corpus),
        "top_words": explore.top_words(corpus, 100),
        "top_words_lower": explore.top_words(corpus, 30, lower=True),
        "top_content_words": explore.top_content_words(corpus, stops, 50),
        "top_stop_words": explore.top_stop_words(corpus, stops, 10),
        "top_bigrams": explore.top_ngrams(corpus, 2, 20),
        "top_trigrams": explore.top_ngrams(corpus, 3, 20),
        "head_tail": explore.head_tail(corpus, 5).select("end", "pos", "ids", "sentiment", "user", "text"),
    }
    rows = []
    for name, df in sections.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, n_rows bigint, path string")


DEFAULT_SETTINGS = {"kmeans": 200, "ward": 16, "average": 14, "complete": 22, "single": 8}
METHODS = (*DEFAULT_SETTINGS, "dbscan")


def corpus_cluster_report(spark, tables_dir, eps=0.83, min_samples=400, settings=None, out_dir=None):
    """Cluster the corpus TF-IDF features with every method and compare them.

    Features are written once. Each method's assignment, with common-term
    labels, is written under ``out_dir``.
    """
    settings = {**DEFAULT_SETTINGS, **(settings or {})}
    feats, terms = clustering_feature_table(spark, tables_dir)
    rows = cut_lineage(feats.select(F.monotonically_increasing_id().alias("id"), F.col("features").alias("v")))
    out = out_dir or work_dir(spark, "corpus_clusters")
    present = F.filter(F.transform(F.arrays_zip(F.lit(terms).alias("t"), F.col("v").alias("x")),
                                   lambda z: F.when(z["x"] > 0, z["t"])), lambda t: t.isNotNull())

    def clusters(method):
        if method == "kmeans":
            return cluster.kmeans_assign(rows, settings["kmeans"])
        if method == "dbscan":
            return cluster.dbscan(rows, eps, min_samples)
        return hierarchy.agglomerative_rows(rows, method, settings[method])

    def compared(method):
        labels = clusters(method).select(F.col("vec_id").alias("id"), F.col("cluster").cast("long").alias("label"))
        data = cut_lineage(rows.join(labels, "id"))
        common = cluster.cluster_common_terms(data.select("label", present.alias("terms")), "label", "terms")
        data.select("id", "label").join(common.withColumnRenamed("cluster", "label"), "label", "left").write.mode(
            "overwrite").parquet(os.path.join(out, method))
        stats = data.agg(F.count_distinct(F.when(F.col("label") != -1, F.col("label"))), F.count_if(F.col("label") == -1)).first()
        return (method, *stats, cluster.silhouette(data).first()["score"], cluster.davies_bouldin(data).first()["db_index"])

    # The methods don't depend on each other: their jobs share the cluster.
    with ThreadPoolExecutor(len(METHODS)) as pool:
        result = list(pool.map(compared, METHODS))
    df = spark.createDataFrame(result, "method string, n_clusters bigint, n_noise bigint, silhouette double, davies_bouldin double")
    df.write.mode("overwrite").parquet(os.path.join(out, "comparison"))
    return df
