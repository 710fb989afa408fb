"""Text and vector features: vocabulary, TF-IDF, hashing, bags of words,
embeddings, scaling.

Vocabulary statistics are two partial aggregations (term counts and
document frequencies); per-document term counts are computed inside each
row (sort, then run lengths) so no per-(document, term) shuffle is needed.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer, StopWordsRemover,
                                StringIndexer, Word2VecModel)
from pyspark import StorageLevel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import explode_values
from murmur.runtime import number_rows

# Above this many kept terms the ranking uses a distributed sort instead of a
# single merged top-k.
TOPK_LIMIT = 100_000
# Largest vocabulary held on the driver for an MLlib vectoriser.
MAX_MODEL_VOCABULARY = 1 << 24


def term_counts(df: DataFrame, key: str, terms_col: str, out_term: str = "term") -> DataFrame:
    """(key, term, n): occurrences of each distinct term per row key.

    An explode followed by a partial aggregation; the key is a unique row
    id, so no group is hot.
    """
    exploded = df.select(key, explode_values(terms_col).alias(out_term)).filter(F.col(out_term).isNotNull())
    return exploded.groupBy(key, out_term).agg(F.count(F.lit(1)).alias("n"))


def fit_vocabulary(docs: DataFrame, terms_col: str = "terms", max_features: int | None = 100) -> DataFrame:
    """Most frequent terms with document frequency and smoothed idf.

    count = occurrences over all documents, df = documents containing the
    term, idf = ln((1+N)/(1+df)) + 1. Keeps the ``max_features`` terms of
    largest count (ties by term); term_index numbers kept terms in term
    order from 0.
    """
    # Three passes read the terms: keep them once instead of re-running the
    # normalisation that produced them.
    # Filters on the terms run after the persist: a filter placed before it
    # would be pushed under the projection and re-run the text pipeline.
    docs = docs.select(terms_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_vocabulary(docs.filter(F.col(terms_col).isNotNull()), terms_col, max_features)
    finally:
        docs.unpersist()


def _fit_vocabulary(docs: DataFrame, terms_col: str, max_features: int | None) -> DataFrame:
    n_docs = docs.count()
    counts = docs.select(explode_values(terms_col).alias("term")).filter(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    dfs = docs.select(explode_values(F.array_distinct(terms_col)).alias("term")).filter(F.col("term").isNotNull()).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    stats = counts.join(dfs, "term")
    if max_features is not None:
        if max_features <= TOPK_LIMIT:
            stats = stats.orderBy(F.col("count").desc(), F.col("term")).limit(int(max_features))
        else:
            stats = number_rows(stats, [F.col("count").desc(), F.col("term")], "_r").filter(
                F.col("_r") <= max_features).drop("_r")
    ranked = number_rows(stats, [F.col("term")], "_p")
    return ranked.select(
        "term", (F.col("_p") - 1).cast("int").alias("term_index"), "count", "df",
        (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
    )


def vocabulary_arrays(vocab: DataFrame) -> tuple[list, list]:
    """Terms and idf in index order (driver-side, bounded by the cap)."""
    rows = vocab.orderBy("term_index").select("term", "idf").limit(MAX_MODEL_VOCABULARY + 1).collect()
    if len(rows) > MAX_MODEL_VOCABULARY:
        raise ValueError("vocabulary too large for an in-memory vectoriser; use hashed features")
    return [r[0] for r in rows], [float(r[1]) for r in rows]


def tfidf_vector_stages(terms: list, idf: list, terms_col="terms", out_col="features"):
    """MLlib stages: counts over the vocabulary, times idf, L2-normalised."""
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tf")
    ep = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    nz = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out_col)
    return [cv, ep, nz]


def tfidf_long(docs: DataFrame, key: str, terms_col: str, vocab: DataFrame) -> DataFrame:
    """(key, term, weight): count x idf over vocabulary terms, L2-normalised per document."""
    occ = term_counts(docs, key, terms_col)
    joined = occ.join(vocab.select("term", "idf"), "term")
    raw = joined.select(key, "term", (F.col("n") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight")).filter(F.col("weight") > 0)


def hashed_tfidf(train_tokens: DataFrame, docs: DataFrame, key: str, tokens_col: str, num_features: int = 1 << 18) -> DataFrame:
    """Hashed unigram TF-IDF in long form (key, bucket, weight).

    Buckets are a Murmur3 hash of the token modulo ``num_features``; idf
    per bucket is ln((N+1)/(df+1)) over the training documents; buckets
    they never fill have df 0.
    """
    nf = int(num_features)

    def buckets(c):
        return F.transform(F.col(c), lambda t: F.pmod(F.hash(t), F.lit(nf)))

    train = train_tokens.filter(F.col(tokens_col).isNotNull())
    n = train.count()
    idf = train.select(explode_values(F.array_distinct(buckets(tokens_col))).alias("bucket")).filter(
        F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("df")
    ).select("bucket", F.log(F.lit(n + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    d = term_counts(docs.select(key, buckets(tokens_col).alias("_b")), key, "_b", "bucket")
    unseen = F.lit(math.log(n + 1.0))
    out = d.join(idf, "bucket", "left").select(key, F.col("bucket").cast("int").alias("bucket"),
                                               (F.col("n") * F.coalesce("idf", unseen)).alias("weight"))
    return out.filter(F.col("weight") != 0)


def known_token_stages(model: Word2VecModel, tokens_col: str, out_col: str) -> list:
    """Stages that keep only the words the model knows, so that others don't dilute a mean vector.

    Words are sorted, so that texts of the same words have the very same mean.
    The other words of a text are bound once, not found anew for each of its words.
    """
    words = [r[0] for r in model.getVectors().select("word").collect()]
    others = StopWordsRemover(inputCol=tokens_col, outputCol="_other_words", stopWords=words, caseSensitive=True)
    known = SQLTransformer(statement=f"SELECT *, transform(array(_other_words), others -> array_sort(filter({tokens_col}, "
                           f"t -> NOT array_contains(others, t))))[0] AS {out_col} FROM __THIS__")
    return [others, known]


def index_labels(df: DataFrame, col: str) -> DataFrame:
    """MLlib label indexing (most frequent first, ties by label text)."""
    labels = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("label"))
    model = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(labels)
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return model.transform(counts).select("label", "n", "label_index")


def valid_vectors(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Rows whose vector is present, finite and of the most common length.

    Returns (id, v array<double>, label if present). Ties between lengths
    go to the shorter.
    """
    v = F.col(vec_col).cast("array<double>")
    good = df.select(F.col(id_col).alias("id"), v.alias("v"), *(["label"] if "label" in df.columns else []))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    good = good.filter(F.col("v").isNotNull() & finite)
    mode = good.groupBy(F.size("v").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("d")).first()
    if mode is None:
        return good
    return good.filter(F.size("v") == mode["d"])


def min_max_scale(vectors: DataFrame, vec: str = "v", out: str = "scaled") -> DataFrame:
    """Scale each dimension to [0, 1] by its range; constant dimensions give 0."""
    dims = vectors.select(F.posexplode(vec).alias("d", "x")).groupBy("d").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi")).orderBy("d").collect()
    lo = [float(r["lo"]) for r in dims]
    rng = [float(r["hi"] - r["lo"]) for r in dims]
    lo_c, rng_c = F.lit(lo), F.lit(rng)
    scaled = F.transform(
        F.col(vec),
        lambda x, i: F.when(F.element_at(rng_c, i + 1) > 0, (x - F.element_at(lo_c, i + 1)) / F.element_at(rng_c, i + 1)).otherwise(F.lit(0.0)),
    )
    return vectors.withColumn(out, scaled)
