"""Corpus exploration jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.operators import explore, sampling
from murmur.plans.common import table
from murmur.sources.corpus import validate_corpus


def _corpus(spark, d, row_key=False):
    return table(spark, d, "sentiment_corpus", row_key)


def read_labeled_corpus(spark, tables_dir):
    clean, _ = validate_corpus(_corpus(spark, tables_dir))
    return clean


def corpus_quarantine(spark, tables_dir):
    _, bad = validate_corpus(_corpus(spark, tables_dir))
    return bad


def describe_table(spark, tables_dir):
    return explore.describe_table(table(spark, tables_dir, "search_trials"))


def distinct_counts(spark, tables_dir):
    return explore.distinct_counts(_corpus(spark, tables_dir))


def null_counts(spark, tables_dir):
    return explore.null_counts(_corpus(spark, tables_dir))


def approx_distinct_counts(spark, tables_dir):
    msgs = table(spark, tables_dir, "message_index")
    return explore.approx_distinct_counts(msgs, "channel", {"approx_users": "username", "approx_texts": "mex"}).select(
        "channel", "n_rows", "approx_users", "approx_texts")


def word_count_histogram(spark, tables_dir):
    return explore.word_count_histogram(_corpus(spark, tables_dir))


def length_histogram(spark, tables_dir, bins=10):
    return explore.length_histogram(_corpus(spark, tables_dir), bins=bins)


def word_frequencies(spark, tables_dir, lower=False):
    return explore.word_frequencies(_corpus(spark, tables_dir), lower=lower)


def word_rank_frequency(spark, tables_dir):
    return explore.word_rank_frequency(_corpus(spark, tables_dir))


def head_tail(spark, tables_dir, n=5):
    return explore.head_tail(_corpus(spark, tables_dir), n).select("end", "pos", "ids", "sentiment", "user", "text")


def top_users(spark, tables_dir, k=10):
    return explore.top_users(_corpus(spark, tables_dir), k)


def top_words(spark, tables_dir, k=100, lower=False):
    return explore.top_words(_corpus(spark, tables_dir), k, lower)


def top_content_words(spark, tables_dir, k=50):
    return explore.top_content_words(_corpus(spark, tables_dir), table(spark, tables_dir, "stop_words"), k)


def top_stop_words(spark, tables_dir, k=10):
    return explore.top_stop_words(_corpus(spark, tables_dir), table(spark, tables_dir, "stop_words"), k)


def top_bigrams(spark, tables_dir, k=20):
    return explore.top_ngrams(_corpus(spark, tables_dir), 2, k)


def top_trigrams(spark, tables_dir, k=20):
    return explore.top_ngrams(_corpus(spark, tables_dir), 3, k)


def shuffle_rows(spark, tables_dir, seed=42):
    df = _corpus(spark, tables_dir)
    return sampling.shuffle_rows(df, seed).select("pos", "ids", "sentiment", "text")


def balanced_sample(spark, tables_dir, n_obs=None, column="sentiment", value=4, seed=42):
    """Balanced sample; by default the whole smaller side and as many others."""
    df = _corpus(spark, tables_dir, row_key=True)
    if n_obs is None:
        eligible = df.filter(F.col(column).isNotNull())
        hit = F.col(column) == value
        r = eligible.agg(F.count_if(hit).alias("a"), F.count_if(~hit).alias("b")).first()
        n_obs = 2 * min(r["a"], r["b"])
    return sampling.balanced_sample(df, n_obs, column, value, seed).select("ids", "sentiment", "text")


def fraction_sample(spark, tables_dir, frac=0.1, seed=42):
    return sampling.fraction_sample(_corpus(spark, tables_dir, row_key=True), frac, seed).select("ids", "sentiment", "text")


def train_test_split(spark, tables_dir, test_size=0.05, seed=42):
    df = _corpus(spark, tables_dir)
    return sampling.train_test_split(df, test_size, seed).select("ids", "sentiment", "text", "split")


# Reference SQL (DuckDB) for the exactly stated jobs above.
TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, "user") AS INTEGER) AS rank, "user", n
FROM (SELECT "user", COUNT(*) AS n FROM sentiment_corpus WHERE "user" IS NOT NULL GROUP BY "user")
ORDER BY n DESC, "user" LIMIT 10
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, COUNT(*) AS n_rows FROM sentiment_corpus"
    for c in ("sentiment", "ids", "date", "flag", "user", "text")
)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", COUNT(DISTINCT \"{c}\") AS n_distinct, "
    f"COALESCE(bool_or(\"{c}\" IS NULL), false) AS has_null FROM sentiment_corpus"
    for c in ("sentiment", "ids", "date", "flag", "user", "text")
)
