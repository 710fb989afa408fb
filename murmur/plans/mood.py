"""Per-channel mood trend: the first panel of the live dashboard, end to end.

Train multinomial naive Bayes on the normalised labelled corpus (TF-IDF of
1-2-grams), score every decoded chat message, average the positive-class
probability per channel and hour (empty hours kept) and add the moving
average over the five previous non-empty hours.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.operators import classify, metrics
from murmur.plans.chat_jobs import decode_envelopes
from murmur.plans.common import rules, stems
from murmur.plans.model_jobs import split_corpus


def fit_mood_model(spark, tables_dir, seed=42, max_features=2000, alpha=1.0):
    data = split_corpus(spark, tables_dir, 0.05, seed)
    model = classify.fit_model(
        data.filter(F.col("split") == "train"), "TFIDF", "MultinomialNB",
        {"alpha": alpha, "max_features": max_features, "ngram_range": (1, 2)},
        rules(spark, tables_dir), stems(spark, tables_dir), seed,
    )
    return model, data


def score_messages(model, messages):
    scored = classify.predict(model, messages.withColumn("text", F.col("message")))
    return scored.withColumn("sentiment", F.when(F.col("message").isNotNull(), F.col("probability"))).drop(
        "text", "prediction", "probability")


def mood_trend(spark, tables_dir, size_ms=metrics.HOUR_MS, seed=42, max_features=2000):
    model, _ = fit_mood_model(spark, tables_dir, seed, max_features)
    msgs = decode_envelopes(spark, tables_dir).filter(F.col("ts").isNotNull())
    scored = score_messages(model, msgs).withColumn("_t", F.unix_millis("ts"))
    buckets = metrics.bucket_means(scored, "sentiment", size_ms, "channel", "_t")
    buckets = buckets.select("channel", F.timestamp_millis("_b").alias("bucket"), "n_messages",
                             F.col("avg_value").alias("avg_sentiment"))
    return metrics.moving_average_previous(buckets, "avg_sentiment", "moving_avg")


def mood_model_accuracy(spark, tables_dir, seed=42, max_features=2000):
    """Accuracy of the mood model on the held-out 5% of the corpus."""
    model, data = fit_mood_model(spark, tables_dir, seed, max_features)
    test = data.filter(F.col("split") == "test").select("text", "label")
    return classify.accuracy(classify.predict(model, test))
