"""Text rule, tokeniser and dictionary jobs over stored messages and the corpus."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from murmur.functions import dictionaries as dic
from murmur.functions import text as tx
from murmur.operators import explore
from murmur.plans.common import normalizer, rules, stems, table


def _messages(spark, d):
    return table(spark, d, "message_index")


def replace_emoticons(spark, tables_dir, rule_set="default"):
    rs = rules(spark, tables_dir, rule_set)
    return _messages(spark, tables_dir).select("doc_id", tx.replace_emoticons("mex", rs).alias("text_out"))


def expand_negations(spark, tables_dir, rule_set="default"):
    rs = rules(spark, tables_dir, rule_set)
    return _messages(spark, tables_dir).select("doc_id", tx.expand_negations("mex", rs).alias("text_out"))


def mask_urls(spark, tables_dir):
    return _messages(spark, tables_dir).select("doc_id", tx.mask_urls(tx.lowercase("mex")).alias("text_out"))


def mask_mentions(spark, tables_dir):
    return _messages(spark, tables_dir).select("doc_id", tx.mask_mentions("mex").alias("text_out"))


def squeeze_repeats(spark, tables_dir):
    return _messages(spark, tables_dir).select("doc_id", tx.squeeze_repeats("mex").alias("text_out"))


def collapse_whitespace(spark, tables_dir):
    return _messages(spark, tables_dir).select("doc_id", tx.collapse_whitespace("mex").alias("text_out"))


def strip_hashtags(spark, tables_dir):
    return _messages(spark, tables_dir).select("doc_id", tx.strip_hashtags(tx.lowercase("mex")).alias("text_out"))


def stem_tokens(spark, tables_dir):
    st = stems(spark, tables_dir)
    corpus = table(spark, tables_dir, "sentiment_corpus")
    return corpus.select("ids", "text", tx.stem_words(tx.lowercase("text"), st).alias("text_stemmed"))


def normalize_corpus(spark, tables_dir, rule_set="default", stem=True):
    norm = normalizer(spark, tables_dir, rule_set, stem)
    corpus = table(spark, tables_dir, "sentiment_corpus")
    label = F.when(F.col("sentiment") == 4, F.lit(1)).otherwise(F.col("sentiment")).cast("int")
    return corpus.select("ids", "sentiment", label.alias("label"), norm(F.col("text")).alias("text_norm"))


def custom_rule_normalize(spark, tables_dir, rule_set="corrected", stem=False):
    norm = normalizer(spark, tables_dir, rule_set, stem)
    return _messages(spark, tables_dir).select("doc_id", norm(F.col("mex")).alias("text_norm"))


def tokenize_whitespace(spark, tables_dir, lower=False):
    corpus = table(spark, tables_dir, "sentiment_corpus")
    return corpus.select("ids", tx.tokenize_whitespace("text", lower).alias("tokens"))


def tokenize_alnum(spark, tables_dir):
    return _messages(spark, tables_dir).select("doc_id", tx.tokenize_alnum("mex").alias("tokens"))


def tokenize_words(spark, tables_dir):
    corpus = table(spark, tables_dir, "sentiment_corpus")
    return corpus.select("ids", tx.tokenize_words("text").alias("tokens"))


def word_ngrams(spark, tables_dir, ngram_range=(1, 2)):
    corpus = table(spark, tables_dir, "sentiment_corpus")
    lo, hi = ngram_range
    return tx.add_ngrams(corpus.select("ids", "text"), tx.tokenize_words("text"), lo, hi).select("ids", "ngrams")


def message_term_counts(spark, tables_dir, ngram_range=(1, 1)):
    """Term counts per message over n-grams of alphanumeric tokens."""
    from murmur.operators.features import term_counts

    lo, hi = ngram_range
    msgs = tx.add_ngrams(_messages(spark, tables_dir).select("doc_id", "mex"),
                         tx.tokenize_alnum(tx.lowercase("mex")), lo, hi, "terms")
    counts = term_counts(msgs, "doc_id", "terms")
    total = F.sum("n").over(Window.partitionBy("doc_id"))
    return counts.select("doc_id", "term", "n", (F.col("n") / total).alias("share"))


def text_lengths(spark, tables_dir):
    return explore.text_lengths(table(spark, tables_dir, "sentiment_corpus"))


def topic_tokens(spark, tables_dir):
    stops = dic.load_stop_words(table(spark, tables_dir, "stop_words"))
    lemmas = dic.load_lemmas(table(spark, tables_dir, "word_forms"))
    corpus = table(spark, tables_dir, "sentiment_corpus")
    return corpus.select("ids", explore.topic_tokens(F.col("text"), stops, lemmas).alias("tokens"))


def stop_word_filter(spark, tables_dir, keep=True):
    stops = dic.load_stop_words(table(spark, tables_dir, "stop_words"))
    return explore.stop_word_filter(table(spark, tables_dir, "sentiment_corpus"), stops, keep)


def binarize_labels(spark, tables_dir):
    corpus = table(spark, tables_dir, "sentiment_corpus")
    return explore.binarize_labels(corpus).select("ids", "sentiment", "label")


# Reference SQL (DuckDB).
BINARIZE_LABELS_SQL = """
SELECT ids, sentiment, CAST(CASE WHEN sentiment = 4 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM sentiment_corpus WHERE sentiment IN (0, 4)
"""
