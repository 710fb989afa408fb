"""Feature, classifier, evaluation and model-search jobs over the corpus."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from murmur.functions import dictionaries as dic
from murmur.functions import text as tx
from murmur.operators import classify, evaluate, explore
from murmur.operators import features as ft
from murmur.operators.sampling import balanced_sample as _balanced
from murmur.operators.sampling import train_test_split as _split
from murmur.operators.stages import TextNormalizer, WhitespaceTokens
from murmur.operators.word_vectors import fit_word_vectors
from murmur.plans.common import labelled_corpus, normalizer, rules, stems, table
from murmur.runtime import work_dir
from murmur.sources.corpus import validate_corpus


def split_corpus(spark, tables_dir, test_size=0.05, seed=42):
    """Corpus rows of classes 0/4 with text, label 0/1 and the seeded split.

    The split hashes the content of the corpus row, exactly as the stand-alone
    split job does, so both test on the same rows however the table is stored.
    """
    raw = table(spark, tables_dir, "sentiment_corpus")
    split = _split(raw, test_size, seed)
    return split.filter(F.col("sentiment").isin(0, 4) & F.col("text").isNotNull()).withColumn(
        "label", F.when(F.col("sentiment") == 4, 1).otherwise(0).cast("int"))


def train_and_test(spark, tables_dir, feature_kind, family, seed=42, **params):
    """Fit on the train part; score the test part (ids, label, prediction, probability)."""
    data = split_corpus(spark, tables_dir, 0.05, seed)
    rs, st = rules(spark, tables_dir), stems(spark, tables_dir)
    model = classify.fit_model(data.filter(F.col("split") == "train"), feature_kind, family, params, rs, st, seed)
    test = data.filter(F.col("split") == "test").select("ids", "label", "text")
    return classify.predict(model, test).select("ids", "label", "prediction", "probability")


def tfidf_logistic(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "TFIDF", "LogisticRegression", seed, **params)


def tfidf_multinomial_nb(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "TFIDF", "MultinomialNB", seed, **params)


def tfidf_gaussian_nb(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "TFIDF", "GaussianNB", seed, **params)


def tfidf_linear_svc(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "TFIDF", "LinearSVC", seed, **params)


def tfidf_decision_tree(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "TFIDF", "DecisionTreeClassifier", seed, **params)


def embedding_logistic(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "W2V", "LogisticRegression", seed, **params)


def embedding_multinomial_nb(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "W2V", "MultinomialNB", seed, **params)


def embedding_gaussian_nb(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "W2V", "GaussianNB", seed, **params)


def embedding_linear_svc(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "W2V", "LinearSVC", seed, **params)


def embedding_decision_tree(spark, tables_dir, seed=42, **params):
    return train_and_test(spark, tables_dir, "W2V", "DecisionTreeClassifier", seed, **params)


def confusion_matrix(spark, tables_dir, seed=42):
    return evaluate.confusion_matrix(tfidf_multinomial_nb(spark, tables_dir, seed))


def classification_report(spark, tables_dir, seed=42):
    return evaluate.classification_report(tfidf_multinomial_nb(spark, tables_dir, seed))


def normalized_corpus(spark, tables_dir, rule_set="default", stem=True):
    """Labelled rows with normalised text, computed once per job."""
    norm = normalizer(spark, tables_dir, rule_set, stem)
    df = labelled_corpus(spark, tables_dir)
    return df.select("ids", "label", "_rk", norm(F.col("text")).alias("text_norm"))


def cross_validate(spark, tables_dir, feature_kind="TFIDF", family="MultinomialNB", folds=5, seed=42, **params):
    data = normalized_corpus(spark, tables_dir).persist()
    try:
        return evaluate.cross_validate(data, feature_kind, family, params, folds, seed)
    finally:
        data.unpersist()


# Compact spaces for routine runs: the default spaces allow
# 10,000-dimensional embeddings and 50 M-term vocabularies.
ROUTINE_SPACES = {
    "W2V": {"vector_size": ("int", 10, 40), "window": ("int", 1, 10), "min_count": ("int", 1, 10),
            "epochs": ("int", 5, 5)},
    "LogisticRegression": {"penalty": ("choice", ["l1", "l2", "elasticnet", "none"]), "C": ("uniform", 0.1, 2.0),
                           "l1_ratio": ("uniform", 0.0, 1.0), "tol": ("uniform", 0.00001, 0.001),
                           "max_iter": ("int", 10, 50), "fit_intercept": ("choice", [True, False])},
    "LinearSVC": {"C": ("uniform", 0.1, 2.0), "tol": ("uniform", 0.00001, 0.001), "max_iter": ("int", 10, 50)},
}

ALL_MODELS = [(k, f) for k in classify.FEATURE_KINDS for f in classify.FAMILIES]
SECOND_STAGE = [("TFIDF", "LogisticRegression"), ("TFIDF", "MultinomialNB")]


def _trials_df(spark, rows, stage=None):
    df = spark.createDataFrame(rows, evaluate.TRIAL_SCHEMA)
    if stage is not None:
        df = df.select("trial_id", F.lit(stage).alias("stage"), *[c for c in df.columns if c != "trial_id"])
    return df


def random_search(spark, tables_dir, n_iter=3, folds=5, seed=42, spaces=None, models=None, log_dir=None):
    data = normalized_corpus(spark, tables_dir).persist()
    try:
        path = log_dir or work_dir(spark, "trial_log")
        rows = evaluate.random_search(data, models or ALL_MODELS, n_iter, spaces or ROUTINE_SPACES, folds, seed, path)
    finally:
        data.unpersist()
    return _trials_df(spark, rows)


def sentiment_model_search(spark, tables_dir, n_first=10, n_second=2, folds=5, seed=42, spaces=None,
                           sample_size=50_000, log_dir=None):
    """Two-stage screening with a resumable trial log.

    Stage one draws from all ten families on a balanced sample; stage two
    draws logistic regression and multinomial naive Bayes on the whole
    corpus with the same spaces (tree pruning gain drawn from 0 to 0.01).
    Trials already in the log are not run again.
    """
    raw = table(spark, tables_dir, "sentiment_corpus", row_key=True)
    clean, _ = validate_corpus(raw)
    norm = normalizer(spark, tables_dir)
    data = clean.select("_rk", "sentiment", F.when(F.col("sentiment") == 4, 1).otherwise(0).alias("label"),
                        norm(F.col("text")).alias("text_norm")).persist()
    path = log_dir or work_dir(spark, "model_search")
    try:
        done = {r[0] for r in evaluate.logged_trials(spark, path).select("trial_id").collect()}
        sides = data.agg(F.count_if(F.col("label") == 1).alias("a"), F.count_if(F.col("label") == 0).alias("b")).first()
        n_obs = 2 * min(sample_size // 2, sides["a"], sides["b"])
        sample = _balanced(data, n_obs, "label", 1, seed).persist()
        try:
            evaluate.random_search(sample, ALL_MODELS, n_first, spaces or ROUTINE_SPACES, folds, seed, path, done, 0)
        finally:
            sample.unpersist()
        evaluate.random_search(data, SECOND_STAGE, n_second, spaces or ROUTINE_SPACES, folds, seed + 1, path, done,
                               n_first)
    finally:
        data.unpersist()
    logged = evaluate.logged_trials(spark, path)
    return logged.select("trial_id", F.when(F.col("trial_id") < n_first, "first").otherwise("second").alias("stage"),
                         *[c for c in logged.columns if c != "trial_id"])


# The deployed model: the chosen search trial, refitted with 100 more iterations.
DEPLOYED_PARAMS = {"penalty": "elasticnet", "C": 0.585, "l1_ratio": 0.189, "fit_intercept": False,
                   "tol": 0.000119, "max_iter": 595, "max_features": 14_227_465, "ngram_range": (1, 2)}

_SAVED = {}


def fit_deployed_model(spark, tables_dir, seed=42, model_dir=None):
    """Train the deployed model on the 95% split, save it, return (path, split data)."""
    raw = table(spark, tables_dir, "sentiment_corpus", row_key=True)
    clean, _ = validate_corpus(raw)
    data = _split(clean, 0.05, seed).withColumn("label", F.when(F.col("sentiment") == 4, 1).otherwise(0))
    model = classify.fit_model(data.filter(F.col("split") == "train"), "TFIDF", "LogisticRegression",
                               dict(DEPLOYED_PARAMS), rules(spark, tables_dir), stems(spark, tables_dir), seed)
    path = model_dir or work_dir(spark, "models")
    model.write().overwrite().save(path)
    _SAVED[os.path.abspath(tables_dir)] = path
    return path, data


def saved_model_path(spark, tables_dir):
    key = os.path.abspath(tables_dir)
    if key not in _SAVED:
        fit_deployed_model(spark, tables_dir)
    return _SAVED[key]


def train_sentiment_model(spark, tables_dir, seed=42, model_dir=None):
    """Fit, save, reload, and report train and hold-out accuracy and macro F1."""
    path, data = fit_deployed_model(spark, tables_dir, seed, model_dir)
    model = PipelineModel.load(path)
    out = []
    for part in ("train", "test"):
        scored = classify.predict(model, data.filter(F.col("split") == part).select("text", "label"))
        rep = evaluate.classification_report(scored).collect()
        by = {r["row"]: r for r in rep}
        out.append((part, int(by["accuracy"]["support"]), float(by["accuracy"]["f1"]), float(by["macro avg"]["f1"])))
    return spark.createDataFrame(out, "split string, n_rows bigint, accuracy double, macro_f1 double")


def score_sentiment(spark, tables_dir, model_path=None):
    """Score stored messages with a saved model; mood read against 0.5."""
    model = PipelineModel.load(model_path or saved_model_path(spark, tables_dir))
    msgs = table(spark, tables_dir, "message_index").select("doc_id", F.col("mex").alias("text"))
    scored = classify.predict(model, msgs)
    s = F.when(F.col("text").isNotNull(), F.col("probability"))
    mood = F.when(s > 0.5, "positive").when(s < 0.5, "negative").when(s == 0.5, "neutral")
    return scored.select("doc_id", s.alias("sentiment"), mood.alias("mood"))


def fit_vocabulary(spark, tables_dir, max_features=100, ngram_range=(1, 2)):
    norm = normalizer(spark, tables_dir)
    corpus = table(spark, tables_dir, "sentiment_corpus")
    lo, hi = ngram_range
    docs = tx.add_ngrams(corpus.select("text"), tx.tokenize_words(norm(F.col("text"))), lo, hi, "terms")
    return ft.fit_vocabulary(docs, "terms", max_features)


def tfidf_weights(spark, tables_dir, max_features=100, ngram_range=(1, 2)):
    vocab = fit_vocabulary(spark, tables_dir, max_features, ngram_range)
    norm = normalizer(spark, tables_dir)
    lo, hi = ngram_range
    msgs = tx.add_ngrams(table(spark, tables_dir, "message_index").select("doc_id", "mex"),
                         tx.tokenize_words(norm(F.col("mex"))), lo, hi, "terms").select("doc_id", "terms")
    return ft.tfidf_long(msgs, "doc_id", "terms", vocab)


def hashed_tfidf(spark, tables_dir, num_features=1 << 18, seed=42):
    corpus = table(spark, tables_dir, "sentiment_corpus")
    train = _split(corpus, 0.05, seed).filter(F.col("split") == "train").select(
        tx.tokenize_whitespace("text", lower=True).alias("tokens"))
    msgs = table(spark, tables_dir, "message_index").select("doc_id", tx.tokenize_whitespace("mex", lower=True).alias("tokens"))
    return ft.hashed_tfidf(train, msgs, "doc_id", "tokens", num_features)


def index_labels(spark, tables_dir):
    return ft.index_labels(table(spark, tables_dir, "sentiment_corpus"), "sentiment")


def bag_of_words(spark, tables_dir):
    stops = dic.load_stop_words(table(spark, tables_dir, "stop_words"))
    lemmas = dic.load_lemmas(table(spark, tables_dir, "word_forms"))
    msgs = table(spark, tables_dir, "message_index").select(
        "doc_id", explore.topic_tokens(F.col("mex"), stops, lemmas).alias("tokens"))
    return ft.term_counts(msgs, "doc_id", "tokens")


def document_embeddings(spark, tables_dir, vector_size=100, window=5, min_count=1, epochs=100, seed=42):
    """Word vectors learned on the normalised corpus; messages embedded as mean vectors."""
    rs, st = rules(spark, tables_dir), stems(spark, tables_dir)
    norm = TextNormalizer.of(rs, st, inputCol="text", outputCol="text_norm")
    toks = WhitespaceTokens(inputCol="text_norm", outputCol="tokens")
    corpus = table(spark, tables_dir, "sentiment_corpus").filter(F.col("text").isNotNull()).select("text")
    w2v = fit_word_vectors(toks.transform(norm.transform(corpus)), "tokens", vector_size, window, min_count, epochs, seed)
    msgs = table(spark, tables_dir, "message_index").select("doc_id", F.col("mex").alias("text"))
    known = ft.known_token_stages(w2v, "tokens", "known_tokens")
    emb = PipelineModel([norm, toks, *known, w2v.setInputCol("known_tokens")]).transform(msgs)
    return emb.select("doc_id", F.when(F.col("text").isNotNull(), vector_to_array("embedding")).alias("vector"))


def min_max_scale(spark, tables_dir):
    vecs = ft.valid_vectors(table(spark, tables_dir, "embeddings"))
    return ft.min_max_scale(vecs).select(F.col("id").alias("vec_id"), "scaled")


def clustering_feature_table(spark, tables_dir, n_obs=None, seed=42, max_features=100):
    """Dense 100-term TF-IDF vectors of the labelled corpus, persisted once."""
    rows = table(spark, tables_dir, "sentiment_corpus", row_key=True).filter(
        F.col("sentiment").isin(0, 4) & F.col("text").isNotNull())
    if n_obs is not None:
        rows = _balanced(rows, n_obs, "sentiment", 4, seed)
    rows = rows.withColumn("label", F.when(F.col("sentiment") == 4, 1).otherwise(0).cast("int"))
    norm = normalizer(spark, tables_dir)
    docs = tx.add_ngrams(rows.select("ids", "label", "text"), tx.tokenize_words(norm(F.col("text"))), 1, 2,
                         "terms").select("ids", "label", "terms")
    vocab = ft.fit_vocabulary(docs, "terms", max_features)
    terms, idf = ft.vocabulary_arrays(vocab)
    feats = PipelineModel(ft.tfidf_vector_stages(terms, idf, "terms", "fv")).transform(docs)
    out = feats.select("ids", "label", vector_to_array("fv").alias("features"))
    path = work_dir(spark, "clustering_features")
    out.write.parquet(path)
    return spark.read.parquet(path), terms


def clustering_features(spark, tables_dir, n_obs=None, seed=42):
    return clustering_feature_table(spark, tables_dir, n_obs, seed)[0]
