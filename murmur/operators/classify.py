"""Sentiment classifiers: one factory for ten model families.

A model is ``Pipeline([features, classifier])`` fitted on raw text: feature
kind TFIDF (vocabulary and idf fitted on the training rows) or W2V (word
vectors learned on the training rows, averaged per text), and one of five
classifier families. Fitting and scoring run on MLlib; only the fitted
vocabulary and coefficients live on the driver, as in any MLlib model.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import MinMaxScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.dictionaries import RuleSet
from murmur.operators import features as ft
from murmur.operators.sparse_tree import fit_sparse_tree
from murmur.operators.stages import ClipAtZero, PositiveProbability, TextNormalizer, WhitespaceTokens, WordNGrams
from murmur.operators.word_vectors import fit_word_vectors

FAMILIES = ("LogisticRegression", "LinearSVC", "MultinomialNB", "GaussianNB", "DecisionTreeClassifier")
FEATURE_KINDS = ("TFIDF", "W2V")
MAX_TREE_DEPTH = 30  # MLlib's deepest tree

TFIDF_DEFAULTS = {"max_features": 100_000, "ngram_range": (1, 2)}
W2V_DEFAULTS = {"vector_size": 100, "window": 5, "min_count": 1, "epochs": 100}


class UnsupportedOption(ValueError):
    """A requested option that MLlib cannot honour; rejected, never ignored."""


def _split_params(params: dict) -> tuple[dict, dict]:
    feat_keys = set(TFIDF_DEFAULTS) | set(W2V_DEFAULTS)
    return {k: v for k, v in params.items() if k in feat_keys}, {k: v for k, v in params.items() if k not in feat_keys}


def make_classifier(family: str, params: dict, n_train: int, seed: int = 42):
    """An MLlib estimator for ``family`` and how to read its probability."""
    p = dict(params)
    if family == "LogisticRegression":
        penalty = p.pop("penalty", "l2")
        C = float(p.pop("C", 1.0))
        l1_ratio = p.pop("l1_ratio", None)
        reg = 0.0 if penalty in ("none", None) else 1.0 / (C * max(n_train, 1))
        enet = {"l2": 0.0, "l1": 1.0, "none": 0.0, None: 0.0}.get(penalty)
        if penalty == "elasticnet":
            if l1_ratio is None:
                raise UnsupportedOption("elasticnet needs l1_ratio")
            enet = float(l1_ratio)
        if enet is None:
            raise UnsupportedOption(f"penalty {penalty!r}")
        p.pop("solver", None)
        est = LogisticRegression(
            regParam=reg, elasticNetParam=enet, standardization=False,
            tol=float(p.pop("tol", 1e-4)), maxIter=int(p.pop("max_iter", 100)),
            fitIntercept=bool(p.pop("fit_intercept", True)), family="binomial",
        )
        post = ("probability", None)
    elif family == "LinearSVC":
        if p.pop("penalty", "l2") != "l2":
            raise UnsupportedOption("LinearSVC supports the L2 penalty only")
        if p.pop("loss", "hinge") != "hinge":
            raise UnsupportedOption("LinearSVC supports the hinge loss only")
        p.pop("intercept_scaling", None)
        C = float(p.pop("C", 1.0))
        est = LinearSVC(regParam=1.0 / (C * max(n_train, 1)), tol=float(p.pop("tol", 1e-4)),
                        maxIter=int(p.pop("max_iter", 1000)), fitIntercept=bool(p.pop("fit_intercept", True)),
                        standardization=False)
        post = ("none", None)
    elif family == "MultinomialNB":
        est = NaiveBayes(modelType="multinomial", smoothing=float(p.pop("alpha", 1.0)))
        post = ("raw", {"fit_prior": p.pop("fit_prior", True), "class_prior": p.pop("class_prior", None)})
    elif family == "GaussianNB":
        vs = float(p.pop("var_smoothing", 1e-9))
        if abs(vs - 1e-9) > 1e-15:
            raise UnsupportedOption("MLlib Gaussian naive Bayes fixes var_smoothing at 1e-9")
        est = NaiveBayes(modelType="gaussian")
        post = ("raw", {"fit_prior": True, "class_prior": p.pop("priors", None)})
    elif family == "DecisionTreeClassifier":
        depth = p.pop("max_depth", None)
        depth = MAX_TREE_DEPTH if depth is None or int(depth) <= 0 else int(depth)
        if depth > MAX_TREE_DEPTH:
            raise UnsupportedOption(f"max_depth above {MAX_TREE_DEPTH}")
        leaf = p.pop("min_samples_leaf", 1)
        leaf = 1 if leaf is None or int(leaf) <= 0 else int(leaf)
        est = DecisionTreeClassifier(
            impurity=p.pop("criterion", "gini"), maxDepth=depth, minInstancesPerNode=leaf,
            minWeightFractionPerNode=float(p.pop("min_weight_fraction_leaf", 0.0)),
            minInfoGain=float(p.pop("min_impurity_decrease", 0.0)), seed=seed,
        )
        post = ("probability", None)
    else:
        raise UnsupportedOption(f"unknown family {family!r}")
    for unsupported in ("splitter", "max_features", "min_samples_split", "max_leaf_nodes", "ccp_alpha", "dual", "warm_start"):
        if p.pop(unsupported, None) is not None:
            raise UnsupportedOption(f"{family} option {unsupported!r} is not available")
    if p:
        raise UnsupportedOption(f"unknown {family} options: {sorted(p)}")
    return est, post


def _prior_shift(nb_model, class_counts: dict, fit_prior, class_prior) -> float:
    """Log prior odds MLlib used minus the log prior odds wanted."""
    pi = nb_model.pi.toArray()
    mllib = float(pi[1] - pi[0])
    if class_prior is not None:
        want = math.log(class_prior[1]) - math.log(class_prior[0])
    elif fit_prior:
        want = math.log(class_counts.get(1, 0)) - math.log(class_counts.get(0, 0))
    else:
        want = 0.0
    return mllib - want


def fit_model(train: DataFrame, feature_kind: str, family: str, params: dict | None = None,
              rules: RuleSet | None = None, stems: dict | None = None, seed: int = 42,
              text_col: str = "text", label_col: str = "label", normalized: bool = False) -> PipelineModel:
    """Fit features and classifier on ``train`` (text, label 0/1).

    With ``normalized`` the text column already holds normalised text and the
    model carries no normalisation stage.
    """
    if feature_kind not in FEATURE_KINDS:
        raise UnsupportedOption(f"unknown feature kind {feature_kind!r}")
    feat_params, clf_params = _split_params(params or {})
    stages = []
    norm_col = text_col
    if not normalized:
        stages.append(TextNormalizer.of(rules, stems, inputCol=text_col, outputCol="text_norm"))
        norm_col = "text_norm"
    data = train.select(F.col(text_col), F.col(label_col).cast("double").alias("label"))
    base = PipelineModel(stages).transform(data) if stages else data
    if feature_kind == "TFIDF":
        fp = {**TFIDF_DEFAULTS, **feat_params}
        lo, hi = fp["ngram_range"]
        grams = WordNGrams(inputCol=norm_col, outputCol="terms", minN=int(lo), maxN=int(hi))
        vocab = ft.fit_vocabulary(grams.transform(base), "terms", fp["max_features"])
        terms, idf = ft.vocabulary_arrays(vocab)
        if not terms:
            raise ValueError("empty vocabulary: no terms in the training texts")
        stages += [grams, *ft.tfidf_vector_stages(terms, idf, "terms", "features")]
    else:
        fp = {**W2V_DEFAULTS, **feat_params}
        toks = WhitespaceTokens(inputCol=norm_col, outputCol="tokens")
        w2v_model = fit_word_vectors(toks.transform(base), "tokens", fp["vector_size"], fp["window"], fp["min_count"],
                                        fp["epochs"], seed)
        known = ft.known_token_stages(w2v_model, "tokens", "known_tokens")
        w2v_model.setInputCol("known_tokens")
        stages += [toks, *known, w2v_model]
        if family == "MultinomialNB":
            emb = PipelineModel([toks, *known, w2v_model]).transform(base)
            scaler = MinMaxScaler(inputCol="embedding", outputCol="_scaled").fit(emb)
            stages += [scaler, ClipAtZero(inputCol="_scaled", outputCol="features")]
        else:
            stages[-1] = w2v_model.setOutputCol("features")
    feat_model = PipelineModel(stages)
    feats = feat_model.transform(data).select("features", "label").persist()
    try:
        n_train = feats.count()
        est, (source, prior) = make_classifier(family, clf_params, n_train, seed)
        sparse_tree = feature_kind == "TFIDF" and family == "DecisionTreeClassifier"
        clf = fit_sparse_tree(feats, n_train, est) if sparse_tree else est.fit(feats)
        shift = 0.0
        if source == "raw":
            counts = {int(r[0]): r[1] for r in feats.groupBy("label").count().collect()}
            shift = _prior_shift(clf, counts, prior["fit_prior"], prior["class_prior"])
    finally:
        feats.unpersist()
    return PipelineModel(stages + [clf, PositiveProbability(source=source, shift=shift)])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (class 1, null for label-only models) and ``prediction`` (0/1)."""
    out = model.transform(df.withColumnRenamed("probability", "_in_probability") if "probability" in df.columns else df)
    keep = [c for c in df.columns]
    return out.select(*keep, F.col("pred").alias("prediction"), F.col("p1").alias("probability"))


def accuracy(scored: DataFrame, label: str = "label") -> float:
    r = scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
    return float(r) if r is not None else float("nan")
