import math
import os

import numpy as np
from pyspark.ml import PipelineModel

from murmur.functions import text as tx
from murmur.operators import classify
from murmur.operators import features as ft


def test_vocabulary_and_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "good game"), (2, "bad game"), (3, "good good play")], "id long, text string")
    docs = docs.withColumn("terms", tx.tokenize_words("text"))
    vocab = {r.term: r for r in ft.fit_vocabulary(docs, "terms", 100).collect()}
    assert abs(vocab["good"].idf - 1.287682) < 1e-6 and abs(vocab["bad"].idf - 1.693147) < 1e-6
    assert [vocab[t].term_index for t in sorted(vocab)] == list(range(4))
    w = {(r.id, r.term): r.weight for r in ft.tfidf_long(docs, "id", "terms", ft.fit_vocabulary(docs, "terms", 100)).collect()}
    assert abs(w[(2, "bad")] - 0.795961) < 1e-6 and abs(w[(2, "game")] - 0.605349) < 1e-6
    assert abs(w[(3, "good")] - 0.835592) < 1e-6 and abs(w[(3, "play")] - 0.549351) < 1e-6


def _toy_corpus(spark, n=60):
    pos = ["great win love", "love this great", "win win gg", "great play love"]
    neg = ["bad lag loss", "hate this lag", "loss bad bad", "lag hate boring"]
    rows = [(pos[i % 4], 1) for i in range(n)] + [(neg[i % 4], 0) for i in range(n // 2)]
    return spark.createDataFrame(rows, "text string, label int")


def test_multinomial_nb_matches_closed_form(spark):
    data = _toy_corpus(spark)
    model = classify.fit_model(data, "TFIDF", "MultinomialNB", {"alpha": 1.0, "max_features": 100}, normalized=True)
    scored = classify.predict(model, data).collect()
    # Brute force: the same TF-IDF features, then textbook naive Bayes with unsmoothed priors.
    cv = model.stages[1]
    vocab = cv.vocabulary
    feats = PipelineModel(model.stages[:4]).transform(data.withColumnRenamed("label", "y")).select("features", "y").collect()
    X = np.array([r.features.toArray() for r in feats])
    y = np.array([r.y for r in feats])
    theta = []
    for c in (0, 1):
        s = X[y == c].sum(axis=0) + 1.0
        theta.append(np.log(s / s.sum()))
    prior = [math.log((y == c).mean()) for c in (0, 1)]
    logit = (X @ theta[1] + prior[1]) - (X @ theta[0] + prior[0])
    p = 1 / (1 + np.exp(-logit))
    assert len(vocab) > 0
    assert np.allclose([r.probability for r in scored], p, atol=1e-9)
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in scored)


def test_model_save_load_identical(spark, tmp_path):
    data = _toy_corpus(spark)
    model = classify.fit_model(data, "TFIDF", "LogisticRegression", {"C": 1.0, "max_iter": 50}, normalized=True)
    path = str(tmp_path / "m")
    model.write().save(path)
    a = [r.probability for r in classify.predict(model, data).collect()]
    b = [r.probability for r in classify.predict(PipelineModel.load(path), data).collect()]
    assert a == b and classify.accuracy(classify.predict(model, data)) == 1.0


def test_unsupported_options_rejected(spark):
    import pytest

    with pytest.raises(classify.UnsupportedOption):
        classify.make_classifier("LinearSVC", {"loss": "squared_hinge"}, 10)
    with pytest.raises(classify.UnsupportedOption):
        classify.make_classifier("DecisionTreeClassifier", {"max_depth": 50}, 10)
    with pytest.raises(classify.UnsupportedOption):
        classify.make_classifier("DecisionTreeClassifier", {"ccp_alpha": 0.1}, 10)


def test_hashed_tfidf_weighs_buckets_unseen_in_training(spark):
    import math

    from murmur.operators import features

    train = spark.createDataFrame([(["a"],), (["a", "b"],)], "tokens array<string>")
    docs = spark.createDataFrame([("x", ["b", "new", "new"])], "doc_id string, tokens array<string>")
    weights = sorted(r.weight for r in features.hashed_tfidf(train, docs, "doc_id", "tokens").collect())
    assert weights == [math.log(3 / 2), 2 * math.log(3)]


def test_mood_model_accuracy(spark):
    from murmur.plans import mood

    assert mood.mood_model_accuracy(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")) >= 0.70


def test_words_a_model_does_not_know_are_found_once_a_text(spark):
    from murmur.operators.word_vectors import fit_word_vectors

    docs = spark.createDataFrame([(["b", "a", "b"],), (["a", "c"],)], "tokens array<string>")
    model = fit_word_vectors(docs, "tokens", 2, 2, 2, 3)
    known = PipelineModel(ft.known_token_stages(model, "tokens", "known")).transform(docs).select("known")
    assert [r.known for r in known.collect()] == [["a", "b", "b"], ["a"]]
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains(lambda others" in plan
