import numpy as np
from pyspark.ml import PipelineModel

from murmur.operators import features as ft
from murmur.operators.word_vectors import association, fit_word_vectors, word_vectors


def corpus(spark, n=400):
    """Made-up texts in which animals keep to some words and vehicles to others."""
    rng = np.random.default_rng(3)
    kinds = [(["cat", "dog", "hen"], ["eats", "sleeps", "barks", "grows"]), (["car", "bus", "van"], ["drives", "parks", "brakes", "honks"])]
    rows = []
    for i in range(n):
        names, deeds = kinds[i % 2]
        rows.append(([str(w) for w in (rng.choice(names), rng.choice(deeds), "and", rng.choice(deeds))],))
    return spark.createDataFrame(rows, "tokens array<string>")


def vectors(docs, **options):
    return {r.word: np.array(r.vector) for r in word_vectors(docs, "tokens", vector_size=6, **options).collect()}


def test_vectors_do_not_depend_on_the_layout(spark):
    docs = corpus(spark)
    one, other = vectors(docs.coalesce(1)), vectors(docs.repartition(7).orderBy("tokens"))
    assert one.keys() == other.keys() and all(np.array_equal(one[w], other[w]) for w in one)


def test_words_of_like_neighbours_are_close(spark):
    found = vectors(corpus(spark))
    near = lambda a, b: found[a] @ found[b] / np.linalg.norm(found[a]) / np.linalg.norm(found[b])
    assert min(near("cat", "dog"), near("car", "bus")) > 0.5 > max(near("cat", "bus"), near("dog", "van"))


def test_matrix_matches_counts_by_hand(spark):
    texts = [["b", "a", "b", None, "c"], ["c", "a"], ["a"], [], None]
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    words, matrix = association(docs, "tokens", 2, 1)
    ids = {r.id: r.word for r in words.collect()}
    counts = np.zeros((3, 3))
    for text in texts:
        text = [t for t in text or [] if t]
        for i, a in enumerate(text):
            for j, b in enumerate(text):
                if 0 < abs(i - j) <= 2:
                    counts["abc".index(a), "abc".index(b)] += 3 - abs(i - j)
    with np.errstate(divide="ignore"):
        expected = np.maximum(np.log(counts * counts.sum() / np.outer(counts.sum(0), counts.sum(0))), 0)
    got = np.zeros((3, 3))
    for r in matrix.collect():
        for col, x in zip(r.cols, r.xs):
            got["abc".index(ids[r.id]), "abc".index(ids[col])] = x
    assert np.allclose(got, expected) and expected.any()


def test_odd_corpora(spark):
    empty = spark.createDataFrame([], "tokens array<string>")
    assert vectors(empty) == {}
    lonely = vectors(spark.createDataFrame([(["a"],), (["b"],), (None,)], "tokens array<string>"))
    assert set(lonely) == {"a", "b"} and not any(v.any() for v in lonely.values())
    rare = vectors(spark.createDataFrame([(["a", "b"],), (["a", "b", "c"],)], "tokens array<string>"), min_count=2)
    assert set(rare) == {"a", "b"} and all(len(v) == 6 and np.isfinite(v).all() for v in rare.values())


def test_mean_vectors_ignore_unknown_words_and_order(spark):
    model = fit_word_vectors(corpus(spark), "tokens", vector_size=6)
    stages = PipelineModel([*ft.known_token_stages(model, "tokens", "known"), model.setInputCol("known")])
    texts = [["cat", "eats", "and"], ["and", "new", "eats", "cat", "Cat"], ["new"]]
    frame = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    plain, mixed, unknown = (r.embedding.toArray().tolist() for r in stages.transform(frame).collect())
    assert plain == mixed and any(plain) and not any(unknown)
