"""The stages of the corpus pipeline on odd rows made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, spans string, score string, size string"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "to", "mi", "ru"], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n", "12 !", prose(0), prose(0), prose(0) + " end", f"{prose(1)} mail me@mail.example.com"] + [prose(i) for i in range(2, 30)]
    rows = [(i, t, "aa" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9], (None, prose(99), None, None, "x", "y", "z")], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, name):
    for table in (docs, docs.filter("false")):
        out = STAGES[name](spark, table, "")
        assert out.schema.simpleString() == docs.schema.simpleString() and out.count() <= 2 * docs.count()


def test_only_texts_without_a_language_go(spark, docs):
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {None, *range(4, 36)}
    unlabelled = docs.drop("lang").selectExpr("*", "cast(null as string) lang")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()} == kept


def test_one_near_copy_stays(spark, docs):
    kept = [r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()]
    assert len({4, 5, 6} & set(kept)) == 1 and kept.count(9) == 1 and {7, 8, 20} <= set(kept)


def test_personal_data_is_replaced(spark, docs):
    clean = {r.doc_id: r.text for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert clean[7] == f"{prose(1)} mail [email]" and clean[8] == prose(2) and clean[0] is None
