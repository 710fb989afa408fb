from pyspark.sql import functions as F

from murmur.operators import sampling


def _rows(spark):
    # Made-up corpus rows with exact repeats.
    rows = [(4 if i % 3 else 0, i % 50, f"t{i % 7}") for i in range(600)]
    return spark.createDataFrame(rows, "sentiment int, ids long, text string").withColumn("_rk", F.monotonically_increasing_id())


def test_balanced_sample_exact(spark):
    s = sampling.balanced_sample(_rows(spark), 101, "sentiment", 4, 1)
    counts = {r.sentiment: r["count"] for r in s.groupBy("sentiment").count().collect()}
    assert counts == {4: 50, 0: 50}
    again = sampling.balanced_sample(_rows(spark), 101, "sentiment", 4, 1)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_balanced_sample_fails_when_too_small(spark):
    import pytest

    with pytest.raises(ValueError):
        sampling.balanced_sample(_rows(spark), 1000, "sentiment", 4, 1)


def test_shuffle_positions(spark):
    out = sampling.shuffle_rows(_rows(spark), 3)
    pos = sorted(r.pos for r in out.collect())
    assert pos == list(range(1, 601))


def test_split_is_seeded(spark):
    a = sampling.train_test_split(_rows(spark), 0.2, 9).filter("split = 'test'").count()
    b = sampling.train_test_split(_rows(spark).repartition(7), 0.2, 9).filter("split = 'test'").count()
    assert a == b and 60 < a < 180


def test_split_and_order_ignore_the_file_layout(spark, tables, tmp_path):
    from murmur.plans import explore_jobs

    spark.read.parquet(f"{tables}/sentiment_corpus.parquet").repartition(5).write.parquet(str(tmp_path / "sentiment_corpus.parquet"))
    for job in (explore_jobs.train_test_split, explore_jobs.shuffle_rows):
        one, other = (sorted(map(str, job(spark, folder).collect())) for folder in (tables, str(tmp_path)))
        assert one == other
