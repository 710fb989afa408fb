import datetime as dt

from pyspark.sql import functions as F

from murmur.operators import metrics


def test_moving_average_skips_empty_buckets(spark):
    rows = [("c", s * 1000, v) for s, v in [(0, 0.2), (1, 0.4), (3, 0.9), (9, 0.5), (10, 0.1)]]
    df = spark.createDataFrame(rows, "channel string, timestamp long, mex_sentiment double")
    out = metrics.sentiment_moving_avg(df, size_ms=1000).orderBy("bucket").collect()
    assert len(out) == 11
    got = {int(r.bucket.replace(tzinfo=dt.timezone.utc).timestamp()): r.moving_avg for r in out if r.avg_sentiment is not None}
    want = {0: None, 1: 0.2, 3: 0.3, 9: 0.5, 10: 0.5}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9
    assert all(r.moving_avg is None and r.n_messages == 0 for r in out if r.avg_sentiment is None)


def test_engagement_rate_example(spark):
    secs = [0, 1, 2, 3, 4, 4.5, 5, 5.5, 6]
    base = dt.datetime(2026, 3, 2)
    rows = [(i, "c", base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    rows += [(100, "d", base), (101, "d", base)]
    df = spark.createDataFrame(rows, "seq long, channel string, ts timestamp")
    out = {r.seq: r.engagement for r in metrics.engagement_rate(df).collect()}
    assert [out[i] for i in range(9)] == [0, 0, 0, 0, 1, 1, 1, 1, 2]
    assert out[100] == 0 and out[101] == 0


def test_engagement_rate_keeps_rate_on_zero_elapsed(spark):
    base = dt.datetime(2026, 3, 2)
    secs = [0, 1, 2, 3, 4, 4, 4, 4, 4, 9]
    rows = [(i, "c", base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    out = {r.seq: r.engagement for r in metrics.engagement_rate(spark.createDataFrame(rows, "seq long, channel string, ts timestamp")).collect()}
    assert out[4] == 1.0 and out[8] == 1.0 and out[9] == 1.0


def test_most_frequent_term_ties_alphabetical(spark):
    df = spark.createDataFrame([(["b", "a", "b", "a", "c"],), (["z"],), ([],)], "t array<string>")
    assert [r[0] for r in df.select(metrics.most_frequent_term("t")).collect()] == ["a", "z", None]


def test_trending_keywords_weight(spark):
    df = spark.createDataFrame([("c", 1000, ["gg", "gg", "lol"]), ("c", 4000, ["gg"])], "channel string, t long, terms array<string>")
    df = df.withColumn("ts", F.timestamp_millis("t"))
    r = metrics.trending_keywords(df, 5000, 0.01).collect()
    assert len(r) == 1 and r[0].n_messages == 2 and abs(r[0].weight - 2 ** (-0.01 * 1000)) < 1e-12
