"""Per-channel time-series metrics: sentiment, engagement and keywords.

These are the live dashboard's panels, expressed as grouped
aggregations over event time. Buckets are aligned to the epoch. A null
channel is its own group throughout (joins use null-safe equality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.sequence import carry_forward, index_within_groups

HOUR_MS = 3_600_000
SPINE_CHUNK = 4096


def event_time(millis_col: str = "timestamp") -> Column:
    return F.timestamp_millis(F.col(millis_col).cast("bigint"))


def bucket_start(millis: Column, size_ms: int) -> Column:
    """Epoch-aligned bucket start in epoch milliseconds."""
    return F.floor(millis / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def filter_time_range(df: DataFrame, as_of, span_ms: int = 15 * 60 * 1000, millis_col: str = "timestamp") -> DataFrame:
    """Rows whose event time lies in [as_of - span, as_of]; null times dropped.

    ``as_of`` is a datetime (UTC) or epoch milliseconds.
    """
    as_of_ms = _as_millis(as_of)
    t = F.col(millis_col)
    return df.filter(t.isNotNull() & (t >= F.lit(as_of_ms - span_ms)) & (t <= F.lit(as_of_ms)))


def _as_millis(as_of) -> int:
    import datetime as dt

    if isinstance(as_of, (int, float)):
        return int(as_of)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return int(as_of.timestamp() * 1000)
    raise TypeError("as_of must be epoch milliseconds or a datetime")


def latest_millis(df: DataFrame, millis_col: str = "timestamp"):
    return df.agg(F.max(millis_col)).first()[0]


def bucket_spine(bounds: DataFrame, group: str, size_ms: int) -> DataFrame:
    """Every bucket between each group's first and last bucket.

    Two-level explode (chunks, then buckets inside a chunk) keeps every
    generated array small even for fine buckets over long ranges.
    """
    chunk_ms = size_ms * SPINE_CHUNK
    chunks = bounds.select(
        group, "_lo", "_hi",
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(chunk_ms).cast("bigint"))).alias("_c"),
    )
    return chunks.select(
        group,
        F.explode(
            F.sequence(F.col("_c"), F.least(F.col("_c") + F.lit(chunk_ms - size_ms), F.col("_hi")), F.lit(size_ms).cast("bigint"))
        ).alias("_b"),
    )


def bucket_means(df: DataFrame, value: str, size_ms: int = HOUR_MS, group: str = "channel",
                 millis_col: str = "timestamp", keep_empty: bool = True) -> DataFrame:
    """Rows and mean of ``value`` per (group, bucket), empty buckets kept."""
    rows = df.filter(F.col(millis_col).isNotNull()).select(
        group, bucket_start(F.col(millis_col).cast("bigint"), size_ms).alias("_b"), F.col(value).alias("_v")
    )
    agg = rows.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("n_messages"), F.avg("_v").alias("avg_value"))
    if not keep_empty:
        return agg
    bounds = agg.groupBy(group).agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"))
    spine = bucket_spine(bounds, group, size_ms).select(F.col(group).alias("_sg"), F.col("_b").alias("_sb"))
    cond = [F.col("_sg").eqNullSafe(F.col(group)), F.col("_sb") == F.col("_b")]
    return spine.join(agg, cond, "left").select(
        F.col("_sg").alias(group), F.col("_sb").alias("_b"),
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
        F.col("avg_value"),
    )


def sentiment_by_bucket(df: DataFrame, size_ms: int = HOUR_MS, value: str = "mex_sentiment",
                        millis_col: str = "timestamp") -> DataFrame:
    out = bucket_means(df, value, size_ms, "channel", millis_col)
    return out.select("channel", F.timestamp_millis("_b").alias("bucket"), "n_messages",
                      F.col("avg_value").cast("double").alias("avg_sentiment"))


def moving_average_previous(buckets: DataFrame, value: str, out: str, group: str = "channel",
                            order: str = "bucket", frame: int = 5) -> DataFrame:
    """Mean of ``value`` over the previous ``frame`` non-null rows of the group.

    Rows with a null value get null and stay out of every frame. The window
    runs over bucket aggregates, never over raw messages.
    """
    w = Window.partitionBy(group).orderBy(order).rowsBetween(-frame, -1)
    filled = buckets.filter(F.col(value).isNotNull()).select(
        F.col(group).alias("_g"), F.col(order).alias("_o"), F.avg(value).over(w).alias(out)
    )
    cond = [F.col(group).eqNullSafe(F.col("_g")), F.col(order) == F.col("_o")]
    return buckets.join(filled, cond, "left").select(*buckets.columns, out)


def sentiment_moving_avg(df: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    return moving_average_previous(sentiment_by_bucket(df, size_ms), "avg_sentiment", "moving_avg")


def sentiment_median(df: DataFrame, size_ms: int = 1, value: str = "mex_sentiment", millis_col: str = "timestamp") -> DataFrame:
    """Exact median per (channel, non-empty bucket)."""
    rows = df.filter(F.col(millis_col).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy("channel", bucket_start(F.col(millis_col).cast("bigint"), size_ms).alias("_b")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.median(F.col(value).cast("double")).alias("median_sentiment")
    ).select("channel", F.timestamp_millis("_b").alias("bucket"), "n_scored", "median_sentiment")


def gauge_band(avg: Column) -> Column:
    """Gauge bands 0-1.5, 1.5-3 and an open-ended 3+."""
    return F.when(avg < 1.5, "0-1.5").when(avg < 3, "1.5-3").when(avg.isNotNull(), "3+")


def engagement_gauge(df: DataFrame) -> DataFrame:
    out = df.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg(F.col("engagement").cast("double")).alias("avg_engagement")
    )
    return out.select("channel", "n_messages", "avg_engagement", gauge_band(F.col("avg_engagement")).alias("band"))


def keyword_cloud(snapshots: DataFrame, as_of=None, span_ms: int = 15_000, size: int = 19) -> DataFrame:
    """Mean weight per keyword over the window; per channel the ``size``
    keywords greatest in code-point order (the panel sorts by key)."""
    if as_of is None:
        as_of = latest_millis(snapshots)
        if as_of is None:
            return snapshots.sparkSession.createDataFrame(
                [], "channel string, keyword string, avg_weight double, n_rows bigint, rank int")
    as_of_ms = float(as_of)
    t = F.col("timestamp")
    rows = snapshots.filter((t >= F.lit(as_of_ms - span_ms)) & (t <= F.lit(as_of_ms)))
    return rank_keywords(rows, ["channel"], size)


def rank_keywords(rows: DataFrame, group: list, size: int) -> DataFrame:
    agg = rows.groupBy(*group, "keyword").agg(
        F.avg(F.col("weight").cast("double")).alias("avg_weight"), F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy(*group).orderBy(F.col("keyword").desc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= size)


def approx_sentiment_quantiles(df: DataFrame, size_ms: int = HOUR_MS, accuracy: int = 10_000) -> DataFrame:
    rows = df.filter(F.col("timestamp").isNotNull() & F.col("mex_sentiment").isNotNull())
    out = rows.groupBy("channel", bucket_start(F.col("timestamp").cast("bigint"), size_ms).alias("_b")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.percentile_approx(F.col("mex_sentiment").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select("channel", F.timestamp_millis("_b").alias("hour"), "n_scored",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def engagement_rate(messages: DataFrame, every: int = 4, group: str = "channel", ts: str = "ts",
                    seq: str = "seq") -> DataFrame:
    """Messages per second, refreshed every ``every`` messages per channel.

    Message i (0-based, in (ts, seq) order) with i a positive multiple of
    ``every`` gets ``every / seconds since message i - every``; zero elapsed
    time keeps the previous rate; other messages carry the last rate; 0
    before the first refresh. Positions come from a range sort, the look-back
    from an equi-join on (channel, index), so a hot channel is spread over
    many tasks.
    """
    indexed = index_within_groups(messages, [group], [F.col(ts), F.col(seq)], "msg_index")
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    anchors = indexed.filter(F.col("msg_index") % every == 0).select(
        F.col(group).alias("_g"), F.col("msg_index").alias("_i"), micros.alias("_t")
    )
    prev = anchors.select(F.col("_g").alias("_pg"), (F.col("_i") + every).alias("_pi"), F.col("_t").alias("_pt"))
    rated = anchors.join(prev, F.col("_g").eqNullSafe(F.col("_pg")) & (F.col("_i") == F.col("_pi")), "left").select(
        "_g", "_i",
        F.when(F.col("_t") > F.col("_pt"), F.lit(float(every)) * 1e6 / (F.col("_t") - F.col("_pt"))).alias("_rate"),
    )
    rated = carry_forward(rated, ["_g"], "_i", "_rate", "_carried")
    joined = indexed.join(
        rated,
        F.col(group).eqNullSafe(F.col("_g")) & ((F.floor(F.col("msg_index") / every) * every) == F.col("_i")),
        "left",
    )
    return joined.select(*indexed.columns, F.coalesce(F.col("_carried"), F.lit(0.0)).alias("engagement"))


def most_frequent_term(terms) -> Column:
    """The most frequent element of an array, alphabetically first on ties.

    Sorts the array and scans runs once (O(n log n)), entirely in the JVM.
    """
    terms = F.col(terms) if isinstance(terms, str) else terms
    init = F.struct(
        F.lit(None).cast("string").alias("cur"), F.lit(0).alias("run"),
        F.lit(None).cast("string").alias("best"), F.lit(0).alias("bestn"),
    )

    def step(acc, x):
        run = F.when(x == acc["cur"], acc["run"] + 1).otherwise(F.lit(1))
        better = run > acc["bestn"]
        return F.struct(
            x.alias("cur"), run.alias("run"),
            F.when(better, x).otherwise(acc["best"]).alias("best"),
            F.greatest(run, acc["bestn"]).alias("bestn"),
        )

    return F.aggregate(F.array_sort(terms), init, step, lambda acc: acc["best"])


def trending_keywords(messages: DataFrame, gap_ms: int = 5000, lambda_per_ms: float = 0.01,
                      terms_col: str = "terms") -> DataFrame:
    """Each message's top term, weighted by its freshest decayed weight.

    Tumbling windows of ``gap_ms`` per channel; weight is the largest
    2^(-lambda * (window_end - ts)) among the window's messages with that
    keyword.
    """
    rows = messages.filter(F.col("ts").isNotNull()).select(
        "channel", F.unix_millis(F.col("ts")).alias("_t"), most_frequent_term(terms_col).alias("keyword")
    ).filter(F.col("keyword").isNotNull())
    rows = rows.withColumn("_w", bucket_start(F.col("_t"), gap_ms))
    decay = F.pow(F.lit(2.0), -F.lit(lambda_per_ms) * (F.col("_w") + F.lit(gap_ms) - F.col("_t")))
    out = rows.groupBy("channel", "_w", "keyword").agg(F.max(decay).alias("weight"), F.count(F.lit(1)).alias("n_messages"))
    return out.select("channel", F.timestamp_millis("_w").alias("window_start"), "keyword", "weight", "n_messages")
