"""Dashboard panels kept current over streams, with watermarks.

Windows are emitted once (append mode) when the watermark passes their end.
Heartbeat rows move the watermark and count for nothing. They are left out
inside the aggregates: a filter before them would be moved below the watermark,
which would then never see them and would hold the last windows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.metrics import gauge_band, most_frequent_term
from murmur.sources.chat import record_digest


def _real(value):
    """The value of a message; null for a heartbeat."""
    return F.when(~F.col("_heartbeat"), value)


def _event_time_ms(col: str):
    return F.timestamp_micros((F.col(col) * 1000).cast("bigint"))


def live_dashboard(stored: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Per channel and minute: counts, mean and median sentiment, mean engagement."""
    s = stored.filter(F.col("timestamp").isNotNull()).withColumn("event_time", _event_time_ms("timestamp"))
    s = s.withWatermark("event_time", delay)
    out = s.groupBy("channel", F.window("event_time", "1 minute")).agg(
        F.count(_real(F.lit(1))).alias("n_messages"),
        F.avg(_real(F.col("mex_sentiment").cast("double"))).alias("avg_sentiment"),
        F.percentile_approx(_real(F.col("mex_sentiment").cast("double")), 0.5, 10_000).alias("median_sentiment"),
        F.avg(_real(F.col("engagement").cast("double"))).alias("avg_engagement"),
    )
    return out.filter("n_messages > 0").select("channel", F.col("window.start").alias("window_start"), "n_messages", "avg_sentiment",
                      "median_sentiment", "avg_engagement")


def engagement_gauge_stream(stored: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Sliding 15-minute windows every minute: mean engagement and its band."""
    s = stored.filter(F.col("timestamp").isNotNull()).withColumn("event_time", _event_time_ms("timestamp"))
    s = s.withWatermark("event_time", delay)
    out = s.groupBy("channel", F.window("event_time", "15 minutes", "1 minute")).agg(
        F.count(_real(F.lit(1))).alias("n_messages"), F.avg(_real(F.col("engagement").cast("double"))).alias("avg_engagement"))
    return out.filter("n_messages > 0").select("channel", F.col("window.start").alias("window_start"), "n_messages", "avg_engagement",
                      gauge_band(F.col("avg_engagement")).alias("band"))


def keyword_cloud_stream(snapshots: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Sliding 15 s windows every 5 s: mean weight and rows per keyword."""
    s = snapshots.withColumn("event_time", _event_time_ms("timestamp"))
    s = s.withWatermark("event_time", delay)
    out = s.groupBy("channel", F.window("event_time", "15 seconds", "5 seconds"), "keyword").agg(
        F.avg(_real(F.col("weight").cast("double"))).alias("avg_weight"), F.count(_real(F.lit(1))).alias("n_rows"))
    return out.filter("n_rows > 0").select("channel", F.col("window.start").alias("window_start"), "keyword", "avg_weight", "n_rows")


def trending_keywords_stream(messages: DataFrame, gap_ms: int = 5000, lambda_per_ms: float = 0.01,
                             delay: str = "3 days") -> DataFrame:
    """Tumbling gap-long windows: each message's top term, freshest decayed weight.

    ``messages`` carries key, value (for redelivery de-duplication), channel,
    ts, terms and _heartbeat.
    """
    m = messages.filter(F.col("ts").isNotNull()).select(
        "channel", "ts", "_heartbeat", most_frequent_term("terms").alias("keyword"), record_digest().alias("_digest"))
    m = m.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["_digest"]).filter(~F.col("_heartbeat") & F.col("keyword").isNotNull())
    w = F.window("ts", f"{gap_ms} milliseconds")
    agg = m.groupBy("channel", w, "keyword").agg(
        F.max(F.unix_millis("ts")).alias("_last"), F.count(F.lit(1)).alias("n_messages"))
    end_ms = F.unix_millis(F.col("window.end"))
    return agg.select("channel", F.col("window.start").alias("window_start"), "keyword",
                      F.pow(F.lit(2.0), -F.lit(lambda_per_ms) * (end_ms - F.col("_last"))).alias("weight"), "n_messages")
