"""Dashboard metrics over stored scored messages and topic snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.operators import metrics
from murmur.plans.common import table


def _msgs(spark, d):
    return table(spark, d, "message_index")


def filter_time_range(spark, tables_dir, as_of=None, span_ms=15 * 60 * 1000):
    msgs = _msgs(spark, tables_dir)
    if as_of is None:
        as_of = metrics.latest_millis(msgs)
    return metrics.filter_time_range(msgs, as_of, span_ms).select(
        "doc_id", "channel", metrics.event_time().alias("event_time"))


def sentiment_by_bucket(spark, tables_dir, size_ms=metrics.HOUR_MS):
    return metrics.sentiment_by_bucket(_msgs(spark, tables_dir), size_ms)


def sentiment_moving_avg(spark, tables_dir, size_ms=metrics.HOUR_MS):
    return metrics.sentiment_moving_avg(_msgs(spark, tables_dir), size_ms)


def sentiment_median(spark, tables_dir, size_ms=1):
    return metrics.sentiment_median(_msgs(spark, tables_dir), size_ms)


def engagement_gauge(spark, tables_dir, as_of=None, span_ms=None):
    msgs = _msgs(spark, tables_dir)
    if span_ms is not None:
        if as_of is None:
            as_of = metrics.latest_millis(msgs)
        msgs = metrics.filter_time_range(msgs, as_of, span_ms)
    return metrics.engagement_gauge(msgs)


def keyword_cloud(spark, tables_dir, as_of=None, span_ms=15_000, size=19):
    return metrics.keyword_cloud(table(spark, tables_dir, "topic_snapshots"), as_of, span_ms, size).select(
        "channel", "keyword", "avg_weight", "n_rows", "rank")


def approx_sentiment_quantiles(spark, tables_dir):
    return metrics.approx_sentiment_quantiles(_msgs(spark, tables_dir))


# Reference SQL (DuckDB).
ENGAGEMENT_GAUGE_SQL = """
SELECT channel, COUNT(*) AS n_messages, AVG(CAST(engagement AS DOUBLE)) AS avg_engagement,
       CASE WHEN AVG(CAST(engagement AS DOUBLE)) < 1.5 THEN '0-1.5'
            WHEN AVG(CAST(engagement AS DOUBLE)) < 3 THEN '1.5-3'
            WHEN AVG(CAST(engagement AS DOUBLE)) IS NOT NULL THEN '3+' END AS band
FROM message_index GROUP BY channel
"""

SENTIMENT_MEDIAN_SQL = """
SELECT channel, make_timestamp("timestamp" * 1000) AS bucket, COUNT(*) AS n_scored,
       median(CAST(mex_sentiment AS DOUBLE)) AS median_sentiment
FROM message_index WHERE "timestamp" IS NOT NULL AND mex_sentiment IS NOT NULL
GROUP BY channel, "timestamp"
"""

SENTIMENT_BY_BUCKET_SQL = """
WITH b AS (
  SELECT channel, (CAST(floor("timestamp" / 3600000) AS BIGINT) * 3600000) AS b, mex_sentiment
  FROM message_index WHERE "timestamp" IS NOT NULL),
agg AS (SELECT channel, b, COUNT(*) AS n, AVG(CAST(mex_sentiment AS DOUBLE)) AS a FROM b GROUP BY channel, b),
bounds AS (SELECT channel, MIN(b) AS lo, MAX(b) AS hi FROM agg GROUP BY channel),
spine AS (SELECT channel, unnest(generate_series(lo, hi, 3600000)) AS b FROM bounds)
SELECT s.channel, make_timestamp(s.b * 1000) AS bucket, COALESCE(agg.n, 0) AS n_messages, agg.a AS avg_sentiment
FROM spine s LEFT JOIN agg ON s.channel IS NOT DISTINCT FROM agg.channel AND s.b = agg.b
"""

KEYWORD_CLOUD_SQL = """
WITH w AS (SELECT * FROM topic_snapshots
           WHERE "timestamp" >= (SELECT MAX("timestamp") FROM topic_snapshots) - 15000
             AND "timestamp" <= (SELECT MAX("timestamp") FROM topic_snapshots)),
a AS (SELECT channel, keyword, AVG(CAST(weight AS DOUBLE)) AS avg_weight, COUNT(*) AS n_rows FROM w GROUP BY channel, keyword),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY keyword DESC) AS INTEGER) AS rank FROM a)
SELECT channel, keyword, avg_weight, n_rows, rank FROM r WHERE rank <= 19
"""
