import json
import random
from datetime import UTC, datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F
from murmur.sources import chat

MESSAGE = "doc_id string, channel string, username string, timestamp bigint, mex string, engagement float, source string, mex_sentiment float"


def test_bus_health_against_a_walk_through_the_records(spark):
    rng, start = random.Random(9), datetime(2024, 5, 1, tzinfo=UTC)
    records = []
    for offset in range(300):
        at = start + timedelta(milliseconds=rng.randrange(3 * 3_600_000))
        key = rng.choice(["a", "b", None])
        if records and rng.random() < 0.2:
            _, key, value, _ = rng.choice(records)  # sent again
        elif rng.random() < 0.1:
            value = "broken"
        else:
            sent = int(at.timestamp() * 1000) - rng.randrange(900_000)
            value = json.dumps({"message": json.dumps({"message": str(offset), "timestamp": sent})})
        records.append((offset, key, value, at))
    hour = lambda at: at.replace(minute=0, second=0, microsecond=0)
    want, seen, arrivals = {}, set(), []
    for offset, key, value, at in records:
        row = want.setdefault((key, hour(at)), [0, 0, 0, 0, [], []])
        kind = 3 if value == "broken" else 2 if (key, value) in seen else 1
        row[0] += 1
        row[kind] += 1
        if kind == 1:
            arrivals.append((at, offset, key, json.loads(json.loads(value)["message"])["timestamp"]))
        seen.add((key, value))
    highest = 0
    for at, _, key, sent in sorted(arrivals, key=lambda x: x[:2]):
        row = want[key, hour(at)]
        row[4].append((at - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1) - sent)
        row[5].append(max(0, highest - sent))
        highest = max(highest, sent)
    want = {(key, h.replace(tzinfo=None), *r[:4], median(r[4]) if r[4] else None, max(r[5], default=None)) for (key, h), r in want.items()}
    table = spark.createDataFrame(records, "offset long, key string, value string, kafka_ts timestamp")
    got = chat.bus_health(table).withColumn("hour", F.col("hour").cast("timestamp_ntz")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
