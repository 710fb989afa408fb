import datetime as dt
import os
import tempfile
from murmur.sources import chat


def _lines(spark, n=40):
    # Made-up chat-server lines for the test, with a keep-alive every tenth line.
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        ch = "a" if i % 3 else "b"
        line = "PING :srv\r\n" if i % 10 == 9 else f":u{i}!u{i}@h PRIVMSG #{ch} :msg {i}\r\n"
        rows.append((i, ch, base + dt.timedelta(seconds=i * 0.7), line))
    return spark.createDataFrame(rows, "seq long, channel string, ts timestamp, line string")


def _envelopes(spark, n=240):
    # Bus records made up for the test; every sixth is a redelivery of an earlier one.
    event = '{"message": "{\\"username\\": \\"u\\", \\"message\\": \\"m%d\\", \\"engagement\\": \\"1.5\\", \\"timestamp\\": %d}"}'
    numbers = [i // 2 if i % 6 == 5 else i for i in range(n)]
    return spark.createDataFrame([(i, ["a", "b", None][k % 3], event % (k, 1000 * k) if k % 20 else "{") for i, k in enumerate(numbers)],
                                 "offset long, key string, value string")


def test_engagement_must_be_a_decimal_number(spark):
    texts = {"1.5": 1.5, "1e-3": 0.001, " 2 ": 2.0, "1.5d": None, "1f": None, "0x1p3": None, "nan": None, "inf": None, "": None, "1e999": None}
    value = '{"message": "{\\"engagement\\": \\"%s\\", \\"timestamp\\": 1}"}'
    rows = spark.createDataFrame([(i, "a", value % t) for i, t in enumerate(texts)], "offset long, key string, value string")
    assert [r.engagement for r in chat.decode_envelopes(rows).orderBy("seq").collect()] == list(texts.values())


def test_a_record_is_parsed_once_for_all_its_fields(spark):
    rows = _envelopes(spark, 6)
    plan = chat.decode_records(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 2
