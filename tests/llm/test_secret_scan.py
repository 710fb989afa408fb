"""Secrets through the trigram index against a search of every text. All credentials are made up for the test."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from murmur.llm import secret_scan, spans

ALPHABET = ["password", "Secret", "TOKEN", "api_key", "ApiKey", "=", ":", " ", "'", '"', "abcdef", "123456", "AKIA", "ABCDEFGH01234567", "deadbeef0123",
            "é", "\n", "ghp_", "x" * 30, "eyJ", ".", "bearer ", "://me", "@", "sk_live_", "xoxb-", "-----BEGIN PRIVATE KEY-----", "AIza", "😀", "-"]


def brute_force(text):
    out = []
    for kind, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def plain(text):
    """The three base kinds with short matches dropped after the search."""
    patterns = [(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    return sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[g]) >= n)


def test_same_spans_as_a_full_search(spark):
    rng = random.Random(3)
    texts = [None, "", "nothing", "secret=token: abcdefgh", "AKIAAKIA" * 3, "x eyJabcdefgh.eyJabcdefgh.abcdefgh-_ y"] + ["".join(rng.choices(ALPHABET, k=rng.randint(2, 25))) for _ in range(1500)]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(7, texts[7], "x", "y", "z")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string, rules string, key string").repartition(3)
    got = secret_scan.find_secrets(docs)
    assert got.columns == ["doc_id", "text", "rules", "key", "base", "spans"]
    result = got.collect()
    assert len(result) == len(rows)
    for row in result:
        assert [tuple(x) for x in row.spans] == brute_force(row.text)
        assert [tuple(x) for x in row.base] == plain(row.text)
    assert {x["kind"] for row in result for x in row.spans} == set(range(len(secret_scan.RULES)))


@pytest.mark.parametrize("pattern, options", [
    ("abcd", [{"abc", "bcd"}]), ("(?i:ABC)|xyzz?", [{"abc"}, {"xyz"}]), ("ab+c", [set()]), ("[0-9]+token[a-z]{3}", [{"tok", "oke", "ken"}]),
    ("a[bc]d.*efg", [{"abd", "efg"}, {"acd", "efg"}]), ("(abc)?", [set()]), ("(?:abc){2,}", [{"abc"}]), (r"\bkeys\b", [{"key", "eys"}]),
])
def test_trigrams_that_a_match_must_have(pattern, options):
    assert secret_scan.trigram_options(pattern) == frozenset(map(frozenset, options))


def test_an_empty_table_has_no_secrets(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "text string")).count() == 0


def test_a_text_full_of_places_takes_seconds(spark):
    text = " ".join(f"a{i}@b.c" for i in range(100_000))
    start = time.time()
    row = spark.createDataFrame([(text,)], "text string").select("text", spans.named(spans.located(F.col("text"), [("[a0-9]+@b.c", F.lit(True))])[0], 0).alias("spans"))
    out = row.select(F.size("spans").alias("n"), F.element_at("spans", -1).alias("last"), spans.redacted(F.col("text"), F.col("spans"), ["mail"]).alias("clean")).first()
    assert (out.n, out.last["end"], out.clean) == (100_000, len(text), " ".join(["[mail]"] * 100_000))
    assert time.time() - start < 90


def test_overlapping_spans_leave_one_gap(spark):
    frame = spark.sql("select 'abcdefghij' text, array(named_struct('start', 1, 'kind', 0, 'end', 6), named_struct('start', 2, 'kind', 1, 'end', 3), "
                      "named_struct('start', 5, 'kind', 1, 'end', 7), named_struct('start', 7, 'kind', 1, 'end', 8)) spans")
    assert frame.select(spans.redacted(F.col("text"), F.col("spans"), ["x", "y"])).first()[0] == "a[x][y]ij"
