"""Hard negatives against a search through all pairs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row string"


def brute_force(rows, every):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for at, (a, v, label) in enumerate(whole):
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other, n) for n, (b, w, other) in enumerate(whole))
        for minus, positive, _, _ in [s for s in scored if s[2] == label and s[3] != at][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:3]
            out.update((a, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fitting, 1))
    return out


@pytest.mark.parametrize("block_rows", [(1 << 14, 1 << 16), (7, 50)])
def test_same_rows_as_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=12) * 0.6], int(rng.integers(0, 3)), "x", "y") for i in range(400)]
    rows += [(400 + i, rows[10][1], i % 3, "x", "y") for i in range(30)]  # many ties
    rows += [rows[20], rows[20], (500, None, 1, "x", "y"), (510, [0.1, None], 1, "x", "y"), (520, [math.nan] * 12, 1, "x", "y"),
             (530, [math.inf] * 12, 1, "x", "y"), (540, [0.1] * 12, None, "x", "y"), (550, [0.0] * 12, 2, "x", "y"),
             (560, [], 1, "x", "y"), (570, [3.0, -2.0], 0, "x", "y"), (None, [0.1] * 12, 1, "x", "y"), (580, [0.5] * 12, 9, "x", "y")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert Counter(tuple(r) for r in got.collect()) == brute_force(rows, 10)
    assert got.count() > 200


def test_search_stops_early_on_clear_winners():
    rng = np.random.default_rng(6)
    rows = rng.integers(-5, 6, (5000, 4)).astype(float)
    rows[7] = 1000
    places, scores = hard_negatives.SortedLists(rows).search(np.array([3.0, 1.0, 2.0, 1.0]), lambda p, s, t: s.max() > t)
    assert 7 in places and scores.max() == 7000 and len(places) < 200


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
