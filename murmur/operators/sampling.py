"""Seeded sampling, splitting and shuffling.

Randomness comes from a seeded 64-bit hash of the row's content (plus the
optional ``_rk`` row key that tells exact repeats apart), never from the
partition layout, so the same seed picks the same rows however the input is
split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.runtime import number_rows

_MANTISSA = (1 << 53) - 1


def seeded_uniform(df: DataFrame, seed: int, cols: list | None = None) -> Column:
    """A pseudo-random double in [0, 1) from the seed and the row's content."""
    cols = list(cols or [c for c in df.columns if c != "_rk"])
    if "_rk" in df.columns and "_rk" not in cols:
        cols.append("_rk")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))


def fraction_sample(df: DataFrame, frac: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``frac``, independently."""
    return df.filter(seeded_uniform(df, seed) < F.lit(float(frac)))


def train_test_split(df: DataFrame, test_size: float = 0.05, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'test' (unstratified)."""
    u = seeded_uniform(df, seed)
    return df.withColumn("split", F.when(u < F.lit(float(test_size)), "test").otherwise("train"))


def shuffle_rows(df: DataFrame, seed: int = 42, pos_col: str = "pos") -> DataFrame:
    """A seeded permutation with positions 1..N."""
    keyed = df.withColumn("_u", seeded_uniform(df, seed))
    order = [F.col("_u")] + [F.col(c).asc_nulls_first() for c in df.columns]
    return number_rows(keyed, order, pos_col).drop("_u")


def balanced_sample(df: DataFrame, n_obs: int = 50_000, column: str = "sentiment", value=4, seed: int = 42) -> DataFrame:
    """Exactly floor(n_obs/2) rows with ``column == value`` and as many others.

    Each side takes the rows with the smallest seeded hash (a top-k, not a
    full sort). Fails if a side is too small rather than returning fewer.
    """
    half = int(n_obs) // 2
    eligible = df.filter(F.col(column).isNotNull()).withColumn("_u", seeded_uniform(df, seed))
    hit = F.col(column) == F.lit(value)
    sizes = eligible.agg(
        F.count_if(hit).alias("pos"), F.count_if(~hit).alias("neg")
    ).first()
    if sizes["pos"] < half or sizes["neg"] < half:
        raise ValueError(
            f"balanced_sample needs {half} rows per side; found {sizes['pos']} with {column}={value} "
            f"and {sizes['neg']} others"
        )
    side_a = eligible.filter(hit).orderBy("_u").limit(half)
    side_b = eligible.filter(~hit).orderBy("_u").limit(half)
    return side_a.unionByName(side_b).drop("_u")
