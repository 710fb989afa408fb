"""Corpus exploration: profiles, histograms, word counts and top-k reports.

All counting uses partial (map-side) aggregation; top-k reports use a bounded
``orderBy().limit()`` (a per-partition top-k merge), and global ranks over a
whole vocabulary use the range-sort numbering of ``murmur.runtime``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions import text as tx
from murmur.runtime import number_rows

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list:
    return [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    fields = numeric_columns(df)
    if not fields:
        raise ValueError("no numeric columns")
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
                             F.col(f.name).cast("double").alias("v"))
                    for f in fields
                ]
            )
        ).alias("x")
    ).select("x.*")
    stats = long.groupBy("column", "dtype").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
        F.max("v").alias("max"),
    )
    return stats.select(
        "column", "dtype", "count", "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max",
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-null values and presence of nulls per column."""
    cols = df.columns
    row = df.agg(
        *[F.count_distinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"d_{i}").cast("bigint").alias("n_distinct"),
                             F.coalesce(F.col(f"n_{i}"), F.lit(False)).alias("has_null"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x")
    ).select("x.*")


def null_counts(df: DataFrame) -> DataFrame:
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    return row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(f"n_{i}").alias("n_null"), F.col("_rows").alias("n_rows"))
                  for i, c in enumerate(cols)]
            )
        ).alias("x")
    ).select("x.*")


EXACT_BELOW = 1000


def approx_distinct_counts(df: DataFrame, group: str, cols: dict, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group, exact for small groups.

    ``cols`` maps output names to input columns. Groups whose estimate is at
    most ``EXACT_BELOW`` are recounted exactly over just their rows.
    """
    approx = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.approx_count_distinct(c, rsd).alias(name) for name, c in cols.items()],
    )
    small = approx.filter(F.greatest(*[F.col(n) for n in cols]) <= EXACT_BELOW).select(F.col(group).alias("_sg"))
    exact = (
        df.join(small, F.col(group).eqNullSafe(F.col("_sg")), "left_semi")
        .groupBy(group)
        .agg(*[F.count_distinct(c).alias(f"exact_{name}") for name, c in cols.items()])
        .withColumnRenamed(group, "_eg")
    )
    out = approx.join(exact, F.col(group).eqNullSafe(F.col("_eg")), "left").select(
        group, "n_rows",
        *[F.coalesce(F.col(f"exact_{n}"), F.col(n)).cast("bigint").alias(n) for n in cols],
    )
    return out


def _bins(values: DataFrame, value_col: str, bins: int, group: str | None = None) -> DataFrame:
    """Equal-width bins between the global min and max of ``value_col``."""
    lo, hi = values.agg(F.min(value_col), F.max(value_col)).first()
    if lo is None:
        return None, None, None
    width = (hi - lo) / bins if hi != lo else 0.0
    if width > 0:
        b = F.least(F.floor((F.col(value_col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    return b, lo, hi


def _edges(lo, hi, bins):
    width = (hi - lo) / bins
    return (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double"), (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double")


def word_count_histogram(df: DataFrame, text: str = "text", label: str = "sentiment", bins: int = 10) -> DataFrame:
    """Word-count distribution per class in shared equal-width bins."""
    rows = df.filter(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        label, F.size(tx.tokenize_whitespace(text)).alias("w")
    )
    b, lo, hi = _bins(rows, "w", bins)
    if b is None:
        return rows.sparkSession.createDataFrame([], "sentiment int, bin int, bin_lo double, bin_hi double, n bigint")
    counts = rows.groupBy(label, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = rows.select(label).distinct().select(label, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lo_e, hi_e = _edges(float(lo), float(hi), bins)
    return spine.join(counts, [label, "bin"], "left").select(
        F.col(label).alias("sentiment"), "bin", lo_e.alias("bin_lo"), hi_e.alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def length_histogram(df: DataFrame, text: str = "text", bins: int = 10) -> DataFrame:
    """Character-length (code points) distribution with its min and max."""
    rows = df.filter(F.col(text).isNotNull()).select(F.length(text).alias("len"))
    b, lo, hi = _bins(rows, "len", bins)
    spark = df.sparkSession
    if b is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint, min_len int, max_len int")
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo_e, hi_e = _edges(float(lo), float(hi), bins)
    return spine.join(counts, "bin", "left").select(
        "bin", lo_e.alias("bin_lo"), hi_e.alias("bin_hi"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.lit(int(lo)).alias("min_len"), F.lit(int(hi)).alias("max_len"),
    )


def word_frequencies(df: DataFrame, text: str = "text", lower: bool = False) -> DataFrame:
    return (
        df.select(tx.explode_values(tx.tokenize_whitespace(text, lower)).alias("word"))
        .filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_rank_frequency(df: DataFrame, text: str = "text") -> DataFrame:
    freq = word_frequencies(df, text, lower=True)
    ranked = number_rows(freq, [F.col("n").desc(), F.col("word")], "rank")
    return ranked.select(
        "word", "n", "rank", F.log10("rank").alias("log_rank"), F.log10("n").alias("log_freq")
    )


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "n") -> DataFrame:
    """The k largest counts, ties by key ascending, ranked 1..k."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(int(k))
    # The window runs over at most k rows.
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_col)


def top_users(df: DataFrame, k: int = 10, user: str = "user") -> DataFrame:
    counts = df.filter(F.col(user).isNotNull()).groupBy(user).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, user, k)


def top_words(df: DataFrame, k: int = 100, lower: bool = False, text: str = "text") -> DataFrame:
    return top_k(word_frequencies(df, text, lower), "word", k)


def top_content_words(df: DataFrame, stop_words: DataFrame, k: int = 50, text: str = "text") -> DataFrame:
    """Top-k words, then stop words removed (ranks kept, so fewer may remain)."""
    top = top_words(df, k, False, text)
    stops = stop_words.select(F.col("word")).distinct()
    return top.join(stops, "word", "left_anti").select("rank", "word", "n")


def top_stop_words(df: DataFrame, stop_words: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    tokens = df.select(tx.explode_values(tx.tokenize_whitespace(text)).alias("word")).filter(F.col("word").isNotNull())
    stops = stop_words.select("word").distinct()
    counts = tokens.join(stops, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "word", k)


def top_ngrams(df: DataFrame, n: int, k: int = 20, text: str = "text") -> DataFrame:
    grams = tx.add_ngrams(df.select(text), tx.tokenize_words(text), n, n, "_g").select(
        tx.explode_values("_g").alias("ngram")).filter(F.col("ngram").isNotNull())
    counts = grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "ngram", k)


def head_tail(df: DataFrame, n: int = 5, key: str = "ids", others: tuple = ("sentiment", "date", "flag", "user", "text")) -> DataFrame:
    """First and last n rows by id (then all other columns), pos from each end."""
    asc = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    desc = [F.col(key).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    head = df.orderBy(*asc).limit(n).withColumn("end", F.lit("head")).withColumn(
        "pos", F.row_number().over(Window.orderBy(*asc)).cast("int"))
    tail = df.orderBy(*desc).limit(n).withColumn("end", F.lit("tail")).withColumn(
        "pos", F.row_number().over(Window.orderBy(*desc)).cast("int"))
    return head.unionByName(tail)


def text_lengths(df: DataFrame, text: str = "text") -> DataFrame:
    t = F.col(text)
    return df.select(
        "ids",
        F.when(t.isNotNull(), F.size(tx.tokenize_whitespace(text))).cast("int").alias("n_words"),
        F.length(t).cast("int").alias("n_chars"),
    )


def binarize_labels(df: DataFrame, label: str = "sentiment") -> DataFrame:
    """Rows of the two main classes (0 and 4) with label 0/1."""
    return df.filter(F.col(label).isin(0, 4)).withColumn(
        "label", F.when(F.col(label) == 4, 1).otherwise(0).cast("int")
    )


def stop_word_filter(df: DataFrame, stop_list: list, keep: bool, text: str = "text") -> DataFrame:
    stops = F.lit(stop_list) if stop_list else F.array().cast("array<string>")
    tokens = tx.tokenize_whitespace(text)
    if keep:
        out = F.filter(tokens, lambda t: F.array_contains(stops, t))
    else:
        out = F.filter(tokens, lambda t: ~F.array_contains(stops, t))
    return df.select("ids", out.alias("tokens_out"))


def topic_tokens(c, stop_list: list, lemmas: dict):
    """Word-character runs without stop words, longer than two, lemmatised."""
    from murmur.functions.dictionaries import map_literal

    stops = F.lit(stop_list) if stop_list else F.array().cast("array<string>")
    runs = tx.topic_token_runs(c)
    kept = F.filter(runs, lambda t: ~F.array_contains(stops, t) & (F.length(t) > 2))
    if not lemmas:
        return kept
    lookup = map_literal(lemmas)
    return F.transform(kept, lambda t: F.coalesce(F.try_element_at(lookup, t), t))
