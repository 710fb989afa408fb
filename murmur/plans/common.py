"""Shared table loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import dictionaries as dic
from murmur.functions import text as tx
from murmur.runtime import read_table


def table(spark: SparkSession, tables_dir: str, name: str, row_key: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, name, row_key)


def rules(spark, tables_dir, rule_set: str = "default") -> dic.RuleSet:
    return dic.load_rule_set(table(spark, tables_dir, "text_rules"), rule_set)


def stems(spark, tables_dir) -> dict:
    return dic.load_stems(table(spark, tables_dir, "word_forms"))


def normalizer(spark, tables_dir, rule_set: str = "default", stem: bool = True):
    """A function Column -> Column applying the full normalisation."""
    rs = rules(spark, tables_dir, rule_set)
    st = stems(spark, tables_dir) if stem else None
    return lambda c: tx.normalize_text(c, rs, st)


def labelled_corpus(spark, tables_dir, row_key: bool = True) -> DataFrame:
    """Corpus rows of the two main classes with non-null text, label 0/1."""
    df = table(spark, tables_dir, "sentiment_corpus", row_key)
    return df.filter(F.col("sentiment").isin(0, 4) & F.col("text").isNotNull()).withColumn(
        "label", F.when(F.col("sentiment") == 4, 1).otherwise(0).cast("int")
    )
