"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame that is written as Parquet and read again as the next
one's ``docs``. All but the last return documents with their own columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import language, near_copies, packing, personal_data, source_mix, spans
from murmur.runtime import cut_lineage

SURE = 0.4  # a single unclear word stays below, prose with foreign passages does not


def beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], results: Iterable[str]) -> tuple[DataFrame, list[Column]]:
    """Apply an operator that adds columns; also returns the columns of ``docs``, even those named like a result."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in results}
    return operator(docs.withColumnsRenamed(own)), [F.col(own.get(c, c)).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those that are like no known language.

    A document is like a language if that has at least ``SURE`` of its windows'
    probability. Null and empty texts go. Where no document tells its language,
    all with a letter stay. Repeated rows stay or go together.
    """
    told, columns = beside(docs, language.identify_language, ("held_out", "lang_pred", "score"))
    sure = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") >= SURE)
    return told.filter(F.col("text").rlike(r"\p{L}") & sure).select(*columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the first in stored order.

    Repeated rows and texts are one class, and so are all texts without a word.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near_copies.near_copy_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = classes.filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; a column ``n_chars`` follows the text.

    Every row stays; null and empty texts stay as they are.
    """
    found, columns = beside(docs, personal_data.find_personal_data, personal_data.OUTPUT)
    clean = found.withColumn("text", spans.redacted(F.col("text"), F.col("spans"), personal_data.KINDS))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return clean.select(*columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares.

    Documents without a word count for nothing but are drawn like others; a
    null source is a source.
    """
    mixed, columns = beside(docs, source_mix.mix_sources, source_mix.OUTPUT)
    mixed = mixed.filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences; a null text counts as empty."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("near copies", one_of_near_copies),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; an empty table gives an empty result."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
