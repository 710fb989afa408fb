"""The operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page or piece, with texts and spans reduced to counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (conversation_trie, html_text, language, near_copies, packing, personal_data, repetition, secret_scan, source_mix, spans,
                        substring_dedup, url_filter, version_sketch)
from murmur.runtime import cut_lineage, read_table

URL_RULES = ("allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = [url_filter.parse_rule(line) for line in URL_RULES]
    return url_filter.judge_urls(pages, rules).drop("url")


def remove_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because their passage occurs elsewhere too, and a digest of the rest."""
    parsed = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def compare_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    versions = version_sketch.fingerprint_versions(read_table(spark, tables_dir, "documents"))
    return versions.select("doc_id", "n_chars", F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def find_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda x: x["kind"])
    count = lambda kind: (F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{personal_data.KINDS[kind]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(F.encode(spans.listed(F.col("base"), personal_data.KINDS), "UTF-8"), 256).alias("base_sha256"),
                        spans.listed(F.col("spans"), personal_data.KINDS).alias("spans"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return language.identify_language(docs).select("doc_id", "held_out", "lang_pred", "score")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and class of near copies of every document."""
    return near_copies.near_copy_classes(read_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in a training sequence."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def measure_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition within every document, and whether it is kept."""
    return repetition.repetition_report(read_table(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def trie_of_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations, each with a digest of the ids that end there.

    The digest needs all ids of equal conversations in one place, 8 bytes each.
    """
    encoded = cut_lineage(conversation_trie.encode_conversations(turns, conversations))
    nodes = conversation_trie.prefix_trie(encoded)
    listed = lambda ids: F.sha2(F.array_join(F.transform(F.sort_array(ids), lambda i: i.cast("string")), ","), 256)
    ends = encoded.groupBy("keys").agg(F.min("conv_id").alias("end_id"), listed(F.collect_list("conv_id")).alias("ends_sha256")).drop("keys")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    ended = nodes.filter("end_id is not null").join(ends, "end_id", "left")
    passed = nodes.filter("end_id is null").withColumn("ends_sha256", F.lit(None).cast("string"))
    return ended.unionByName(passed).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                            F.col("saved_chars").alias("saved_tokens"), digest)


def find_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = [rule.kind for rule in secret_scan.RULES]
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{names[kind]}")
    return found.select("doc_id", *map(count, range(secret_scan.BASE)), F.sha2(F.encode(spans.listed(F.col("base"), names), "UTF-8"), 256).alias("base_sha256"),
                        spans.listed(F.col("spans"), names).alias("spans"))
