"""Corpus jobs over a folder of Parquet tables, one function per job."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collectorlink.llm import (
    decontaminate,
    html_text,
    infill,
    language,
    mixing,
    near_duplicates,
    phrases,
    pseudonyms,
    quality,
    repeats,
    sharding,
)
from collectorlink.sources.tables import read_table

#: Session setting that holds the key of the pseudonyms; Spark's logs redact settings named secret.
KEY_SETTING = "spark.collectorlink.pseudonyms.secret"


def held_out(identity: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the share that models never learn from."""
    return F.crc32(identity.cast("string")) % parts == part


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand inside a benchmark passage, and the items they come from."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontaminate.contamination(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings, or a random one that is used once and forgotten.

    Only with a key of their own do several runs give a value the same pseudonym.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of values replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out of the learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    out = held_out(F.col("doc_id"), 3, 1)
    net = quality.learn_quality(quality.labelled_documents(docs, labels).filter(~out))
    scored = docs.select("doc_id", out.alias("held_out"), quality.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the learning."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    names, prototypes = language.learn_prototypes(docs.filter(~out))
    found = docs.select("doc_id", out.alias("held_out"), language.language_of(F.col("text"), names, prototypes).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles; one document of each group is kept."""
    docs = read_table(spark, tables_dir, "documents")
    found = near_duplicates.near_duplicates(docs, size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere too."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with row counts at most one apart; equal texts stay together where that allows it."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.assign_shards(docs, "text_hash", "doc_id", shards=16)
    no_growth = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", no_growth)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in a middle, with digests of the result and of the text read back from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = infill.fill_in_middle(docs)
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
