"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` and works on all that
the stage before it kept.  ``run`` applies them in order and writes the result
of each to the shared checkpoint folder, so a failed stage restarts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectorlink.llm import decontaminate, jobs, mixing, near_duplicates, pseudonyms, quality
from collectorlink.llm.common import broadcast_if_small, stored
from collectorlink.sources.tables import read_table


ROW = "_pipeline_row_key"


def _keyed(docs: DataFrame, purpose: str) -> DataFrame:
    """``docs`` with a key of their own, ``ROW``, for all rows, also those that share a ``doc_id`` or have none."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), purpose)


def _without(docs: DataFrame, keys: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the rows whose ``ROW`` is in ``keys``, and without that column."""
    gone = broadcast_if_small(stored(keys.select(ROW).distinct(), purpose))
    return docs.join(gone, ROW, "left_anti").drop(ROW)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network, learned from the labelled ones, doesn't reject."""
    net = quality.learn_quality(quality.labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    return docs.filter(quality.quality_score(F.col("text"), net) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row with the smallest id; rows without an id come last."""
    docs = _keyed(docs, "pipeline-rows")
    found = near_duplicates.near_duplicates(docs, ROW).select(F.col("doc_id").alias(ROW), "component_id")
    groups = stored(found.join(docs.select(ROW, "doc_id"), ROW), "pipeline-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return _without(docs, groups.join(kept, ROW, "left_anti"), "pipeline-copies")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    docs = _keyed(docs, "pipeline-rows")
    found = decontaminate.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), ROW)
    return _without(docs, found.select(F.col("doc_id").alias(ROW)), "pipeline-contaminated")


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    found = pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, a row for each copy."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("personal data", pseudonymous_documents),
    ("mixing", training_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
