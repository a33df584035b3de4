"""The stored index and what lookups keep on disk stay in proportion to the keys, requests and rows."""

import os

from pyspark.sql import functions as F
from collectorlink.session import checkpoint_root, join_in_place

KEY = "reconciliation_backend_key"


def size(folder: str) -> int:
    folder = folder.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def keys(spark, n, id_col="gbifid"):
    """Made-up keys, all different."""
    return spark.range(n).select(F.col("id").alias(id_col), F.format_string("Lomarin%s %d 19%02d", F.substring(F.md5(F.col("id").cast("string")), 1, 5), F.col("id") * 7919 % 10000, F.col("id") % 100).alias(KEY))


def repeated(spark, text, n=300):
    return spark.range(n).select(F.col("id").alias("query_id"), F.lit(text).alias("query"))


def stored_by(spark, work) -> int:
    before = size(checkpoint_root(spark))
    work()
    return size(checkpoint_root(spark)) - before


def shuffled_rows(frame) -> int:
    """Rows that the last run of ``frame`` sent between tasks."""
    plan, total = [frame._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            plan.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            plan.append(node.plan())
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        plan += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_join_in_place_is_whole_in_several_turns(spark):
    few = spark.range(20).select((F.col("id") % 10).alias("k"), F.col("id").alias("q"))
    found = join_in_place(spark.range(100).select((F.col("id") % 20).alias("k"), "id"), few, "k", most=3)
    assert sorted((r.id, r.q) for r in found.collect()) == [(i, q) for i in range(100) for q in range(20) if i % 20 == q % 10]
