"""Results stay whole and exact where a cap, a restart or rounding could cut them."""

import pytest
from pyspark.sql import functions as F

from collectorlink.functions.ids import repair_id
from collectorlink.functions.registry import parse_payload
from collectorlink.operators.network import networks
from collectorlink.streaming.jobs import current_occurrences, stream_occurrence_upsert


def test_long_chain_is_one_network(spark):
    edges = spark.range(60).select(
        F.col("id").alias("cluster_stage1_id"), F.explode(F.array("id", F.col("id") + 1)).alias("n")
    ).select("cluster_stage1_id", F.format_string("Q%03d", "n").alias("Object"))
    found = networks(edges).collect()
    assert len(found) == 61 and {r.component for r in found} == {"Q000"}


@pytest.mark.parametrize(
    "text, expected",
    [("191.0", 191), (" 7 ", 7), ("-1.0", -1), ("1.0000000000000000001", None), ("1e-20", None), ("\x01191", None), ("0", 0)],
)
def test_ids_are_judged_before_rounding(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(repair_id("t")).first()[0] == expected


def test_text_after_a_json_value_is_not_json(spark):
    rows = spark.createDataFrame([('{"a":1} junk',), ('{"a":1}',), ("",), (None,)], "payload string")
    assert [r[0] for r in rows.select(parse_payload().isNotNull()).collect()] == [False, True, False, False]


def test_new_checkpoint_keeps_updating_the_table(spark, small_dir, tmp_out):
    rows = spark.read.parquet(f"{small_dir}/occurrences.parquet").filter("gbifid is not null")
    first, second = rows.filter("gbifid % 2 = 0"), rows.filter("gbifid % 2 = 1")
    for name, part in (("a", first), ("b", second)):
        part.write.parquet(f"{tmp_out}/{name}")
        stream_occurrence_upsert(spark, f"{tmp_out}/{name}", part.schema, f"{tmp_out}/table", f"{tmp_out}/checkpoint-{name}")
    table = current_occurrences(spark, f"{tmp_out}/table", rows.schema)
    assert table.count() == rows.select("gbifid").distinct().count()
