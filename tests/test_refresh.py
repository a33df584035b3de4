"""Updated tables equal those built at once, and updates touch only what they must."""

import pytest
from pyspark.sql import functions as F

from collectorlink.operators import distances
from collectorlink.operators.claims import verify_identified_claims
from collectorlink.operators.upsert import latest_versions, merge_versions
from collectorlink.plans import refresh
from collectorlink.plans.linkage import Linkage
from collectorlink.plans.refresh import apply_delivery, read_release, release_changes
from collectorlink.sources import files
from collectorlink.sources.tables import Tables
from tests.oracle import rows_of_spark


def test_small_delivery_rewrites_only_what_it_touches(spark, odd_dir, tmp_out):
    t = Tables(spark, odd_dir)
    trip = F.col("cluster_stage1_id")
    one = t.occurrences.filter(F.col("gbifid").isNotNull() & trip.isNotNull()).agg(F.min("gbifid")).first()[0]
    late = F.coalesce(F.col("gbifid") == one, F.lit(False))
    before = apply_delivery(spark, "a", t.occurrences.filter(~late), t, tmp_out)
    after = apply_delivery(spark, "b", t.occurrences.filter(late), t, tmp_out)
    for table in ("occ", "reconcile_rb_rn_yr", "cluster", "claims_recordedBy"):
        assert len(files.list_dirs(spark, f"{before}/{table}")) > 5
        assert len([d for d in files.list_dirs(spark, f"{after}/{table}") if "=" in d]) <= 3
    assert rows_of_spark(read_release(spark, after, "occ")) == rows_of_spark(Linkage.from_tables(t).attributed_occurrences)


def test_row_digests_tell_nulls_and_microseconds_apart(spark):
    rows = [("a", None, "2020-01-01 00:00:00.000001"), (None, "a", "2020-01-01 00:00:00.000001"), ("a", None, "2020-01-01 00:00:00.000002"), ("a", "", None)]
    rows = spark.createDataFrame(rows, "x string, y string, t string").withColumn("t", F.col("t").cast("timestamp"))
    assert rows.unionByName(rows).select(refresh._digest(rows.columns)).distinct().count() == 4


def test_farthest_positions_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(distances, "BLOCK", 7)
    # made-up positions on a circle, where hardly any can be left out
    turn = F.radians(F.col("id") * 1.8)
    rows = spark.range(200).select(
        F.lit("p").alias("bionomia_profile_id"), F.lit("2001-02-03").alias("eventdate"), F.col("id").alias("gbifid"),
        (10 * F.sin(turn)).alias("decimallatitude"), (10 * F.cos(turn)).alias("decimallongitude"),
    )
    places = rows.select(F.col("decimallatitude").alias("a"), F.col("decimallongitude").alias("b"))
    pairs = places.crossJoin(places.toDF("c", "d"))
    expected = pairs.agg(F.max(distances.great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")))).first()[0]
    found = distances.collector_day_distances(rows).first()
    assert (found.specimens, found.positions) == (200, 200) and found.max_km == pytest.approx(expected, abs=1e-6)


def test_equal_stamps_are_settled_by_value(spark):
    rows = [(1, 10, "2020"), (1, 9, "2020"), (1, 8, "2019"), (2, 5, "2020"), (2, None, "2020"), (None, 1, "2020")]
    got = latest_versions(spark.createDataFrame(rows, "gbifid long, year int, lastinterpreted string")).collect()
    assert sorted((r.gbifid, r.year) for r in got) == [(1, 9), (2, None)]
