"""Streaming jobs equal their batch definitions across stops and restarts."""

import os

from pyspark.sql import functions as F

from collectorlink.operators import attribution, claims, upsert
from collectorlink.plans.linkage import Linkage
from collectorlink.session import scratch_dir
from collectorlink.sources.tables import Tables
from collectorlink.streaming import jobs as sj
from collectorlink.streaming.common import read_batches


def arrive(spark, df, run, batches=4, run_every=2):
    """Land ``df`` in arrival batches; run (and stop) the stream every few."""
    src = scratch_dir(spark, "landing-test")
    parts = df.randomSplit([1.0] * batches, seed=23)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(src)
        if (i + 1) % run_every == 0:
            run(src)
    return src


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_stream(spark, small_dir):
    t = Tables(spark, small_dir)
    occ = t.occurrences
    table, ck = scratch_dir(spark, "cur"), scratch_dir(spark, "ck")
    arrive(spark, occ, lambda src: sj.stream_occurrence_upsert(spark, src, occ.schema, table, ck), run_every=1)
    got = sj.current_occurrences(spark, table, occ.schema)
    assert rows(got) == rows(upsert.latest_versions(occ).select(*sj.UPSERT_COLUMNS))


def test_claim_verification_stream_restart_is_exactly_once(spark, small_dir):
    t = Tables(spark, small_dir)
    out, ck = scratch_dir(spark, "vc"), scratch_dir(spark, "ck")

    def run(src):
        sj.stream_claim_verification(spark, src, t.claims.schema, t.occurrences, t.profiles, out, ck)

    src = arrive(spark, t.claims, run)
    run(src)  # a restart with nothing new appends nothing
    want = claims.verify_claims(t.claims, t.occurrences, t.profiles)
    assert rows(spark.read.parquet(out)) == rows(want)


def test_daily_volume_counts_late_rows(spark, small_dir):
    occ = Tables(spark, small_dir).occurrences
    table, ck = scratch_dir(spark, "vol"), scratch_dir(spark, "ck")
    arrive(spark, occ, lambda s: sj.stream_interpretation_volume(spark, s, occ.schema, table, ck))
    got = sj.interpretation_volume(spark, table)
    want = occ.groupBy(F.to_date("lastinterpreted").alias("day"), "datasetkey").agg(F.count(F.lit(1)).alias("rows"))
    assert rows(got) == rows(want)


def test_trip_attribution_stream_writes_only_changed_verdicts(spark, small_dir):
    t = Tables(spark, small_dir)
    table, ck = scratch_dir(spark, "cons"), scratch_dir(spark, "ck")

    def run(src):
        sj.stream_trip_attribution(spark, src, t.claims.schema, t.occurrences, t.profiles, t.person_registry, table, ck)

    src = arrive(spark, t.claims, run)
    want = rows(Linkage.from_tables(t).consensus)
    assert rows(sj.trip_consensus_table(spark, table)) == want

    def written():
        return rows(read_batches(spark, table, sj.VERDICT_SCHEMA))

    first, last = written(), {}
    for trip, verdict, _ in sorted(first, key=lambda r: (r[0], r[2])):
        assert verdict != last.get(trip)
        last[trip] = verdict

    # a batch that was written but not yet marked as done is run again without further effect
    commits = os.path.join(ck, "commits")
    newest = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(newest), f".{newest}.crc"):
        os.remove(os.path.join(commits, f))
    run(src)
    assert written() == first

    # evidence that repeats what is known writes no trip again
    t.claims.filter(F.col("Object").endswith(want[0][1])).write.mode("append").parquet(src)
    run(src)
    assert written() == first


def test_static_person_names_equal_profile_table(spark, small_dir):
    t = Tables(spark, small_dir)
    lk = Linkage.from_tables(t)
    names = sj.person_names(t.profiles, t.person_registry)
    used = names.join(lk.verified.select("Object").distinct(), "Object", "left_semi")
    assert rows(used) == rows(lk.profile_table)
    ev = attribution.trip_evidence(lk.verified, t.occurrences, names)
    assert rows(ev) == rows(lk.evidence)
