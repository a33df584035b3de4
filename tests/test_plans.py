"""Plan checks: no Python evaluation, no cartesian products, pruned and
filtered scans, and results that do not depend on input partitioning."""

import pytest
from pyspark.sql import functions as F

from collectorlink.operators import attribution, claims, reports
from collectorlink.plans import jobs
from collectorlink.plans.linkage import Linkage

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANNED = [
    "verify_recorded_claims", "name_claims", "build_profile_table", "attribute_specimens", "trip_evidence",
    "trip_consensus", "trip_conflicts", "attribute_trips", "profile_coverage", "claims_of_profiles",
    "top_families", "build_event_keys", "duplicate_specimen_groups", "reconcile_collecting_events",
    "describe_datasets", "contributing_datasets", "search_occurrences", "search_trips",
    "specimen_locator_batch", "who_was_there_batch", "trip_itinerary", "trip_extent", "occurrence_facets",
    "audit_primary_keys", "audit_foreign_keys", "trip_summary_drift", "surname_spelling_variants",
    "linkage_summary", "unclaimed_trip_specimens", "collector_profile_summary", "assignment_check",
    "new_claims_for_trips", "approx_trip_size_quantiles", "approx_frequent_surnames", "upsert_occurrences",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_nodes(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df) + df._jdf.queryExecution().optimizedPlan().toString()
    for node in BANNED:
        assert node not in text, f"{name}: {node}"


def test_scan_is_pruned_and_filtered(spark, small_dir):
    df = jobs.verify_recorded_claims(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(Predicate,recordedBy)" in text
    # the occurrence scan reads two of its 28 columns
    assert "ReadSchema: struct<gbifid:bigint,recordedby_first_familyname:string>" in text


def test_noise_filtered_before_the_trip_shuffle(spark, small_dir):
    df = jobs.trip_extent(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    agg_at = text.index("Aggregate")
    below = text[agg_at:]
    filter_at = below.index("Filter")
    assert "-1)" in below[filter_at : below.index("Relation")]


def test_top_k_per_person_is_limited_before_the_shuffle(spark, small_dir):
    df = jobs.claims_of_profiles(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def rows(df):
    return sorted((tuple(x.tolist() if hasattr(x, "tolist") else x for x in r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = jobs.Tables(spark, small_dir)
    base = Linkage.from_tables(t)
    shuffled = Linkage(
        occurrences=t.occurrences.repartition(7, F.rand(1)),
        claims=t.claims.repartition(5, F.rand(2)),
        profiles=t.profiles.repartition(3, F.rand(3)),
        person_registry=t.person_registry,
        trip_summaries=t.trip_summaries.repartition(2, F.rand(4)),
    )
    for stage in ("verified", "profile_table", "consensus", "conflicts", "attributed_occurrences", "attributed_trips"):
        assert rows(getattr(base, stage)) == rows(getattr(shuffled, stage)), stage
    assert rows(reports.trip_itinerary(t.occurrences)) == rows(reports.trip_itinerary(t.occurrences.repartition(5, F.rand(9))))


def test_empty_inputs_give_empty_outputs(spark, small_dir):
    t = jobs.Tables(spark, small_dir)
    lk = Linkage(
        occurrences=t.occurrences.limit(0),
        claims=t.claims.limit(0),
        profiles=t.profiles.limit(0),
        person_registry=t.person_registry.limit(0),
        trip_summaries=t.trip_summaries.limit(0),
    )
    for stage in ("verified", "named", "profile_table", "evidence", "consensus", "conflicts", "attributed_trips"):
        assert getattr(lk, stage).count() == 0, stage
    assert attribution.claim_multiplicity(lk.verified).count() == 0
    assert claims.split_claims_by_role(t.claims.limit(0)).count() == 0
