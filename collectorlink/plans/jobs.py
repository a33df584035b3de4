"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet, one dataset
per table name (``occurrences.parquet``, ``claims.parquet``...).  Each job
reads only the tables and columns it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectorlink.operators import (
    approx,
    attribution,
    claims,
    curation,
    datasets,
    distances,
    georeference,
    keys,
    network,
    people,
    predict,
    profiles,
    quality,
    reconcile,
    reports,
    search,
    trips,
    upsert,
)
from collectorlink.operators.postings import write_index
from collectorlink.plans import linkage
from collectorlink.plans.linkage import Linkage
from collectorlink.session import checkpoint_root, scratch_dir
from collectorlink.sources import exports, files
from collectorlink.sources.tables import Tables, table_path


def _linkage(spark: SparkSession, tables_dir: str) -> Linkage:
    return Linkage.from_tables(Tables(spark, tables_dir))


def _index_of(spark: SparkSession, tables_dir: str, table: str, purpose: str, write: Callable[[DataFrame], str]) -> str:
    """The index that ``write`` makes of a table, stored until the table's files change."""
    state = files.state_of(spark, table_path(tables_dir, table))
    known = f"{checkpoint_root(spark)}/collectorlink/indexes/{purpose}-{state}"
    if not files.is_complete(spark, known):
        path = write(getattr(Tables(spark, tables_dir), table))
        spark.range(1).select(F.lit(path).alias("value")).coalesce(1).write.mode("overwrite").text(known)
    return spark.read.text(known).first()[0]


def _as_text(df: DataFrame, purpose: str, sep: str = "\t") -> DataFrame:
    """``df`` written as delimited text with header to a new shared folder, and read back from there."""
    out = scratch_dir(df.sparkSession, purpose)
    files.write_delimited(df, out, sep)
    types = {f.name: f.dataType.simpleString() for f in df.schema if f.dataType.simpleString() != "string"}
    return files.read_delimited(df.sparkSession, out, sep, types=types).rows


# --- claims -----------------------------------------------------------------


def split_claims_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.split_claims_by_role(Tables(spark, tables_dir).claims)


def verify_recorded_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).verified


def verify_identified_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.verify_identified_claims(t.claims, t.occurrences)


def identified_claims_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.identified_claims_by_person(t.claims, t.occurrences)


def claim_name_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claim_name_agreement(t.claims, t.occurrences, t.profiles)


def classify_claim_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.classify_claim_objects(t.claims, t.profiles)


def claims_lost_to_profile_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claims_lost_to_profile_key(t.claims, t.profiles)


# --- people -----------------------------------------------------------------


def name_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).named


def incomplete_orcids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).incomplete


def parse_person_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.parse_person_registry(Tables(spark, tables_dir).person_registry)


def backfill_profile_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = _linkage(spark, tables_dir)
    return profiles.backfill_profile_names(lk.named, lk.person_registry)


def build_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published profile table, from its tab-separated file."""
    return _as_text(_linkage(spark, tables_dir).profile_table, "profile")


def top_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = _linkage(spark, tables_dir)
    return profiles.top_families(lk.named, lk.person_registry, k=20)


def claims_of_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lk = Linkage.from_tables(t)
    people = t.trip_assignments.select(F.col("profile").alias("Object"))
    return profiles.claims_of_profiles(lk.named, lk.person_registry, people, limit=20)


# --- attribution ------------------------------------------------------------


def claim_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).multiplicity


def attribute_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published occurrence table, from its tab-separated file."""
    return _as_text(_linkage(spark, tables_dir).attributed_occurrences, "occ")


def trip_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).evidence


def trip_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).consensus


def trip_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linkage(spark, tables_dir).conflicts


def attribute_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published trip table, from its tab-separated file; the conflict report is written beside it."""
    lk = _linkage(spark, tables_dir)
    files.write_tsv(attribution.flat_conflicts(lk.conflicts), scratch_dir(spark, "conflicts"))
    return _as_text(lk.attributed_trips, "cluster")


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.profile_coverage(_linkage(spark, tables_dir).evidence)


# --- keys and reconciliation -----------------------------------------------


def build_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collecting-event keys, from their tab-separated file."""
    return _as_text(keys.build_event_keys(Tables(spark, tables_dir).occurrences), "event-keys")


def build_collector_day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.build_collector_day_keys(Tables(spark, tables_dir).occurrences)


def dedupe_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.dedupe_keys(keys.build_event_keys(Tables(spark, tables_dir).occurrences))


def duplicate_specimen_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = Tables(spark, tables_dir).occurrences
    return keys.duplicate_specimen_groups(keys.build_event_keys(occ), occ)


def reconcile_collecting_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    index = _index_of(spark, tables_dir, "occurrences", "event-keys", lambda occ: reconcile.write_key_index(keys.build_event_keys(occ)))
    return reconcile.reconcile(t.reconcile_requests, index)


# --- datasets ----------------------------------------------------------------


def dataset_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.dataset_keys(Tables(spark, tables_dir).occurrences)


def parse_dataset_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.parse_dataset_registry(Tables(spark, tables_dir).dataset_registry)


def describe_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _as_text(datasets.describe_datasets(t.occurrences, t.dataset_registry), "dataset")


def contributing_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return datasets.contributing_datasets(t.occurrences, t.dataset_registry)


def dataset_attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.dataset_attribution_coverage(_linkage(spark, tables_dir).attributed_occurrences)


# --- reports, lookups and exports ---------------------------------------------

# Default parameters of the single-lookup jobs: a collecting event, a year and
# a trip id that occur in the demonstration tables.
LOCATOR_DEFAULT = ("Renniren", "9851", 1980)
YEAR_DEFAULT = 1965
TRIP_DEFAULT = 4


def trip_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_listing(_linkage(spark, tables_dir).attributed_trips)


def trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_report(_linkage(spark, tables_dir).attributed_trips)


def occurrence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.occurrence_report(Tables(spark, tables_dir).occurrences)


def specimen_locator(
    spark: SparkSession,
    tables_dir: str,
    surname: str | None = LOCATOR_DEFAULT[0],
    number: str | None = LOCATOR_DEFAULT[1],
    year: int | None = LOCATOR_DEFAULT[2],
) -> DataFrame:
    return reports.specimen_locator(Tables(spark, tables_dir).occurrences, surname, number, year)


def specimen_locator_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.specimen_locator_batch(t.occurrences, t.lookup_requests)


def who_was_there(spark: SparkSession, tables_dir: str, year: int = YEAR_DEFAULT, base: str = reports.TRIP_BASE) -> DataFrame:
    return reports.who_was_there(Tables(spark, tables_dir).trip_summaries, year, base)


def who_was_there_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.who_was_there_batch(t.trip_summaries, t.lookup_requests)


def export_trip_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.export_trip_claims(t.occurrences, t.trip_assignments)


def export_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.export_localities(Tables(spark, tables_dir).occurrences)


def trip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_points(Tables(spark, tables_dir).occurrences)


def trip_occurrences(spark: SparkSession, tables_dir: str, cid: int | None = TRIP_DEFAULT) -> DataFrame:
    return reports.trip_occurrences(Tables(spark, tables_dir).occurrences, cid)


def trip_itinerary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_itinerary(Tables(spark, tables_dir).occurrences)


def trip_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_extent(Tables(spark, tables_dir).occurrences)


# --- search ----------------------------------------------------------------


def search_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    index = _index_of(spark, tables_dir, "occurrences", "specimens", lambda occ: write_index(search.indexed_occurrences(occ)))
    return search.search(t.search_requests, index, "gbifid")


def search_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    index = _index_of(spark, tables_dir, "trip_summaries", "trips", lambda trips_: write_index(search.indexed_trips(trips_)))
    return search.search(t.search_requests, index, search.CID)


# --- quality -----------------------------------------------------------------


def repair_cluster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.repair_cluster_ids(t.occurrences, t.trip_summaries)


def quarantine_malformed_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined rows, written apart from the clean table."""
    out = scratch_dir(spark, "occurrences")
    quality.write_quarantine(Tables(spark, tables_dir).occurrences, f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("gbifid", quality.CID, "reasons")


def flag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_distribution(Tables(spark, tables_dir).occurrences)


def flag_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_combinations(Tables(spark, tables_dir).occurrences)


def eligibility_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.eligibility_crosstab(Tables(spark, tables_dir).occurrences)


def eligibility_status_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.eligibility_status_crosstab(Tables(spark, tables_dir).occurrences)


def occurrence_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.occurrence_facets(Tables(spark, tables_dir).occurrences)


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.audit_primary_keys(t.occurrences, t.trip_summaries, t.profiles, t.dataset_registry)


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.audit_foreign_keys(t.occurrences, t.trip_summaries, t.trip_assignments, t.profiles, t.dataset_registry)


def trip_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.trip_summary_drift(t.trip_summaries, t.occurrences)


def surname_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.surname_spelling_variants(Tables(spark, tables_dir).occurrences)


def eligible_unclustered_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.eligible_unclustered_specimens(Tables(spark, tables_dir).occurrences)


# --- curation -----------------------------------------------------------------


def linkage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.linkage_summary(_linkage(spark, tables_dir))


def collector_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.collector_activity_by_year(_linkage(spark, tables_dir).attributed_occurrences)


def conflict_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = _linkage(spark, tables_dir)
    return curation.conflict_worklist(lk.conflicts, lk.trip_summaries)


def specimen_trip_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = _linkage(spark, tables_dir)
    return curation.specimen_trip_disagreements(lk.attributed_occurrences, lk.consensus)


def unclaimed_trip_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = _linkage(spark, tables_dir)
    return curation.unclaimed_trip_specimens(lk.occurrences, lk.consensus, lk.verified)


def collector_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = _linkage(spark, tables_dir)
    return curation.collector_profile_summary(lk.profile_table, lk.attributed_occurrences, lk.attributed_trips)


def assignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lk = Linkage.from_tables(t)
    return curation.assignment_check(t.trip_assignments, t.trip_summaries, lk.consensus)


def new_claims_for_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    trip_claims = reports.export_trip_claims(t.occurrences, t.trip_assignments)
    return _as_text(curation.new_claims_for_trips(trip_claims, t.claims), "new-claims", ",")


def preview_claim_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new = curation.new_claims_for_trips(reports.export_trip_claims(t.occurrences, t.trip_assignments), t.claims)
    return linkage.preview_claims(Linkage.from_tables(t), new)


def resolve_claimed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return people.resolve_claimed_people(t.claims, t.occurrences, t.profiles, Linkage.from_tables(t).verified)


def collector_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.collector_encounters(_linkage(spark, tables_dir).attributed_occurrences)


def georeferencing_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return georeference.georeferencing_worklist(Tables(spark, tables_dir).occurrences)


# --- exports ---------------------------------------------------------------


def write_trip_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-trip locality exports and read them back from the files."""
    out = scratch_dir(spark, "trip-exports")
    rows = reports.export_localities(Tables(spark, tables_dir).occurrences)
    exports.write_trip_exports(rows, out)
    return exports.read_trip_exports(spark, out, reports.LOCALITY_COLUMNS, exports.locality_types())


# --- estimates, networks and versions -----------------------------------------


def approx_distinct_surnames_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_surnames_per_dataset(Tables(spark, tables_dir).occurrences)


def approx_trip_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_trip_size_quantiles(Tables(spark, tables_dir).occurrences)


def approx_frequent_surnames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_frequent_surnames(Tables(spark, tables_dir).occurrences)


def co_collector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.co_collector_components(_linkage(spark, tables_dir).evidence)


def upsert_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every occurrence row, as an arriving update, into an empty current table."""
    occ = Tables(spark, tables_dir).occurrences
    table = scratch_dir(spark, "current-occurrences")
    upsert.upsert_into(spark, occ, table)
    return spark.read.parquet(files.latest_complete_version(spark, table))


def predict_trip_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on curator assignments, then predict conflicted and unclaimed trips."""
    t = Tables(spark, tables_dir)
    # both feed several joins below; reliable checkpoints cut their lineage
    lk = Linkage.from_tables(t).materialize("verified", "evidence")
    evidence = lk.evidence
    consensus = attribution.trip_consensus(evidence)
    ev_keys = keys.build_event_keys(t.occurrences)
    feats = predict.candidate_features(
        evidence, consensus, t.occurrences, ev_keys, lk.verified, lk.profile_table, t.trip_summaries
    ).checkpoint()
    model = predict.train(predict.labelled(feats, t.trip_assignments))
    targets = predict.target_trips(evidence, consensus, t.occurrences).checkpoint()
    from_claims = predict.predict_trip_collector(feats, targets, model)

    namesakes = predict.namesake_features(t.occurrences, t.profiles, consensus).checkpoint()
    by_name = predict.train(namesakes.filter("label IS NOT NULL"), inputs=predict.NAMESAKE_FEATURES)
    unsupported = targets.join(feats.select(predict.CID).distinct(), predict.CID, "left_anti")
    return from_claims.unionByName(predict.predict_trip_collector(namesakes.drop("label"), unsupported, by_name))


# --- trips over time ---------------------------------------------------------


def rebuild_trip_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt summaries, written to a new folder and read back."""
    out = scratch_dir(spark, "trip-summaries")
    trips.rebuild_trip_summaries(Tables(spark, tables_dir).occurrences).write.parquet(out)
    return spark.read.parquet(out)


def trip_record_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trips.trip_record_status(t.occurrences, t.claims)


def trip_membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_membership_history(Tables(spark, tables_dir).occurrences)


def discover_collecting_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.discover_collecting_trips(Tables(spark, tables_dir).occurrences)


def reconcile_collector_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    index = _index_of(
        spark, tables_dir, "occurrences", "day-keys", lambda occ: reconcile.write_key_index(keys.build_collector_day_keys(occ), keys.CID)
    )
    return reconcile.reconcile_collector_days(t.collector_day_requests, index)


def filtered_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.filtered_facets(t.lookup_requests, t.occurrences)


def dataset_duplicate_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.dataset_duplicate_share(Tables(spark, tables_dir).occurrences)


def georeference_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The georeferenced specimens, written to a new folder and read back."""
    out = scratch_dir(spark, "georeferenced")
    georeference.georeference_specimens(Tables(spark, tables_dir).occurrences).write.parquet(out)
    return spark.read.parquet(out)


def collector_day_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.collector_day_distances(_linkage(spark, tables_dir).attributed_occurrences)
