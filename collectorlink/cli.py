"""Command-line entry points for the build steps, over files.

    python -m collectorlink repair-ids INPUT OUTPUT [--cluster-col C] [--primary-key]
    python -m collectorlink verify-claims CLAIMS OCCURRENCES PROFILES OUTPUT
    python -m collectorlink build-profiles VERIFIED PROFILES REGISTRY OUTPUT
    python -m collectorlink attribute-specimens OCCURRENCES VERIFIED OUTPUT
    python -m collectorlink attribute-trips VERIFIED PROFILE OCCURRENCES CLUSTERS OUTPUT [--conflicts PATH]
    python -m collectorlink event-keys INPUT OUTPUT [--source-fields a,b,c] [--separator S] ...
    python -m collectorlink describe-datasets OCCURRENCES REGISTRY OUTPUT [--dataset-col C]
    python -m collectorlink inspect-flags INPUT
    python -m collectorlink build OCCURRENCES TRIPS CLAIMS PROFILES PERSON_REGISTRY DATASET_REGISTRY OUT

Occurrence, trip and verified-claim files are tab-separated with header;
claims are gzipped comma-separated triples, profiles comma-separated; the
registries are tables of saved responses (Parquet: ``id, payload``).
Outputs are tab-separated folders with header.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from collectorlink.functions import repair_id
from collectorlink.operators import attribution, claims, datasets, keys, profiles, quality
from collectorlink.plans import build, ingest
from collectorlink.schemas import OCCURRENCE_COLUMNS
from collectorlink.session import RECOMMENDED_CONF
from collectorlink.sources import files

CID = "cluster_stage1_id"


def _session() -> SparkSession:
    b = SparkSession.builder.appName("collectorlink")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _occurrences(spark: SparkSession, path: str):
    return ingest.load_occurrences(spark, path).table


def _verified(spark: SparkSession, path: str):
    return files.read_tsv(spark, path, types={"Subject": "bigint", "family_name_agreement": "boolean"})


def cmd_repair_ids(spark, a) -> None:
    read = files.read_tsv_tolerant(spark, a.input)
    df = read.rows.withColumn(a.cluster_col, repair_id(a.cluster_col))
    if a.primary_key:
        audit = quality.key_audit(df, a.input, a.cluster_col, F.col(a.cluster_col)).first()
        if audit.null_keys or audit.repeated_keys:
            print(f"warning: {audit.null_keys} null and {audit.repeated_keys} repeated {a.cluster_col} values", file=sys.stderr)
    files.write_tsv(df, a.output)


def cmd_verify_claims(spark, a) -> None:
    verified = claims.verify_claims(files.read_claims(spark, a.claims), _occurrences(spark, a.occurrences),
                                    files.read_profiles(spark, a.profiles))
    files.write_tsv(verified, a.output)


def cmd_build_profiles(spark, a) -> None:
    registry = spark.read.parquet(a.registry)
    named = profiles.name_claims(_verified(spark, a.verified), files.read_profiles(spark, a.profiles))
    files.write_tsv(profiles.build_profile_table(named, registry), a.output)


def cmd_attribute_specimens(spark, a) -> None:
    out = attribution.attribute_specimens(_occurrences(spark, a.occurrences), _verified(spark, a.verified))
    files.write_tsv(out, a.output)


def cmd_attribute_trips(spark, a) -> None:
    occ = _occurrences(spark, a.occurrences)
    names = files.read_tsv(spark, a.profile)
    pairs = attribution.trip_person_pairs(_verified(spark, a.verified), occ)
    consensus = attribution.consensus_from_pairs(pairs, names)
    trips = ingest.load_trip_summaries(spark, a.clusters).table
    files.write_tsv(attribution.attribute_trips(trips, consensus), a.output)
    if a.conflicts:
        files.write_tsv(attribution.flat_conflicts(attribution.conflicts_from_pairs(pairs, names)), a.conflicts)


def cmd_event_keys(spark, a) -> None:
    occ = files.read_tsv_tolerant(spark, a.input, types={n: t for n, t in OCCURRENCE_COLUMNS if t != "string"}).rows
    if a.cluster_id_col != CID:
        occ = occ.withColumnRenamed(a.cluster_id_col, CID)
    out = keys.build_keys(
        occ,
        a.source_fields.split(","),
        sep=a.separator,
        dest_id=a.destination_id_col,
        id_col=a.id_col,
        dest_field=a.destination_field,
        dedupe=a.drop_duplicates,
    )
    files.write_tsv(out, a.output)


def cmd_describe_datasets(spark, a) -> None:
    occ = files.read_tsv_tolerant(spark, a.occurrences, columns=None).rows
    if a.dataset_col != "datasetkey":
        occ = occ.withColumnRenamed(a.dataset_col, "datasetkey")
    files.write_tsv(datasets.describe_datasets(occ, spark.read.parquet(a.registry)), a.output)


def cmd_inspect_flags(spark, a) -> None:
    occ = _occurrences(spark, a.input)
    quality.flag_distribution(occ).orderBy("flag", "value").show(truncate=False)
    quality.flag_combinations(occ).orderBy("rank").show(truncate=False)


def cmd_build(spark, a) -> None:
    raw = build.RawInputs(a.occurrences, a.trips, a.claims, a.profiles, a.person_registry, a.dataset_registry)
    build.build_database(spark, raw, a.out).show(truncate=False)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="collectorlink")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("repair-ids", help="repair a trip-id column of a tab-separated file")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--cluster-col", default=CID)
    s.add_argument("--primary-key", action="store_true", help="warn on null or repeated ids")
    s.set_defaults(run=cmd_repair_ids)

    s = sub.add_parser("verify-claims", help="keep collector claims whose names agree")
    for n in ("claims", "occurrences", "profiles", "output"):
        s.add_argument(n)
    s.set_defaults(run=cmd_verify_claims)

    s = sub.add_parser("build-profiles", help="name verified claims and backfill from the registry")
    for n in ("verified", "profiles", "registry", "output"):
        s.add_argument(n)
    s.set_defaults(run=cmd_build_profiles)

    s = sub.add_parser("attribute-specimens", help="add the single verified person to each occurrence")
    for n in ("occurrences", "verified", "output"):
        s.add_argument(n)
    s.set_defaults(run=cmd_attribute_specimens)

    s = sub.add_parser("attribute-trips", help="add the consensus person to each trip summary")
    for n in ("verified", "profile", "occurrences", "clusters", "output"):
        s.add_argument(n)
    s.add_argument("--conflicts", default=None, help="also write the conflict report here")
    s.set_defaults(run=cmd_attribute_trips)

    s = sub.add_parser("event-keys", help="build reconciliation keys for clustered specimens")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--source-fields", default="recordedby_first_familyname,recordnumber_mainnumber,year")
    s.add_argument("--separator", default=" ")
    s.add_argument("--id-col", default="gbifid")
    s.add_argument("--cluster-id-col", default=CID)
    s.add_argument("--destination-id-col", default="gbifid")
    s.add_argument("--destination-field", default=keys.KEY)
    s.add_argument("--drop-duplicates", action="store_true")
    s.set_defaults(run=cmd_event_keys)

    s = sub.add_parser("describe-datasets", help="build the dataset table from saved registry responses")
    for n in ("occurrences", "registry", "output"):
        s.add_argument(n)
    s.add_argument("--dataset-col", default="datasetkey")
    s.set_defaults(run=cmd_describe_datasets)

    s = sub.add_parser("inspect-flags", help="print eligibility flag counts")
    s.add_argument("input")
    s.set_defaults(run=cmd_inspect_flags)

    s = sub.add_parser("build", help="run the whole restartable build")
    for n in ("occurrences", "trips", "claims", "profiles", "person_registry", "dataset_registry", "out"):
        s.add_argument(n)
    s.set_defaults(run=cmd_build)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    args.run(spark or _session(), args)


if __name__ == "__main__":
    main()
