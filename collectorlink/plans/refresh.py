"""Published tables kept up to date as further occurrence records are delivered.

Each table is dealt into parts by its key.  A delivery reaches only the parts of
its own specimens, of the trips these belong to, and of people and datasets not
seen before.  Their rows are derived from the parts as they were and the new
records, and written as a release, which is moved into place when all tables are
complete.  Parts that a release lacks are those of the releases before it.
Readers name a release, so they never see tables of different states.

Further records add claims, and evidence about trips, but never take any away.
So the evidence of a trip is merged with what was known about it, and the other
specimens of the trip need not be read again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectorlink.operators import attribution, datasets, keys, profiles
from collectorlink.operators import claims as claim_ops
from collectorlink.plans.build import CID, LAYOUT, PUBLISHED, BuildState
from collectorlink.session import stored
from collectorlink.sources import files
from collectorlink.sources.buckets import bucket_of, buckets_of
from collectorlink.sources.tables import Tables

PARTS = 16  # for tables of some GB; larger ones need more, so that a part suits a few tasks
PART = "_part"
NO_ROWS = "no_rows"  # a folder that has a table's columns only
WIDE = {"occ"}  # tables whose rows are written where they are, in more files, and not sent to others of their part first
KEYS = {
    "occ": "gbifid",
    "claims_recordedBy": "Subject",
    "claims_identifiedBy": "Subject",
    "reconcile_rb_rn_yr": "gbifid",
    "profile": "Object",
    "dataset": "datasetkey",
    "trip_people": CID,
    "cluster": CID,
}


def releases(spark: SparkSession, out_dir: str) -> list[tuple[str, str]]:
    """``(path, name of the delivery that made it)`` of each release, oldest first."""
    root = f"{out_dir.rstrip('/')}/releases"
    return [(f"{root}/{d}", d.split("-", 1)[1]) for d in files.list_dirs(spark, root) if d.startswith("r=")]


def _parts(spark: SparkSession, release: str, table: str) -> dict[str, str]:
    """Where the parts of a table are: in the release itself, or in the newest one before it that has them."""
    found, out_dir = {}, release.rsplit("/releases/", 1)[0]
    for path, _ in releases(spark, out_dir):
        if path <= release:
            found |= {d: f"{path}/{table}/{d}" for d in files.list_dirs(spark, f"{path}/{table}")}
    return found


def read_release(spark: SparkSession, path: str, table: str, parts: list[int] | None = None) -> DataFrame:
    """A table as of a release, or only some of its ``parts``."""
    wanted = None if parts is None else {NO_ROWS, *(f"{PART}={p}" for p in parts)}
    return spark.read.parquet(*[p for d, p in _parts(spark, path, table).items() if wanted is None or d in wanted])


def _write_parts(rows: DataFrame, folder: str, table: str, parts: int) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in LAYOUT.get(table, [KEYS[table]])]
    dealt = rows.withColumn(PART, bucket_of(KEYS[table], parts))
    if table not in WIDE:
        dealt = dealt.hint("rebalance", PART)
    dealt.sortWithinPartitions(PART, *order).write.partitionBy(PART).parquet(f"{folder}/{table}")
    rows.limit(0).write.parquet(f"{folder}/{table}/{NO_ROWS}")
    return rows.sparkSession.read.parquet(*[f"{folder}/{table}/{d}" for d in files.list_dirs(rows.sparkSession, f"{folder}/{table}")])


def apply_delivery(
    spark: SparkSession, name: str, occurrences: DataFrame, tables: Tables, out_dir: str, parts: int = PARTS
) -> str:
    """Bring the published tables up to date with ``occurrences``; returns the release's path.

    ``tables`` holds the claims, profiles, trip summaries and registry
    responses, the same for all deliveries.  A delivery that has a release
    changes nothing, and an interrupted one goes on from the steps it had
    finished.  All deliveries to one ``out_dir`` need the same number of ``parts``.
    """
    out_dir, made = out_dir.rstrip("/"), releases(spark, out_dir)
    for path, delivery in made:
        if delivery == name:
            return path
    last = made[-1][0] if made else None

    own = BuildState(spark, f"{out_dir}/deliveries/{name}")
    typed = own.stage("occurrences", lambda: attribution.type_occurrences(occurrences))
    verified = own.stage("verified", lambda: claim_ops.verify_claims(tables.claims, typed, tables.profiles))
    people = BuildState(spark, f"{out_dir}/people")
    names = people.stage("names", lambda: profiles.published_names(tables.profiles, tables.person_registry))
    unfinished = f"{out_dir}/unfinished/{uuid.uuid4().hex}"

    def before(table: str, touched: list[int], like: DataFrame) -> DataFrame:
        return read_release(spark, last, table, touched).select(*like.columns) if last else like.limit(0)

    def write(table: str, rows: DataFrame) -> DataFrame:
        return _write_parts(rows, unfinished, table, parts)

    def add(table: str, rows: DataFrame, touched: list[int]) -> DataFrame:
        return write(table, before(table, touched, rows).unionByName(rows))

    def add_unknown(table: str, rows: DataFrame) -> None:
        """Add the rows whose key the table doesn't have yet."""
        rows, key = stored(rows, f"refresh-{table}"), KEYS[table]
        known = before(table, buckets_of(rows, key, parts), rows).select(key)
        rows = rows.join(known, key, "left_anti")
        add(table, rows, buckets_of(rows, key, parts))

    specimens = stored(typed.select("gbifid").distinct(), "refresh-specimens")
    touched = buckets_of(specimens, "gbifid", parts)
    known = before("occ", touched, typed)
    claims_now = add("claims_recordedBy", verified, touched)
    occ_now = write("occ", attribution.attribute_specimens(known.unionByName(typed), claims_now))
    identified = claim_ops.verify_identified_claims(tables.claims, typed)
    add("claims_identifiedBy", identified.join(known.select(F.col("gbifid").alias("Subject")), "Subject", "left_anti"), touched)
    add("reconcile_rb_rn_yr", keys.build_event_keys(typed), touched)
    add_unknown("profile", profiles.profile_table_from_names(names, verified))
    add_unknown("dataset", datasets.describe_datasets(typed, tables.dataset_registry))

    of_specimens = claims_now.join(specimens.withColumnRenamed("gbifid", "Subject"), "Subject", "left_semi")
    pairs = attribution.trip_person_pairs(of_specimens, occ_now.join(specimens, "gbifid", "left_semi"))
    pairs = stored(pairs, "refresh-trip-people")
    trips = buckets_of(pairs, CID, parts)
    evidence = write("trip_people", attribution.merged_pairs(before("trip_people", trips, pairs).unionByName(pairs)))
    summaries = attribution.type_trip_summaries(tables.trip_summaries)
    if last:
        summaries = before("cluster", trips, summaries)
    write("cluster", attribution.attribute_trips(summaries, attribution.consensus_from_pairs(evidence, names)))

    release = f"{out_dir}/releases/r={len(made):06d}-{name}"
    files.rename(spark, unfinished, release)
    return release


def _digest(columns: list[str]) -> F.Column:
    """128 bits that stand for a whole row, nulls included."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns), options), 256), 1, 32))


def release_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Per published table: rows before and after, and the rows only one of two releases has.

    Whole rows are compared and repeated rows count, so a changed value is one
    row removed and one added.  Parts that both releases share are only counted,
    and of the others only a digest of each row is sent between tasks.
    """

    def changes(table: str) -> DataFrame:
        old, new = _parts(spark, before, table), _parts(spark, after, table)
        shared = {p for d, p in old.items() if new.get(d) == p}
        same = spark.read.parquet(*shared).count() if shared else 0
        old, new = (spark.read.parquet(p[NO_ROWS], *({*p.values()} - shared - {p[NO_ROWS]})) for p in (old, new))
        row = _digest(old.columns).alias("_row")
        both = old.select(row, F.lit(0).alias("_new")).unionByName(new.select(row, F.lit(1).alias("_new")))
        counted = both.groupBy("_row").agg(F.sum(1 - F.col("_new")).alias("_before"), F.sum("_new").alias("_after"))
        more = F.col("_after") - F.col("_before")
        sums = {"rows_before": F.col("_before"), "rows_after": F.col("_after"), "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
        total = counted.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(k) for k, v in sums.items()])
        total = total.withColumns({c: F.col(c) + same for c in ("rows_before", "rows_after")})
        return total.select(F.lit(table).alias("table_name"), *sums)

    return reduce(DataFrame.unionByName, [changes(table) for table in PUBLISHED])
