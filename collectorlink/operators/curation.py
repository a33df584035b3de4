"""Curator work lists: conflicts, disagreements, unclaimed specimens and checks
of curator trip assignments against the claim-based consensus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.functions import repair_id, strip_object, strip_subject
from collectorlink.operators.claims import RECORDED_BY
from collectorlink.operators.ranking import number_rows

CID = "cluster_stage1_id"


def collector_activity_by_year(attributed: DataFrame) -> DataFrame:
    """Per attributed person and year: specimens, distinct specimens and trips."""
    a = attributed.filter(F.col("bionomia_profile_id").isNotNull())
    return a.groupBy("bionomia_profile_id", "year").agg(
        F.count(F.lit(1)).alias("specimens"),
        F.count_distinct("gbifid").alias("distinct_specimens"),
        F.count_distinct(F.when(F.col(CID) != -1, F.col(CID))).alias("trips"),
    )


def conflict_worklist(conflicts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Conflicting trips ranked by supplied size, with the competing values.

    The ranking is one global order, numbered by ``ranking.number_rows``
    (range-partitioned sort plus per-partition offsets), never in one task.
    """
    sizes = summaries.select(repair_id(CID).alias(CID), "num_records").filter(F.col(CID).isNotNull())
    sizes = sizes.groupBy(CID).agg(F.min("num_records").alias("num_records"))
    j = conflicts.join(sizes, CID, "left")
    ranked = number_rows(j, [F.desc_nulls_last("num_records"), F.asc(CID)], name="rank")
    return ranked.select(
        "rank",
        CID,
        "num_records",
        F.size("objects").cast("int").alias("people"),
        F.size("surnames").cast("int").alias("spellings"),
        "objects",
        "surnames",
    )


def specimen_trip_disagreements(attributed: DataFrame, consensus: DataFrame) -> DataFrame:
    """Attributed specimens whose trip's consensus names someone else."""
    a = attributed.filter(F.col("bionomia_profile_id").isNotNull() & (F.col(CID) != -1)).select(
        "gbifid", CID, "bionomia_profile_id"
    )
    c = consensus.select(F.col(CID).alias("_cid"), F.col("Object").alias("trip_object"))
    j = a.join(c, a[CID] == c["_cid"], "inner").filter(F.col("bionomia_profile_id") != F.col("trip_object"))
    return j.select("gbifid", CID, "bionomia_profile_id", "trip_object")


def unclaimed_trip_specimens(occurrences: DataFrame, consensus: DataFrame, verified: DataFrame) -> DataFrame:
    """Specimens of consensus trips without any verified claim."""
    occ = occurrences.select(repair_id(CID).alias(CID), "gbifid").filter(
        F.col("gbifid").isNotNull() & (F.col(CID) != -1)
    )
    c = consensus.select(CID, F.col("Object").alias("profile"))
    in_trips = occ.join(c, CID, "inner")
    claimed = verified.select(F.col("Subject").alias("gbifid"))
    return in_trips.join(claimed, "gbifid", "left_anti").select(CID, "gbifid", "profile").distinct()


def collector_profile_summary(profile_table: DataFrame, attributed: DataFrame, attributed_trips: DataFrame) -> DataFrame:
    """Per published person: specimens, trips and the years their specimens span."""
    people = profile_table.select("Object").distinct()
    spec = (
        attributed.filter(F.col("bionomia_profile_id").isNotNull())
        .groupBy(F.col("bionomia_profile_id").alias("Object"))
        .agg(
            F.count_distinct("gbifid").alias("specimens"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    trips = (
        attributed_trips.filter(F.col("profile_Object").isNotNull())
        .groupBy(F.col("profile_Object").alias("Object"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    j = people.join(spec, "Object", "left").join(trips, "Object", "left")
    return j.select(
        "Object",
        F.coalesce("specimens", F.lit(0)).cast("bigint").alias("specimens"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        "first_year",
        "last_year",
    )


def assignment_check(assignments: DataFrame, summaries: DataFrame, consensus: DataFrame) -> DataFrame:
    """Each curator assignment against the trip's consensus person."""
    known = summaries.select(repair_id(CID).alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    c = consensus.select(F.col(CID).alias("_ccid"), F.col("Object").alias("consensus"))
    a = assignments.select(CID, "profile")
    j = a.join(known, a[CID] == known["_known"], "left").join(c, a[CID] == c["_ccid"], "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown_trip")
        .when(F.col("profile").isNull(), "no_profile")
        .when(F.col("consensus").isNull(), "no_consensus")
        .when(F.col("profile") == F.col("consensus"), "agree")
        .otherwise("disagree")
    )
    return j.select(CID, "profile", "consensus", status.alias("status"))


def new_claims_for_trips(trip_claims: DataFrame, claims: DataFrame) -> DataFrame:
    """Exported trip claims not already present in the public claim dump."""
    new = trip_claims.filter(F.col("profile").isNotNull() & F.col("gbifid").isNotNull()).select(
        "gbifid", "profile"
    ).distinct()
    existing = claims.filter(F.col("Predicate").contains(RECORDED_BY)).select(
        repair_id(strip_subject("Subject")).alias("gbifid"), strip_object("Object").alias("profile")
    ).filter(F.col("gbifid").isNotNull())
    out = new.join(existing, ["gbifid", "profile"], "left_anti")
    return out.select("gbifid", F.lit(RECORDED_BY).alias("predicate"), "profile")


def write_new_claims(new_claims: DataFrame, path: str) -> None:
    """Write claims ready for upload as comma-separated text with header."""
    new_claims.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


# --- DuckDB statements of the results, over the input tables ---------------

_OCID = _q.repair_sql("o.cluster_stage1_id")

ATTRIBUTED_CTE = f"""{_q.CONSENSUS_CTE},
sole AS (SELECT Subject, min(Object) AS obj FROM vc GROUP BY Subject HAVING count(*) = 1),
att AS (SELECT o.gbifid, {_OCID} AS cid, o.year, sole.obj AS bionomia_profile_id
        FROM occurrences o LEFT JOIN sole ON sole.Subject = o.gbifid)"""

COLLECTOR_ACTIVITY_BY_YEAR_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT bionomia_profile_id, year, count(*) AS specimens, count(DISTINCT gbifid) AS distinct_specimens,
       count(DISTINCT cid) FILTER (WHERE cid <> -1) AS trips
FROM att WHERE bionomia_profile_id IS NOT NULL GROUP BY bionomia_profile_id, year"""

CONFLICT_WORKLIST_SQL = f"""WITH {_q.CONSENSUS_CTE},
conf AS (SELECT cluster_stage1_id, {_q.sorted_set_sql('Object')} AS objects, {_q.sorted_set_sql('surname')} AS surnames
         FROM ev WHERE cluster_stage1_id NOT IN (SELECT cluster_stage1_id FROM cons) GROUP BY cluster_stage1_id),
sz AS (SELECT {_q.repair_sql('cluster_stage1_id')} AS cid, min(num_records) AS num_records FROM trip_summaries GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sz.num_records DESC NULLS LAST, conf.cluster_stage1_id) AS INTEGER) AS rank,
       conf.cluster_stage1_id, sz.num_records, CAST(len(objects) AS INTEGER) AS people,
       CAST(len(surnames) AS INTEGER) AS spellings, objects, surnames
FROM conf LEFT JOIN sz ON sz.cid = conf.cluster_stage1_id"""

SPECIMEN_TRIP_DISAGREEMENTS_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT att.gbifid, att.cid AS cluster_stage1_id, att.bionomia_profile_id, cons.Object AS trip_object
FROM att JOIN cons ON cons.cluster_stage1_id = att.cid
WHERE att.bionomia_profile_id IS NOT NULL AND att.cid <> -1 AND att.bionomia_profile_id <> cons.Object"""

UNCLAIMED_TRIP_SPECIMENS_SQL = f"""WITH {_q.CONSENSUS_CTE}
SELECT DISTINCT cons.cluster_stage1_id, o.gbifid, cons.Object AS profile
FROM occurrences o JOIN cons ON cons.cluster_stage1_id = {_OCID}
WHERE o.gbifid IS NOT NULL AND o.gbifid NOT IN (SELECT Subject FROM vc)"""

COLLECTOR_PROFILE_SUMMARY_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT p.Object,
       (SELECT count(DISTINCT gbifid) FROM att WHERE att.bionomia_profile_id = p.Object) AS specimens,
       (SELECT count(*) FROM trip_summaries t JOIN cons c ON c.cluster_stage1_id = {_q.repair_sql('t.cluster_stage1_id')}
         WHERE c.Object = p.Object) AS trips,
       (SELECT min(year) FROM att WHERE att.bionomia_profile_id = p.Object) AS first_year,
       (SELECT max(year) FROM att WHERE att.bionomia_profile_id = p.Object) AS last_year
FROM (SELECT DISTINCT Object FROM ptab) p"""

ASSIGNMENT_CHECK_SQL = f"""WITH {_q.CONSENSUS_CTE},
known AS (SELECT DISTINCT {_q.repair_sql('cluster_stage1_id')} AS cid FROM trip_summaries)
SELECT a.cluster_stage1_id, a.profile, c.Object AS consensus,
       CASE WHEN k.cid IS NULL THEN 'unknown_trip' WHEN a.profile IS NULL THEN 'no_profile'
            WHEN c.Object IS NULL THEN 'no_consensus' WHEN a.profile = c.Object THEN 'agree' ELSE 'disagree' END AS status
FROM trip_assignments a LEFT JOIN known k ON k.cid = a.cluster_stage1_id
LEFT JOIN cons c ON c.cluster_stage1_id = a.cluster_stage1_id"""

NEW_CLAIMS_FOR_TRIPS_SQL = f"""WITH ex AS (SELECT DISTINCT o.gbifid, a.profile
  FROM trip_assignments a JOIN occurrences o ON {_OCID} = a.cluster_stage1_id
  WHERE a.profile IS NOT NULL AND o.gbifid IS NOT NULL),
have AS (SELECT {_q.repair_sql(_q.SUBJ)} AS gbifid, {_q.OBJ} AS profile FROM claims WHERE contains(Predicate, 'recordedBy'))
SELECT ex.gbifid, 'recordedBy' AS predicate, ex.profile FROM ex
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.gbifid = ex.gbifid AND h.profile = ex.profile)"""
