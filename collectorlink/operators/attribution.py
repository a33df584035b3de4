"""Attribution: specimens and whole trips to people, with conflicts.

A specimen is attributed when exactly one verified claim row names it.  A
trip is attributed when its evidence -- verified claims on its specimens --
is unanimous: one person, one raw surname spelling, and that surname agrees
with the person's family name.  Other trips with evidence are conflicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q

from collectorlink.functions import names_agree, repair_id

CID = "cluster_stage1_id"


def type_occurrences(occurrences: DataFrame) -> DataFrame:
    """Occurrences with the trip id repaired to ``bigint``; all else unchanged."""
    return occurrences.withColumn(CID, repair_id(CID))


def type_trip_summaries(summaries: DataFrame) -> DataFrame:
    """Trip summaries with the trip id repaired to ``bigint``."""
    return summaries.withColumn(CID, repair_id(CID))


def in_trip(c: str = CID) -> F.Column:
    """A usable trip id: present and not noise (-1).  Also rejects nulls."""
    return F.col(c) != -1


def claim_multiplicity(verified: DataFrame) -> DataFrame:
    """Verified claim rows per specimen, classed single or multiple."""
    return (
        verified.groupBy("Subject")
        .agg(F.count(F.lit(1)).alias("claim_rows"))
        .withColumn("class", F.when(F.col("claim_rows") == 1, "single").otherwise("multiple"))
    )


def sole_claims(verified: DataFrame) -> DataFrame:
    """``(Subject, Object)`` for specimens with exactly one verified claim row."""
    return (
        verified.groupBy("Subject")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("Object").alias("_obj"))
        .filter(F.col("_n") == 1)
        .select(F.col("Subject").alias("_subject"), F.col("_obj").alias("bionomia_profile_id"))
    )


def left_join_keeping_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` left-joined to ``right``; rows with a null key bypass the join.

    A null key never matches, but a shuffle sends every null key to the same
    task; routing those rows around the join keeps a frequent null from
    landing in one task.  The right side's columns are null for them.
    """
    matched = left.filter(F.col(left_key).isNotNull()).join(right, left[left_key] == right[right_key], "left")
    missing = left.filter(F.col(left_key).isNull())
    for f in right.schema.fields:
        missing = missing.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(missing)


def flat_conflicts(conflicts: DataFrame) -> DataFrame:
    """The conflict report with its lists as text, for delimited files."""
    return conflicts.select(CID, *[F.array_join(c, "|").alias(c) for c in ["objects", "families", "givens", "surnames"]])


def attribute_specimens(typed_occurrences: DataFrame, verified: DataFrame) -> DataFrame:
    """Every occurrence row plus the person of its only verified claim, else null."""
    sole = sole_claims(verified)
    cols = typed_occurrences.columns
    joined = left_join_keeping_nulls(typed_occurrences, sole, "gbifid", "_subject")
    return joined.select(*cols, "bionomia_profile_id")


def trip_evidence(verified: DataFrame, occurrences: DataFrame, profile_table: DataFrame) -> DataFrame:
    """Verified claims paired with their specimens' trip and surname.

    Only specimens in a trip (repaired id present and not -1) with a surname
    take part; the filter runs before any shuffle, so the noise and
    unclustered ids -- the hottest values -- never reach an exchange.
    """
    occ = occurrences.select(
        "gbifid",
        repair_id(CID).alias(CID),
        F.col("recordedby_first_familyname").alias("surname"),
    ).filter(in_trip() & F.col("surname").isNotNull() & F.col("gbifid").isNotNull())
    vc = verified.select("Subject", "Object")
    prof = profile_table.select(F.col("Object").alias("_pobj"), "Family", "Given")
    ev = vc.join(occ, vc["Subject"] == occ["gbifid"], "inner").join(
        prof, F.col("Object") == prof["_pobj"], "left"
    )
    return ev.select(CID, "gbifid", "surname", "Object", "Family", "Given")


def _clustered_specimens(occurrences: DataFrame) -> DataFrame:
    return occurrences.select(
        "gbifid",
        repair_id(CID).alias(CID),
        F.col("recordedby_first_familyname").alias("surname"),
    ).filter(in_trip() & F.col("surname").isNotNull() & F.col("gbifid").isNotNull())


def trip_person_pairs(verified: DataFrame, occurrences: DataFrame) -> DataFrame:
    """The trip evidence reduced to one row per (trip, person), without names.

    Carries the smallest and largest surname and the set of surnames.  Every
    statistic consensus and conflicts need is a minimum, maximum or distinct
    set, so reducing first loses nothing, and the later names join sees one
    row per trip and person instead of one per claim.
    """
    vc = verified.select("Subject", "Object")
    occ = _clustered_specimens(occurrences)
    ev = vc.join(occ, vc["Subject"] == occ["gbifid"], "inner")
    return ev.groupBy(CID, "Object").agg(
        F.min("surname").alias("_psmin"),
        F.max("surname").alias("_psmax"),
        F.collect_set("surname").alias("_psurnames"),
    )


def merged_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of several sets of evidence as one row per (trip, person) again."""
    return pairs.groupBy(CID, "Object").agg(
        F.min("_psmin").alias("_psmin"),
        F.max("_psmax").alias("_psmax"),
        F.array_distinct(F.flatten(F.collect_list("_psurnames"))).alias("_psurnames"),
    )


def trip_verdicts(pairs: DataFrame, names: DataFrame, with_lists: bool) -> DataFrame:
    """Per trip: the consensus statistics (and, ``with_lists``, the sorted sets)."""
    per_person = names.groupBy(F.col("Object").alias("_nobj")).agg(
        F.min("Family").alias("_pfam"),
        F.min("Given").alias("_pgiv"),
        F.collect_set("Family").alias("_pfams"),
        F.collect_set("Given").alias("_pgivs"),
    )
    j = pairs.join(per_person, pairs["Object"] == per_person["_nobj"], "left")
    aggs = [
        F.min("Object").alias("_omin"),
        F.max("Object").alias("_omax"),
        F.min("_psmin").alias("_smin"),
        F.max("_psmax").alias("_smax"),
        F.min("_pfam").alias("Family"),
        F.min("_pgiv").alias("Given"),
    ]
    if with_lists:
        def merged(c: str) -> F.Column:
            return F.sort_array(F.array_distinct(F.flatten(F.collect_list(c))))

        aggs += [
            F.sort_array(F.collect_set("Object")).alias("objects"),
            merged("_pfams").alias("families"),
            merged("_pgivs").alias("givens"),
            merged("_psurnames").alias("surnames"),
        ]
    return j.groupBy(CID).agg(*aggs)


def consensus_from_pairs(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``trip_consensus`` computed from trip/person pairs and published names."""
    v = trip_verdicts(pairs, names, with_lists=False)
    return v.filter(is_consensus()).select(
        CID,
        F.col("_omin").alias("Object"),
        "Family",
        "Given",
        F.col("_smin").alias("recordedby_first_familyname"),
    )


def conflicts_from_pairs(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``trip_conflicts`` computed from trip/person pairs and published names."""
    v = trip_verdicts(pairs, names, with_lists=True)
    return v.filter(~is_consensus()).select(CID, "objects", "families", "givens", "surnames")


def _trip_verdict_aggs(with_lists: bool) -> list[F.Column]:
    aggs = [
        F.min("Object").alias("_omin"),
        F.max("Object").alias("_omax"),
        F.min("surname").alias("_smin"),
        F.max("surname").alias("_smax"),
        F.min("Family").alias("Family"),
        F.min("Given").alias("Given"),
    ]
    if with_lists:
        aggs += [
            F.sort_array(F.collect_set("Object")).alias("objects"),
            F.sort_array(F.collect_set("Family")).alias("families"),
            F.sort_array(F.collect_set("Given")).alias("givens"),
            F.sort_array(F.collect_set("surname")).alias("surnames"),
        ]
    return aggs


def is_consensus() -> F.Column:
    return (
        (F.col("_omin") == F.col("_omax"))
        & (F.col("_smin") == F.col("_smax"))
        & names_agree("_smin", "Family")
    )


def trip_consensus(evidence: DataFrame) -> DataFrame:
    """Trips whose evidence names one person and one agreeing surname.

    "Exactly one distinct value" is tested as ``min = max``, which needs no
    distinct aggregation and combines map-side.
    """
    agg = evidence.groupBy(CID).agg(*_trip_verdict_aggs(with_lists=False))
    return agg.filter(is_consensus()).select(
        CID,
        F.col("_omin").alias("Object"),
        "Family",
        "Given",
        F.col("_smin").alias("recordedby_first_familyname"),
    )


def trip_conflicts(evidence: DataFrame) -> DataFrame:
    """Trips with evidence but no consensus, with the sorted conflicting values."""
    agg = evidence.groupBy(CID).agg(*_trip_verdict_aggs(with_lists=True))
    return agg.filter(~is_consensus()).select(CID, "objects", "families", "givens", "surnames")


def attribute_trips(typed_summaries: DataFrame, consensus: DataFrame) -> DataFrame:
    """Every trip summary row plus the consensus person of its trip, else null."""
    cons = consensus.select(F.col(CID).alias("_cid"), F.col("Object").alias("profile_Object"))
    cols = typed_summaries.columns
    return left_join_keeping_nulls(typed_summaries, cons, CID, "_cid").select(*cols, "profile_Object")


def profile_coverage(evidence: DataFrame) -> DataFrame:
    """Per fully named person: distinct trips, specimens and surname spellings."""
    ev = evidence.filter(
        F.col("Object").isNotNull() & F.col("Family").isNotNull() & F.col("Given").isNotNull()
    )
    return ev.groupBy("Object", "Family", "Given").agg(
        F.count_distinct(CID).alias("trips"),
        F.count_distinct("gbifid").alias("specimens"),
        F.sort_array(F.collect_set("surname")).alias("surnames"),
    )


# --- DuckDB statements of the results, over the input tables ---------------


CLAIM_MULTIPLICITY_SQL = f"""WITH {_q.VERIFIED_CTE}
SELECT Subject, count(*) AS claim_rows, CASE WHEN count(*) = 1 THEN 'single' ELSE 'multiple' END AS class
FROM vc GROUP BY Subject"""

ATTRIBUTE_SPECIMENS_SQL = f"""WITH {_q.VERIFIED_CTE},
sole AS (SELECT Subject, min(Object) AS obj FROM vc GROUP BY Subject HAVING count(*) = 1)
SELECT {_q.occ_typed_cols('o')}, sole.obj AS bionomia_profile_id
FROM occurrences o LEFT JOIN sole ON sole.Subject = o.gbifid"""

TRIP_EVIDENCE_SQL = f"WITH {_q.EVIDENCE_CTE}\nSELECT * FROM ev"

TRIP_CONSENSUS_SQL = f"WITH {_q.CONSENSUS_CTE}\nSELECT * FROM cons"

TRIP_CONFLICTS_SQL = f"""WITH {_q.CONSENSUS_CTE}
SELECT cluster_stage1_id,
       {_q.sorted_set_sql('Object')} AS objects,
       {_q.sorted_set_sql('Family')} AS families,
       {_q.sorted_set_sql('Given')} AS givens,
       {_q.sorted_set_sql('surname')} AS surnames
FROM ev WHERE cluster_stage1_id NOT IN (SELECT cluster_stage1_id FROM cons)
GROUP BY cluster_stage1_id"""

ATTRIBUTE_TRIPS_SQL = f"""WITH {_q.CONSENSUS_CTE}
SELECT {_q.repair_sql('t.cluster_stage1_id')} AS cluster_stage1_id, t.* EXCLUDE (cluster_stage1_id),
       cons.Object AS profile_Object
FROM trip_summaries t LEFT JOIN cons ON cons.cluster_stage1_id = {_q.repair_sql('t.cluster_stage1_id')}"""

PROFILE_COVERAGE_SQL = f"""WITH {_q.EVIDENCE_CTE}
SELECT Object, Family, Given, count(DISTINCT cluster_stage1_id) AS trips, count(DISTINCT gbifid) AS specimens,
       {_q.sorted_set_sql('surname')} AS surnames
FROM ev WHERE Object IS NOT NULL AND Family IS NOT NULL AND Given IS NOT NULL
GROUP BY Object, Family, Given"""
