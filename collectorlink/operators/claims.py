"""Claim operators: split by role, strip IRIs, scope to specimens, verify names.

A claim is a public triple "specimen ``Subject`` was collected (or
identified) by person ``Object``".  Verification keeps a collector claim only
when the claimed person's family name agrees with the specimen's recorded
collector surname.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q

from collectorlink.functions import (
    is_well_formed_orcid,
    names_agree,
    repair_id,
    strip_object,
    strip_predicate,
    strip_subject,
)
from collectorlink.functions.iri import is_wikidata_id

RECORDED_BY = "recordedBy"
IDENTIFIED_BY = "identifiedBy"
ROLES = (RECORDED_BY, IDENTIFIED_BY)


def strip_claims(claims: DataFrame) -> DataFrame:
    """Strip one leading IRI prefix per field and read the Subject as an id.

    Output: ``Subject`` (stripped text), ``subject_id`` bigint, ``Predicate``,
    ``Object``.
    """
    subject = strip_subject("Subject")
    return claims.select(
        subject.alias("Subject"),
        repair_id(subject).alias("subject_id"),
        strip_predicate("Predicate").alias("Predicate"),
        strip_object("Object").alias("Object"),
    )


def split_claims_by_role(claims: DataFrame, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """One row per claim and role its Predicate contains (case-sensitive).

    A predicate holding both role names appears once per role.
    """
    parts = [
        strip_claims(claims.filter(F.col("Predicate").contains(role))).select(
            F.lit(role).alias("role"), "Subject", "subject_id", "Predicate", "Object"
        )
        for role in roles
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def role_claims(claims: DataFrame, role: str = RECORDED_BY) -> DataFrame:
    """Stripped claims of one role with a numeric ``Subject``.

    The filter on the raw Predicate is pushed into the scan.
    """
    return strip_claims(claims.filter(F.col("Predicate").contains(role))).select(
        F.col("subject_id").alias("Subject"), "Predicate", "Object"
    )


def keyed_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles keyed for verification: ORCID when present, else Wikidata id."""
    return profiles.select(
        F.coalesce("ORCID", "wikidata").alias("profile_key"), "Family", "Given"
    )


def _occurrence_surnames(occurrences: DataFrame, require_surname: bool) -> DataFrame:
    occ = occurrences.select(
        F.col("gbifid"), F.col("recordedby_first_familyname").alias("surname")
    )
    if require_surname:
        occ = occ.filter(F.col("surname").isNotNull())
    return occ.filter(F.col("gbifid").isNotNull())


def scope_claims(claims: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Claims whose Subject is the gbifid of some occurrence, each claim once."""
    ids = occurrences.select("gbifid").filter(F.col("gbifid").isNotNull())
    return claims.join(ids, claims["Subject"] == ids["gbifid"], "left_semi")


def verify_identified_claims(claims: DataFrame, occurrences: DataFrame) -> DataFrame:
    """identifiedBy claims scoped to known specimens; no name check applies."""
    return scope_claims(role_claims(claims, IDENTIFIED_BY), occurrences)


def identified_claims_by_person(claims: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per identifying person: scoped identifiedBy claims, specimens and datasets.

    ``claims`` counts scoped claim rows (repeats included), ``specimens`` the
    distinct specimens they name and ``datasets`` the distinct non-null
    datasets of those specimens' occurrence rows.  Claims are reduced to
    (person, specimen) pairs before they meet the occurrences, so a person
    with very many claims sends one row per specimen, not per claim.
    """
    scoped = verify_identified_claims(claims, occurrences)
    pairs = scoped.groupBy("Object", "Subject").agg(F.count(F.lit(1)).alias("_n"))
    per_person = pairs.groupBy("Object").agg(
        F.sum("_n").alias("claims"), F.count(F.lit(1)).alias("specimens")
    )
    ds = occurrences.filter(F.col("gbifid").isNotNull() & F.col("datasetkey").isNotNull()).select(
        F.col("gbifid").alias("Subject"), "datasetkey"
    ).distinct()
    per_ds = pairs.join(ds, "Subject").groupBy("Object").agg(F.count_distinct("datasetkey").alias("datasets"))
    return per_person.join(per_ds, "Object", "left").select(
        "Object",
        F.col("claims").cast("bigint").alias("claims"),
        "specimens",
        F.coalesce("datasets", F.lit(0)).cast("bigint").alias("datasets"),
    )


def claim_name_agreement(claims: DataFrame, occurrences: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every scoped collector claim with surname, profile names and agreement.

    One row per claim row x occurrence row of its specimen x matching profile
    row (a claim with no profile keeps one row with null names).
    """
    rc = role_claims(claims, RECORDED_BY)
    occ = _occurrence_surnames(occurrences, require_surname=False)
    prof = keyed_profiles(profiles)
    joined = rc.join(occ, rc["Subject"] == occ["gbifid"], "inner").join(
        prof, F.col("Object") == prof["profile_key"], "left"
    )
    return joined.select(
        "Subject",
        "Object",
        "surname",
        "Family",
        "Given",
        names_agree("surname", "Family").alias("family_name_agreement"),
    )


def verify_claims(claims: DataFrame, occurrences: DataFrame, profiles: DataFrame) -> DataFrame:
    """Collector claims on known specimens whose names agree.

    One row per claim row x occurrence row (gbifid = Subject, surname present)
    x profile row (key = Object) whose names agree; repeats stay.  The inner
    join to occurrences also scopes the claims, so no separate semi join is
    needed.  Output: ``Subject, Predicate, Object, family_name_agreement``.

    Profiles are joined first and occurrences last, so the result leaves the
    join hash-partitioned by specimen id: the trip evidence, which joins the
    verified claims to the occurrences again on that id, needs no new shuffle
    of the claims.
    """
    rc = role_claims(claims, RECORDED_BY)
    occ = _occurrence_surnames(occurrences, require_surname=True)
    prof = keyed_profiles(profiles).filter(F.col("Family").isNotNull())
    joined = rc.join(prof, F.col("Object") == prof["profile_key"], "inner").join(
        occ, F.col("Subject") == occ["gbifid"], "inner"
    )
    return joined.filter(names_agree("surname", "Family")).select(
        "Subject", "Predicate", "Object", F.lit(True).alias("family_name_agreement")
    )


def classify_claim_objects(claims: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each distinct claimed person id of collector claims, classified.

    ``kind`` is wikidata (starts with Q), orcid (well formed) or other;
    ``in_profiles`` says whether a profile holds it in the matching column.
    Claims are counted per id before the profile lookup, so the lookup joins
    one row per id.
    """
    objs = (
        claims.filter(F.col("Predicate").contains(RECORDED_BY))
        .select(strip_object("Object").alias("Object"))
        .groupBy("Object")
        .agg(F.count(F.lit(1)).alias("claims"))
        .withColumn(
            "kind",
            F.when(is_wikidata_id("Object"), "wikidata")
            .when(is_well_formed_orcid("Object"), "orcid")
            .otherwise("other"),
        )
        .withColumn("match_kind", F.when(F.col("kind") == "wikidata", "wikidata").otherwise("orcid"))
    )
    known = profile_id_index(profiles).distinct()
    out = objs.join(
        known,
        (objs["Object"] == known["match_id"]) & (objs["match_kind"] == known["id_kind"]),
        "left",
    )
    return out.select(
        "Object", "kind", "claims", F.col("match_id").isNotNull().alias("in_profiles")
    )


def profile_id_index(profiles: DataFrame, with_names: bool = False) -> DataFrame:
    """Profiles indexed by each of their ids: ``(match_id, id_kind[, Family, Given])``.

    A profile with both ids gives two rows, one per kind, so that a claim can
    match on the column its own id form selects with a single equi-join.
    """
    extra = ["Family", "Given"] if with_names else []
    by_wd = profiles.filter(F.col("wikidata").isNotNull()).select(
        F.col("wikidata").alias("match_id"), F.lit("wikidata").alias("id_kind"), *extra
    )
    by_orcid = profiles.filter(F.col("ORCID").isNotNull()).select(
        F.col("ORCID").alias("match_id"), F.lit("orcid").alias("id_kind"), *extra
    )
    return by_wd.unionByName(by_orcid)


def claims_lost_to_profile_key(claims: DataFrame, profiles: DataFrame) -> DataFrame:
    """Collector claims citing the Wikidata id of a profile keyed by ORCID."""
    rc = role_claims(claims, RECORDED_BY)
    prof = profiles.filter(F.col("wikidata").isNotNull() & F.col("ORCID").isNotNull()).select(
        "wikidata", F.col("ORCID").alias("orcid")
    )
    return rc.join(prof, rc["Object"] == prof["wikidata"], "inner").select("Subject", "Object", "orcid")


# --- DuckDB statements of the results, over the input tables ---------------


SPLIT_CLAIMS_BY_ROLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{role}' AS role, {_q.SUBJ} AS Subject, {_q.repair_sql(_q.SUBJ)} AS subject_id, "
    f"{_q.PRED} AS Predicate, {_q.OBJ} AS Object FROM claims WHERE contains(Predicate, '{role}')"
    for role in ROLES
)

VERIFY_RECORDED_CLAIMS_SQL = f"WITH {_q.VERIFIED_CTE}\nSELECT * FROM vc"

VERIFY_IDENTIFIED_CLAIMS_SQL = f"""
SELECT {_q.repair_sql(_q.SUBJ)} AS Subject, {_q.PRED} AS Predicate, {_q.OBJ} AS Object
FROM claims c
WHERE contains(Predicate, 'identifiedBy')
  AND EXISTS (SELECT 1 FROM occurrences o WHERE o.gbifid = {_q.repair_sql(_q.SUBJ)})"""

IDENTIFIED_CLAIMS_BY_PERSON_SQL = f"""WITH ic AS ({VERIFY_IDENTIFIED_CLAIMS_SQL})
SELECT ic.Object, count(*) AS claims, count(DISTINCT ic.Subject) AS specimens,
       (SELECT count(DISTINCT o.datasetkey) FROM occurrences o
        WHERE o.gbifid IN (SELECT i2.Subject FROM ic i2 WHERE i2.Object = ic.Object)) AS datasets
FROM ic GROUP BY ic.Object"""

CLAIM_NAME_AGREEMENT_SQL = f"""WITH {_q.RECORDED_CTE}
SELECT rc.Subject, rc.Object, o.recordedby_first_familyname AS surname, p.Family, p.Given,
       {_q.agree_sql('o.recordedby_first_familyname', 'p.Family')} AS family_name_agreement
FROM rc JOIN occurrences o ON o.gbifid = rc.Subject
LEFT JOIN profiles p ON COALESCE(p.ORCID, p.wikidata) = rc.Object"""

CLASSIFY_CLAIM_OBJECTS_SQL = f"""
WITH o AS (SELECT {_q.OBJ} AS Object, count(*) AS claims FROM claims
           WHERE contains(Predicate, 'recordedBy') GROUP BY 1)
SELECT Object,
       CASE WHEN starts_with(Object, 'Q') THEN 'wikidata'
            WHEN regexp_matches(Object, '{_q.ORCID_RE}') THEN 'orcid' ELSE 'other' END AS kind,
       claims,
       CASE WHEN starts_with(Object, 'Q') THEN EXISTS (SELECT 1 FROM profiles p WHERE p.wikidata = o.Object)
            ELSE EXISTS (SELECT 1 FROM profiles p WHERE p.ORCID = o.Object) END AS in_profiles
FROM o"""

CLAIMS_LOST_TO_PROFILE_KEY_SQL = f"""WITH {_q.RECORDED_CTE}
SELECT rc.Subject, rc.Object, p.ORCID AS orcid
FROM rc JOIN profiles p ON p.wikidata = rc.Object AND p.ORCID IS NOT NULL"""
