"""Person operators: name the verified claims, backfill names, publish profiles.

Named claims attach the profile names to each verified claim, matching a
Wikidata id (``Q...``) on the profile's Wikidata column and anything else on
its ORCID column.  Missing names of well-formed ORCIDs are then filled from
saved person-registry responses, never replacing a present name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q

from collectorlink.functions import is_well_formed_orcid
from collectorlink.functions.iri import is_wikidata_id
from collectorlink.functions.registry import is_json_object, string_at, with_payloads
from collectorlink.operators.claims import profile_id_index

FAMILY_PATH = "$.name.family-name.value"
GIVEN_PATH = "$.name.given-names.value"


def name_claims(verified: DataFrame, profiles: DataFrame) -> DataFrame:
    """Verified claims with the matching profile's ``Family`` and ``Given``.

    One row per verified claim row x matching profile row; a claim with no
    match keeps one row with null names.  Output: ``Subject, Object, Family,
    Given``.
    """
    idx = profile_id_index(profiles, with_names=True)
    vc = verified.select(
        "Subject",
        "Object",
        F.when(is_wikidata_id("Object"), "wikidata").otherwise("orcid").alias("obj_kind"),
    )
    joined = vc.join(
        idx, (vc["Object"] == idx["match_id"]) & (vc["obj_kind"] == idx["id_kind"]), "left"
    )
    return joined.select("Subject", "Object", "Family", "Given")


def incomplete_orcids(named: DataFrame) -> DataFrame:
    """Distinct well-formed ORCIDs with a named-claim row lacking a name."""
    return (
        named.filter(
            is_well_formed_orcid("Object") & (F.col("Family").isNull() | F.col("Given").isNull())
        )
        .select("Object")
        .distinct()
    )


def parse_person_registry(registry: DataFrame) -> DataFrame:
    """Family and given names from saved person-registry responses."""
    parsed = with_payloads(registry)
    return parsed.select(
        "id",
        string_at("_v", FAMILY_PATH).alias("family"),
        string_at("_v", GIVEN_PATH).alias("given"),
        is_json_object("_v").alias("parsed"),
    )


def _registry_names(registry: DataFrame) -> DataFrame:
    return parse_person_registry(registry).select(
        F.col("id").alias("reg_id"), F.col("family").alias("reg_family"), F.col("given").alias("reg_given")
    )


def _needs_fill() -> F.Column:
    return is_well_formed_orcid("Object") & (F.col("Family").isNull() | F.col("Given").isNull())


def backfill(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill null ``Family``/``Given`` of incomplete ORCIDs from the registry.

    Only rows that lack a name and carry a well-formed ORCID take a registry
    answer (the join condition says so); every other row passes through
    untouched.  A row lacking a name is exactly what lists its ORCID as
    incomplete, so this equals filling the rows of incomplete ORCIDs.  Callers
    pass reduced rows (distinct triples, or the claims of chosen people), so
    the join sees few rows.  Other columns of ``rows`` are kept.
    """
    cols = rows.columns
    reg = _registry_names(registry)
    filled = rows.join(reg, (rows["Object"] == reg["reg_id"]) & _needs_fill(), "left")
    return filled.select(
        *[
            F.coalesce(F.col("Family"), F.col("reg_family")).alias("Family")
            if c == "Family"
            else F.coalesce(F.col("Given"), F.col("reg_given")).alias("Given")
            if c == "Given"
            else F.col(c)
            for c in cols
        ]
    )


def backfill_profile_names(named: DataFrame, registry: DataFrame) -> DataFrame:
    """Before and after names of each distinct triple of an incomplete ORCID."""
    triples = named.select("Object", "Family", "Given").distinct()
    todo = triples.join(incomplete_orcids(named), "Object", "left_semi")
    reg = _registry_names(registry)
    return todo.join(reg, todo["Object"] == reg["reg_id"], "left").select(
        "Object",
        F.col("Family").alias("family_before"),
        F.col("Given").alias("given_before"),
        F.coalesce("Family", "reg_family").alias("Family"),
        F.coalesce("Given", "reg_given").alias("Given"),
    )


def build_profile_table(named: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct ``(Object, Family, Given)`` of named claims after backfill.

    Duplicates are removed before the registry lookup (so it joins one row
    per distinct triple) and again after it, since filling can make two
    triples equal.
    """
    triples = named.select("Object", "Family", "Given").distinct()
    return backfill(triples, registry).distinct()


def published_names(profiles: DataFrame, registry: DataFrame) -> DataFrame:
    """Published ``(Object, Family, Given)`` of every id a verified claim can cite.

    A verified claim's person is a profile key (ORCID, else Wikidata id), and
    the names the profile table publishes for it -- the named-claim lookup of
    that id, then the registry backfill -- depend on the id alone.  So they
    are computed once from the profiles and the registry, without the claims;
    the profile table is this table restricted to ids holding a verified
    claim.
    """
    ids = profiles.select(F.coalesce("ORCID", "wikidata").alias("Object")).filter(F.col("Object").isNotNull()).distinct()
    named = name_claims(ids.withColumn("Subject", F.lit(None).cast("bigint")), profiles)
    return build_profile_table(named, registry)


def profile_table_from_names(names: DataFrame, verified: DataFrame) -> DataFrame:
    """The profile table: published names of the people holding a verified claim."""
    return names.join(verified.select("Object").distinct(), "Object", "left_semi")


def top_families(named: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` family names with most named claims after backfill.

    Claims are counted per triple first, the much smaller triple table is
    backfilled, then the counts are summed per family.
    """
    per_triple = named.groupBy("Object", "Family", "Given").agg(F.count(F.lit(1)).alias("n"))
    filled = backfill(per_triple, registry)
    fam = (
        filled.filter(F.col("Family").isNotNull())
        .groupBy("Family")
        .agg(F.sum("n").alias("claims"))
    )
    w = Window.orderBy(F.desc("claims"), F.asc("Family"))
    top = fam.orderBy(F.desc("claims"), F.asc("Family")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Family", "claims")


CLAIM_PARTS = 64


def claims_of_profiles(named: DataFrame, registry: DataFrame, people: DataFrame, limit: int = 20) -> DataFrame:
    """Up to ``limit`` backfilled named claims per chosen person.

    ``people`` holds the chosen ids in column ``Object``.  Claims are reduced
    to the chosen people before the registry lookup, and the per-person limit
    is applied to parts of each person's claims first, so that a person with
    very many claims is spread over many tasks.
    """
    chosen = people.select("Object").filter(F.col("Object").isNotNull()).distinct()
    rows = backfill(named.join(chosen, "Object", "left_semi"), registry)
    order = [F.asc("Subject"), F.asc_nulls_first("Family"), F.asc_nulls_first("Given")]
    part = F.pmod(F.xxhash64("Subject"), F.lit(CLAIM_PARTS))
    rows = rows.withColumn("_part", part)
    in_part = Window.partitionBy("Object", "_part").orderBy(*order)
    rows = rows.withColumn("_n", F.row_number().over(in_part)).filter(F.col("_n") <= limit)
    w = Window.partitionBy("Object").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= limit).select("Object", "rank", "Subject", "Family", "Given")


# --- DuckDB statements of the results, over the input tables ---------------


NAME_CLAIMS_SQL = f"WITH {_q.NAMED_CTE}\nSELECT * FROM named"

INCOMPLETE_ORCIDS_SQL = f"""WITH {_q.NAMED_CTE}
SELECT DISTINCT Object FROM named
WHERE regexp_matches(Object, '{_q.ORCID_RE}') AND (Family IS NULL OR Given IS NULL)"""

PARSE_PERSON_REGISTRY_SQL = f"""WITH {_q.REGISTRY_CTE}
SELECT r.reg_id AS id, r.reg_family AS family, r.reg_given AS given,
       COALESCE(json_valid(p.payload) AND try(json_type(try(json(p.payload)))) = 'OBJECT', false) AS parsed
FROM reg r JOIN person_registry p ON p.id = r.reg_id"""

BACKFILL_PROFILE_NAMES_SQL = f"""WITH {_q.BACKFILLED_CTE},
t AS (SELECT DISTINCT n.Object, n.Family, n.Given FROM named n JOIN incomplete i ON i.Object = n.Object)
SELECT t.Object, t.Family AS family_before, t.Given AS given_before,
       COALESCE(t.Family, r.reg_family) AS Family, COALESCE(t.Given, r.reg_given) AS Given
FROM t LEFT JOIN reg r ON r.reg_id = t.Object"""

BUILD_PROFILE_TABLE_SQL = f"WITH {_q.PROFILE_TABLE_CTE}\nSELECT * FROM ptab"

TOP_FAMILIES_SQL = f"""WITH {_q.BACKFILLED_CTE},
f AS (SELECT Family, count(*) AS claims FROM filled WHERE Family IS NOT NULL GROUP BY Family)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, Family ASC) AS INTEGER) AS rank, Family, claims
FROM f ORDER BY claims DESC, Family ASC LIMIT 20"""

CLAIMS_OF_PROFILES_SQL = f"""WITH {_q.BACKFILLED_CTE},
people AS (SELECT DISTINCT profile AS Object FROM trip_assignments WHERE profile IS NOT NULL),
r AS (SELECT f.Object, f.Subject, f.Family, f.Given,
             row_number() OVER (PARTITION BY f.Object ORDER BY f.Subject, f.Family NULLS FIRST, f.Given NULLS FIRST) AS rn
      FROM filled f JOIN people USING (Object))
SELECT Object, CAST(rn AS INTEGER) AS rank, Subject, Family, Given FROM r WHERE rn <= 20"""
