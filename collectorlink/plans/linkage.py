"""The linkage graph over one set of inputs.

``Linkage`` builds each stage lazily from the input DataFrames and reuses it
for every later stage, so a job asks for what it needs (``trip_consensus``,
``profile_table``...) and Catalyst plans the whole graph at once.  Stages read
by several consumers share one lazily built DataFrame; a job that runs many
actions over them can ``persist`` the stages it reuses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.operators import attribution, claims, profiles
from collectorlink.operators.curation import NEW_CLAIMS_FOR_TRIPS_SQL
from collectorlink.operators.claims import RECORDED_BY, role_claims, scope_claims


class Linkage:
    """Stages of the build over ``occurrences``, ``trip_summaries``, ``claims``,
    ``profiles`` and ``person_registry`` DataFrames."""

    def __init__(
        self,
        occurrences: DataFrame,
        claims: DataFrame,
        profiles: DataFrame,
        person_registry: DataFrame | None = None,
        trip_summaries: DataFrame | None = None,
    ):
        self.occurrences = occurrences
        self.claims = claims
        self.profiles = profiles
        self.person_registry = person_registry
        self.trip_summaries = trip_summaries

    @classmethod
    def from_tables(cls, tables) -> "Linkage":
        """Build from a ``sources.tables.Tables`` accessor."""
        return cls(
            occurrences=tables.occurrences,
            claims=tables.claims,
            profiles=tables.profiles,
            person_registry=tables.person_registry,
            trip_summaries=tables.trip_summaries,
        )

    def materialize(self, *stages: str) -> "Linkage":
        """Compute the named stages once and cut their lineage.

        Each stage is written as a reliable checkpoint to the shared
        checkpoint folder, in the order given, so later stages build on the
        written data and a lost executor never recomputes earlier ones.
        """
        for name in stages:
            self.__dict__[name] = getattr(self, name).checkpoint()
        return self

    def with_stage(self, name: str, df: DataFrame) -> "Linkage":
        """Use ``df`` (for example a stage read back from storage) as a stage."""
        self.__dict__[name] = df
        return self

    @cached_property
    def typed_occurrences(self) -> DataFrame:
        return attribution.type_occurrences(self.occurrences)

    @cached_property
    def typed_summaries(self) -> DataFrame:
        return attribution.type_trip_summaries(self.trip_summaries)

    @cached_property
    def verified(self) -> DataFrame:
        return claims.verify_claims(self.claims, self.occurrences, self.profiles)

    @cached_property
    def named(self) -> DataFrame:
        return profiles.name_claims(self.verified, self.profiles)

    @cached_property
    def incomplete(self) -> DataFrame:
        return profiles.incomplete_orcids(self.named)

    @cached_property
    def person_names(self) -> DataFrame:
        return profiles.published_names(self.profiles, self.person_registry)

    @cached_property
    def profile_table(self) -> DataFrame:
        return profiles.profile_table_from_names(self.person_names, self.verified)

    @cached_property
    def evidence(self) -> DataFrame:
        # the names depend only on the person, so the evidence joins the
        # static names table rather than one rebuilt from the verified claims
        return attribution.trip_evidence(self.verified, self.occurrences, self.person_names)

    @cached_property
    def trip_pairs(self) -> DataFrame:
        return attribution.trip_person_pairs(self.verified, self.occurrences)

    @cached_property
    def consensus(self) -> DataFrame:
        # reduced to (trip, person) before the names join; equal to
        # attribution.trip_consensus over the row-level evidence
        return attribution.consensus_from_pairs(self.trip_pairs, self.person_names)

    @cached_property
    def conflicts(self) -> DataFrame:
        return attribution.conflicts_from_pairs(self.trip_pairs, self.person_names)

    @cached_property
    def attributed_occurrences(self) -> DataFrame:
        return attribution.attribute_specimens(self.typed_occurrences, self.verified)

    @cached_property
    def attributed_trips(self) -> DataFrame:
        return attribution.attribute_trips(self.typed_summaries, self.consensus)

    @cached_property
    def multiplicity(self) -> DataFrame:
        return attribution.claim_multiplicity(self.verified)


def preview_claims(lk: Linkage, new_claims: DataFrame) -> DataFrame:
    """Specimens and trips whose person would differ if ``new_claims`` were added to the claims.

    ``new_claims``: ``gbifid, predicate, profile``.  Only these are verified anew;
    the verified claims of today are used in both states.
    """
    lk.materialize("verified")
    added = new_claims.select(
        F.col("gbifid").cast("string").alias("Subject"), F.col("predicate").alias("Predicate"), F.col("profile").alias("Object")
    )
    more = claims.verify_claims(added, lk.occurrences, lk.profiles)
    later = Linkage(lk.occurrences, lk.claims, lk.profiles, lk.person_registry, lk.trip_summaries)
    later.with_stage("verified", lk.verified.unionByName(more)).with_stage("person_names", lk.person_names)

    def people(state: Linkage, person: str) -> DataFrame:
        specimens = attribution.sole_claims(state.verified).select(F.lit("specimen").alias("kind"), F.col("_subject").alias("id"), F.col("bionomia_profile_id").alias(person))
        trips = state.consensus.select(F.lit("trip").alias("kind"), F.col(attribution.CID).alias("id"), F.col("Object").alias(person))
        return specimens.unionByName(trips)

    both = people(lk, "person_before").join(people(later, "person_after"), ["kind", "id"], "full")
    return both.filter(~F.col("person_before").eqNullSafe(F.col("person_after")))


def linkage_summary(lk: Linkage) -> DataFrame:
    """Rows in and out of each stage, and the people and trips mapped.

    Metrics over the same stage are computed together in one aggregate and
    unpivoted into ``(metric, value)`` rows; the stages most metrics share
    are materialised first.
    """
    lk.materialize("verified", "trip_pairs")

    def metrics(df: DataFrame, **named: F.Column) -> DataFrame:
        row = df.agg(*[c.cast("bigint").alias(n) for n, c in named.items()])
        return row.unpivot([], list(named), "metric", "value")

    rows = F.count(F.lit(1))
    rc = role_claims(lk.claims, RECORDED_BY)
    verdicts = attribution.trip_verdicts(lk.trip_pairs, lk.person_names, with_lists=False).withColumn(
        "_cons", attribution.is_consensus()
    )
    parts = [
        metrics(lk.claims, claim_rows=rows),
        metrics(rc, recordedby_claims=rows),
        metrics(scope_claims(rc, lk.occurrences), scoped_claims=rows),
        metrics(lk.verified, verified_claims=rows),
        metrics(lk.profile_table, profiles=rows),
        metrics(lk.incomplete, incomplete_orcids=rows),
        metrics(
            lk.multiplicity,
            single_specimens=F.count_if(F.col("class") == "single"),
            multiple_specimens=F.count_if(F.col("class") == "multiple"),
        ),
        metrics(lk.attributed_occurrences, attributed_occurrences=F.count("bionomia_profile_id")),
        metrics(
            verdicts,
            consensus_trips=F.count_if("_cons"),
            conflict_trips=F.count_if(~F.col("_cons")),
            mapped_profiles=F.count_distinct(F.when(F.col("_cons"), F.col("_omin"))),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PEOPLE_SQL = f"""{_q.CONSENSUS_CTE}
SELECT 'specimen' AS kind, Subject AS id, min(Object) AS person FROM vc GROUP BY Subject HAVING count(*) = 1
UNION ALL SELECT 'trip', cluster_stage1_id, Object FROM cons"""

PREVIEW_CLAIM_UPLOAD_SQL = f"""SELECT kind, id, b.person AS person_before, a.person AS person_after
FROM (WITH {_PEOPLE_SQL}) b FULL JOIN (
  WITH new_claims AS ({NEW_CLAIMS_FOR_TRIPS_SQL}),
  claims AS (SELECT Subject, Predicate, Object FROM main.claims
             UNION ALL SELECT CAST(gbifid AS VARCHAR), predicate, profile FROM new_claims),
  {_PEOPLE_SQL}) a USING (kind, id)
WHERE b.person IS DISTINCT FROM a.person"""

LINKAGE_SUMMARY_SQL = f"""WITH {_q.CONSENSUS_CTE},
sc AS (SELECT * FROM rc WHERE Subject IN (SELECT gbifid FROM occurrences)),
cm AS (SELECT Subject, count(*) AS n FROM vc GROUP BY Subject),
sole AS (SELECT Subject FROM cm WHERE n = 1),
conf AS (SELECT DISTINCT cluster_stage1_id FROM ev WHERE cluster_stage1_id NOT IN (SELECT cluster_stage1_id FROM cons))
SELECT 'claim_rows' AS metric, (SELECT count(*) FROM claims) AS value
UNION ALL SELECT 'recordedby_claims', (SELECT count(*) FROM rc)
UNION ALL SELECT 'scoped_claims', (SELECT count(*) FROM sc)
UNION ALL SELECT 'verified_claims', (SELECT count(*) FROM vc)
UNION ALL SELECT 'profiles', (SELECT count(*) FROM ptab)
UNION ALL SELECT 'incomplete_orcids', (SELECT count(*) FROM incomplete)
UNION ALL SELECT 'single_specimens', (SELECT count(*) FROM cm WHERE n = 1)
UNION ALL SELECT 'multiple_specimens', (SELECT count(*) FROM cm WHERE n > 1)
UNION ALL SELECT 'attributed_occurrences', (SELECT count(*) FROM occurrences o JOIN sole ON sole.Subject = o.gbifid)
UNION ALL SELECT 'consensus_trips', (SELECT count(*) FROM cons)
UNION ALL SELECT 'conflict_trips', (SELECT count(*) FROM conf)
UNION ALL SELECT 'mapped_profiles', (SELECT count(DISTINCT Object) FROM cons)"""
