"""People behind the claims: one person for all ids that profiles connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.functions import names_agree
from collectorlink.operators.attribution import sole_claims
from collectorlink.operators.claims import role_claims
from collectorlink.operators.components import connected_components


def people_of_ids(profiles: DataFrame) -> DataFrame:
    """``(id, person)`` for every id in a profile.

    The two ids of a profile belong to one person, and so do profiles that share
    an id, in chains of any length.  A person goes by their smallest id.
    """
    ids = profiles.select(F.coalesce("ORCID", "wikidata").alias("a"), F.coalesce("wikidata", "ORCID").alias("b"))
    return connected_components(ids).select(F.col("node").alias("id"), F.col("component").alias("person"))


def resolve_claimed_people(claims: DataFrame, occurrences: DataFrame, profiles: DataFrame, verified: DataFrame) -> DataFrame:
    """Per specimen, the distinct ``people`` it is claimed for, and the ``person`` if there is only one.

    A claim counts when any surname of the specimen agrees with any family name of
    the person.  ``published`` is the person whom the claim rows by themselves
    give the specimen (see ``sole_claims``), for comparison.
    """
    people = people_of_ids(profiles)
    families = profiles.select(F.coalesce("ORCID", "wikidata").alias("id"), "Family").filter("Family IS NOT NULL")
    families = families.join(people, "id").select("person", "Family").distinct()
    claimed = role_claims(claims).join(people, F.col("Object") == F.col("id")).select("Subject", "person").distinct()
    surnames = occurrences.select(F.col("gbifid").alias("Subject"), F.col("recordedby_first_familyname").alias("surname"))
    surnames = surnames.filter("Subject IS NOT NULL AND surname IS NOT NULL").distinct()
    agreed = claimed.join(families, "person").join(surnames, "Subject").filter(names_agree("surname", "Family"))
    each = agreed.groupBy("Subject").agg(F.array_sort(F.collect_set("person")).alias("people"))
    return each.join(sole_claims(verified), F.col("Subject") == F.col("_subject"), "left").select(
        "Subject",
        "people",
        F.when(F.size("people") == 1, F.col("people")[0]).alias("person"),
        F.col("bionomia_profile_id").alias("published"),
    )


RESOLVE_CLAIMED_PEOPLE_SQL = f"""WITH RECURSIVE {_q.VERIFIED_CTE},
ids AS (SELECT COALESCE(ORCID, wikidata) AS a, COALESCE(wikidata, ORCID) AS b, Family FROM profiles),
link AS (SELECT DISTINCT a, b FROM ids UNION SELECT DISTINCT b, a FROM ids),
reach AS (SELECT a AS id, a AS other FROM link UNION SELECT r.id, l.b FROM reach r JOIN link l ON l.a = r.other),
who AS (SELECT id, min(other) AS person FROM reach GROUP BY id),
fam AS (SELECT DISTINCT person, Family FROM ids JOIN who ON who.id = ids.a),
sole AS (SELECT Subject, min(Object) AS obj FROM vc GROUP BY Subject HAVING count(*) = 1),
res AS (
  SELECT rc.Subject, {_q.sorted_set_sql('who.person')} AS people
  FROM rc JOIN who ON who.id = rc.Object JOIN fam ON fam.person = who.person JOIN occurrences o ON o.gbifid = rc.Subject
  WHERE {_q.agree_sql('o.recordedby_first_familyname', 'fam.Family')} GROUP BY rc.Subject)
SELECT res.Subject, people, CASE WHEN len(people) = 1 THEN people[1] END AS person, sole.obj AS published
FROM res LEFT JOIN sole USING (Subject)"""
