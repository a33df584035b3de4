"""Shared pieces of the DuckDB SQL that states what several jobs return.

The jobs run on Spark; these SQL texts are independent statements of the
same results over the input tables (registered as views under their names),
used to check the Spark jobs.  Fragments are plain SQL strings.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    """Trim Unicode white space from both ends."""
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def repair_sql(x: str) -> str:
    """Text reading as a whole number -> BIGINT, else NULL."""
    d = f"TRY_CAST({trim_sql(x)} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST(floor({d}) AS BIGINT) END)"


def tokens_sql(x: str) -> str:
    return rf"string_split_regex(lower({trim_sql(x)}), '[-\s\p{{Z}}]+')"


def agree_sql(a: str, b: str) -> str:
    return f"(COALESCE({a} IS NOT NULL AND {b} IS NOT NULL AND list_has_any({tokens_sql(a)}, {tokens_sql(b)}), false))"


def strip_sql(x: str, *prefixes: str) -> str:
    out = x
    for p in reversed(prefixes):
        out = f"CASE WHEN starts_with({x}, '{p}') THEN substr({x}, {len(p) + 1}) ELSE {out} END"
    return f"({out})"


SUBJ = strip_sql("Subject", "https://gbif.org/occurrence/")
PRED = strip_sql("Predicate", "http://rs.tdwg.org/dwc/iri/")
OBJ = strip_sql("Object", "https://orcid.org/", "http://www.wikidata.org/entity/")
ORCID_RE = "^[0-9X]{4}-[0-9X]{4}-[0-9X]{4}-[0-9X]{4}$"

# Stripped collector claims with a numeric Subject.
RECORDED_CTE = f"""rc AS (
  SELECT {repair_sql(SUBJ)} AS Subject, {PRED} AS Predicate, {OBJ} AS Object
  FROM claims WHERE contains(Predicate, 'recordedBy'))"""

# Verified claims: claim x occurrence (surname present) x profile, names agreeing.
VERIFIED_CTE = f"""{RECORDED_CTE},
vc AS (
  SELECT rc.Subject, rc.Predicate, rc.Object, true AS family_name_agreement
  FROM rc
  JOIN occurrences o ON o.gbifid = rc.Subject AND o.recordedby_first_familyname IS NOT NULL
  JOIN profiles p ON COALESCE(p.ORCID, p.wikidata) = rc.Object
  WHERE {agree_sql('o.recordedby_first_familyname', 'p.Family')})"""

# Named claims: verified claims with the profile matched on its own id column.
NAMED_CTE = f"""{VERIFIED_CTE},
named AS (
  SELECT vc.Subject, vc.Object, p.Family, p.Given
  FROM vc LEFT JOIN profiles p
    ON (starts_with(vc.Object, 'Q') AND p.wikidata = vc.Object)
    OR (NOT starts_with(vc.Object, 'Q') AND p.ORCID = vc.Object))"""


def _reg_string(path: str) -> str:
    return (
        f"(CASE WHEN json_valid(payload) AND try(json_type(try(json(payload)), '{path}')) = 'VARCHAR' "
        f"THEN try(json_extract_string(try(json(payload)), '{path}')) END)"
    )


REGISTRY_CTE = f"""reg AS (
  SELECT id AS reg_id, {_reg_string('$.name."family-name".value')} AS reg_family,
         {_reg_string('$.name."given-names".value')} AS reg_given
  FROM person_registry)"""

# Named claims after registry backfill, one row per named claim row.
BACKFILLED_CTE = f"""{NAMED_CTE},
{REGISTRY_CTE},
incomplete AS (
  SELECT DISTINCT Object FROM named
  WHERE regexp_matches(Object, '{ORCID_RE}') AND (Family IS NULL OR Given IS NULL)),
filled AS (
  SELECT n.Subject, n.Object,
         CASE WHEN i.Object IS NOT NULL THEN COALESCE(n.Family, r.reg_family) ELSE n.Family END AS Family,
         CASE WHEN i.Object IS NOT NULL THEN COALESCE(n.Given, r.reg_given) ELSE n.Given END AS Given
  FROM named n LEFT JOIN incomplete i ON i.Object = n.Object
  LEFT JOIN reg r ON r.reg_id = n.Object AND i.Object IS NOT NULL)"""

PROFILE_TABLE_CTE = f"""{BACKFILLED_CTE},
ptab AS (SELECT DISTINCT Object, Family, Given FROM filled)"""

EVIDENCE_CTE = f"""{PROFILE_TABLE_CTE},
ev AS (
  SELECT {repair_sql('o.cluster_stage1_id')} AS cluster_stage1_id, o.gbifid,
         o.recordedby_first_familyname AS surname, vc.Object, pt.Family, pt.Given
  FROM vc JOIN occurrences o ON o.gbifid = vc.Subject
  LEFT JOIN ptab pt ON pt.Object = vc.Object
  WHERE o.recordedby_first_familyname IS NOT NULL
    AND {repair_sql('o.cluster_stage1_id')} IS NOT NULL AND {repair_sql('o.cluster_stage1_id')} <> -1)"""

CONSENSUS_CTE = f"""{EVIDENCE_CTE},
tv AS (
  SELECT cluster_stage1_id, min(Object) AS omin, max(Object) AS omax, min(surname) AS smin,
         max(surname) AS smax, min(Family) AS Family, min(Given) AS Given
  FROM ev GROUP BY cluster_stage1_id),
cons AS (
  SELECT cluster_stage1_id, omin AS Object, Family, Given, smin AS recordedby_first_familyname
  FROM tv WHERE omin = omax AND smin = smax AND {agree_sql('smin', 'Family')})"""


def occ_typed_cols(alias: str = "o") -> str:
    """Occurrence columns in order with the trip id repaired."""
    from collectorlink.schemas import OCCURRENCE_COLUMNS

    return ", ".join(
        f"{repair_sql(alias + '.cluster_stage1_id')} AS cluster_stage1_id" if n == "cluster_stage1_id" else f"{alias}.{n}"
        for n, _ in OCCURRENCE_COLUMNS
    )


def sorted_set_sql(x: str) -> str:
    """Distinct non-null values sorted by code point; an empty list when none."""
    return f"COALESCE(list_sort(list_distinct(list({x}) FILTER (WHERE {x} IS NOT NULL))), [])"
