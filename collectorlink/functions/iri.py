"""IRI prefixes of the public claim dump and person-id classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes removed from claim fields (one leading occurrence each).
SUBJECT_PREFIX = "https://gbif.org/occurrence/"
PREDICATE_PREFIX = "http://rs.tdwg.org/dwc/iri/"
OBJECT_PREFIXES = ("https://orcid.org/", "http://www.wikidata.org/entity/")

# Link targets used in reports.
OCCURRENCE_URL = "https://gbif.org/occurrence/"
PERSON_URL = "https://bionomia.net/"
DOI_URL = "https://doi.org/"

# A well-formed ORCID: four hyphen-separated groups of four of 0-9 or X.
ORCID_PATTERN = r"^[0-9X]{4}-[0-9X]{4}-[0-9X]{4}-[0-9X]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_prefix(c: str | Column, *prefixes: str) -> Column:
    """Remove the first matching leading prefix, if any; other text stays."""
    col = _col(c)
    out = col
    for p in reversed(prefixes):
        out = F.when(col.startswith(p), F.substring(col, len(p) + 1, 1 << 30)).otherwise(out)
    return out


def strip_subject(c: str | Column = "Subject") -> Column:
    return strip_prefix(c, SUBJECT_PREFIX)


def strip_predicate(c: str | Column = "Predicate") -> Column:
    return strip_prefix(c, PREDICATE_PREFIX)


def strip_object(c: str | Column = "Object") -> Column:
    return strip_prefix(c, *OBJECT_PREFIXES)


def is_wikidata_id(c: str | Column) -> Column:
    """Wikidata ids start with an upper-case Q."""
    return _col(c).startswith("Q")


def is_well_formed_orcid(c: str | Column) -> Column:
    return F.coalesce(_col(c).rlike(ORCID_PATTERN), F.lit(False))
