"""Column expressions used by the operators; all run inside the JVM."""

from collectorlink.functions.ids import repair_id, trim_ws
from collectorlink.functions.iri import (
    PREDICATE_PREFIX,
    SUBJECT_PREFIX,
    is_well_formed_orcid,
    strip_object,
    strip_predicate,
    strip_subject,
)
from collectorlink.functions.names import name_tokens, names_agree

__all__ = [
    "PREDICATE_PREFIX",
    "SUBJECT_PREFIX",
    "is_well_formed_orcid",
    "name_tokens",
    "names_agree",
    "repair_id",
    "strip_object",
    "strip_predicate",
    "strip_subject",
    "trim_ws",
]
