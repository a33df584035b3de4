"""Surname agreement between a specimen's collector and a claimed person.

Two names agree when, after trimming Unicode white space and lower-casing,
their tokens -- split on runs of hyphens or white space -- share at least one
token.  Accents and punctuation are not folded, particles count (``van``)
and an empty token counts too.  A null on either side never agrees.  The
rule is symmetric but not transitive, so it is applied as a filter after an
id join, never as a grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from collectorlink.functions.ids import trim_ws

# Token separators: a run of hyphens or Unicode white space.
_SPLIT = r"(?U)[-\s]+"


def name_tokens(c: str | Column) -> Column:
    """Array of lower-cased tokens of a trimmed name (null stays null)."""
    return F.split(F.lower(trim_ws(c)), _SPLIT, -1)


def names_agree(a: str | Column, b: str | Column) -> Column:
    """True when both names are present and share a token, else false."""
    a_col = F.col(a) if isinstance(a, str) else a
    b_col = F.col(b) if isinstance(b, str) else b
    both = a_col.isNotNull() & b_col.isNotNull()
    return F.coalesce(both & F.arrays_overlap(name_tokens(a_col), name_tokens(b_col)), F.lit(False))
