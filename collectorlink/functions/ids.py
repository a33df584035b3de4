"""Identifier repair.

Upstream tools write integer ids as floating-point text (``191.0``), pad them
with white space, and sometimes leave junk.  ``repair_id`` turns such text
into a nullable ``bigint``: text that reads as a whole number becomes that
number, anything else becomes null.  Going through ``decimal`` keeps ids
above 2^53 exact and accepts exponent forms such as ``1e3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SIMPLE_ID = r"^-?[0-9]{1,18}(?:\.0)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim Unicode white space (tabs and no-break spaces too) from both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def repair_id(c: str | Column) -> Column:
    """Text reading as a whole number -> that ``bigint``; anything else -> null.

    Nearly all ids are plain digits with or without ``.0``, which need no decimals.
    """
    given = _col(c).cast("string")
    simple = F.substring_index(given, ".", 1).try_cast("bigint")
    return F.when(given.rlike(SIMPLE_ID), simple).otherwise(_repair_any(c))


def _repair_any(c: str | Column) -> Column:
    """``repair_id`` for every form of text."""
    text = trim_ws(c)
    dec = text.try_cast("decimal(38,18)")
    # the cast rounds, so digits after the point and small exponents are judged on the text
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*[1-9])", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]\+?([0-9]+)\z", 1).try_cast("int"), F.lit(0))
    plain = text.rlike(r"^[0-9+.eE-]+\z") & ((decimals <= exponent) | text.rlike("[eE]-"))
    shrunk = text.rlike("[eE]-") & (text.try_cast("double") != dec.cast("double"))
    whole = plain & ~shrunk & (dec == F.floor(dec))
    return F.when(whole, F.floor(dec).try_cast("bigint"))
