"""Helpers the corpus operators share: stored stages, bounded samples, common words."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectorlink.session import scratch_dir

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are with as be this have from or by not but at an",
    "fr": "le la les de des du et en un une est que qui dans pour pas sur au aux ce il elle avec son",
    "de": "der die das und in den von zu mit ist des im nicht ein eine als auch auf für dem es sich er",
    "es": "el la los las de del y en un una que es por con no se su para al lo como más pero sus",
}


def common_words() -> list[str]:
    return sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def one_of(words: list[str]) -> str:
    """Regular expression for any of ``words``, tried by first letter."""
    letters = sorted({w[0] for w in words})
    return "(?:" + "|".join(
        f"{re.escape(c)}(?:{'|'.join(re.escape(w[1:]) for w in sorted(words, key=len, reverse=True) if w[0] == c)})" for c in letters
    ) + ")"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor repeats only the step
    it was running, and a result used twice is computed once.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most: int = 2_000_000, array: str | None = None) -> DataFrame:
    """A stored table, marked to be sent to every executor if it is small enough.

    Its rows must be short; with an ``array`` column of any length, the members of all arrays are counted instead.
    """
    size = F.count(F.lit(1)) if array is None else F.sum(F.size(array))
    return F.broadcast(df) if (df.agg(size).first()[0] or 0) <= most else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    mapped = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # lower() is much faster, and the same for texts without other letters
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mapped)


def labelled_sample(df: DataFrame, label: str, per_label: int, *identity: str) -> DataFrame:
    """About ``per_label`` rows of each label, at most twice that many in all.

    Rows are chosen by a hash of their ``identity`` columns, so every run draws
    the same rows.  Labels are assumed to be few (languages, classes).
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return df.limit(0)
    share = F.pmod(F.xxhash64(*identity), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (share < min(1.0, per_label / n)))
    return df.filter(keep).limit(2 * per_label * len(counts))
