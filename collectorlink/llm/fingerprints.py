"""Document fingerprints from spot signatures.

Every common word (``the``, ``de``, ``und``) is an anchor, and so is the start of
each line, for texts that hardly have any; the next content
words after it, passing over further common words, form the chain that is its
signature.  Running prose is full of anchors while menus and tables have few,
so the set of signatures stands for the prose of a page.  Two sets are compared
by their Jaccard likeness; the lengths of the sets decide first whether a pair
can reach the likeness of interest at all.

A search keeps the sets by classes of length, and compares a set only with those
of its own and the neighbouring classes that share one of its rarest signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectorlink.llm.common import common_words, one_of, stored

CHAIN = 2  # content words in a signature
PASSED = 8  # common words passed over before each; in a longer run only the last anchors have a chain
LINE = "^"  # stands for the start of a line; texts lose their own
_COMMON = one_of([LINE, *common_words()]) + " "
SIGNATURE = rf"(?<= )(?=({_COMMON}(?:(?:{_COMMON}| ){{0,{PASSED}}}+[^ ]++ ){{{CHAIN}}}))"
BETWEEN = rf"(?<= )(?:{_COMMON}| )+"


def signatures(text: Column) -> Column:
    """Sorted distinct signature hashes of a whole text.

    A text without any signature (empty, very short or without common words)
    has the hash of the text itself, so that only equal ones agree; null counts
    as empty.
    """
    whole = F.coalesce(text, F.lit(""))
    spaced = F.regexp_replace(F.lower(whole), r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    spaced = F.concat(F.lit(f" {LINE} "), F.replace(spaced, F.lit("\n"), F.lit(f" {LINE} ")), F.lit(" "))
    chains = F.regexp_extract_all(spaced, F.lit(SIGNATURE), F.lit(1))
    hashed = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.regexp_replace(c, BETWEEN, "")))))
    # the lambda variable holds the set, so that it is found once
    return F.transform(F.array(hashed), lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(F.hash(whole))))[0]


def fingerprint(found: Column) -> Column:
    """The signature set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def length_class(found: Column, least: float) -> Column:
    """Class of the set's length; sets two or more classes apart can't reach ``least``."""
    # the margin keeps rounding errors from putting exact powers a class too low
    return F.floor(F.log(F.size(found).cast("double")) / math.log(1 / least) + 1e-9)


def likeness(left: Column, right: Column, least: float = 0.05) -> Column:
    """Jaccard likeness of two signature sets, 0 to 1; 0 for pairs that lengths keep below ``least``."""
    comparable = F.abs(length_class(left, least) - length_class(right, least)) <= 1
    shared = F.size(F.array_intersect(left, right))
    return F.when(comparable, shared / (F.size(left) + F.size(right) - shared)).otherwise(0.0)


def _deciding(sets: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """``sets`` by each of their rarest signatures: so many that any set as like as ``least`` shares one of them."""
    each = sets.select("set_id", F.explode("found").alias("signature")).join(frequency, "signature")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("count", "signature"))), lambda s: s.signature)
    by_rarity = each.groupBy("set_id").agg(ordered.alias("ordered"))
    # the margin keeps a rounding error from shortening the list
    most = F.size("ordered") - F.ceil(F.size("ordered") * least - 1e-9).cast("int") + 1
    return by_rarity.select("set_id", F.explode(F.slice("ordered", 1, most)).alias("signature")).join(sets, "set_id")


def similar_documents(queries: DataFrame, docs: DataFrame, least: float = 0.8, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """``(query_id, doc_id, likeness)``: for each of the ``queries``, all documents at least as like as ``least`` (above 0).

    Both tables have an ``identity`` and a ``text``.  A document that is also a
    query finds itself.  Documents with equal signatures are compared as one and
    listed each; repeated rows count once.  Null texts count as empty ones, which
    find each other.
    """
    def sets_of(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        signed = rows.select(F.col(identity).alias(name), signatures(F.col(text)).alias("found")).distinct()
        signed = stored(signed.withColumn("set_id", F.sha2(fingerprint(F.col("found")), 256)), "signatures")
        sets = signed.select("set_id", "found").dropDuplicates(["set_id"])
        return signed.select(name, "set_id"), sets.withColumn("class", length_class(F.col("found"), least))

    asked, asked_sets = sets_of(queries, "query_id")
    held, held_sets = sets_of(docs, "doc_id")
    every = asked_sets.unionByName(held_sets).select(F.explode("found").alias("signature"))
    frequency = stored(every.groupBy("signature").count(), "signature-frequencies")
    near = F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.col("class") + d))
    left = _deciding(asked_sets, frequency, least).select(F.col("set_id").alias("asked"), "signature", F.col("found").alias("own"), near.alias("class"))
    pairs = left.join(_deciding(held_sets, frequency, least), ["class", "signature"])
    alike = pairs.withColumn("likeness", likeness(F.col("own"), F.col("found"), least)).filter(F.col("likeness") >= least)
    alike = alike.select("asked", "set_id", "likeness").distinct()
    found = asked.withColumnRenamed("set_id", "asked").join(alike, "asked").join(held, "set_id")
    return found.select("query_id", "doc_id", "likeness")
