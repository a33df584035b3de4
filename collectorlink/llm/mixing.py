"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words: its share by weight of all words, at most
``max_epochs`` times its own size, the excess going to the other sources.  A
source first gives all its documents as often as the budget holds them whole;
the rest is filled with documents in the order of their Efraimidis-Spirakis
keys (exponential variables scaled by quality weight), up to the document on
the boundary, of which only the words still missing are taken.

No source is sorted as a whole.  Word counts per slice of the key range find
the slice that holds the boundary, and only that slice is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectorlink.llm.common import stored

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plausibility(text: Column, size: Column) -> Column:
    """Quality weight from the mean word length: 1 for ordinary prose, else 0.5."""
    return F.when((F.char_length(text) / F.nullif(size, F.lit(0))).between(3, 10), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``target`` words per row of ``(source, source_size)``, together all words.

    Sources take the ``weights`` in turn, in code point order with null last.
    All sources below their ceiling get the same number of words per weight:
    with the sources sorted by ceiling per weight, it is the largest quotient
    of the words not yet given and the weights not yet served.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("ceiling"),
    )
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(later))
    per_weight = F.max("level").over(everything)
    return level.select("source", "source_size", F.least("ceiling", per_weight * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    identity: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 11,
) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``taken`` (all in words).

    ``taken`` counts repeats: ``floor(taken / size)`` whole copies and the
    first ``taken % size`` words once more.  Every row is returned, also those
    the mix leaves out (``taken`` 0).  Null or blank texts have size 0; equal
    rows share what their key is given.  Columns of ``docs`` that carry one of
    the added names are replaced.
    """
    size = word_count(F.col(text))
    chance = (F.pmod(F.xxhash64(F.col(identity), F.col(text), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    added = {"size": size, "_key": -F.log(chance) / plausibility(F.col(text), size)}
    kept = [c for c in docs.columns if c.lower() not in ("source_size", "target", "taken", "size", "_key")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], *[v.alias(k) for k, v in added.items()])

    compact = stored(rows.select(F.col(source).alias("source"), "size", "_key"), "mixing-sizes")
    sliced = compact.withColumn("slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES))
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        targets.withColumn("epochs", epochs).withColumn(
            "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
        ),
        "mixing-targets",
    )

    def boundary(counted: DataFrame, order: str, budget: str, names: list[str]) -> DataFrame:
        """Per source, the ``order`` value at which its words reach ``budget``, and the words left for it."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        given = counted.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        reached = (F.col("before") < F.col(budget)) & (F.col(budget) <= F.col("before") + F.col("words"))
        return given.filter(reached).select("source", order, (F.col(budget) - F.col("before")).alias("left"), "words").toDF(*names)

    def same_source(left: DataFrame, right: DataFrame, how: str, *also: Column) -> DataFrame:
        condition = F.col("l.source").eqNullSafe(F.col("r.source"))
        for c in also:
            condition = condition & c
        extra = [F.col(f"r.{c}") for c in right.columns if c not in left.columns]
        return left.alias("l").join(right.alias("r"), condition, how).select("l.*", *extra)

    cut = boundary(same_source(slices, plan, "inner"), "slice", "rest", ["source", "slice", "left", "slice_words"])
    cut = stored(cut.select("source", "slice", "left"), "mixing-slices")
    inside = same_source(sliced, cut, "inner", F.col("l.slice") == F.col("r.slice"))
    keys = inside.groupBy("source", "_key", "left").agg(F.sum("size").alias("words"))
    last = boundary(keys, "_key", "left", ["source", "cut_key", "cut_left", "cut_words"])
    full_plan = stored(same_source(plan, last, "left"), "mixing-plan")

    joined = rows.alias("d").join(full_plan.alias("p"), F.col(f"d.`{source}`").eqNullSafe(F.col("p.source")))
    once_more = (
        F.when(F.col("_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("_key") == F.col("cut_key"), F.floor(F.col("cut_left") * F.col("size") / F.col("cut_words")))
        .otherwise(0)
    )
    taken = (F.col("size") * F.col("epochs") + once_more).cast("long")
    return joined.select(*[F.col(f"d.`{c}`") for c in kept], "size", "p.source_size", "p.target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, identity: str = "doc_id", text: str = "text", source: str = "source", **options: object) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, with its number in ``copy``.

    The last copy of the document on a source's boundary holds only the words
    that were still missing.  Options are those of ``mix_sources``.
    """
    taken = mix_sources(docs, identity=identity, text=text, source=source, **options).filter("taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = taken.withColumn("copy", F.explode(copies))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), words.cast("string"), F.lit("}+"))
    part = F.when(words < F.col("size"), F.regexp_substr(F.col(text), first_words)).otherwise(F.col(text))
    return rows.withColumn(text, part).drop("size", "source_size", "target", "taken")
