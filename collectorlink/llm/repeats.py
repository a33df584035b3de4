"""Removal of passages that occur more than once anywhere in a corpus.

A passage is a string of ``LEAST`` bytes that also starts somewhere else.  The
places where such strings may start are found by hashing; suffix arrays then
decide on the bytes themselves.

* Every string of ``LEAST`` bytes is keyed by the smallest hash among the short
  grams inside it.  Equal strings have equal keys, and neighbouring strings
  mostly share theirs, so a text falls into segments of about a hundred starts.
* Keys that occur once hold no repeats.  Where all segments of a key are equal,
  they are repeats as a whole.
* Segments of one key that differ are brought together.  Their suffixes are
  sorted, and a scan over the common prefixes of neighbours with a stack builds
  the tree of prefix intervals.  An interval whose suffixes have different left
  neighbours can't be extended to the left: it is a maximal repeat, and all its
  suffixes are its occurrences.
* A key with very many different segments (the text around a passage that
  thousands of documents quote) is cut into shorter segments with keys of their
  own until few are left under each key, so no group grows with the corpus.
  The cuts are counted from the gram that gave the key, which stands at the same
  place in equal strings, so these get equal keys whatever text is around them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectorlink.llm.common import broadcast_if_small, stored
from collectorlink.llm.hashing import BYTE, mixed, powers

LEAST = 400  # bytes of a repeated string
GRAM = 200  # bytes of the grams that key it
PIECE = 1 << 20  # starts hashed at once
TOGETHER = 1000  # segments of one key that are compared in one group
CELLS = (32, 4, 1)  # most starts in a segment after each cut

_DIVERSE = -1


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams, the running sums they come from, and the factors that free these of their place."""
    back = powers(len(data) + 1, inverse=True)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * powers(len(data)))])
    return mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(data) - GRAM + 1]), sums, back


def segments(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first start, starts, key, hash of its bytes)`` of each segment of a whole text."""
    whole = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    found = []
    for at in range(0, len(whole) - LEAST + 1, PIECE):
        grams, sums, back = _grams(whole[at : at + PIECE + LEAST - 1])
        low, span = grams, 1
        while span < LEAST - GRAM + 1:
            step = min(span, LEAST - GRAM + 1 - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        # a segment ends where its smallest gram does, also if an equal one follows: it never holds a repeat of its own
        ends = (low[1:] != low[:-1]) | (grams[: len(low) - 1] == low[:-1])
        start = np.concatenate([[0], np.flatnonzero(ends) + 1])
        n = np.diff(np.append(start, len(low)))
        content = mixed((sums[start + n + LEAST - 1] - sums[start]) * back[start] + n.astype(np.uint64))
        found.append((start + at, n, low[start].view(np.int64), content.view(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(c) for c in zip(*found))


def _common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, or 0 below ``LEAST``."""
    low, high = LEAST, min(len(a), len(b))
    if a[:low] != b[:low]:
        return 0
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def maximal_repeats(texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """``(group, text, start, length)`` of every occurrence of the maximal repeats in ``texts``.

    An occurrence is listed under the longest of its repeats; it is one of the
    occurrences of the shorter repeats around that, too.  What stands before
    the start of a text is unknown and counts as different.
    """
    where = [(t, i) for t, text in enumerate(texts) for i in range(len(text) - LEAST + 1)]
    suffixes = [texts[t][i:] for t, i in where]
    order = sorted(range(len(where)), key=suffixes.__getitem__)
    group, open_ = 0, [[0, None, []]]  # common prefix, left neighbour, suffixes not yet in a group

    def joined(left: int | None, right: int | None) -> int | None:
        return left if left == right or right is None else right if left is None else _DIVERSE

    for rank, suffix in enumerate(order):
        t, i = where[suffix]
        left = texts[t][i - 1] if i else _DIVERSE
        following = _common_prefix(suffixes[suffix], suffixes[order[rank + 1]]) if rank + 1 < len(order) else 0
        if following > open_[-1][0]:
            open_.append([following, left, [suffix]])
            continue
        if open_[-1][0]:
            open_[-1][1] = joined(open_[-1][1], left)
            open_[-1][2].append(suffix)
        while open_[-1][0] > following:
            length, neighbour, members = open_.pop()
            if neighbour == _DIVERSE:
                group += 1
                for m in members:
                    yield (group, *where[m], length)
                members = []
            if following > open_[-1][0]:
                open_.append([following, neighbour, members])
            elif open_[-1][0]:
                open_[-1][1] = joined(open_[-1][1], neighbour)
                open_[-1][2].extend(members)


def _cut(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Segments cut into cells of ``size`` starts, each keyed by the bytes that all strings of the full cell share.

    Cells are counted by the distance from a start to the smallest gram.  A
    segment that has only some starts of a cell still holds all its shared bytes.
    """
    for rows in batches:
        out = []
        for r in rows.itertuples(index=False):
            last = len(r.piece) - LEAST
            gram = int(_grams(np.frombuffer(r.piece, np.uint8, LEAST))[0].argmin())
            for near in range((gram - last) // size * size, gram + 1, size):
                far = near + size - 1
                start, end = max(gram - far, 0), min(gram - near, last)
                shared = r.piece[gram - near : gram - far + LEAST]
                key = int.from_bytes(hashlib.blake2b(shared, digest_size=8, salt=size.to_bytes(2, "big")).digest(), "big", signed=True)
                out.append((r.origin, r.variant, r.offset + start, key, r.copies, r.piece[start : end + LEAST]))
        yield pd.DataFrame(out, columns=["origin", "variant", "offset", "key", "copies", "piece"])


_PIECES = "origin long, variant long, offset int, key long, copies long, piece binary"
_RANGES = "origin long, variant long, first int, last int"


def _compared(pieces: DataFrame) -> DataFrame:
    """Byte ranges of the segments that maximal repeats cover."""

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "origin", "variant", "offset"])
        out = set()
        for _, same in rows.groupby("key", sort=False):
            origin, variant, offset = (same[c].to_numpy() for c in ("origin", "variant", "offset"))
            for _, t, start, length in maximal_repeats([bytes(p) for p in same["piece"]]):
                out.add((origin[t], variant[t], offset[t] + start, offset[t] + start + length))
        return pd.DataFrame(sorted(out), columns=["origin", "variant", "first", "last"])

    groups = max(1, pieces.count() // 300)
    return pieces.groupBy(F.pmod("key", F.lit(groups)).alias("part")).applyInPandas(one, _RANGES)


def repeated_ranges(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_key, first, last)``: the runs of bytes of each row that repeated strings cover.

    ``docs`` has a ``doc_key`` column; rows with equal keys must have equal texts.
    """
    rows = docs.select("doc_key", F.col(text).alias("text"))

    def segmented(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [segments(t) for t in batch["text"]]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
            ids = np.repeat(batch["doc_key"].to_numpy(), [len(p[0]) for p in parts])
            yield pd.DataFrame(dict(zip(("doc_key", "start", "n", "key", "variant"), (ids, *columns))))

    every = stored(rows.mapInPandas(segmented, "doc_key long, start int, n int, key long, variant long"), "repeats-segments")
    keys = stored(every.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1").select("key"), "repeats-keys")
    shared = stored(every.join(keys, "key"), "repeats-shared")
    variants = shared.groupBy("key", "variant").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_key", "start", "n")).alias("at")
    )
    kinds = shared.groupBy("key").agg((F.min("variant") != F.max("variant")).alias("differ"))
    variants = stored(variants.join(kinds, "key"), "repeats-variants")
    whole = variants.filter("copies > 1").select(
        F.col("key").alias("origin"), "variant", F.lit(0).alias("first"), (F.col("at.n") + LEAST - 1).alias("last")
    )

    wanted = variants.filter("differ").groupBy(F.col("at.doc_key").alias("doc_key")).agg(
        F.collect_list(F.struct("key", "variant", "copies", "at.start", "at.n")).alias("wanted")
    )
    wanted = broadcast_if_small(stored(wanted, "repeats-wanted"), 1_000_000, "wanted")

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for content, parts in zip(batch["text"], batch["wanted"]):
                data = content.encode("utf-8", "replace")
                for p in parts:
                    piece = data[p["start"] : p["start"] + p["n"] + LEAST - 1]
                    out.append((p["key"], p["variant"], 0, p["key"], p["copies"], piece))
            yield pd.DataFrame(out, columns=["origin", "variant", "offset", "key", "copies", "piece"])

    pieces = stored(rows.join(wanted, "doc_key").select("text", "wanted").mapInPandas(sliced, _PIECES), "repeats-pieces")
    covered, cells = [whole], iter(CELLS)
    while not pieces.isEmpty():
        content = F.xxhash64("piece")
        groups = pieces.groupBy("key").agg(
            F.sum("copies").alias("uses"), F.count(F.lit(1)).alias("rows"), (F.min(content) == F.max(content)).alias("equal")
        )
        placed = stored(pieces.join(groups.filter("uses > 1"), "key"), "repeats-placed")
        last = (F.col("offset") + F.octet_length("piece")).cast("int").alias("last")
        covered.append(placed.filter("equal").select("origin", "variant", F.col("offset").alias("first"), last))
        columns = ["origin", "variant", "offset", "key", "copies", "piece"]
        few = placed.filter(~F.col("equal") & (F.col("rows") <= TOGETHER)).select(*columns)
        covered.append(stored(_compared(few), "repeats-compared"))
        many = placed.filter(~F.col("equal") & (F.col("rows") > TOGETHER)).select(*columns)
        size = next(cells, 1)
        pieces = stored(many.mapInPandas(partial(_cut, size=size), _PIECES), "repeats-pieces")

    ranges = covered[0]
    for more in covered[1:]:
        ranges = ranges.unionByName(more)
    ranges = ranges.withColumnRenamed("origin", "key")
    placed = shared.join(ranges, ["key", "variant"]).select(
        "doc_key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )
    in_order = Window.partitionBy("doc_key").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = (reached.isNull() | (F.col("first") > reached)).cast("int")
    runs = placed.distinct().withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(in_order))
    return runs.groupBy("doc_key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def remove_repeats(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """``(identity, n_bytes, removed, kept)``: each text's UTF-8 bytes without its repeated passages.

    ``removed`` lists the removed runs as ``(first, last)`` byte offsets, the end
    excluded; ``kept`` is binary, as a run may begin inside a character.  Null
    counts as empty.  Rows that repeat another row are repeats as a whole if
    they are long enough.
    """
    rows = docs.select(F.col(identity).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("doc_key", F.xxhash64("_id", "text"))
    runs = repeated_ranges(rows).groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed"))
    runs = broadcast_if_small(stored(runs, "repeats-runs"), 1_000_000, "removed")
    data = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("removed.last"))
    ends = F.concat(F.col("removed.first"), F.array(F.octet_length("text")))
    parts = F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a))
    kept = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part))
    none = F.array().cast("array<struct<first:int,last:int>>")
    return rows.join(runs, "doc_key", "left").select(
        F.col("_id").alias(identity),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("removed", none).alias("removed"),
        F.when(F.col("removed").isNull(), data).otherwise(kept).alias("kept"),
    )
