"""Near-duplicate documents by fast similarity sketches.

A document is its set of word shingles.  A sketch has a fixed number of bins.
In each round every shingle is thrown into a bin with a value that grows with
the round; the first half of the rounds choose bins at random, the second half
serve one bin each, so every bin is filled for any set, and mostly after a few
rounds.  Two sketches agree in a bin with the probability of the sets' Jaccard
similarity.  Bins are joined into bands, and documents that agree in a band
are candidates.

Links are confirmed on the full sets without forming all pairs:

1. documents with equal sets are one class from the start;
2. the candidates of a band meet at its hub, the one that shares bands with the
   most others.  Copies of one text mostly have the same few hubs;
3. the documents around a hub are compared in blocks of bounded size: first
   all with the hub, then those it didn't link with all others in the block;
4. around hubs with several blocks, the documents still outside the hub's
   component are compared with every block.

So each pair of candidates is either compared or already in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink.llm.common import broadcast_if_small, stored
from collectorlink.llm.hashing import BYTE, FACTOR, mixed, powers
from collectorlink.operators.components import connected_components

BANDS, ROWS = 50, 6  # a pair of similarity 0.8 misses every band with a chance of 3 in 10 million
BLOCK = 1000  # documents compared in one group

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a whole text.

    Words lie between ASCII white space, A-Z counts as a-z.  A text of fewer
    words is one shingle; null and blank texts have none.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)]
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    data, inside, starts = data[starts[0] :], inside[starts[0] :], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    letters = np.where(inside, BYTE[data] * powers(int(place.max()) + 1)[place], np.uint64(0))
    words = mixed(np.add.reduceat(letters, starts))
    n = min(size, len(words))
    joined = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        joined = mixed(joined * np.uint64(FACTOR) + words[i : len(words) - n + 1 + i])
    return np.unique(joined + np.uint64(n))


def sketch(found: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes."""
    values = np.full(bins, np.inf)
    at = 0
    while at < 2 * bins and np.isinf(values).any():
        rounds = np.arange(at, min(2 * bins, at + max(1, 4096 // len(found))))
        thrown = mixed(found[None, :] + mixed(rounds.astype(np.uint64) + np.uint64(1))[:, None])
        chosen = np.where((rounds < bins)[:, None], thrown % np.uint64(bins), (rounds % bins)[:, None].astype(np.uint64))
        value = rounds[:, None] + (thrown >> np.uint64(11)) / float(1 << 53)
        np.minimum.at(values, chosen.astype(np.int64).ravel(), value.ravel())
        at = rounds[-1] + 1
    return values


def bands(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the set's sketch."""
    rows = mixed(sketch(found).view(np.uint64)).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(FACTOR) + rows[:, i])
    return keys.view(np.int64)


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)``; documents without shingles have null keys."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                found = shingles(text, size)
                if len(found):
                    key = int(mixed(np.cumsum(mixed(found))[-1:] + np.uint64(len(found))).view(np.int64)[0])
                    out.append((doc_id, len(found), key, bands(found)))
                else:
                    out.append((doc_id, 0, None, None))
            frame = pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_key", "bands"])
            yield frame.astype({"doc_id": "Int64", "set_key": "Int64"})

    return docs.mapInPandas(each, "doc_id long, n_shingles long, set_key long, bands array<long>")


def linked(sets: list[np.ndarray], asking: np.ndarray, roots: np.ndarray, percent: int) -> np.ndarray:
    """Roots after comparing each asking set with all others; sets with equal roots are connected.

    A set that already has the root of the first one doesn't ask.
    """
    roots = roots.copy()
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    own = np.zeros(int(flat.max()) + 1, dtype=np.int64)
    for i in np.flatnonzero(asking):
        if i and roots[i] == roots[0]:
            continue
        mine = flat[starts[i] : starts[i] + sizes[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[flat], starts)
        own[mine] = 0
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        touched = np.unique(roots[near])
        roots[np.isin(roots, touched)] = touched[0]
    return roots


def _compared(groups: DataFrame, percent: int) -> DataFrame:
    """Links found inside each ``(hub, block)``, one per document at most."""

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["is_hub", "doc_id"], ascending=[False, True])
        ids = rows["doc_id"].to_numpy()
        known = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        roots = linked([np.asarray(s) for s in rows["found"]], rows["asks"].to_numpy(), known, percent)
        first = {}
        pairs = [(i, first.setdefault(r, i)) for i, r in zip(ids, roots)]
        return pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")

    return groups.groupBy("hub", "block").applyInPandas(one, "a long, b long")


def near_duplicates(
    docs: DataFrame, identity: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest id reachable over links of similar documents.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union.  Null and blank texts are linked with
    nothing.  Identities are whole numbers; rows that repeat one count as copies
    of their texts, and rows without one have a null component.
    """
    rows = docs.select(F.col(identity).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(sketched(rows, size), "near-sketches")
    classes = sketches.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    classes = stored(classes.filter("first_id is not null"), "near-classes")

    keyed = classes.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("band"))
    shared = stored(keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "near-bands")
    members = stored(keyed.join(shared, "band"), "near-members")
    reach = members.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    hubs = members.join(reach, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("hub"))
    around = stored(members.join(hubs, "band").select("hub", "doc_id").distinct(), "near-hubs")

    wanted = stored(around.select("doc_id").distinct(), "near-candidates")
    wanted = broadcast_if_small(wanted)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, size).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    sets = rows.join(wanted, "doc_id").mapInPandas(full_sets, "doc_id long, found array<long>")
    sets = stored(sets.dropDuplicates(["doc_id"]), "near-sets")

    blocks = around.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = around.filter("doc_id != hub").join(blocks, "hub")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    heads = blocks.select("hub", F.col("hub").alias("doc_id"), "blocks", every.alias("block"))
    placed = stored(placed.select("hub", "doc_id", "blocks", "block").unionByName(heads), "near-blocks")
    is_hub = (F.col("doc_id") == F.col("hub")).alias("is_hub")
    first = placed.join(sets, "doc_id").select(
        "hub", "block", "doc_id", "found", is_hub, F.lit(True).alias("asks"), F.col("doc_id").alias("component")
    )
    links = stored(_compared(first, percent), "near-links")
    components = stored(connected_components(links), "near-components")

    split = placed.filter("blocks > 1")
    if not split.isEmpty():
        names = components.withColumnsRenamed({"node": "doc_id"})
        named = split.join(names, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        of_hub = named.filter("doc_id = hub").select("hub", F.col("component").alias("hub_component")).distinct()
        named = stored(named.join(of_hub, "hub").withColumn("asks", F.col("component") != F.col("hub_component")), "near-open")
        elsewhere = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))
        visiting = named.filter("asks").select("hub", F.explode(elsewhere).alias("block"), "doc_id", "component", "asks")
        resident = named.select("hub", "block", "doc_id", "component", F.lit(False).alias("asks"))
        second = visiting.unionByName(resident).join(sets, "doc_id").select("hub", "block", "doc_id", "found", is_hub, "asks", "component")
        more = stored(links.unionByName(_compared(second, percent)), "near-links")
        components = stored(connected_components(more), "near-components")

    firsts = classes.select("set_key", "first_id").join(components, F.col("first_id") == F.col("node"), "left")
    firsts = firsts.select("set_key", F.coalesce("component", "first_id").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(firsts, "set_key", "left").select("doc_id", "n_shingles", own.alias("component_id"))
