"""Collocations: phrases of two or three words that occur together more often than their parts suggest.

Phrases are counted in counting quotient filters.  A word's id is a 64-bit hash
that no other word of the corpus has.  The packed ids of a phrase are permuted
in an invertible way: the first becomes a well-mixed number whose upper bits,
the quotient, say where in the filter the phrase stands, and the other ids, the
remainder, are kept in full.  So counts are exact, and filters of different
parts of the corpus are merged region by region of their quotients.

A phrase is only counted if the shorter phrases in it are frequent enough.  For
that, tasks get a bitmap of the occupied quotients, whose size is fixed: it lets
some rare phrases through, but never holds back a frequent one.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectorlink.llm.common import stored
from collectorlink.llm.hashing import mixed

BREAK = b"."
#: What ends a piece of text becomes a full stop, and a tab a space.
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", BREAK * 9 + b" ")
CHUNK = 1 << 20  # bytes split into words at once
WORDS = 200_000  # different words a task holds before it writes or forgets them
ENTRIES = 1_000_000  # phrases gathered in a task before they are written, and phrases in a region
QUOTIENT_BITS = 26  # of the bitmap: 8 MB
UNKNOWN = "und"


def split_words(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Words of all texts in lower case (A-Z only), with ``BREAK`` between pieces and texts."""
    joined = BREAK.join(t for t in texts if t).lower().translate(_MARKS)
    start = 0
    while start < len(joined):
        end = joined.find(BREAK, start + CHUNK)
        end = len(joined) if end < 0 else end + 1
        yield (joined[start:end] + BREAK).replace(BREAK, b" . ").split()
        start = end


def word_id(word: bytes, seed: int) -> int:
    """A number from 1 below 2^64; 0 stands for a break."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8, salt=seed.to_bytes(4, "big")).digest(), "big") or 1


class _WordIds(dict):
    """Ids of the words met so far, forgotten when they are too many."""

    def __init__(self, seed: int):
        super().__init__({BREAK: 0})
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS:
            self.clear()
            self[BREAK] = 0
        self[word] = found = word_id(word, self.seed) if word != BREAK else 0
        return found


def permuted(words: np.ndarray) -> np.ndarray:
    """Packed ids, one row for each position in the phrase, with the first mixed with all others."""
    rest = np.zeros(words.shape[1], np.uint64)
    for ids in words[:0:-1]:
        rest = mixed(rest + ids)
    return np.vstack([words[:1] + rest, words[1:]])


def original(entries: np.ndarray) -> np.ndarray:
    """The ids that ``permuted`` packed."""
    rest = np.zeros(entries.shape[1], np.uint64)
    for ids in entries[:0:-1]:
        rest = mixed(rest + ids)
    return np.vstack([entries[:1] - rest, entries[1:]])


def merge_filters(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted entries without repeats, and the sums of their counters."""
    order = np.argsort(entries[0], kind="stable")
    by_first = entries[:, order]
    new = (by_first[:, 1:] != by_first[:, :-1]).any(axis=0)
    if (new & (by_first[0, 1:] == by_first[0, :-1])).any():  # equal first numbers with different remainders
        order = np.lexsort(entries[::-1])
        by_first = entries[:, order]
        new = (by_first[:, 1:] != by_first[:, :-1]).any(axis=0)
    starts = np.flatnonzero(np.concatenate([[True], new]))
    return by_first[:, starts], np.add.reduceat(counts[order], starts)


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    for rows in batches:
        for lang, same in rows.groupby("lang", sort=False):
            for words in split_words(same["text"]):
                yield lang, words


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """``(lang, word, id, n)`` of all words."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = defaultdict(Counter)

        def written() -> Iterator[pd.DataFrame]:
            for lang, counter in found.items():
                counter.pop(BREAK, None)
                ids = np.fromiter((word_id(w, seed) for w in counter), np.uint64, len(counter)).view(np.int64)
                yield pd.DataFrame({"lang": lang, "word": list(counter), "id": ids, "n": list(counter.values())})
            found.clear()

        for lang, words in _by_language(batches):
            found[lang].update(words)
            if sum(map(len, found.values())) > WORDS:
                yield from written()
        yield from written()

    parts = texts.mapInPandas(counted, "lang string, word binary, id long, n long")
    return parts.groupBy("lang", F.col("word").cast("string").alias("word"), "id").agg(F.sum("n").alias("n"))


def occupied(entries: DataFrame, first: str) -> np.ndarray:
    """Bitmap of the quotients of the numbers in column ``first``; its size doesn't depend on the table."""
    quotient = F.shiftrightunsigned(first, 64 - QUOTIENT_BITS) + 1
    groups = entries.groupBy(F.bitmap_bucket_number(quotient).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(quotient)).alias("bits"))
    bitmap = np.zeros(1 << (QUOTIENT_BITS - 3), np.uint8)
    for bucket, bits in groups.collect():
        start = (bucket - 1) * len(bits)
        bitmap[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _in(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    quotient = numbers >> np.uint64(64 - QUOTIENT_BITS)
    return (bitmap[quotient >> np.uint64(3)] >> (quotient & np.uint64(7)).astype(np.uint8)) & 1 > 0


def phrase_counts(texts: DataFrame, size: int, seed: int, shorter: np.ndarray, least: int, region_bits: int) -> DataFrame:
    """``(lang, first, w1, ..., n)`` of phrases of ``size`` words that occur ``least`` times or more.

    ``shorter`` is the bitmap of the frequent phrases with one word less, and
    ``first`` the mixed first number of the phrase.  Filters are merged in
    ``2 ** region_bits`` regions a language.
    """

    def region(first: np.ndarray) -> np.ndarray:
        return first >> np.uint64(64 - region_bits) if region_bits else np.zeros(len(first), np.uint64)

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found = _WordIds(seed), defaultdict(list)

        def written() -> pd.DataFrame:
            rows = []
            for lang, parts in found.items():
                entries = np.hstack(parts)
                entries, counts = merge_filters(entries, np.ones(entries.shape[1], np.int64))
                regions = region(entries[0])
                edges = np.append(np.flatnonzero(np.diff(regions, prepend=regions[:1] + np.uint64(1))), len(regions))
                for a, b in zip(edges[:-1], edges[1:]):
                    rows.append((lang, int(regions[a]), entries[:, a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()))
            return pd.DataFrame(rows, columns=["lang", "region", "entries", "counts"])

        waiting = 0
        for lang, words in _by_language(batches):
            numbers = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
            parts = np.lib.stride_tricks.sliding_window_view(numbers, size).T if len(numbers) >= size else np.zeros((size, 0), np.uint64)
            keep = _in(shorter, permuted(parts[:-1])[0]) & _in(shorter, permuted(parts[1:])[0]) & (parts != 0).all(axis=0)
            if keep.any():
                found[lang].append(permuted(parts[:, keep]))
                waiting += int(keep.sum())
            if waiting > ENTRIES:
                yield written()
                found.clear()
                waiting = 0
        yield written()

    names = [f"w{i + 1}" for i in range(size)]

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        entries = np.hstack([np.frombuffer(e, np.uint64).reshape(size, -1) for e in rows["entries"]])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]]).astype(np.int64)
        entries, counts = merge_filters(entries, counts)
        entries, counts = entries[:, counts >= least], counts[counts >= least]
        columns = {"lang": rows["lang"].iloc[0], "first": entries[0].view(np.int64)}
        return pd.DataFrame(columns | dict(zip(names, original(entries).view(np.int64))) | {"n": counts})

    blocks = texts.mapInPandas(filters, "lang string, region long, entries binary, counts binary")
    return blocks.groupBy("lang", "region").applyInPandas(merged, f"lang string, first long, {' long, '.join(names)} long, n long")


def _score(a: str, left: str, right: str) -> str:
    """SQL for 1,000,000 a^2 / (left right), rounded down; exact for counts of up to 13 digits."""
    a, left, right = (f"cast({c} as decimal(13, 0))" for c in (a, left, right))
    return f"(1000000 * {a} * {a}) div ({left} * {right})"


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase occurs ``a`` times, its parts ``l`` and ``r`` times, at the cut that
    gives the lowest score, and the language has ``n`` words.  Two-word phrases
    are left out if ``absorbed`` percent of their occurrences or more lie in one
    frequent three-word phrase.  Null texts are empty; texts without a language
    count as one of their own, ``und``.
    """
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("binary").alias("text"))
    seed = 0
    words = stored(word_counts(texts, seed), "phrases-words")
    # ids are compared by a second hash of their words; at 64 bits, a repeated id is rare in any corpus
    while not words.groupBy("id").agg(F.min(F.xxhash64("word")).alias("a"), F.max(F.xxhash64("word")).alias("b")).filter("a != b").isEmpty():
        seed += 1
        words = stored(word_counts(texts, seed), "phrases-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    most = totals.agg(F.max("n")).first()[0] or 0
    region_bits = max(0, (most // ENTRIES).bit_length())

    frequent = words.filter(F.col("n") >= least)
    pairs = stored(phrase_counts(texts, 2, seed, occupied(frequent, "id"), least, region_bits), "phrases-pairs")
    triples = stored(phrase_counts(texts, 3, seed, occupied(pairs, "first"), least, region_bits), "phrases-triples")

    def word(i: int) -> DataFrame:
        return frequent.select("lang", F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"))

    pairs = stored(pairs.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]), "phrases-named-pairs")
    left = pairs.select("lang", "w1", "w2", "word1", "word2", "n1", F.col("n").alias("n12"))
    right = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("n2").alias("n3"), F.col("n").alias("n23"))
    triples = stored(triples.join(left, ["lang", "w1", "w2"]).join(right, ["lang", "w2", "w3"]), "phrases-named-triples")

    around = triples.select("lang", "w1", "w2", "n").unionAll(triples.select("lang", "w2", "w3", "n"))
    around = around.groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer"))
    alone = pairs.join(around, ["lang", "w1", "w2"], "left").filter(f"longer is null or 100 * longer < {absorbed} * n")

    def cut(k: int, a: str, left: str, right: str) -> str:
        return f"struct({_score(a, left, right)} as score, {k} as k, {left} as l, {right} as r)"

    found = alone.selectExpr("lang", "concat_ws(' ', word1, word2) as phrase", "n as a", f"{cut(1, 'n', 'n1', 'n2')} as cut").unionAll(
        triples.selectExpr(
            "lang",
            "concat_ws(' ', word1, word2, word3) as phrase",
            "n as a",
            f"array_min(array({cut(1, 'n', 'n1', 'n23')}, {cut(2, 'n', 'n12', 'n3')})) as cut",
        )
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best))
    ranked = ranked.filter(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
