"""Benchmark decontamination with a positional inverted index.

Every benchmark item is cut into windows of consecutive words.  The corpus
frequency of the benchmark's words picks each window's rarest ones, and the
index holds the postings of those words: document and position.  A posting,
moved back by the word's offset in the window, is where the window would start.
The places of the rarest word are intersected with the moved lists of the next
ones; what is left is compared with the words around the rarest one, which
its postings carry.  Windows with a word the corpus lacks occur nowhere, so they
are dropped before the index is built.

The tables of words grow with the benchmark only.  They are written and
counted first, and sent to every executor if they have few enough rows, so that
the words of the corpus aren't shuffled; otherwise the join is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectorlink.llm.common import ascii_lower, broadcast_if_small, stored

WINDOW = 10
TERMS = 3  # words of a window whose posting lists are intersected
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z in lower case; null has none."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """``(item_id, phrase)``: each window once per item; a shorter item is one window, an empty one none."""
    items = benchmark.select(F.col(item).alias("item_id"), words_of(F.col(text)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("phrase")).distinct()


def rarest_terms(docs: DataFrame, phrases: DataFrame, text: str = "text", partly: bool = False) -> DataFrame:
    """``(phrase, terms)``: the words of each phrase that the corpus has least often, rarest first, with their ``offset``.

    Phrases with a word that the corpus lacks are left out; ``partly`` keeps them, by the words that it has.
    """
    spread = phrases.select("phrase", F.posexplode("phrase").alias("offset", "word"))
    vocabulary = broadcast_if_small(stored(spread.select("word").distinct(), "benchmark-words"))
    found = docs.select(F.explode(words_of(F.col(text))).alias("word")).join(vocabulary, "word")
    frequency = stored(found.groupBy("word").count(), "benchmark-frequencies")
    by_rarity = F.array_sort(F.collect_list(F.when(F.col("count").isNotNull(), F.struct("count", "offset", "word"))))
    ranked = spread.join(frequency, "word", "left").groupBy("phrase").agg(by_rarity.alias("terms"))
    enough = F.size("terms") > 0 if partly else F.size("terms") == F.size("phrase")
    return ranked.filter(enough).withColumn("terms", F.slice("terms", 1, TERMS))


def postings(docs: DataFrame, words: DataFrame, identity: str = "doc_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """``(word, doc_id, position, first, around)`` wherever one of ``words`` stands in a document.

    ``words``: ``word, leads``.  For those that lead, ``around`` holds the words
    from position ``first`` to ``length - 1`` past the posting; else it is null.
    """
    tokens = docs.select(F.col(identity).alias("doc_id"), words_of(F.col(text)).alias("tokens"))
    placed = tokens.select("doc_id", "tokens", F.posexplode("tokens").alias("position", "word")).join(words, "word")
    first = F.greatest(F.col("position") - length + 1, F.lit(0))
    around = F.when(F.col("leads"), F.slice("tokens", first + 1, F.col("position") - first + length))
    return placed.select("word", "doc_id", "position", first.alias("first"), around.alias("around"))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    length: int = WINDOW,
    near: float | None = None,
) -> DataFrame:
    """``(doc_id, item_id, start, n_words, exact)``: where windows of items occur in documents.

    With ``near`` also proximity matches are returned (``exact`` false): places
    of any of the window's rarest words around which at least this share of its
    different words stand, in any order.  Words that were moved give such a match
    several starts.  Rows that repeat an id count as one document; null texts
    and rows without an id match nothing.
    """
    docs = docs.filter(F.col(identity).isNotNull())
    windows = stored(benchmark_windows(benchmark, item, "text", length), "benchmark-windows")
    rarest = stored(rarest_terms(docs, windows.select("phrase").distinct(), text, near is not None), "benchmark-terms")
    terms = rarest.select("phrase", "terms", F.posexplode("terms").alias("rank", "term")).select("phrase", "terms", "rank", "term.*")
    leading = terms if near is not None else terms.filter("rank = 0")
    words = terms.join(leading.select("word").distinct().withColumn("leads", F.lit(True)), "word", "left")
    words = stored(words.select("word", F.coalesce("leads", F.lit(False)).alias("leads")).distinct(), "benchmark-term-words")
    index = stored(postings(docs, broadcast_if_small(words), identity, text, length), "benchmark-postings")

    start = F.col("position") - F.col("offset")
    n_words = F.size("phrase")
    places = index.filter("around is not null").join(leading, "word").withColumn("start", start).drop("position", "word", "offset", "count")
    if near is None:
        for rank in range(1, TERMS):
            # a phrase of fewer words is looked up by its last term again
            term = F.element_at("terms", F.least(F.size("terms"), F.lit(rank + 1)))
            places = places.withColumns({"word": term.word, "position": F.col("start") + term.offset})
            places = places.join(index.select("doc_id", "word", "position"), ["doc_id", "word", "position"], "left_semi")
    exact = (F.col("start") >= F.col("first")) & (
        F.slice("around", F.greatest(F.col("start") - F.col("first"), F.lit(0)) + 1, n_words) == F.col("phrase")
    )
    kept = exact
    if near is not None:
        kept = exact | (F.size(F.array_intersect("phrase", "around")) >= near * F.size(F.array_distinct("phrase")))
    hits = places.filter(kept).select("doc_id", "phrase", "start", exact.alias("exact"))
    return hits.join(windows, "phrase").select("doc_id", "item_id", "start", n_words.alias("n_words"), "exact").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, identity: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """Per document ``doc_id, n_words, n_hit, items``: its words, those inside a benchmark window, and the items found."""
    found = stored(benchmark_matches(docs, benchmark, identity, text, item), "benchmark-matches")
    places = found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n_words") - 1)).alias("place"))
    hit = places.distinct().groupBy("doc_id").agg(F.count("place").alias("n_hit"))
    items = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    each = docs.select(F.col(identity).alias("doc_id"), F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    per_doc = hit.join(items, "doc_id", "left")
    return each.join(per_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
