"""Phrase mining against a plain count, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from collectorlink.llm import phrases


def by_hand(rows, least=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + 2] for p, a in frequent.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i : i + 2]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "THE", "é", "Éa", "x y", "the", "a\x00b", "Œ", "und", "😀"]
    for i in range(400):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice(["New York city", "new york", "of the", rng.choice(words), rng.choice(words)])
            text += rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b", "?!"])
        yield rng.choice(["en", "en", "fr", None, "und"]), text
    yield from [("en", None), ("en", ""), ("fr", " . "), ("de", "one two"), ("long", "ab cd " * 40_000)]


def test_equals_plain_count(spark, monkeypatch):
    rows = list(made_up_texts())
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == by_hand(rows)
    few = phrases.collocations(docs, least=12, top=5)
    assert sorted(map(tuple, few.collect())) == by_hand(rows, 12, 5)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_texts_are_split_in_chunks_between_pieces(monkeypatch):
    texts = [t.encode() for _, t in made_up_texts() if t]
    whole = [w for part in phrases.split_words(texts) for w in part]
    monkeypatch.setattr(phrases, "CHUNK", 50)
    parts = list(phrases.split_words(texts))
    squeeze = lambda words: re.sub(rb"(\. )+", b". ", b" ".join(words))
    assert len(parts) > 100 and squeeze(w for part in parts for w in part) == squeeze(whole)


def test_packed_ids_come_back_and_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 64, (3, 5000), dtype=np.uint64)[:, rng.integers(0, 900, 5000)]
    entries = phrases.permuted(words)
    assert (phrases.original(entries) == words).all() and (entries[1:] == words[1:]).all()
    entries[0, :2500] = 7  # equal quotients with different remainders
    parts = [phrases.merge_filters(entries[:, s], np.ones(1000, np.int64)) for s in (slice(i, i + 1000) for i in range(0, 5000, 1000))]
    merged, counts = phrases.merge_filters(np.hstack([e for e, _ in parts]), np.concatenate([c for _, c in parts]))
    assert dict(zip(map(tuple, merged.T.tolist()), counts.tolist())) == Counter(map(tuple, entries.T.tolist()))
