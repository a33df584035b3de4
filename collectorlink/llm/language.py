"""Language of documents by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  The three letters of an n-gram
are bound by multiplying their vectors, each permuted (rotated) by its place,
and a text is the bundle (sum) of its n-grams.  Each language's prototype is
the bundle of its training texts; a document gets the language whose prototype
has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectorlink.llm.common import labelled_sample

DIMENSIONS = 512
LETTERS = 128  # 0 is the gap between words, 1-26 are a-z, the rest share the other letters
BLOCK = 128  # documents whose n-grams are bundled in one matrix product
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of every character of the basic plane; characters above it count by their low bits."""
    codes = np.zeros(1 << 16, dtype=np.int32)
    for point in range(1 << 16):
        if chr(point).isalpha():
            codes[point] = point - 96 if 97 <= point <= 122 else 27 + (point * 40503 >> 4) % (LETTERS - 27)
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (LETTERS, DIMENSIONS))


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter trigrams of a whole text, words apart by one gap."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _letter_codes()[points & 0xFFFF]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
    if not codes.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One bundle of unit length per text; a text without letters has a zero vector."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    letters = _letter_vectors()
    for start in range(0, len(texts), BLOCK):
        grams = [ngrams(t) for t in texts[start : start + BLOCK]]
        codes, where = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True)
        counts = np.zeros((len(grams), len(codes)), dtype=np.float32)
        counts[np.repeat(np.arange(len(grams)), [len(g) for g, _ in grams]), where] = np.concatenate([n for _, n in grams])
        first, second, third = codes // LETTERS**2, codes // LETTERS % LETTERS, codes % LETTERS
        bound = np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]
        out[start : start + BLOCK] = counts @ bound
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_prototypes(
    labelled: DataFrame, text: str = "text", lang: str = "lang", identity: str = "doc_id", per_language: int = 400
) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes, from about ``per_language`` texts of each language."""
    known = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = labelled_sample(known, lang, per_language, identity).select(lang, text).toPandas()
    rows = rows.sort_values([lang, text], kind="stable")
    names = sorted(rows[lang].unique())
    bundles = [profiles(list(rows.loc[rows[lang] == n, text])).sum(axis=0) for n in names]
    learned = np.array(bundles, dtype=np.float32).reshape(len(names), DIMENSIONS)
    return names, learned / np.maximum(np.linalg.norm(learned, axis=1, keepdims=True), 1e-9)


def language_of(text: Column, names: list[str], prototypes: np.ndarray) -> Column:
    """Struct ``(lang_pred, score)``: the nearest language and its cosine, 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when no language was learned.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            own = profiles(list(texts))
            known = own.any(axis=1) & bool(names)
            cosine = own @ prototypes.T if names else np.zeros((len(texts), 1), dtype=np.float32)
            best = cosine.argmax(axis=1)
            lang = np.where(known, np.array(names or [UNKNOWN], dtype=object)[best], UNKNOWN)
            score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0).astype(float)
            yield pd.DataFrame({"lang_pred": lang, "score": score})

    return predicted(text)
