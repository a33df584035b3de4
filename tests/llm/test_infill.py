"""Fill-in-middle texts against a plain version, on texts made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from collectorlink.llm import infill


def by_hand(doc_id, text, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    return len(lines), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def odd_texts():
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("aé😀<") for _ in range(rng.randint(0, n)))
    yield from (None, "", "\n", "\n\n", "one", "one\n", "a\r\nb", "<P", "has <M> in it\n", "<\n<\nP>", "x" * 65_535, "x" * 65_536 + "\n", "😀" * 70_000)
    yield "\n" * 200_000  # few runs
    yield "".join(word(3) + "\n" for _ in range(60_000))  # bitmaps
    yield "".join(word(60) + "\n" for _ in range(6_000)) + "end"  # arrays
    yield "".join(word(400) + "\n" * rng.randint(1, 50) for _ in range(600))  # runs
    yield from ("\n".join(word(9) for _ in range(rng.randint(1, 9))) for _ in range(40))


def test_equals_plain_version_and_restores_texts(spark):
    rows = [(i if i % 9 else None, t) for i, t in enumerate(odd_texts())] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as n", "1 as output", "2 as ends")
    found = infill.fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "n", "ends", "n_lines", "form", "prefix_chars", "middle_chars", "output"]
    out = found.withColumn("back", infill.original_text(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert infill.fill_in_middle(docs.limit(0)).collect() == []


def test_every_line_end_is_found_in_each_kind_of_container(spark):
    texts = [t for t in odd_texts() if t]
    ks = [0, 1, 2, 63, 64, 65, 4096, 5000, 59_999]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ends", infill.line_ends(F.col("text")))
    found = frame.select("text", infill.line_count(F.col("ends")).alias("n"), F.col("ends.containers.kind").alias("kinds"), *[infill.end_of_line(F.col("ends"), F.lit(k)).alias(f"k{k}") for k in ks])
    kinds = set()
    for r in found.collect():
        lines = re.findall(r"[^\n]*\n|[^\n]+", r.text)
        kinds |= set(r.kinds)
        assert r.n == len(lines)
        for k in ks:
            if k <= r.n:
                assert min(r[f"k{k}"], len(r.text)) == sum(map(len, lines[:k]))
    assert kinds == {"array", "run", "bitmap"}
