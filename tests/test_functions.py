"""Value-level cases of the column expressions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collectorlink.functions import ids, names_agree, repair_id, strip_object, strip_subject
from collectorlink.functions.iri import is_well_formed_orcid

# (a, b, agree): trimming, case, shared tokens, particles, accents, empty tokens
AGREEMENT_CASES = [
    ("Smith", " SMITH ", True),
    ("Smith", "Smith-Jones", True),
    ("van Steenis", "van Royen", True),
    ("Smith", "Smithson", False),
    ("Müller", "Muller", False),
    ("MÜLLER", "müller", True),
    ("Smith-", "-Jones", True),
    ("Smith ", " Jones", False),
    ("Smith\t", "\tJones", False),
    ("de Wilde", "Wilde", True),
    ("Smith–Jones", "Smith", False),
    ("O'Brien", "Brien", False),
    ("Smith.", "Smith", False),
    (" ", "  ", True),
    (None, "Smith", False),
    (None, None, False),
]


def test_name_agreement_cases(spark):
    df = spark.createDataFrame(AGREEMENT_CASES, "a string, b string, want boolean")
    got = df.select("want", names_agree("a", "b").alias("got"), names_agree("b", "a").alias("sym")).collect()
    for case, row in zip(AGREEMENT_CASES, got):
        assert row["got"] == row["want"], case
        assert row["sym"] == row["want"], case


# raw id text -> repaired id
REPAIR_CASES = [
    ("191.0", 191),
    ("-1.0", -1),
    ("1e3", 1000),
    ("1.5e1", 15),
    ("1.50e1", 15),
    ("1.25e1", None),
    ("1.0000000000000000001e0", None),
    ("10e-1", 1),
    (" 7 ", 7),
    ("\t12\n", 12),
    ("x", None),
    ("NaN", None),
    ("", None),
    ("1.5", None),
    (None, None),
    ("9007199254740993", 9007199254740993),
    ("0", 0),
    ("1e30", None),
]


def test_repair_id_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in REPAIR_CASES], "raw string")
    got = [r[0] for r in df.select(repair_id("raw")).collect()]
    assert got == [want for _, want in REPAIR_CASES]


def test_plain_ids_are_repaired_like_all_others(spark):
    plain = ["7", "-1", "-1.0", "0012.0", "-0", "-0.0", "999999999999999999", "-999999999999999999.0"]
    others = ["7.", "7.00", "+7", " 7", "7\n", "7.5", ".0", "-", "--7", "1234567890123456789", "99999999999999999999", "\u0667"]
    df = spark.createDataFrame([(t,) for t in plain + others], "raw string")
    rows = df.select("raw", F.col("raw").rlike(ids.SIMPLE_ID), repair_id("raw"), ids._repair_any("raw")).collect()
    assert [r[0] for r in rows if r[1]] == plain
    assert [r[2] for r in rows] == [r[3] for r in rows]


def test_iri_stripping(spark):
    rows = [
        ("https://gbif.org/occurrence/123", "https://orcid.org/0000-0001-0000-0001"),
        ("https://www.gbif.org/occurrence/123", "http://www.wikidata.org/entity/Q5"),
        ("https://gbif.org/occurrence/https://gbif.org/occurrence/1", "HTTPS://ORCID.ORG/0000-0001-0000-0001"),
        ("123/", "https://orcid.org/https://orcid.org/x"),
    ]
    df = spark.createDataFrame(rows, "s string, o string")
    got = [tuple(r) for r in df.select(strip_subject("s"), strip_object("o")).collect()]
    assert got == [
        ("123", "0000-0001-0000-0001"),
        ("https://www.gbif.org/occurrence/123", "Q5"),
        ("https://gbif.org/occurrence/1", "HTTPS://ORCID.ORG/0000-0001-0000-0001"),
        ("123/", "https://orcid.org/x"),
    ]


def test_orcid_form(spark):
    ids = ["0000-0001-0000-0001", "0000-0002-1825-009X", "0000-0001-0000-001", "0000-0001-0000-000x", None]
    df = spark.createDataFrame([(i,) for i in ids], "i string")
    assert [r[0] for r in df.select(is_well_formed_orcid("i")).collect()] == [True, True, False, False, False]


names = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab -\t ÄäZ")), max_size=6))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(names, names), min_size=1, max_size=20))
def test_name_agreement_is_symmetric_and_matches_python(spark, pairs):
    def tokens(s):
        import re

        return set(re.split(r"[-\s]+", s.strip().lower()))

    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(names_agree("a", "b"), names_agree("b", "a")).collect()
    for (a, b), (ab, ba) in zip(pairs, got):
        want = a is not None and b is not None and bool(tokens(a) & tokens(b))
        assert ab == ba == want, (a, b)


def test_repair_is_idempotent_on_repaired_values(spark):
    df = spark.createDataFrame([(r,) for r, _ in REPAIR_CASES], "raw string")
    once = df.select(repair_id("raw").alias("x"))
    twice = once.select(repair_id(F.col("x")).alias("y"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
