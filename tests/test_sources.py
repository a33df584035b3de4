"""Delimited sources and sinks with dirty files, and the per-trip exports."""

import os
import random

import pytest
from pyspark.sql import functions as F

from collectorlink.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def local_dir(tmp_path):
    return str(tmp_path)


# made-up rows: a short row, a long row, doubled quotes, a quoted tab, padding,
# the country code NA, columns in another order and an unknown column
DIRTY = (
    "countrycode\tgbifid\tcluster_stage1_id\tlocality\textra_col\n"
    "NA\t1\t191.0\t\"  Bukit \"\"Tinggi\"\" \"\tx\n"
    "MY\t2\t 7 \t\"a\ttab\"\ty\n"
    "MY\t3\n"
    "MY\t4\t5.0\tfar\tz\tsurplus\n"
    "MY\t5\t\"\"\t\"\"\t\n"
)


def test_tolerant_read_skips_and_counts_long_lines(spark, local_dir):
    path = os.path.join(local_dir, "occ.tsv")
    _write(path, DIRTY)
    read = files.read_tsv_tolerant(spark, path, types={"gbifid": "bigint"})
    assert read.skipped_lines == 1
    rows = {r.gbifid: r for r in read.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert rows[1].countrycode == "NA"
    assert rows[1].locality == '  Bukit "Tinggi" '
    assert rows[2].locality == "a\ttab"
    assert rows[2].cluster_stage1_id == " 7 "
    assert rows[3].locality is None and rows[3].extra_col is None
    assert rows[5].cluster_stage1_id == "" and rows[5].locality == "" and rows[5].extra_col is None
    assert read.rows.columns == ["countrycode", "gbifid", "cluster_stage1_id", "locality", "extra_col"]


def test_strict_read_rejects_long_lines(spark, local_dir):
    path = os.path.join(local_dir, "occ.tsv")
    _write(path, DIRTY)
    with pytest.raises(files.MalformedFileError):
        files.read_tsv(spark, path)


def test_long_lines_are_counted_whatever_their_surplus_holds(spark, local_dir):
    path = os.path.join(local_dir, "long.tsv")
    _write(path, "a\tb\n1\t2\n3\t4\t\n5\t6\t\tX\n7\t\tY\n8\n9\t\"\"\n\"t\t\"\n")
    read = files.read_tsv_tolerant(spark, path)
    assert read.skipped_lines == 3
    assert sorted((r.a, r.b) for r in read.rows.collect() if r.b) == [("1", "2")]
    assert sorted(r.a for r in read.rows.collect()) == ["1", "8", "9", "t\t"]


def test_quoted_line_breaks_stay_in_their_field(spark, local_dir):
    path = os.path.join(local_dir, "breaks.tsv")
    _write(path, 'a\tb\n1\t"x\ny"\n2\t"p\r\n\nq"\n3\tz 5" tall\n')
    rows = files.read_tsv(spark, path).collect()
    assert sorted((r.a, r.b) for r in rows) == [("1", "x\ny"), ("2", "p\r\n\nq"), ("3", 'z 5" tall')]


def test_header_only_file(spark, local_dir):
    path = os.path.join(local_dir, "empty.tsv")
    _write(path, "gbifid\tlocality\n")
    read = files.read_tsv_tolerant(spark, path, types={"gbifid": "bigint"})
    assert read.skipped_lines == 0 and read.rows.count() == 0
    assert read.rows.columns == ["gbifid", "locality"]


def test_tsv_round_trip_keeps_text_exactly(spark, tmp_out):
    rows = [(1, "  padded  ", ""), (2, 'quote " and\ttab', None), (3, "comma, here", "x"), (4, "two\nlines", "\r\n")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    files.write_tsv(df, tmp_out)
    back = files.read_tsv(spark, tmp_out, types={"id": "bigint"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_claim_dump_round_trip(spark, tmp_out):
    rows = [("https://gbif.org/occurrence/1", "http://rs.tdwg.org/dwc/iri/recordedBy", "https://orcid.org/0000-0001-0000-0001")]
    df = spark.createDataFrame(rows, "Subject string, Predicate string, Object string")
    files.write_claims(df, tmp_out)
    assert any(name.endswith(".gz") for name in os.listdir(tmp_out.replace("file:", "")))
    back = files.read_claims(spark, tmp_out, partitions=2)
    assert [tuple(r) for r in back.collect()] == rows


def test_claims_in_several_files_are_not_dealt_again(spark, tmp_out):
    rows = spark.range(0, 90, 1, 1).select(*[F.col("id").cast("string").alias(c) for c in ("Subject", "Predicate", "Object")])
    files.write_delimited(rows, tmp_out, sep=",", compression="gzip", rows_per_file=30)
    back = files.read_claims(spark, tmp_out)
    assert len(back.inputFiles()) == 3 and back.count() == 90
    assert "Exchange" not in back._jdf.queryExecution().executedPlan().toString()


def test_new_claims_csv_round_trip(spark, small_dir, tmp_out):
    from collectorlink.operators import curation
    from collectorlink.plans import jobs

    new = jobs.new_claims_for_trips(spark, small_dir)
    curation.write_new_claims(new, tmp_out)
    back = files.read_text_table(spark, tmp_out).select(F.col("gbifid").cast("bigint"), "predicate", "profile")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in new.collect())
