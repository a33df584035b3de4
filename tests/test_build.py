"""The restartable build: files in, published tables out, stages reused."""

import os

import pytest
from collectorlink.sources import files
from collectorlink.sources.tables import read_table


def report(df):
    return {r.table_name: (r.rows, r.key_column, r.key_violations) for r in df.collect()}


def test_table_reader_types_record_times_as_timestamps(spark, small_dir):
    occ = read_table(spark, small_dir, "occurrences")
    assert occ.schema["lastinterpreted"].dataType.simpleString() == "timestamp"
    assert os.path.basename(small_dir) == "sf0.001"
