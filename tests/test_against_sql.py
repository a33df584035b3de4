"""Each job against an independent DuckDB statement of its result.

Run over the small tables and over the odd tables, which carry nulls,
repeated rows and repeated keys.
"""

import pytest
from collectorlink.operators import distances as DI
from collectorlink.operators import reports as RP
from collectorlink.operators import trips as T
from collectorlink.plans import jobs
from tests.oracle import assert_same


def test_parameterised_lookups(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(jobs.specimen_locator(spark, d, "Renniren", "9851", 1980), RP.specimen_locator_sql("Renniren", "9851", 1980), d)
        assert_same(jobs.who_was_there(spark, d, 1965), RP.who_was_there_sql(1965), d)
        assert_same(jobs.trip_occurrences(spark, d, 4), RP.trip_occurrences_sql(4), d)
        assert_same(jobs.trip_occurrences(spark, d, -1), RP.trip_occurrences_sql(-1), d)


def test_null_parameters_match_nothing(spark, small_dir):
    assert jobs.specimen_locator(spark, small_dir, None, "1", 1990).count() == 0
    assert jobs.trip_occurrences(spark, small_dir, None).count() == 0


def test_encounters_across_the_date_line_and_at_the_pole(spark):
    # made-up people: a and b 2 km apart across the 180th meridian, c and d near the pole, e 11 km from a
    rows = [("a", 0.0, 179.99), ("b", 0.0, -179.992), ("c", 89.97, 0.0), ("d", 89.97, 180.0), ("e", 0.1, 179.99)]
    table = spark.createDataFrame([(p, "2001-05-04", i, lat, lon) for i, (p, lat, lon) in enumerate(rows)] * 2,
                                  "bionomia_profile_id string, eventdate string, gbifid long, decimallatitude double, decimallongitude double")
    assert sorted((r.person_a, r.person_b, r.days) for r in DI.collector_encounters(table).collect()) == [("a", "b", 1), ("c", "d", 1)]
    assert DI.collector_encounters(table, 12.0).count() == 4
