"""Estimates within their allowed error; networks against a brute-force search."""

import math

from pyspark.sql import functions as F

from collectorlink.operators import approx, network
from collectorlink.plans import jobs
from tests.oracle import duck


def test_distinct_surnames_within_error(spark, mid_dir):
    est = {r.datasetkey: r.distinct_surnames for r in jobs.approx_distinct_surnames_per_dataset(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute(approx.EXACT_DISTINCT_SURNAMES_SQL).fetchall())
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= max(0.1 * v, 2), (k, est[k], v)


def test_frequent_surnames_within_error(spark, mid_dir):
    est = {r.surname: r.share for r in jobs.approx_frequent_surnames(spark, mid_dir).collect()}
    con = duck(mid_dir)
    shares = dict(
        con.execute(
            "SELECT recordedby_first_familyname, count(*) / sum(count(*)) OVER () FROM occurrences "
            "WHERE recordedby_first_familyname IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for s, share in shares.items():
        if share >= 0.01:
            assert s in est
        if share < 0.005:
            assert s not in est
    for s, share in est.items():
        assert abs(share - shares[s]) <= 0.002


def test_trip_size_quantiles_within_rank_error(spark, mid_dir):
    got = jobs.approx_trip_size_quantiles(spark, mid_dir).collect()
    trips = duck(mid_dir).execute(approx.EXACT_TRIP_SIZES_SQL).fetchall()
    by_country = {}
    for _, size, cc in trips:
        if cc is not None:
            by_country.setdefault(cc, []).append(size)
    assert {(r.countrycode, r.p) for r in got} == {(c, p) for c in by_country for p in approx.QUANTILES}
    for r in got:
        sizes = sorted(by_country[r.countrycode])
        n = len(sizes)
        rank = max(1, math.ceil(r.p * n))
        tol = max(1, math.ceil(0.01 * n))
        allowed = {sizes[i - 1] for i in range(max(1, rank - tol), min(n, rank + tol) + 1)}
        assert r.size in allowed, (r, rank, tol)


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_trip = {}
    for trip, person in edges:
        find(person)
        by_trip.setdefault(trip, []).append(person)
    for people in by_trip.values():
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_components_on_a_chain_and_islands(spark):
    # made-up people on trips: a chain a-b-c-d across three trips, an island e
    edges = [(1, "d"), (1, "c"), (2, "c"), (2, "b"), (3, "b"), (3, "a"), (4, "e"), (4, "e")]
    ev = spark.createDataFrame(edges, "cluster_stage1_id bigint, Object string")
    got = {r.Object: (r.component, r.size) for r in network.co_collector_components(ev).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_components_match_brute_force(spark, mid_dir):
    lk = jobs._linkage(spark, mid_dir)
    ev = lk.evidence.select("cluster_stage1_id", "Object")
    edges = [tuple(r) for r in ev.collect()]
    want = _components_brute(edges)
    got = {r.Object: (r.component, r.size) for r in network.co_collector_components(ev).collect()}
    assert got == want


def test_upsert_is_order_free_and_idempotent(spark, small_dir):
    from collectorlink.operators import upsert
    from collectorlink.sources.tables import read_table

    occ = read_table(spark, small_dir, "occurrences")
    whole = upsert.latest_versions(occ)
    a, b, c = occ.randomSplit([1.0, 1.0, 1.0], seed=3)
    stepwise = upsert.merge_versions(upsert.merge_versions(upsert.latest_versions(c), b), a)
    again = upsert.merge_versions(whole, occ)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(whole) == rows(stepwise) == rows(again)
    assert whole.count() == occ.filter(F.col("gbifid").isNotNull()).select("gbifid").distinct().count()
