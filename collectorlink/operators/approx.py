"""Cheap estimates: distinct surnames, trip-size quantiles, frequent surnames.

Each estimate uses a mergeable summary that Spark builds per task and
combines after the shuffle, so no group's raw values are ever gathered in one
place: HyperLogLog++ sketches for distinct counts and Greenwald-Khanna
summaries for quantiles.  Frequent surnames need per-surname counts, which
partial aggregation already combines map-side; they are exact, so well
inside the allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.functions import repair_id

CID = "cluster_stage1_id"
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_surnames_per_dataset(occurrences: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null surnames per dataset (HyperLogLog++)."""
    occ = occurrences.filter(F.col("datasetkey").isNotNull())
    return occ.groupBy("datasetkey").agg(
        F.approx_count_distinct("recordedby_first_familyname", rsd).cast("double").alias("distinct_surnames")
    )


def approx_trip_size_quantiles(
    occurrences: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Estimated trip-size quantiles per country.

    Trip sizes are exact counts per trip; the country of a trip is its
    smallest country code.  The quantiles of the per-trip sizes then come from
    ``percentile_approx``, whose rank error is at most ``1 / accuracy``.
    """
    trips = (
        occurrences.select(repair_id(CID).alias(CID), "countrycode")
        .filter(F.col(CID) != -1)
        .groupBy(CID)
        .agg(F.count(F.lit(1)).alias("size"), F.min("countrycode").alias("countrycode"))
        .filter(F.col("countrycode").isNotNull())
    )
    ps = F.array(*[F.lit(p) for p in quantiles])
    per_country = trips.groupBy("countrycode").agg(
        F.percentile_approx("size", ps, accuracy).alias("_sizes")
    )
    z = per_country.select(
        "countrycode", F.explode(F.arrays_zip(ps.alias("p"), F.col("_sizes").alias("size"))).alias("_z")
    )
    return z.select("countrycode", F.col("_z.p").cast("double").alias("p"), F.col("_z.size").cast("double").alias("size"))


def approx_frequent_surnames(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Surnames holding at least ``min_share`` of the records with a surname."""
    occ = occurrences.filter(F.col("recordedby_first_familyname").isNotNull())
    counts = occ.groupBy(F.col("recordedby_first_familyname").alias("surname")).agg(F.count(F.lit(1)).alias("_n"))
    # the total is a scalar subquery: computed once and used as a constant
    total = occ.agg(F.count(F.lit(1))).scalar()
    return counts.select("surname", (F.col("_n") / total).alias("share")).filter(F.col("share") >= min_share)


# --- exact DuckDB statements the estimates are checked against ---------------



EXACT_DISTINCT_SURNAMES_SQL = """SELECT datasetkey, CAST(count(DISTINCT recordedby_first_familyname) AS DOUBLE) AS distinct_surnames
FROM occurrences WHERE datasetkey IS NOT NULL GROUP BY datasetkey"""

EXACT_FREQUENT_SURNAMES_SQL = """WITH c AS (SELECT recordedby_first_familyname AS surname, count(*) AS n FROM occurrences
  WHERE recordedby_first_familyname IS NOT NULL GROUP BY 1)
SELECT surname, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01"""

EXACT_TRIP_SIZES_SQL = f"""SELECT {_q.repair_sql('cluster_stage1_id')} AS cid, count(*) AS size, min(countrycode) AS countrycode
FROM occurrences WHERE {_q.repair_sql('cluster_stage1_id')} <> -1 GROUP BY 1"""
