"""Trips over time: rebuilt figures, record status, membership history and discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.functions import repair_id, trim_ws
from collectorlink.operators.claims import role_claims
from collectorlink.operators.upsert import CURRENT_OCCURRENCES_SQL, latest_versions

CID = "cluster_stage1_id"
SURNAME = "recordedby_first_familyname"
TRIP_GAP_DAYS = 30

# Columns of which a trip summary counts or ranges over the distinct values.
SUMMARISED = [SURNAME, "recordedby", "recordnumber", "eventdate", "countrycode", "year", "hascoordinate"]


def single_day(c: str) -> F.Column:
    """The date that text ``yyyy-MM-dd`` stands for; null for ranges, months, years and junk."""
    return F.when(F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(c).try_cast("date"))


def rebuild_trip_summaries(occurrences: DataFrame) -> DataFrame:
    """One row of figures per trip, from the latest version of each specimen.

    Rows are first counted per trip, column and value, so a trip with very many
    specimens is spread over its values and all figures come from one shuffle.
    """
    current = latest_versions(occurrences).withColumn(CID, repair_id(CID)).filter(F.col(CID) >= 0)
    values = (
        current.select(CID, *[F.col(c).cast("string").alias(c) for c in SUMMARISED])
        .unpivot([CID], SUMMARISED, "field", "value")
        .groupBy(CID, "field", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def of(field: str, result: F.Column) -> F.Column:
        return F.when((F.col("field") == field) & F.col("value").isNotNull(), result)

    day = of("eventdate", single_day("value"))
    year = of("year", F.col("value").cast("int"))
    figures = values.groupBy(CID).agg(
        F.min(of(SURNAME, F.struct((-F.col("n")).alias("rank"), F.col("value").alias("name")))).alias("most"),
        F.sum(F.when(F.col("field") == SURNAME, F.col("n"))).alias("num_records"),
        *[F.count(of(c, F.lit(1))).alias(f"{c}_unique") for c in ["recordedby", "recordnumber", "eventdate", "countrycode"]],
        F.min(year).alias("year_min"),
        F.max(year).alias("year_max"),
        (F.date_diff(F.max(day), F.min(day)) + 1).cast("bigint").alias("duration_days"),
        F.coalesce(F.sum(of("hascoordinate", F.when(F.col("value") == "true", F.col("n")))), F.lit(0)).alias("hascoordinate_count"),
        F.count(day).alias("days"),
    )
    return figures.select(
        CID,
        F.col("most.name").alias(SURNAME),
        "num_records",
        "recordedby_unique",
        "recordnumber_unique",
        "eventdate_unique",
        "countrycode_unique",
        "year_min",
        "year_max",
        "duration_days",
        "hascoordinate_count",
        (F.lit(100.0) * F.col("hascoordinate_count") / F.col("num_records")).alias("hascoordinate_pct"),
        (F.lit(100.0) * F.col("days") / F.col("duration_days")).alias("days_active_pct"),
    )


def trip_record_status(occurrences: DataFrame, claims: DataFrame) -> DataFrame:
    """Per trip: its specimens, those in a cluster of duplicates and those with a collector claim."""
    specimens = (
        occurrences.select(repair_id(CID).alias(CID), "gbifid", "isincluster")
        .filter(F.col(CID) >= 0)
        .groupBy(CID, "gbifid")
        .agg(F.coalesce(F.max("isincluster"), F.lit(False)).alias("clustered"))
    )
    claimed = role_claims(claims).select(F.col("Subject").alias("gbifid")).filter("gbifid IS NOT NULL").distinct()
    counts = (
        specimens.join(claimed.withColumn("claim", F.lit(1)), "gbifid", "left")
        .groupBy(CID)
        .agg(
            F.count("gbifid").alias("num_records"),
            F.count_if(F.col("gbifid").isNotNull() & F.col("clustered")).alias("in_gbif_cluster"),
            F.count("claim").alias("claimed"),
        )
    )

    def pct(c: str) -> F.Column:
        return F.when(F.col("num_records") > 0, F.lit(100.0) * F.col(c) / F.col("num_records")).alias(f"{c}_pct")

    return counts.select(CID, "num_records", "in_gbif_cluster", pct("in_gbif_cluster"), "claimed", pct("claimed"))


def trip_membership_history(occurrences: DataFrame) -> DataFrame:
    """The unbroken periods that each specimen spent in one trip, the last one open-ended.

    Versions with the same time count as one, that with the smallest trip id text (null first).
    """
    versions = (
        occurrences.filter(F.col("gbifid").isNotNull())
        .groupBy("gbifid", F.col("lastinterpreted").alias("valid_from"))
        .agg(F.min(F.struct(CID)).getField(CID).alias(CID))
        .withColumn(CID, repair_id(CID))
    )
    by_time = Window.partitionBy("gbifid").orderBy("valid_from")
    moved = (F.row_number().over(by_time) == 1) | ~F.lag(CID).over(by_time).eqNullSafe(F.col(CID))
    periods = versions.withColumn("moved", moved).filter("moved")
    return periods.select("gbifid", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), CID)


def discover_collecting_trips(occurrences: DataFrame, gap_days: int = TRIP_GAP_DAYS) -> DataFrame:
    """Trips by collector and date: a trip goes on until a gap of more than ``gap_days``.

    A trip is named after its smallest specimen id; a specimen alone is noise
    (-1), one without all eligibility flags, a single day and a surname gets null.
    Gaps are looked for between a collector's days, not specimens, so a
    collector with very many specimens is a short list of days.
    """
    eligible = F.col("eventdate_eligible") & F.col("recordnumber_eligible") & F.col("recordedby_eligible")
    specimens = latest_versions(occurrences).select(
        "gbifid",
        F.when(eligible & F.col(SURNAME).isNotNull(), single_day("eventdate")).alias("day"),
        F.lower(trim_ws(SURNAME)).alias("collector"),
    )
    dated = specimens.filter(F.col("day").isNotNull())
    days = dated.groupBy("collector", "day").agg(F.min("gbifid").alias("first_id"), F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("collector").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True)).cast("int")
    numbered = days.withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(by_day))
    trip = Window.partitionBy("collector", "stretch")
    alone = F.sum("n").over(trip) == 1
    trips = numbered.select(
        "collector",
        "day",
        F.when(alone, F.lit(-1)).otherwise(F.min("first_id").over(trip)).cast("bigint").alias("trip"),
        F.when(~alone, F.min("day").over(trip)).alias("trip_start"),
        F.when(~alone, F.max("day").over(trip)).alias("trip_end"),
    )
    placed = dated.join(trips, ["collector", "day"]).select("gbifid", "trip", "trip_start", "trip_end")
    rest = specimens.filter(F.col("day").isNull()).select(
        "gbifid",
        F.lit(None).cast("bigint").alias("trip"),
        F.lit(None).cast("date").alias("trip_start"),
        F.lit(None).cast("date").alias("trip_end"),
    )
    return placed.unionByName(rest)


# --- DuckDB statements of the results, over the input tables ---------------

DAY_SQL = r"(CASE WHEN regexp_full_match(eventdate, '\d{4}-\d\d-\d\d') THEN TRY_CAST(eventdate AS DATE) END)"

REBUILD_TRIP_SUMMARIES_SQL = f"""WITH cur AS (
  SELECT * REPLACE ({_q.repair_sql(CID)} AS {CID}), {DAY_SQL} AS on_day FROM ({CURRENT_OCCURRENCES_SQL})),
names AS (SELECT {CID} AS c, {SURNAME} AS s, count(*) AS n FROM cur WHERE {SURNAME} IS NOT NULL GROUP BY ALL),
top AS (SELECT c, s FROM names QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, s) = 1)
SELECT {CID}, any_value(s) AS {SURNAME}, count(*) AS num_records,
       count(DISTINCT recordedby) AS recordedby_unique, count(DISTINCT recordnumber) AS recordnumber_unique,
       count(DISTINCT eventdate) AS eventdate_unique, count(DISTINCT countrycode) AS countrycode_unique,
       min(year) AS year_min, max(year) AS year_max, max(on_day) - min(on_day) + 1 AS duration_days,
       count(*) FILTER (hascoordinate) AS hascoordinate_count,
       100.0 * count(*) FILTER (hascoordinate) / count(*) AS hascoordinate_pct,
       100.0 * count(DISTINCT on_day) / (max(on_day) - min(on_day) + 1) AS days_active_pct
FROM cur LEFT JOIN top ON c = {CID} WHERE {CID} >= 0 GROUP BY {CID}"""

TRIP_RECORD_STATUS_SQL = f"""WITH {_q.RECORDED_CTE},
o AS (SELECT {_q.repair_sql(CID)} AS {CID}, gbifid, isincluster FROM occurrences),
t AS (
  SELECT {CID}, count(DISTINCT gbifid) AS num_records,
         count(DISTINCT gbifid) FILTER (isincluster) AS in_gbif_cluster,
         count(DISTINCT gbifid) FILTER (gbifid IN (SELECT Subject FROM rc WHERE Subject IS NOT NULL)) AS claimed
  FROM o WHERE {CID} >= 0 GROUP BY {CID})
SELECT {CID}, num_records, in_gbif_cluster, 100.0 * in_gbif_cluster / nullif(num_records, 0) AS in_gbif_cluster_pct,
       claimed, 100.0 * claimed / nullif(num_records, 0) AS claimed_pct FROM t"""

TRIP_MEMBERSHIP_HISTORY_SQL = f"""WITH v AS (
  SELECT gbifid, lastinterpreted AS t, {_q.repair_sql(CID)} AS c FROM occurrences WHERE gbifid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gbifid, lastinterpreted ORDER BY {CID} NULLS FIRST) = 1),
p AS (
  SELECT * FROM v WINDOW w AS (PARTITION BY gbifid ORDER BY t NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR lag(c) OVER w IS DISTINCT FROM c)
SELECT gbifid, t AS valid_from, lead(t) OVER (PARTITION BY gbifid ORDER BY t NULLS FIRST) AS valid_to,
       c AS {CID} FROM p"""

DISCOVER_COLLECTING_TRIPS_SQL = f"""WITH s AS (
  SELECT gbifid, lower({_q.trim_sql(SURNAME)}) AS who,
         CASE WHEN eventdate_eligible AND recordnumber_eligible AND recordedby_eligible AND {SURNAME} IS NOT NULL
              THEN {DAY_SQL} END AS day
  FROM ({CURRENT_OCCURRENCES_SQL})),
g AS (
  SELECT *, day - lag(day) OVER (PARTITION BY who ORDER BY day, gbifid) > {TRIP_GAP_DAYS} AS gap FROM s WHERE day IS NOT NULL),
k AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY who ORDER BY day, gbifid) AS stretch FROM g),
t AS (SELECT who, stretch, min(gbifid) AS trip, count(*) AS n, min(day) AS a, max(day) AS b FROM k GROUP BY ALL)
SELECT gbifid, CASE WHEN n = 1 THEN -1 ELSE trip END AS trip, CASE WHEN n > 1 THEN a END AS trip_start,
       CASE WHEN n > 1 THEN b END AS trip_end FROM k JOIN t USING (who, stretch)
UNION ALL SELECT gbifid, NULL, NULL, NULL FROM s WHERE day IS NULL"""
