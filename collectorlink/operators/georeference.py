"""Coordinates for specimens without any: inferred from others, or listed for people to find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.functions import repair_id, trim_ws
from collectorlink.operators.attribution import CID, left_join_keeping_nulls
from collectorlink.operators.keys import DAY_FIELDS, EVENT_FIELDS, row_key
from collectorlink.operators.trips import DAY_SQL, single_day
from collectorlink.operators.upsert import CURRENT_OCCURRENCES_SQL, latest_versions

LAT, LON = "decimallatitude", "decimallongitude"


def located() -> Column:
    """Whether a row has valid coordinates; never null."""
    return F.coalesce(F.col(LAT).between(-90, 90) & F.col(LON).between(-180, 180), F.lit(False))


def georeference_specimens(occurrences: DataFrame) -> DataFrame:
    """Every occurrence row with its own or inferred coordinates and where they come from.

    A specimen without valid coordinates takes the mean of the located specimens
    of its collecting event, else of its collector's day.  Each distinct
    position of a specimen counts once, and inferred positions never serve others.
    """
    rows = occurrences.select(
        "gbifid",
        LAT,
        LON,
        located().alias("located"),
        row_key(EVENT_FIELDS).alias("event"),
        F.when(single_day("eventdate").isNotNull(), row_key(DAY_FIELDS)).alias("day"),
    )

    def means(key: str) -> DataFrame:
        positions = rows.filter(F.col("located") & F.col(key).isNotNull()).select(key, "gbifid", LAT, LON).distinct()
        return positions.groupBy(key).agg(F.avg(LAT).alias(f"{key}_lat"), F.avg(LON).alias(f"{key}_lon"))

    own = rows.filter("located").select("gbifid", LAT, LON, F.lit("specimen_metadata").alias("coordinate_source"))
    by_event, by_day = means("event").withColumnRenamed("event", "_event"), means("day").withColumnRenamed("day", "_day")
    placed = left_join_keeping_nulls(rows.filter("NOT located"), by_event, "event", "_event")
    placed = left_join_keeping_nulls(placed, by_day, "day", "_day")
    inferred = placed.select(
        "gbifid",
        F.coalesce("event_lat", "day_lat").alias(LAT),
        F.coalesce("event_lon", "day_lon").alias(LON),
        F.when(F.col("event_lat").isNotNull(), "collecting_event")
        .when(F.col("day_lat").isNotNull(), "collector_day")
        .alias("coordinate_source"),
    )
    return own.unionByName(inferred)


def georeferencing_worklist(occurrences: DataFrame) -> DataFrame:
    """Each trip's days without a located specimen, with their localities and the nearest located days.

    Rests on the latest version of each specimen.  Specimens are first reduced to
    one row per trip and day, so the search for the nearest days only orders days.
    """
    specimens = latest_versions(occurrences).select(
        repair_id(CID).alias(CID), single_day("eventdate").alias("day"), trim_ws("locality").alias("locality"), LAT, LON, located().alias("located")
    )
    days = specimens.filter((F.col(CID) >= 0) & F.col("day").isNotNull()).groupBy(CID, "day").agg(
        F.count(F.lit(1)).alias("specimens"),
        F.array_sort(F.collect_set(F.when(F.col("locality") != "", F.col("locality")))).alias("localities"),
        F.avg(F.when(F.col("located"), F.col(LAT))).alias("latitude"),
        F.avg(F.when(F.col("located"), F.col(LON))).alias("longitude"),
    )
    place = F.when(F.col("latitude").isNotNull(), F.struct("day", "latitude", "longitude"))
    in_order = Window.partitionBy(CID).orderBy("day")
    before = F.last(place, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # the next located day is the last one seen in reverse order, which needs no second pass over what follows
    after = F.last(place, ignorenulls=True).over(Window.partitionBy(CID).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))
    listed = days.withColumns({"before": before, "after": after}).filter("latitude IS NULL")
    nearest = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("before", "after") for c in ("day", "latitude", "longitude")]
    return listed.select(CID, "day", "specimens", "localities", *nearest)


GEOREFERENCING_WORKLIST_SQL = f"""WITH s AS (
  SELECT {_q.repair_sql(CID)} AS c, {DAY_SQL} AS d, {_q.trim_sql('locality')} AS locality, {LAT} AS lat, {LON} AS lon,
         COALESCE({LAT} BETWEEN -90 AND 90 AND {LON} BETWEEN -180 AND 180, false) AS ok
  FROM ({CURRENT_OCCURRENCES_SQL})),
t AS (SELECT * FROM s WHERE c >= 0 AND d IS NOT NULL),
placed AS (SELECT c, d, avg(lat) AS lat, avg(lon) AS lon FROM t WHERE ok GROUP BY c, d),
todo AS (SELECT c, d, count(*) AS n, {_q.sorted_set_sql("nullif(locality, '')")} AS localities FROM t GROUP BY c, d HAVING NOT bool_or(ok))
SELECT todo.c AS {CID}, todo.d AS day, n AS specimens, localities, b.d AS before_day, b.lat AS before_latitude, b.lon AS before_longitude,
       a.d AS after_day, a.lat AS after_latitude, a.lon AS after_longitude
FROM todo LEFT JOIN placed b ON b.c = todo.c AND b.d = (SELECT max(d) FROM placed p WHERE p.c = todo.c AND p.d < todo.d)
LEFT JOIN placed a ON a.c = todo.c AND a.d = (SELECT min(d) FROM placed p WHERE p.c = todo.c AND p.d > todo.d)"""

GEOREFERENCE_SPECIMENS_SQL = f"""WITH r AS (
  SELECT gbifid, {LAT} AS lat, {LON} AS lon,
         COALESCE({LAT} BETWEEN -90 AND 90 AND {LON} BETWEEN -180 AND 180, false) AS located,
         CASE WHEN {_q.repair_sql('cluster_stage1_id')} <> -1 THEN recordedby_first_familyname END AS who,
         who || ' ' || recordnumber_mainnumber || ' ' || year AS event,
         who || ' ' || CAST({DAY_SQL} AS VARCHAR) AS day_key
  FROM occurrences),
e AS (SELECT event, avg(lat) AS a, avg(lon) AS b FROM (SELECT DISTINCT event, gbifid, lat, lon FROM r WHERE located) GROUP BY 1),
d AS (SELECT day_key, avg(lat) AS a, avg(lon) AS b FROM (SELECT DISTINCT day_key, gbifid, lat, lon FROM r WHERE located) GROUP BY 1)
SELECT gbifid, CASE WHEN located THEN lat ELSE COALESCE(e.a, d.a) END AS {LAT},
       CASE WHEN located THEN lon ELSE COALESCE(e.b, d.b) END AS {LON},
       CASE WHEN located THEN 'specimen_metadata' WHEN e.a IS NOT NULL THEN 'collecting_event'
            WHEN d.a IS NOT NULL THEN 'collector_day' END AS coordinate_source
FROM r LEFT JOIN e USING (event) LEFT JOIN d USING (day_key)"""
