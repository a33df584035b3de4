"""Where people were on a day: how far apart their own specimens lie, and whom they met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectorlink.operators.attribution import ATTRIBUTE_SPECIMENS_SQL
from collectorlink.operators.trips import DAY_SQL, single_day
from collectorlink.session import stored

EARTH_KM = 6371.0
BLOCK = 500  # positions compared with each other at once
ROUNDING_KM = 0.001  # more than distances are off by rounding
DAY = ["profile", "eventdate"]


def great_circle_km(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    """Distance of two positions in degrees on a sphere, by the haversine formula."""
    north, east = F.sin(F.radians(b_lat - a_lat) / 2), F.sin(F.radians(b_lon - a_lon) / 2)
    chord = north * north + F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat)) * east * east
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def day_specimens(attributed: DataFrame) -> DataFrame:
    """``(profile, eventdate, gbifid, lat, lon)``: attributed specimens of a single day with valid coordinates, each once."""
    rows = attributed.select(
        F.col("bionomia_profile_id").alias("profile"),
        "eventdate",
        "gbifid",
        F.col("decimallatitude").alias("lat"),
        F.col("decimallongitude").alias("lon"),
    ).filter("profile IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    return rows.filter(single_day("eventdate").isNotNull()).distinct()


def collector_day_distances(attributed: DataFrame) -> DataFrame:
    """Per person and day with several positions: specimens, positions and the greatest distance.

    ``attributed`` are occurrences with the person they are attributed to.
    Distances are measured between distinct positions.  With all of them
    within ``radius`` of a centre and two known to lie ``span`` apart, the two
    farthest are each at least ``span - radius`` from the centre, so positions
    nearer to it are left out.  The others are compared in blocks, and no task
    holds more than two blocks of a day at once.
    """
    rows = stored(day_specimens(attributed), "day-specimens")
    days = rows.groupBy(*DAY).agg(
        F.count_distinct("gbifid").alias("specimens"),
        F.count_distinct("lat", "lon").alias("positions"),
        F.avg("lat").alias("mid_lat"),
        F.avg("lon").alias("mid_lon"),
    )
    days = stored(days.filter("positions > 1"), "day-figures")

    from_centre = great_circle_km(F.col("mid_lat"), F.col("mid_lon"), F.col("lat"), F.col("lon"))
    places = rows.select(*DAY, "lat", "lon").distinct().join(days, DAY).select(*DAY, "lat", "lon", from_centre.alias("out"))
    places = stored(places, "day-positions")
    ends = places.groupBy(*DAY).agg(F.max("out").alias("radius"), F.max_by(F.struct("lat", "lon"), "out").alias("end"))
    from_end = great_circle_km(F.col("end.lat"), F.col("end.lon"), F.col("lat"), F.col("lon"))
    spans = places.join(ends, DAY).groupBy(*DAY).agg((F.max(from_end) - F.max("radius") - ROUNDING_KM).alias("least"))
    outer = stored(places.join(spans, DAY).filter("out >= least").select(*DAY, "lat", "lon"), "day-outer-positions")

    sizes = outer.groupBy(*DAY).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("lat", "lon"), F.col("blocks")).alias("block")
    blocks = outer.join(sizes, DAY).select(*DAY, block, F.struct("lat", "lon").alias("place"))
    blocks = stored(blocks.groupBy(*DAY, "block").agg(F.collect_list("place").alias("places")), "day-blocks")
    visiting = blocks.select(*DAY, F.col("places").alias("visitors"), F.explode(F.sequence(F.lit(0), "block")).alias("block"))

    def farthest(a: Column) -> Column:
        return F.array_max(F.transform("places", lambda b: great_circle_km(a.lat, a.lon, b.lat, b.lon)))

    met = visiting.join(blocks, [*DAY, "block"]).select(*DAY, F.array_max(F.transform("visitors", farthest)).alias("km"))
    return days.join(met.groupBy(*DAY).agg(F.max("km").alias("max_km")), DAY).select(*DAY, "specimens", "positions", "max_km")


def collector_encounters(attributed: DataFrame, km: float = 10.0) -> DataFrame:
    """Pairs of people with positions at most ``km`` apart on the same day, and on how many days.

    Space is cut into cubes of that width, with the Earth as a sphere in it, so
    neither the poles nor the 180th meridian are special.  Positions so near to
    each other lie in the same cube or in neighbouring ones; only those are compared.
    """
    if km <= 0:
        raise ValueError("km must be above 0")
    places = day_specimens(attributed).select("profile", "eventdate", "lat", "lon").distinct()
    lat, lon, width = F.radians("lat"), F.radians("lon"), km + ROUNDING_KM
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = stored(places.withColumns({n: F.floor(a * EARTH_KM / width) for n, a in axes.items()}), "day-cubes")
    visits = placed.withColumnsRenamed({"profile": "person_a", "lat": "a_lat", "lon": "a_lon"})
    for axis in axes:
        visits = visits.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = great_circle_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon")) <= km
    met = visits.join(placed, ["eventdate", *axes]).filter((F.col("person_a") < F.col("profile")) & near)
    days = met.select("person_a", F.col("profile").alias("person_b"), single_day("eventdate").alias("day")).distinct()
    return days.groupBy("person_a", "person_b").agg(
        F.count("day").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


COLLECTOR_ENCOUNTERS_SQL = f"""WITH a AS ({ATTRIBUTE_SPECIMENS_SQL}),
p AS (
  SELECT DISTINCT bionomia_profile_id AS who, {DAY_SQL} AS day, decimallatitude AS lat, decimallongitude AS lon
  FROM a WHERE bionomia_profile_id IS NOT NULL AND {DAY_SQL} IS NOT NULL
    AND decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180)
SELECT a.who AS person_a, b.who AS person_b, count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
FROM p a JOIN p b USING (day)
WHERE a.who < b.who AND 2 * {EARTH_KM} * asin(least(1, sqrt(
        power(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 10
GROUP BY 1, 2"""

COLLECTOR_DAY_DISTANCES_SQL = f"""WITH a AS ({ATTRIBUTE_SPECIMENS_SQL}),
r AS (
  SELECT bionomia_profile_id AS profile, eventdate, gbifid, decimallatitude AS lat, decimallongitude AS lon
  FROM a WHERE bionomia_profile_id IS NOT NULL AND {DAY_SQL} IS NOT NULL
    AND decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180),
n AS (
  SELECT profile, eventdate, count(DISTINCT gbifid) AS specimens, count(DISTINCT (lat, lon)) AS positions
  FROM r GROUP BY 1, 2),
p AS (SELECT DISTINCT profile, eventdate, lat, lon FROM r),
d AS (
  SELECT a.profile, a.eventdate, max(2 * {EARTH_KM} * asin(least(1, sqrt(
           power(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2))))) AS max_km
  FROM p a JOIN p b ON a.profile = b.profile AND a.eventdate = b.eventdate GROUP BY 1, 2)
SELECT profile, eventdate, specimens, positions, max_km FROM n JOIN d USING (profile, eventdate) WHERE positions > 1"""
