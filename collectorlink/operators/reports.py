"""Reports, lookups and exports over the occurrence and trip tables.

Per-trip pages of a web front end become table-wide jobs here: every trip
at once, with the trip id as an output column.  Single-trip and
single-parameter variants are filters over the same plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink import sqlparts as _q
from collectorlink.functions import repair_id
from collectorlink.functions.iri import OCCURRENCE_URL, PERSON_URL
from collectorlink.operators.ranking import number_rows

CID = "cluster_stage1_id"
EN_DASH = "–"
LARGE_TRIP = 50
TRIP_BASE = "/cluster/"

LOCATOR_COLUMNS = ["gbifid", "scientificname", "eventdate", "locality", "recordedby", "recordnumber"]
LOCALITY_COLUMNS = [
    CID,
    "gbifid",
    "eventdate",
    "recordedby",
    "recordedby_first_familyname",
    "recordnumber",
    "recordnumber_mainnumber",
    "locality",
    "decimallatitude",
    "decimallongitude",
    "catalognumber",
    "scientificname",
]


def _clustered(occurrences: DataFrame, cid: int | None = None) -> DataFrame:
    """Occurrences with a usable trip id (repaired, present, not -1).

    With ``cid``, the rows of that one trip instead (any id is honoured).
    """
    occ = occurrences.withColumn(CID, repair_id(CID))
    if cid is not None:
        return occ.filter(F.col(CID) == F.lit(cid))
    return occ.filter(F.col(CID) != -1)


def _link(href: F.Column, label: F.Column) -> F.Column:
    return F.to_json(F.struct(href.alias("href"), label.alias("label")))


def occurrence_link(gbifid: str = "gbifid") -> F.Column:
    return _link(F.concat(F.lit(OCCURRENCE_URL), F.col(gbifid).cast("string")), F.col(gbifid))


def trip_listing(attributed_trips: DataFrame) -> DataFrame:
    """Display label ``<surname> in <year_min>[–<year_max>]`` and a large-trip flag."""
    ymax_part = F.when(
        F.col("year_max").isNotNull() & (F.col("year_max") != F.col("year_min")),
        F.concat(F.lit(EN_DASH), F.col("year_max").cast("string")),
    ).otherwise(F.lit(""))
    label = F.when(
        F.col("recordedby_first_familyname").isNotNull() & F.col("year_min").isNotNull(),
        F.concat(F.col("recordedby_first_familyname"), F.lit(" in "), F.col("year_min").cast("string"), ymax_part),
    )
    return attributed_trips.select(
        CID,
        label.alias("label"),
        "num_records",
        (F.col("num_records") > LARGE_TRIP).alias("is_large"),
        "profile_Object",
    )


def trip_report(attributed_trips: DataFrame) -> DataFrame:
    """Supplied summary fields plus a link to the attributed person."""
    return attributed_trips.select(
        CID,
        "recordedby_first_familyname",
        "year_min",
        "year_max",
        "num_records",
        "habitat",
        "itinerary",
        "collecting_areas",
        "placenames",
        "regional_units",
        "hascoordinate_count",
        "hascoordinate_pct",
        F.concat(F.lit(PERSON_URL), F.col("profile_Object")).alias("profile_url"),
    )


def occurrence_report(occurrences: DataFrame, gbifid: int | None = None) -> DataFrame:
    """Identifying fields, trip, coordinates, record link and trip membership.

    Every occurrence, or those of one ``gbifid``.
    """
    cid = repair_id(CID)
    if gbifid is not None:
        occurrences = occurrences.filter(F.col("gbifid") == F.lit(gbifid))
    return occurrences.select(
        "gbifid",
        "scientificname",
        "recordedby",
        "eventdate",
        "locality",
        "countrycode",
        "basisofrecord",
        "institutionid",
        "datasetkey",
        cid.alias(CID),
        "decimallatitude",
        "decimallongitude",
        F.concat(F.lit(OCCURRENCE_URL), F.col("gbifid").cast("string")).alias("occurrence_url"),
        F.coalesce(cid > -1, F.lit(False)).alias("in_trip"),
    )


def specimen_locator(occurrences: DataFrame, surname: str | None, number: str | None, year: int | None) -> DataFrame:
    """Specimens matching surname, record number and year exactly."""
    if surname is None or number is None or year is None:
        return occurrences.limit(0).select(occurrence_link().alias("link"), *LOCATOR_COLUMNS)
    hit = occurrences.filter(
        (F.col("recordedby_first_familyname") == F.lit(surname))
        & (F.col("recordnumber_mainnumber") == F.lit(number))
        & (F.col("year") == F.lit(year))
    )
    return hit.select(occurrence_link().alias("link"), *LOCATOR_COLUMNS)


def specimen_locator_batch(occurrences: DataFrame, requests: DataFrame) -> DataFrame:
    """The locator for every request row, as one three-key equi-join."""
    req = requests.select(
        "request_id", F.col("surname").alias("_s"), F.col("number").alias("_n"), F.col("year").alias("_y")
    ).filter(F.col("_s").isNotNull() & F.col("_n").isNotNull() & F.col("_y").isNotNull())
    occ = occurrences.select(
        *LOCATOR_COLUMNS, "recordedby_first_familyname", "recordnumber_mainnumber", F.col("year").alias("_year")
    )
    j = req.join(
        occ,
        (occ["recordedby_first_familyname"] == req["_s"])
        & (occ["recordnumber_mainnumber"] == req["_n"])
        & (occ["_year"] == req["_y"]),
        "inner",
    )
    return j.select("request_id", occurrence_link().alias("link"), *LOCATOR_COLUMNS)


def _trip_link(base: str) -> F.Column:
    return _link(F.concat(F.lit(base), F.col(CID).cast("string")), F.col(CID))


def who_was_there(summaries: DataFrame, year: int, base: str = TRIP_BASE) -> DataFrame:
    """Trips whose closed year interval holds ``year``."""
    t = summaries.withColumn(CID, repair_id(CID)).filter(
        (F.col("year_min") <= F.lit(year)) & (F.lit(year) <= F.col("year_max"))
    )
    return t.select(_trip_link(base).alias("link"), CID, "recordedby_first_familyname", "year_min", "year_max")


def who_was_there_batch(summaries: DataFrame, requests: DataFrame, base: str = TRIP_BASE) -> DataFrame:
    """Who-was-there for the year of every request.

    The range condition becomes an equi-join: each trip is expanded into the
    years of its interval that fall within the span of requested years
    (inverted or open intervals expand to nothing), then joined to the
    requests on the year.  Clipping to the requested span keeps a junk
    interval from expanding into millions of rows and loses no match.  The
    span is two scalar subqueries over the requests.
    """
    req = requests.select("request_id", F.col("year").alias("_ry")).filter(F.col("_ry").isNotNull())
    lo = req.agg(F.min("_ry")).scalar()
    hi = req.agg(F.max("_ry")).scalar()
    t = summaries.select(
        repair_id(CID).alias(CID), "recordedby_first_familyname", "year_min", "year_max"
    ).filter(F.col("year_min").isNotNull() & F.col("year_max").isNotNull() & (F.col("year_min") <= F.col("year_max")))
    start, stop = F.greatest(F.col("year_min"), lo), F.least(F.col("year_max"), hi)
    t = t.filter(start <= stop)
    years = t.withColumn("_year", F.explode(F.sequence(start, stop)))
    j = req.join(years, req["_ry"] == years["_year"], "inner")
    return j.select(
        "request_id", _trip_link(base).alias("link"), CID, "recordedby_first_familyname", "year_min", "year_max"
    )


def export_trip_claims(occurrences: DataFrame, assignments: DataFrame) -> DataFrame:
    """``(trip, gbifid, recordedBy, profile)`` for every specimen of each assigned trip.

    Any trip id is honoured, -1 included, since the curator chose it.
    """
    occ = occurrences.select(repair_id(CID).alias("_cid"), "gbifid").filter(F.col("_cid").isNotNull())
    a = assignments.select(F.col(CID), "profile")
    j = a.join(occ, a[CID] == occ["_cid"], "inner")
    return j.select(CID, "gbifid", F.lit("recordedBy").alias("predicate"), "profile")


def export_localities(occurrences: DataFrame, cids: list[int] | None = None) -> DataFrame:
    """Locality and collector fields of every specimen of every trip (or of ``cids``)."""
    occ = occurrences.withColumn(CID, repair_id(CID))
    if cids is not None:
        occ = occ.filter(F.col(CID).isin(list(cids)))
    else:
        occ = occ.filter(F.col(CID) != -1)
    return occ.select(*LOCALITY_COLUMNS)


def trip_points(occurrences: DataFrame, cid: int | None = None) -> DataFrame:
    """Mappable specimens of every trip (or of ``cid``): both coordinates present (0.0 counts)."""
    occ = _clustered(occurrences, cid).filter(
        F.col("decimallatitude").isNotNull() & F.col("decimallongitude").isNotNull()
    )
    return occ.select(
        CID, "gbifid", "recordedby_first_familyname", "recordnumber_mainnumber", "decimallatitude", "decimallongitude"
    )


TRIP_OCCURRENCE_COLUMNS = [
    "gbifid",
    CID,
    "recordedby_first_familyname",
    "recordnumber_mainnumber",
    "year",
    "eventdate",
    "locality",
    "decimallatitude",
    "decimallongitude",
    "datasetkey",
    "recordedby",
    "scientificname",
]


def trip_occurrences(occurrences: DataFrame, cid: int | None) -> DataFrame:
    """All specimens of one trip id (any id, -1 included; null gives none)."""
    occ = occurrences.withColumn(CID, repair_id(CID))
    if cid is None:
        return occ.limit(0).select(*TRIP_OCCURRENCE_COLUMNS)
    return occ.filter(F.col(CID) == F.lit(cid)).select(*TRIP_OCCURRENCE_COLUMNS)


def trip_itinerary(occurrences: DataFrame, cid: int | None = None) -> DataFrame:
    """Each trip's (or one trip's) specimens numbered in date-text order."""
    occ = _clustered(occurrences, cid).select(CID, "gbifid", "eventdate", "locality", "hascoordinate")
    order = [
        F.asc_nulls_first("eventdate"),
        F.asc_nulls_last("gbifid"),
        F.asc_nulls_first("locality"),
        F.asc_nulls_first("hascoordinate"),
    ]
    # numbered without a per-trip window, so a very large trip is spread over tasks
    numbered = number_rows(occ, order, group=CID, name="seq")
    return numbered.select(CID, "seq", "gbifid", "eventdate", "locality", "hascoordinate")


def trip_extent(occurrences: DataFrame, cid: int | None = None) -> DataFrame:
    """Mapped points per trip (or of ``cid``) and their bounding box (null box when none)."""
    occ = _clustered(occurrences, cid).select(CID, "decimallatitude", "decimallongitude")
    both = F.col("decimallatitude").isNotNull() & F.col("decimallongitude").isNotNull()
    lat = F.when(both, F.col("decimallatitude"))
    lon = F.when(both, F.col("decimallongitude"))
    return occ.groupBy(CID).agg(
        F.count_if(both).alias("points"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


# --- DuckDB statements of the results, over the input tables ---------------

_CID = _q.repair_sql("cluster_stage1_id")
_OCC_LINK = f"""json_object('href', '{OCCURRENCE_URL}' || CAST(gbifid AS VARCHAR), 'label', gbifid)::VARCHAR"""


def attributed_trips_sql(select: str) -> str:
    return f"""WITH {_q.CONSENSUS_CTE},
atr AS (SELECT {_CID.replace('cluster_stage1_id', 't.cluster_stage1_id')} AS cluster_stage1_id,
              t.* EXCLUDE (cluster_stage1_id), cons.Object AS profile_Object
       FROM trip_summaries t LEFT JOIN cons ON cons.cluster_stage1_id = {_CID.replace('cluster_stage1_id', 't.cluster_stage1_id')})
{select}"""


TRIP_LISTING_SQL = attributed_trips_sql(
    f"""SELECT cluster_stage1_id,
       CASE WHEN recordedby_first_familyname IS NOT NULL AND year_min IS NOT NULL THEN
         recordedby_first_familyname || ' in ' || CAST(year_min AS VARCHAR) ||
         CASE WHEN year_max IS NOT NULL AND year_max <> year_min THEN '{EN_DASH}' || CAST(year_max AS VARCHAR) ELSE '' END
       END AS label,
       num_records, num_records > {LARGE_TRIP} AS is_large, profile_Object FROM atr"""
)

TRIP_REPORT_SQL = attributed_trips_sql(
    f"""SELECT cluster_stage1_id, recordedby_first_familyname, year_min, year_max, num_records, habitat, itinerary,
       collecting_areas, placenames, regional_units, hascoordinate_count, hascoordinate_pct,
       '{PERSON_URL}' || profile_Object AS profile_url FROM atr"""
)

OCCURRENCE_REPORT_SQL = f"""SELECT gbifid, scientificname, recordedby, eventdate, locality, countrycode, basisofrecord,
       institutionid, datasetkey, {_CID} AS cluster_stage1_id, decimallatitude, decimallongitude,
       '{OCCURRENCE_URL}' || CAST(gbifid AS VARCHAR) AS occurrence_url, COALESCE({_CID} > -1, false) AS in_trip
FROM occurrences"""


def specimen_locator_sql(surname: str, number: str, year: int) -> str:
    return f"""SELECT {_OCC_LINK} AS link, gbifid, scientificname, eventdate, locality, recordedby, recordnumber
FROM occurrences WHERE recordedby_first_familyname = '{surname}' AND recordnumber_mainnumber = '{number}' AND year = {year}"""


SPECIMEN_LOCATOR_BATCH_SQL = f"""SELECT r.request_id, json_object('href', '{OCCURRENCE_URL}' || CAST(o.gbifid AS VARCHAR), 'label', o.gbifid)::VARCHAR AS link,
       o.gbifid, o.scientificname, o.eventdate, o.locality, o.recordedby, o.recordnumber
FROM lookup_requests r JOIN occurrences o
  ON o.recordedby_first_familyname = r.surname AND o.recordnumber_mainnumber = r.number AND o.year = r.year"""


def who_was_there_sql(year: int, base: str = TRIP_BASE) -> str:
    return f"""SELECT json_object('href', '{base}' || CAST({_CID} AS VARCHAR), 'label', {_CID})::VARCHAR AS link,
       {_CID} AS cluster_stage1_id, recordedby_first_familyname, year_min, year_max
FROM trip_summaries WHERE year_min <= {year} AND {year} <= year_max"""


WHO_WAS_THERE_BATCH_SQL = f"""WITH t AS (SELECT {_CID} AS cid, * FROM trip_summaries)
SELECT r.request_id, json_object('href', '{TRIP_BASE}' || CAST(t.cid AS VARCHAR), 'label', t.cid)::VARCHAR AS link,
       t.cid AS cluster_stage1_id, t.recordedby_first_familyname, t.year_min, t.year_max
FROM lookup_requests r JOIN t ON t.year_min <= r.year AND r.year <= t.year_max"""

EXPORT_TRIP_CLAIMS_SQL = f"""SELECT a.cluster_stage1_id, o.gbifid, 'recordedBy' AS predicate, a.profile
FROM trip_assignments a JOIN occurrences o ON {_CID.replace('cluster_stage1_id', 'o.cluster_stage1_id')} = a.cluster_stage1_id"""

_CLUSTERED = f"{_CID} IS NOT NULL AND {_CID} <> -1"

EXPORT_LOCALITIES_SQL = f"""SELECT {_CID} AS cluster_stage1_id, gbifid, eventdate, recordedby, recordedby_first_familyname,
       recordnumber, recordnumber_mainnumber, locality, decimallatitude, decimallongitude, catalognumber, scientificname
FROM occurrences WHERE {_CLUSTERED}"""

TRIP_POINTS_SQL = f"""SELECT {_CID} AS cluster_stage1_id, gbifid, recordedby_first_familyname, recordnumber_mainnumber,
       decimallatitude, decimallongitude
FROM occurrences WHERE {_CLUSTERED} AND decimallatitude IS NOT NULL AND decimallongitude IS NOT NULL"""


def trip_occurrences_sql(cid: int) -> str:
    return f"""SELECT gbifid, {_CID} AS cluster_stage1_id, recordedby_first_familyname, recordnumber_mainnumber, year,
       eventdate, locality, decimallatitude, decimallongitude, datasetkey, recordedby, scientificname
FROM occurrences WHERE {_CID} = {cid}"""


TRIP_ITINERARY_SQL = f"""SELECT {_CID} AS cluster_stage1_id,
       CAST(row_number() OVER (PARTITION BY {_CID} ORDER BY eventdate ASC NULLS FIRST, gbifid ASC NULLS LAST,
            locality ASC NULLS FIRST, hascoordinate ASC NULLS FIRST) AS INTEGER) AS seq,
       gbifid, eventdate, locality, hascoordinate
FROM occurrences WHERE {_CLUSTERED}"""

TRIP_EXTENT_SQL = f"""WITH o AS (SELECT {_CID} AS cid, decimallatitude AS lat, decimallongitude AS lon,
                  decimallatitude IS NOT NULL AND decimallongitude IS NOT NULL AS ok FROM occurrences)
SELECT cid AS cluster_stage1_id, count(*) FILTER (WHERE ok) AS points,
       min(lat) FILTER (WHERE ok) AS min_lat, max(lat) FILTER (WHERE ok) AS max_lat,
       min(lon) FILTER (WHERE ok) AS min_lon, max(lon) FILTER (WHERE ok) AS max_lon
FROM o WHERE cid IS NOT NULL AND cid <> -1 GROUP BY cid"""
