"""Current-version merge of re-interpreted occurrence records.

Records of one specimen (``gbifid``) arrive as versions stamped with
``lastinterpreted``.  The current table keeps, per ``gbifid``, the version
with the greatest stamp; among equal stamps the row whose columns compare
smallest, column by column with nulls first, wins.  That is a total
order, so the result does not depend on arrival order, and keeping the best
version is associative, commutative and idempotent: merging batches in any
grouping, or merging the same batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "gbifid", stamp: str = "lastinterpreted") -> DataFrame:
    """One row per non-null ``key``: its best version.

    ``row_number() = 1`` per key over (newest stamp, smallest values), which
    Spark plans as a window group limit: every map task keeps only its best
    version per key before the shuffle, so a key with very many versions never
    sends them all to one task.
    """
    cols = df.columns
    w = Window.partitionBy(key).orderBy(F.desc_nulls_last(stamp), *[F.asc_nulls_first(c) for c in cols])
    ranked = df.filter(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") == 1).select(*cols)


def merge_versions(current: DataFrame, updates: DataFrame, key: str = "gbifid", stamp: str = "lastinterpreted") -> DataFrame:
    """Merge ``updates`` into ``current``: the best version per key wins."""
    return latest_versions(current.unionByName(updates), key, stamp)


def upsert_into(spark, updates: DataFrame, table_path: str, key: str = "gbifid", stamp: str = "lastinterpreted") -> str:
    """Merge ``updates`` into the current table stored at ``table_path``.

    The table is a folder of versions (``v=000000``, ``v=000001``...); each
    merge reads the newest complete version, writes the merged result as the
    next version and completes it with Spark's success marker, so a reader or
    a restarted merge never sees a partial version.  An older version never
    overwrites a newer row because the merge keeps the best version per key.
    Returns the path of the version written.
    """
    from collectorlink.sources.files import latest_complete_version, next_version_path

    latest = latest_complete_version(spark, table_path)
    merged = updates if latest is None else spark.read.parquet(latest).unionByName(updates)
    out = next_version_path(spark, table_path)
    latest_versions(merged, key, stamp).write.mode("error").parquet(out)
    return out


# --- DuckDB statements of the results, over the input tables ---------------

def _best_sql(cols: str) -> str:
    from collectorlink.schemas import OCCURRENCE_COLUMNS

    order = ", ".join(f"{n} ASC NULLS FIRST" for n, _ in OCCURRENCE_COLUMNS)
    return f"""SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY gbifid ORDER BY lastinterpreted DESC NULLS LAST, {order}) AS _rn
  FROM occurrences WHERE gbifid IS NOT NULL) WHERE _rn = 1"""


UPSERT_OCCURRENCES_SQL = CURRENT_OCCURRENCES_SQL = _best_sql("* EXCLUDE (_rn)")
STREAM_OCCURRENCE_UPSERT_SQL = _best_sql(
    "gbifid, cluster_stage1_id, recordedby_first_familyname, recordnumber_mainnumber, year, eventdate, datasetkey, lastinterpreted"
)
INTERPRETATION_VOLUME_BY_DAY_SQL = """SELECT CAST(lastinterpreted AS DATE) AS day, datasetkey, count(*) AS rows
FROM occurrences GROUP BY 1, 2"""
