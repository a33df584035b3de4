"""The streaming jobs: upsert, claim verification, reconciliation, daily
volume and trip attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from collectorlink.operators import attribution, claims, profiles, reconcile, upsert
from collectorlink.sources import files
from collectorlink.sources.buckets import read_buckets, update_buckets
from collectorlink.streaming.common import (
    batch_folder,
    read_batches,
    read_latest,
    read_stream,
    run_unwritten,
    run_until_caught_up,
    stream_id,
    write_batch_once,
    write_version,
)

CID = "cluster_stage1_id"
UPSERT_COLUMNS = [
    "gbifid",
    CID,
    "recordedby_first_familyname",
    "recordnumber_mainnumber",
    "year",
    "eventdate",
    "datasetkey",
    "lastinterpreted",
]


# --- current occurrence table ---------------------------------------------------


def stream_occurrence_upsert(
    spark: SparkSession, source_dir: str, schema: StructType, table_path: str, checkpoint: str, buckets: int = 32
) -> None:
    """Merge each micro-batch of arriving versions into the current table.

    The table is partitioned into ``buckets`` by specimen id, and a batch rewrites only
    those it has specimens of; choose so many that one bucket suits one task.
    The best version per specimen wins (see ``operators.upsert``), so a batch
    replayed after a failure leaves the table as it was.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        update_path = f"{checkpoint.rstrip('/')}/merged/{batch_id}"
        update_buckets(batch, table_path, "gbifid", upsert.merge_versions, buckets, update_path)

    q = (
        read_stream(spark, source_dir, schema)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def current_occurrences(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return read_buckets(spark, table_path, schema).select(*UPSERT_COLUMNS)


# --- claim verification -------------------------------------------------------


def stream_claim_verification(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    occurrences: DataFrame,
    profiles_df: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> None:
    """Append the verified claims of each arriving batch of claims.

    Verification is a stream-static join, so each claim row is verified once
    as it arrives; the file sink's commit log makes the appends exactly once
    across restarts.
    """
    stream = read_stream(spark, source_dir, schema)
    verified = claims.verify_claims(stream, occurrences, profiles_df)
    q = (
        verified.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


# --- reconciliation -------------------------------------------------------------

RECONCILE_SCHEMA = (
    "query_id bigint, rank int, gbifid bigint, name string, score int, match boolean, type string, view_url string"
)


def stream_reconcile_requests(
    spark: SparkSession, source_dir: str, schema: StructType, key_index: str, out_dir: str, checkpoint: str
) -> None:
    """Answer each micro-batch of requests from the stored index of the key table.

    ``key_index`` is the path of an index that ``operators.reconcile.write_key_index``
    made, the same that serves batches.  Each batch writes its answers to a folder of its own, exactly once.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(reconcile.reconcile(batch, key_index), out_dir, stream_id(spark, checkpoint), batch_id)

    q = (
        read_stream(spark, source_dir, schema)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def reconcile_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, RECONCILE_SCHEMA)


# --- daily volume -----------------------------------------------------------------

VOLUME_SCHEMA = "day date, datasetkey string, rows bigint"


def stream_interpretation_volume(
    spark: SparkSession, source_dir: str, schema: StructType, table_path: str, checkpoint: str
) -> None:
    """Rows per (UTC day of ``lastinterpreted``, dataset), late rows included.

    A streaming aggregation without a watermark: no row is ever too late, and
    the state is one count per (day, dataset).  Each batch writes the
    complete, updated table as a new version.
    """
    stream = read_stream(spark, source_dir, schema)
    counts = stream.groupBy(
        F.to_date(F.col("lastinterpreted")).alias("day"), "datasetkey"
    ).agg(F.count(F.lit(1)).alias("rows"))
    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: write_version(df, table_path, stream_id(spark, checkpoint), bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def interpretation_volume(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, VOLUME_SCHEMA)


# --- trip attribution -----------------------------------------------------------

# one row for each change of a trip's verdict, numbered by the batch that made it
VERDICT_SCHEMA = (
    "cluster_stage1_id bigint, "
    "verdict struct<Object: string, Family: string, Given: string, recordedby_first_familyname: string>, "
    "change bigint"
)


def person_names(profiles_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Published names of every id a verified claim can cite (see
    ``operators.profiles.published_names``); static, so streams join it."""
    return profiles.published_names(profiles_df, registry)


def stream_trip_attribution(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    occurrences: DataFrame,
    profiles_df: DataFrame,
    registry: DataFrame,
    table_path: str,
    checkpoint: str,
) -> None:
    """Keep the trip-consensus table current while claims arrive.

    Arriving claims are verified and paired with their trips by stream-static
    joins; the per-trip state is the mergeable aggregate consensus needs
    (smallest and largest person and surname, smallest names), kept in
    Spark's state store.  A batch writes only the trips whose verdict it
    changed, so a trip without new evidence is never written again, and one
    that loses its consensus is written once more, without a person.
    """
    stream = read_stream(spark, source_dir, schema)
    verified = claims.verify_claims(stream, occurrences, profiles_df)
    evidence = attribution.trip_evidence(verified, occurrences, person_names(profiles_df, registry))
    agg = evidence.groupBy(CID).agg(
        F.min("Object").alias("_omin"),
        F.max("Object").alias("_omax"),
        F.min("surname").alias("_smin"),
        F.max("surname").alias("_smax"),
        F.min("Family").alias("Family"),
        F.min("Given").alias("Given"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        made_by = stream_id(spark, checkpoint)
        if files.is_complete(spark, batch_folder(table_path, made_by, batch_id)):
            run_unwritten(batch)
            return
        earlier = read_batches(spark, table_path, VERDICT_SCHEMA)
        number = (earlier.agg(F.max("change")).first()[0] or 0) + 1
        agreed = F.struct(
            F.col("_omin").alias("Object"), "Family", "Given", F.col("_smin").alias("recordedby_first_familyname")
        )
        now = batch.select(CID, F.when(attribution.is_consensus(), agreed).alias("verdict"))
        changed = now.join(_newest(earlier).withColumnRenamed("verdict", "old"), CID, "left")
        changed = changed.filter(~F.col("verdict").eqNullSafe(F.col("old")))
        write_batch_once(changed.select(CID, "verdict", F.lit(number).cast("bigint").alias("change")), table_path, made_by, batch_id)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def _newest(changes: DataFrame) -> DataFrame:
    """``(trip, verdict)`` after all changes; the verdict of a trip without consensus is null."""
    last = changes.groupBy(CID).agg(F.max(F.struct("change", "verdict")).alias("last"))
    return last.select(CID, "last.verdict")


def trip_consensus_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Trips that have consensus now, with their person and names."""
    newest = _newest(read_batches(spark, table_path, VERDICT_SCHEMA))
    return newest.filter("verdict is not null").select(CID, "verdict.*")
