"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from collectorlink.sources import files


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint; a new checkpoint has a new one.

    Batch numbers restart with a new checkpoint, so outputs carry both.
    """
    found = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(found)["id"]


def batch_folder(out_dir: str, stream: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch={stream}-{batch_id:012d}"


def next_version(spark: SparkSession, table_path: str, stream: str, batch_id: int) -> str | None:
    """Folder for the table version a batch makes; ``None`` if it made one already."""
    root, made_by = table_path.rstrip("/"), f"-{stream}-{batch_id:012d}"
    done = [d for d in files.list_dirs(spark, root) if d.startswith("v=") and files.is_complete(spark, f"{root}/{d}")]
    if any(d.endswith(made_by) for d in done):
        return None
    number = int(done[-1][2:14]) + 1 if done else 0
    return f"{root}/v={number:012d}{made_by}"


def write_batch_once(df: DataFrame, out_dir: str, stream: str, batch_id: int) -> None:
    """Write one micro-batch's output exactly once, keyed by stream and batch id.

    A replayed batch (after a failure between writing and committing the
    stream's progress) finds its folder complete and writes nothing; a partly
    written folder is overwritten.
    """
    path = batch_folder(out_dir, stream, batch_id)
    if files.is_complete(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(path)


def run_unwritten(df: DataFrame) -> None:
    """Compute a replayed batch whose output exists already, so that the stream's state moves on with it."""
    df.write.format("noop").mode("overwrite").save()


def read_batches(spark: SparkSession, out_dir: str, schema: StructType | str) -> DataFrame:
    """Union of all complete batch folders (empty when none)."""
    done = [
        f"{out_dir.rstrip('/')}/{d}"
        for d in files.list_dirs(spark, out_dir)
        if d.startswith("batch=") and files.is_complete(spark, f"{out_dir.rstrip('/')}/{d}")
    ]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def write_version(df: DataFrame, table_path: str, stream: str, batch_id: int) -> None:
    """Replace a small result table by writing the version of this batch."""
    path = next_version(df.sparkSession, table_path, stream, batch_id)
    if path is None:
        run_unwritten(df)
    else:
        df.write.mode("overwrite").parquet(path)


def read_latest(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame:
    latest = files.latest_complete_version(spark, table_path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)
