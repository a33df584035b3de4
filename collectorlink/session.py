"""Session helpers shared by jobs that need a scratch or checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (a side is only broadcast once its measured size is under the
# threshold), splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def has_checkpoint_root(spark: SparkSession) -> bool:
    return bool(_configured_root(spark))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  It must be set: on a cluster a machine-local
    folder would be lost with its executor.
    """
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/collectorlink/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, and gives every later use of the table the same rows.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tasks_for(spark: SparkSession, rows: int, most: int = 500_000) -> Iterator[None]:
    """Within the block, shuffles deal ``rows`` among so many tasks that one gets about ``most``, whatever the size.

    The session's own number of shuffle partitions is the least, and is set again afterwards.
    """
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    spark.conf.set(name, str(max(int(own), ceil(rows / most))))
    try:
        yield
    finally:
        spark.conf.set(name, own)


def join_in_place(rows: DataFrame, few: DataFrame, on: str, most: int = 1_000_000) -> DataFrame:
    """Inner join that compares ``rows`` where they are read and never sends them between tasks.

    ``few`` is a stored table of short rows, such as questions.  It is sent to
    every task instead, about ``most`` rows at a time, whatever its size.
    """
    times = max(1, ceil(few.count() / most))
    turn = F.pmod(F.xxhash64(*few.columns), F.lit(times))
    return reduce(DataFrame.unionByName, [rows.join(F.broadcast(few.filter(turn == i)), on) for i in range(times)])
