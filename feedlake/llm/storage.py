"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENT_ROWS = 1 << 20


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder, which every executor can reach."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps may then read it several times, also after executors are lost.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """``df`` for a join: sent to every task if it has at most ``most`` rows, shuffled otherwise.

    Meant for stored tables with a few numbers in each row, which are cheap to
    count.  Sending them saves a shuffle of the other side.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
