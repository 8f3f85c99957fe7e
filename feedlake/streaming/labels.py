"""Fraud-case decisions applied to the transactions table as they stream in.

Decisions may arrive in any order and any batching.  A streaming
aggregation keeps, per transaction key, the decision with the latest
``updated_ts`` (ties: larger ``update_id``); a later-arriving older decision
never wins because ``max`` ignores it.  Each micro-batch logs the keys it
changed to an update log.  The output table is partitioned by ``step``;
each batch recomputes only the step partitions its decisions touch, as the
base rows of those steps with every decision so far applied, and overwrites
just those partitions.  Recomputing from the base is deterministic, so a
retried batch changes nothing, and a decision whose key matches no row
(NULL key parts never match) is added exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators import dedup, shape
from feedlake.plans import loading
from feedlake.plans import transactions as tx
from feedlake.streaming.feed import file_stream, log_batch, read_log, run_until_caught_up

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("origin_id", T.StringType()),
        T.StructField("destination_id", T.StringType()),
        T.StructField("updated_ts", T.TimestampNTZType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("fraud", T.BooleanType()),
    ]
)


def latest_decisions(stream: DataFrame) -> DataFrame:
    """Per transaction key (NULL parts grouping together), the latest decision so far."""
    best = F.max(F.struct("updated_ts", "update_id", "fraud")).alias("_w")
    return stream.groupBy(*tx.TRANSACTION_KEY).agg(best).select(
        *tx.TRANSACTION_KEY, "_w.updated_ts", "_w.update_id", "_w.fraud"
    )


def decisions_so_far(spark: SparkSession, log: str) -> DataFrame:
    rows = read_log(spark, log, DECISION_SCHEMA).drop("batch")
    return dedup.keep_last(rows, tx.TRANSACTION_KEY, ["updated_ts", "update_id"]).select(*tx.TRANSACTION_KEY, "fraud")


def label_upsert_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    base_table: str,
    output_table: str,
    log: str,
    checkpoint: str,
    max_files: int | None = 1,
) -> DataFrame:
    """Stream decision files into ``output_table`` = ``base_table`` with decisions applied.

    ``output_table`` must be partitioned by ``step`` and start as a copy of
    ``base_table``; a base table partitioned by ``step`` too lets each batch
    read only the steps it touches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, log, batch_id)
        steps = batch.select(F.col("step").alias("_step")).distinct()
        touched = F.col("step").eqNullSafe(F.col("_step"))
        base = spark.table(base_table).join(steps, touched, "left_semi")
        decisions = decisions_so_far(spark, log).join(steps, touched, "left_semi")
        out_schema = spark.table(output_table).schema
        result = loading.upsert(base, decisions, tx.TRANSACTION_KEY, ["fraud"], out_schema)
        loading.overwrite_partitions(spark, output_table, shape.conform(result, out_schema).hint("rebalance", "step"))

    stream = file_stream(spark, source, schema, max_files)
    writer = latest_decisions(stream).writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return spark.table(output_table).select(*tx.TABLE_COLUMNS)
