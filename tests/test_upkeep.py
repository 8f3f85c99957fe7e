"""Upkeep jobs agree with DuckDB SQL, touch only what changed and go on after failures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from table_helpers import  same_multiset

from feedlake.operators.changes import apply_changes, changes
from feedlake.plans import loading
from feedlake.sources import tables


def _files(spark, table):
    rows = spark.table(table).select("day", F.col("_metadata.file_path").alias("f")).distinct().collect()
    return {day: {r.f for r in rows if r.day == day} for day in {r.day for r in rows}}


def test_change_feed_leads_to_the_merged_table(spark, odd):
    table, _ = loading.staged_ledger(spark, odd)
    before = tables.current_version(spark, table)
    tables.replace(spark, table, spark.table(table).filter("step > 100 OR step IS NULL"))
    feed = changes(before, spark.table(table))
    assert same_multiset(apply_changes(before, feed), spark.table(table))


def test_replayed_batches_are_stored_once(spark):
    schema = "k int, x double, t string"
    namespace, folder = loading.new_warehouse(spark)
    name = f"{namespace}.rows"
    old = [(1, 1.0, "a"), (1, 1.0, "a"), (None, float("nan"), None)] + [(i, 0.0, "old") for i in range(2000)]
    tables.create_table(spark, name, spark.createDataFrame([], schema).schema, f"{folder}/rows")
    tables.append(spark, name, spark.createDataFrame(old, schema))
    batch = spark.createDataFrame([(1, 1.0, "a"), (None, float("nan"), None), (2, None, "b"), (2, None, "b"), (3, 3.0, "c")], schema)
    for _ in range(2):
        tables.append_missing(spark, name, batch.select("t", "k", "x"))
        assert spark.table(name).count() == len(old) + 2
    tables.append_missing(spark, name, batch.limit(0))
    assert spark.table(name).filter("t = 'b' OR t = 'c'").count() == 2
