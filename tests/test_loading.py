"""Loads, merges, sinks and triggers agree with DuckDB SQL and are safe to replay."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from table_helpers import assert_same_rows, duck, rows_of_spark, same_multiset, table_root
from feedlake.plans import loading as ld
from feedlake.plans import transactions as tx
from feedlake.sources import tables
from feedlake.sources.files import read_table

JOBS = [
    (ld.transactions_load, ld.TRANSACTIONS_LOAD_SQL),
    (ld.transactions_interval_load, ld.TRANSACTIONS_INTERVAL_LOAD_SQL),
    (ld.transactions_trailing_load, ld.TRANSACTIONS_TRAILING_LOAD_SQL),
    (ld.transactions_merge_upsert, ld.TRANSACTIONS_MERGE_UPSERT_SQL),
    (ld.transactions_merge_insert_only, ld.TRANSACTIONS_MERGE_INSERT_ONLY_SQL),
    (ld.transactions_merge_all_columns, ld.TRANSACTIONS_MERGE_ALL_COLUMNS_SQL),
    (ld.fraud_label_upsert, ld.FRAUD_LABEL_UPSERT_SQL),
    (ld.ledger_dedup_rewrite, ld.LEDGER_DEDUP_REWRITE_SQL),
    (ld.parquet_sink, ld.PARQUET_SINK_SQL),
    (ld.table_sql, ld.TABLE_SQL_SQL),
    (ld.interval_split, ld.INTERVAL_SPLIT_SQL),
    (ld.load_request_dispatch, ld.LOAD_REQUEST_DISPATCH_SQL),
    (ld.load_batch_plan, ld.LOAD_BATCH_PLAN_SQL),
    (ld.load_requests_run, ld.LOAD_REQUESTS_RUN_SQL),
    (ld.decision_interval_load, ld.DECISION_INTERVAL_LOAD_SQL),
    (ld.nightly_fraud_refresh, ld.NIGHTLY_FRAUD_REFRESH_SQL),
    (ld.table_setup, ld.TABLE_SETUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_duckdb_sql(spark, scale, job, sql):
    root = table_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def _small_tables(spark):
    target = spark.createDataFrame(
        [(1, "a", 10.0), (2, "b", 20.0), (2, "b2", 21.0), (None, "n", 0.0), (4, "d", 40.0)], "k bigint, status string, price double"
    )
    source = spark.createDataFrame(
        [(1, "x", 11.0, 1), (1, "y", 12.0, 2), (2, None, 22.0, 3), (3, "c", 30.0, 4), (None, "p", 1.0, 5), (None, "q", 2.0, 6), (4, "d", 40.0, 7)],
        "k bigint, status string, price double, seq int",
    )
    return target, source


def _fresh_small_table(spark, target):
    namespace, folder = ld.new_warehouse(spark, "small")
    name = f"{namespace}.t"
    ld.ensure_table(spark, name, folder, target.schema)
    tables.append(spark, name, target)
    return name


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def test_small_upsert_and_replay(spark):
    target, source = _small_tables(spark)
    name = _fresh_small_table(spark, target)
    ld.merge_into(spark, name, source, ["k"], ["status"], order_by=["seq"])
    got = _sorted(rows_of_spark(spark.table(name)))
    assert got == _sorted([(1, "y", 10.0), (2, None, 20.0), (2, None, 21.0), (None, "n", 0.0), (4, "d", 40.0), (3, "c", 30.0), (None, "q", 2.0)])
    ld.merge_into(spark, name, source, ["k"], ["status"], order_by=["seq"])
    assert spark.table(name).count() == 8


def test_small_insert_only_and_all_columns(spark):
    target, source = _small_tables(spark)
    name = _fresh_small_table(spark, target)
    ld.merge_into(spark, name, source, ["k"], order_by=["seq"])
    assert _sorted(rows_of_spark(spark.table(name))) == _sorted(rows_of_spark(target) + [(3, "c", 30.0), (None, "q", 2.0)])
    name2 = _fresh_small_table(spark, target)
    ld.merge_into(spark, name2, source.drop("seq"))
    assert spark.table(name2).count() == 11
    ld.merge_into(spark, name2, source.drop("seq"))
    assert spark.table(name2).count() == 14


def test_merge_rejects_empty_source(spark):
    target, source = _small_tables(spark)
    name = _fresh_small_table(spark, target)
    with pytest.raises(ValueError):
        ld.merge_into(spark, name, source.limit(0), ["k"], ["status"], order_by=["seq"])


def test_interval_load_rerun_replaces_intervals(spark, sf001):
    namespace, folder = ld.new_warehouse(spark)
    table = f"{namespace}.by_interval"
    feed = read_table(spark, sf001, "txn_feed")
    start, end = datetime(2024, 3, 1, 1, 30), datetime(2024, 3, 3)
    ld.load_range(spark, feed, table, folder, start, end)
    first = spark.createDataFrame(spark.table(table).select(*ld.INTERVAL_OUTPUT).collect(), spark.table(table).select(*ld.INTERVAL_OUTPUT).schema)
    ld.load_range(spark, feed, table, folder, start, end)
    ld.load_range(spark, feed, table, folder, datetime(2024, 3, 1, 5, 30), datetime(2024, 3, 1, 9, 30))
    assert same_multiset(spark.table(table).select(*ld.INTERVAL_OUTPUT), first)
    n_intervals = spark.table(table).select("interval_start").distinct().count()
    assert n_intervals <= 12


def test_interval_rerun_clears_intervals_that_become_empty(spark, sf001):
    namespace, folder = ld.new_warehouse(spark)
    table = f"{namespace}.by_interval"
    feed = read_table(spark, sf001, "txn_feed")
    start, noon, end = datetime(2024, 3, 1), datetime(2024, 3, 1, 12), datetime(2024, 3, 2)
    ld.load_range(spark, feed, table, folder, start, end)
    later = ld.ntz(noon) <= F.col("interval_start")
    kept = spark.table(table).filter(later).count()
    assert 0 < kept < spark.table(table).count()
    lines = feed.filter(F.col("event_ts") < ld.ntz(noon)).count()
    ld.load_range(spark, feed.withColumn("amount", F.lit("n/a")), table, folder, start, noon)
    assert spark.table(table).filter(~later).isEmpty() and spark.table(table).count() == kept
    assert 0 < spark.table(f"{table}_rejects").filter(~later).count() <= lines
    ld.load_range(spark, feed, table, folder, start, noon)
    assert not spark.table(table).filter(~later).isEmpty()


def test_load_report_counts(spark, sf001):
    namespace, folder = ld.new_warehouse(spark)
    feed = read_table(spark, sf001, "txn_feed")
    report = ld.load_transactions(spark, feed, f"{namespace}.transactions", folder)
    assert report.input_rows == feed.count()
    assert report.rejected_rows == tx.rejected(feed).count()
    assert report.appended_rows == tx.clean(feed).count()
    assert report.input_rows == report.rejected_rows + report.repeated_rows + report.appended_rows
    empty = ld.load_transactions(spark, feed.limit(0), f"{namespace}.transactions", folder)
    assert empty.appended_rows == 0
    assert spark.table(f"{namespace}.transactions").count() == report.appended_rows


def test_parquet_sink_files_use_gzip(spark, sf001):
    out = ld.parquet_sink(spark, sf001)
    folder = out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    files = glob.glob(os.path.join(folder, "*.parquet"))
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        codecs = {meta.row_group(i).column(j).compression for i in range(meta.num_row_groups) for j in range(meta.num_columns)}
        assert codecs == {"GZIP"}


def test_sized_write_bounds_every_file(spark, sf001):
    files = ld.sized_write(spark, sf001).collect()
    feed = read_table(spark, sf001, "txn_feed")
    from feedlake.operators import profile

    batch_rows = profile.load_profile(tx.clean(feed)).first()["batch_rows"]
    assert sum(r.rows for r in files) == tx.clean(feed).count()
    assert all(1 <= r.rows <= batch_rows for r in files)


def test_trailing_load_converts_zone(spark):
    assert ld.wall_clock(datetime(2024, 3, 20, 8), "Asia/Jerusalem", "UTC") == datetime(2024, 3, 20, 6)
    assert ld.wall_clock(datetime(2024, 3, 20, 6), "UTC", "UTC") == datetime(2024, 3, 20, 6)
    assert timedelta(hours=4) == ld.DEFAULT_INTERVAL


def test_run_requests_loads_each_valid_interval(spark, sf001):
    namespace, folder = ld.new_warehouse(spark)
    table = f"{namespace}.by_interval"
    feed = read_table(spark, sf001, "txn_feed")
    plan = ld.run_requests(spark, read_table(spark, sf001, "load_requests"), feed, table, folder)
    loaded = spark.table(table).groupBy("interval_start", "interval_end").count()
    expected = ld.batch_plan(plan, feed).filter("rows > 0").join(
        plan.filter("reason IS NULL"), ["request_id", "interval_no"]
    ).select("interval_start", "interval_end", "rows").distinct()
    got = {(r.interval_start, r.interval_end): r["count"] for r in loaded.collect()}
    want = {(r.interval_start, r.interval_end): r.rows for r in expected.collect()}
    assert got == want


def test_null_safe_merge_matches_null_keys(spark):
    target, source = _small_tables(spark)
    name = _fresh_small_table(spark, target)
    ld.merge_into(spark, name, source, ["k"], ["status"], order_by=["seq"], null_safe=True)
    got = _sorted(rows_of_spark(spark.table(name)))
    assert got == _sorted([(1, "y", 10.0), (2, None, 20.0), (2, None, 21.0), (None, "q", 0.0), (4, "d", 40.0), (3, "c", 30.0)])
    ld.merge_into(spark, name, source, ["k"], ["status"], order_by=["seq"], null_safe=True)
    assert spark.table(name).count() == 6


def test_load_can_fail_on_rejects(spark, odd):
    namespace, folder = ld.new_warehouse(spark)
    feed = read_table(spark, odd, "txn_feed")
    with pytest.raises(ValueError):
        ld.load_transactions(spark, feed, f"{namespace}.transactions", folder, on_error="fail")
    assert not spark.catalog.tableExists(f"{namespace}.transactions")


def test_namespaces_list_and_drop(spark):
    namespace, _ = ld.new_warehouse(spark, "scratch")
    assert namespace in tables.list_namespaces(spark)
    tables.drop_namespace(spark, namespace, cascade=True)
    assert namespace not in tables.list_namespaces(spark)


def test_merge_orders_rows_without_keys_and_appends_only(spark):
    namespace, folder = ld.new_warehouse(spark)
    name = f"{namespace}.appended"
    source = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (2, "b", 3)], "k int, status string, seq int")
    tables.create_table(spark, name, source.drop("seq").schema, folder)
    ld.merge_into(spark, name, source, order_by=["seq"])
    files = set(spark.table(name).inputFiles())
    ld.merge_into(spark, name, spark.createDataFrame([(2, "b"), (3, "c")], "k int, status string"))
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert files < set(spark.table(name).inputFiles())


def test_merge_refuses_repeated_source_keys(spark):
    namespace, folder = ld.new_warehouse(spark)
    name = f"{namespace}.keyed"
    source = spark.createDataFrame([(1, "a"), (1, "b")], "k int, status string")
    tables.create_table(spark, name, source.schema, folder)
    with pytest.raises(ValueError, match="repeats a key"):
        ld.merge_into(spark, name, source, ["k"], ["status"])


def test_append_distinct_keeps_stored_rows_and_refuses_an_empty_batch(spark):
    batch = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k bigint, v string")
    name = _fresh_small_table(spark, batch)
    tables.append_distinct(spark, name, batch.select("v", "k"))
    assert _sorted(rows_of_spark(spark.table(name))) == [(1, None)] * 3 + [(2, "a")] * 2
    with pytest.raises(ValueError):
        tables.append_distinct(spark, name, batch.filter("k > 2"))
    assert spark.table(name).count() == 5
