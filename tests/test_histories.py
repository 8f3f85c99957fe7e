"""Account histories agree with DuckDB SQL and keep later hours out."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from table_helpers import assert_same_rows, duck, table_root

from feedlake.operators.changes import apply_changes, changes
from feedlake.plans import histories
from feedlake.plans import transactions as tx


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (histories.daily_balance_drift, histories.DAILY_BALANCE_DRIFT_SQL),
    (histories.transaction_risk_features, histories.TRANSACTION_RISK_FEATURES_SQL),
], ids=["drift", "features"])
def test_job_matches_duckdb_sql(spark, scale, job, sql):
    root = table_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def _line(number, minutes, payer, receiver, amount, old, new):
    at = datetime(2024, 3, 1) + timedelta(minutes=minutes)
    return (1, number, at, 1 + minutes // 60, "PAYMENT", amount, payer, old, new, receiver, None, None, False)


def test_drift_of_an_account_in_a_third_of_all_rows(spark):
    # Made-up lines: C1 pays 1.0 every minute for three days and reports each balance one too high from the second day on.
    lines = [_line(i, i, "C1", f"M{i % 7}", 1.0, 9000.0 - i, 8999.0 - i + (i >= 1440)) for i in range(4320)]
    lines += [_line(5000 + i, i, f"C{i + 2}", None, 2.0, 5.0, 3.0) for i in range(4320)]
    schema = "file_id bigint, line_no bigint, event_ts timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tx.TRANSACTION_SCHEMA)
    drift = histories.balance_drift(spark.createDataFrame(lines, schema).repartition(6))
    plan = drift._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id" in plan and ", hour" in plan
    got = {r.day.day: (r.reported_balance, r.expected_balance, r.drift) for r in drift.filter("account_id = 'C1'").collect()}
    assert got == {1: (7560.0, 7560.0, 0.0), 2: (6121.0, 6120.0, 1.0), 3: (4681.0, 4680.0, 1.0)}


def test_changes_lead_from_one_table_to_the_other(spark):
    schema = "k int, x double, t string"
    nan = float("nan")
    old = spark.createDataFrame([(1, 1.0, "a")] * 3 + [(None, nan, None)] * 2 + [(2, 0.0, "b"), (3, None, "c")], schema)
    new = spark.createDataFrame([(1, 1.0, "a")] + [(None, nan, None)] * 4 + [(2, -0.0, "b"), (3, 5.0, "c")], schema)
    feed = changes(old, new)
    assert {(r.k, r.t, r.change, r.copies) for r in feed.collect()} == {(1, "a", "delete", 2), (None, None, "insert", 2), (3, "c", "delete", 1), (3, "c", "insert", 1)}
    assert changes(apply_changes(old, feed), new).isEmpty()
    assert changes(old, old.repartition(3)).isEmpty()
