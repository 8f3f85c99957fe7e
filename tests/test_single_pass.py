"""Reports that use clean transactions several times compute them once."""

from __future__ import annotations

import pytest

from feedlake.plans import  histories


@pytest.fixture
def counted(spark):
    """Made-up transactions, and how many rows have been computed for them."""
    rows = spark.range(400).selectExpr(
        "CAST(1 + id * 7 % 700 AS INT) AS step", "IF(id % 3 = 0, 'TRANSFER', 'CASH_OUT') AS type", "CAST(id AS DOUBLE) AS amount",
        "concat('C', id % 50) AS origin_id", "CAST(id AS DOUBLE) AS origin_old_balance", "0.0D AS origin_new_balance",
        "concat('C', id % 70) AS destination_id", "0.0D AS destination_old_balance", "CAST(id AS DOUBLE) AS destination_new_balance", "id % 5 = 0 AS fraud",
    )
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), computed


def test_risk_features_compute_transactions_once(spark, counted):
    clean, computed = counted
    cases = spark.createDataFrame([], "case_id long, update_id long, updated_ts timestamp_ntz, origin_id string, destination_id string, fraud boolean")
    assert histories.risk_features(clean, cases).count() == 400
    assert computed.value == 400
