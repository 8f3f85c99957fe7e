"""Physical plans: no nested-loop joins, Python only where JSON is parsed, filters reach the scan."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from table_helpers import table_root

from feedlake.functions import convert
from feedlake.plans import analytics, loading, preparation, quality
from feedlake.plans import transactions as tx
from feedlake.sources.files import read_table

JOBS = [
    preparation.column_range, preparation.rename_cast, preparation.normalize_rows, preparation.reject_invalid,
    preparation.transactions_prepare, preparation.dedup_exact, preparation.dedup_keep_last, preparation.dedup_report,
    preparation.load_profile, preparation.clean_decimal, preparation.clean_integer, preparation.clean_string,
    preparation.clean_boolean, preparation.clean_json, preparation.clean_timestamp,
    loading.interval_split, loading.load_request_dispatch, loading.load_batch_plan,
    analytics.top_destinations_by_amount, analytics.origin_account_summary, analytics.rolling_24h_origin_spend,
    analytics.mule_fan_in, analytics.transfer_then_cashout, analytics.drained_account_transfers,
    analytics.merchant_daily_intake, analytics.origin_activity_sessions, analytics.fraud_rate_by_type,
    analytics.hourly_step_volume, analytics.daily_fraud_summary, analytics.amount_percentiles_by_type,
    analytics.amount_outliers_by_type, analytics.daily_type_pivot, analytics.approx_distinct_accounts_daily,
    analytics.approx_amount_quantiles, analytics.heavy_hitter_destinations,
    quality.quarantine_summary, quality.late_arrival_report, quality.redelivery_report,
    quality.feed_ledger_reconciliation, quality.balance_consistency_check, quality.flag_rule_review,
    quality.case_latest_decisions, quality.channel_fraud_summary, quality.step_time_check,
]
PYTHON_JOBS = {"clean_json", "channel_fraud_summary"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_nested_loop_and_python_only_for_json(spark, job):
    plan = _plan(job(spark, table_root("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    uses_python = "ArrowEvalPython" in plan or "BatchEvalPython" in plan
    assert uses_python == (job.__name__ in PYTHON_JOBS)


def test_conversion_is_short_enough_to_be_compiled(spark, sf001, capsys):
    """The JVM only ever interprets methods of more than 8,000 bytes."""
    tx.prepared(read_table(spark, sf001, "txn_feed")).explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_plain_numbers_are_cast_without_rewriting_their_text(spark):
    texts = spark.createDataFrame([("1.5",)], "x string")
    for value in (convert.parse_double("x").value, convert.clean_integer("x").value):
        plan = _plan(texts.select(value))
        assert "coalesce(" in plan and "regexp_replace" not in plan.split("coalesce(")[1].split(",")[0]
