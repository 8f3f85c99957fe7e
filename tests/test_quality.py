"""Feed-quality reports agree with DuckDB SQL or a direct Python count."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from table_helpers import assert_same_rows, duck, table_root

from feedlake.plans import quality as q
from feedlake.plans import transactions as tx
from feedlake.sources.files import read_table

REPORTS = [
    (q.quarantine_summary, q.QUARANTINE_SUMMARY_SQL),
    (q.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL),
    (q.redelivery_report, q.REDELIVERY_REPORT_SQL),
    (q.feed_ledger_reconciliation, q.FEED_LEDGER_RECONCILIATION_SQL),
    (q.balance_consistency_check, q.BALANCE_CONSISTENCY_CHECK_SQL),
    (q.flag_rule_review, q.FLAG_RULE_REVIEW_SQL),
    (q.case_latest_decisions, q.CASE_LATEST_DECISIONS_SQL),
    (q.step_time_check, q.STEP_TIME_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_duckdb_sql(spark, scale, job, sql):
    root = table_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def _python_channel(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if isinstance(value, dict) and isinstance(value.get("channel"), str):
        return value["channel"]
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_channel_summary_matches_python(spark, scale):
    root = table_root(scale)
    feed = read_table(spark, root, "txn_feed")
    lines = tx.prepared(feed, keep=["meta"]).select("meta", "fraud").collect()
    lines_by = Counter()
    labelled = Counter()
    fraud = Counter()
    for r in lines:
        ch = None if r.meta is None else _python_channel(r.meta)
        lines_by[ch] += 1
        labelled[ch] += r.fraud is not None
        fraud[ch] += bool(r.fraud)
    got = {r.channel: r for r in q.channel_fraud_summary(spark, root).collect()}
    assert set(got) == set(lines_by)
    for ch, r in got.items():
        assert (r.lines, r.labelled, r.fraud_lines) == (lines_by[ch], labelled[ch], fraud[ch])
        if labelled[ch]:
            assert r.fraud_rate == pytest.approx(fraud[ch] / labelled[ch])
        else:
            assert r.fraud_rate is None
