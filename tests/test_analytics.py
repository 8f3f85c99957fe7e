"""Reports over clean transactions agree with their DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest
from table_helpers import assert_same_rows, duck, table_root

from feedlake.plans import analytics as a
from feedlake.plans import transactions as tx
from feedlake.sources.files import read_table

REPORTS = [
    (a.top_destinations_by_amount, a.TOP_DESTINATIONS_BY_AMOUNT_SQL),
    (a.origin_account_summary, a.ORIGIN_ACCOUNT_SUMMARY_SQL),
    (a.rolling_24h_origin_spend, a.ROLLING_24H_ORIGIN_SPEND_SQL),
    (a.mule_fan_in, a.MULE_FAN_IN_SQL),
    (a.transfer_then_cashout, a.TRANSFER_THEN_CASHOUT_SQL),
    (a.drained_account_transfers, a.DRAINED_ACCOUNT_TRANSFERS_SQL),
    (a.merchant_daily_intake, a.MERCHANT_DAILY_INTAKE_SQL),
    (a.origin_activity_sessions, a.ORIGIN_ACTIVITY_SESSIONS_SQL),
    (a.fraud_rate_by_type, a.FRAUD_RATE_BY_TYPE_SQL),
    (a.hourly_step_volume, a.HOURLY_STEP_VOLUME_SQL),
    (a.daily_fraud_summary, a.DAILY_FRAUD_SUMMARY_SQL),
    (a.amount_percentiles_by_type, a.AMOUNT_PERCENTILES_BY_TYPE_SQL),
    (a.amount_outliers_by_type, a.AMOUNT_OUTLIERS_BY_TYPE_SQL),
    (a.daily_type_pivot, a.DAILY_TYPE_PIVOT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_duckdb_sql(spark, scale, job, sql):
    root = table_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_reports_stay_within_bounds(spark, scale):
    root = table_root(scale)
    con = duck(root)
    base = a.CLEAN_TRANSACTIONS_CTE
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute(base + f"SELECT {a._DAY_SQL} AS day, count(DISTINCT origin_id), count(DISTINCT destination_id) FROM clean WHERE step IS NOT NULL GROUP BY 1").fetchall()
    }
    got = {r.day: (r.origins_est, r.destinations_est) for r in a.approx_distinct_accounts_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, (o, d) in exact.items():
        for est, true in zip(got[day], (o, d)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true), (day, est, true)

    n_rows = con.execute(base + "SELECT count(*) FROM clean").fetchall()[0][0]
    counts = dict(con.execute(base + "SELECT destination_id, count(*) FROM clean WHERE destination_id IS NOT NULL GROUP BY 1").fetchall())
    hitters = {r.destination_id: r for r in a.heavy_hitter_destinations(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n_rows} <= set(hitters)
    for k, r in hitters.items():
        assert counts[k] >= 0.005 * n_rows
        assert abs(r.rows_est - counts[k]) <= 0.001 * n_rows
        assert r.share_est == pytest.approx(r.rows_est / n_rows)

    amounts = {}
    for t, x in con.execute(base + "SELECT upper(type), amount FROM clean WHERE amount IS NOT NULL AND NOT isnan(amount)").fetchall():
        amounts.setdefault(t, []).append(x)
    for r in a.approx_amount_quantiles(spark, root).collect():
        values = sorted(amounts[r.type])
        n = len(values)
        assert r.n == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (r.type, q)
            assert min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1, (r.type, p)


def test_reports_take_steps_at_both_ends_of_their_range(spark):
    first, last = -(2**31), 2**31 - 1
    schema = tx.clean(read_table(spark, table_root("odd"), "txn_feed")).schema
    values = [(first, "TRANSFER", "C1", "C2"), (last, "TRANSFER", "C1", "C2"), (last, "CASH_OUT", "C2", "M1"), (5, "PAYMENT", "C1", "M1")]
    rows = [{"step": s, "type": t, "origin_id": o, "destination_id": d, "amount": float("inf"), "fraud": False} for s, t, o, d in values]
    clean = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    pairs = a.transfer_cashouts(clean).collect()
    assert [(r.transfer_step, r.cashout_step) for r in pairs] == [(last, last)]
    assert a.activity_sessions(clean).count() == 4
    # Some of these days lie beyond what Python's dates can hold, so they stay in Spark.
    for report in (a.daily_summary, a.rolling_origin_spend, a.fan_in, a.merchant_intake, a.amount_percentiles, a.amount_outliers, a.type_pivot, a.approx_distinct_daily):
        report(clean).write.format("noop").mode("overwrite").save()
