"""What the feed tells about each account over time: balance drift and features for fraud scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.intervals import MICROS_PER_HOUR, floor_div, micros_between
from feedlake.operators.running import running_totals
from feedlake.plans import transactions as tx
from feedlake.plans.analytics import MONTH_START, clean_feed
from feedlake.plans.transactions import CLEAN_TRANSACTIONS_CTE, NORMALIZED_FEED_SQL
from feedlake.sources.files import read_table
from feedlake.sources.tables import computed_once

_TEN = ", ".join(tx.TRANSACTION_COLUMNS)


# --- daily_balance_drift ----------------------------------------------------------------

def _finite(value: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def movements(lines: DataFrame) -> DataFrame:
    """One row for the payer and one for the receiver of each line, with its place in the account's order.

    ``moved`` is what the amount does to the balance: a CASH_IN adds to the
    payer's and takes from the receiver's, all other types do the opposite.
    Lines equal in time and all ten columns count once, at the first of them.
    """
    once = lines.groupBy("event_ts", *tx.TRANSACTION_COLUMNS).agg(F.min(F.struct(*tx.LINE_ID)).alias("line"))
    amount = F.when(_finite("amount"), F.col("amount")).otherwise(0.0)
    gain = F.when(F.upper("type") == "CASH_IN", amount).otherwise(-amount)

    def side(number: int, name: str, moved: Column) -> Column:
        return F.struct(
            F.col(f"{name}_id").alias("account_id"),
            F.struct("event_ts", "line", F.lit(number).alias("side")).alias("place"),
            F.col(f"{name}_old_balance").alias("old"),
            F.col(f"{name}_new_balance").alias("new"),
            moved.alias("moved"),
        )

    both = once.select(F.explode(F.array(side(0, "origin", gain), side(1, "destination", -gain))).alias("m"))
    return both.select("m.*").filter("account_id IS NOT NULL")


def balance_drift(lines: DataFrame) -> DataFrame:
    """Per account and day, the last reported balance, the expected one and their difference.

    ``lines`` are accepted lines with ``event_ts`` and their identity.  An
    account's expected balance starts from its first finite old balance and
    adds up what moved since.

    The running sum is cut into hours: rows are ordered within an account's
    hour only, and the totals of its earlier hours are carried forward
    afterwards.  So the rows of one busy account are spread over many tasks,
    and what meets in one place is a row for each of its hours.
    """
    rows = movements(lines.filter("event_ts IS NOT NULL")).withColumn("hour", F.date_trunc("hour", "place.event_ts").cast("timestamp_ntz"))
    within = Window.partitionBy("account_id", "hour").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("run", F.sum("moved").over(within))
    hours = summed.groupBy("account_id", "hour").agg(
        F.sum("moved").alias("total"),
        F.min(F.when(_finite("old"), F.struct("place", (F.col("old") + F.col("moved") - F.col("run")).alias("base")))).alias("start"),
        F.max(F.when(_finite("new"), F.struct("place", "new", "run"))).alias("last"),
    )
    account = Window.partitionBy("account_id")
    earlier = account.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    start = F.min(F.when(F.col("start").isNotNull(), F.struct("start.place", (F.col("start.base") - F.col("before")).alias("base")))).over(account)
    placed = carried.withColumn("first", start).filter(F.col("last.place") >= F.col("first.place"))
    day = F.to_date("hour").alias("day")
    end = F.struct("last.place", "last.new", (F.col("first.base") + F.col("last.run") + F.col("before")).alias("expected"))
    days = placed.groupBy("account_id", day).agg(F.max(end).alias("end"))
    return days.select(
        "account_id",
        "day",
        F.col("end.new").alias("reported_balance"),
        F.round("end.expected", 2).alias("expected_balance"),
        F.round(F.col("end.new") - F.col("end.expected"), 2).alias("drift"),
    )


def daily_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every account's reported balance over the accepted lines of the feed."""
    return balance_drift(tx.prepared(read_table(spark, root, "txn_feed"), keep=[*tx.LINE_ID, "event_ts"]))


_GAIN_SQL = "CASE WHEN NOT isfinite(amount) OR amount IS NULL THEN 0 WHEN upper(type) = 'CASH_IN' THEN amount ELSE -amount END"
DAILY_BALANCE_DRIFT_SQL = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL}),
lines AS (SELECT * FROM normalized WHERE len(bad_fields) = 0 AND event_ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY event_ts, {_TEN} ORDER BY file_id, line_no) = 1),
m AS (SELECT origin_id AS account_id, event_ts, file_id, line_no, 0 AS side, origin_old_balance AS o, origin_new_balance AS w, {_GAIN_SQL} AS moved FROM lines
      UNION ALL
      SELECT destination_id, event_ts, file_id, line_no, 1, destination_old_balance, destination_new_balance, -({_GAIN_SQL}) FROM lines),
placed AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_ts, file_id, line_no, side) AS place FROM m WHERE account_id IS NOT NULL),
begun AS (SELECT *, min(place) FILTER (WHERE isfinite(o)) OVER (PARTITION BY account_id) AS start FROM placed),
run AS (SELECT *, first_value(o) OVER (PARTITION BY account_id ORDER BY place) + sum(moved) OVER (PARTITION BY account_id ORDER BY place) AS expected
        FROM begun WHERE place >= start)
SELECT account_id, CAST(event_ts AS DATE) AS day, w AS reported_balance, round(expected, 2) AS expected_balance, round(w - expected, 2) AS drift
FROM run WHERE isfinite(w) QUALIFY row_number() OVER (PARTITION BY account_id, CAST(event_ts AS DATE) ORDER BY place DESC) = 1
"""


# --- transaction_risk_features ------------------------------------------------------------

def _first_step_after(ts: str) -> Column:
    """The first hourly step that begins later than ``ts``."""
    start = F.lit(MONTH_START).cast("timestamp_ntz")
    return (floor_div(micros_between(start, F.col(ts)), MICROS_PER_HOUR) + 2).cast("bigint")


def case_events(cases: DataFrame) -> DataFrame:
    """Steps from which a fraud case is known against accounts (``known`` 1), or no longer (-1).

    ``a`` and ``b`` are the accounts that the decision names, in order; ``b``
    is NULL if it names only one.  A decision holds until the next one of its
    case.
    """
    own = Window.partitionBy("case_id").orderBy("updated_ts", "update_id")
    decisions = cases.withColumn("until", F.lead("updated_ts").over(own)).filter("fraud")
    accounts = F.array_sort(F.array_distinct(F.array_compact(F.array("origin_id", "destination_id"))))
    named = decisions.select(accounts.alias("x"), _first_step_after("updated_ts").alias("since"), _first_step_after("until").alias("until"))
    changes = F.explode(F.array(F.struct(F.col("since").alias("step"), F.lit(1).alias("known")), F.struct(F.col("until").alias("step"), F.lit(-1).alias("known"))))
    return named.select(F.get("x", F.lit(0)).alias("a"), F.get("x", F.lit(1)).alias("b"), changes.alias("c")).select("a", "b", "c.*").filter("step IS NOT NULL AND a IS NOT NULL")


def risk_features(clean: DataFrame, cases: DataFrame) -> DataFrame:
    """For every clean transaction with a step, what was known about its accounts when that hour began.

    Each feature is a running total over rows that are first added up by
    account and hour, or reduced to the first hour of each pair of accounts, so
    a busy account's rows are never ordered together.  Totals are then joined
    to the transactions by account and hour.
    """
    rows = clean.filter("step IS NOT NULL").select(F.col("step").cast("bigint").alias("step"), "origin_id", "destination_id", "amount", "fraud")
    rows = computed_once(rows, "transactions")
    payers = rows.filter("origin_id IS NOT NULL").groupBy("origin_id", "step").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("origin_id").orderBy("step")
    payers = payers.select(
        "origin_id",
        "step",
        F.coalesce(F.sum("n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("payer_prior"),
        (F.col("step") - F.lag("step").over(before)).alias("hours_since_last"),
    )
    met = rows.dropna(subset=["origin_id", "destination_id"]).groupBy("destination_id", "origin_id").agg(F.min("step").alias("step"))
    receivers = running_totals(met.withColumn("receiver_payers", F.lit(1)), rows, ["destination_id"], "step", "receiver_payers")

    events = case_events(cases).checkpoint()
    single = events.select("a", "step", "known").unionByName(events.filter("b IS NOT NULL").select(F.col("b").alias("a"), "step", "known"))
    accounts = rows.select(F.explode(F.array_distinct(F.array("origin_id", "destination_id"))).alias("a"), "step").join(single.select("a").distinct(), "a", "left_semi")
    known = computed_once(running_totals(single, accounts, ["a"], "step", "known", inclusive=True).filter("known != 0"), "known-cases")
    # A case that names both accounts was counted with each of them.
    pairs = rows.select(F.least("origin_id", "destination_id").alias("a"), F.greatest("origin_id", "destination_id").alias("b"), "step")
    double = events.filter("b IS NOT NULL")
    twice = running_totals(double, pairs.join(double.select("a", "b").distinct(), ["a", "b"], "left_semi"), ["a", "b"], "step", "known", inclusive=True)

    of = lambda column, name: known.select(F.col("a").alias(column), "step", F.col("known").alias(name))
    # Joins by the same account follow each other, so that the rows are exchanged once for both.
    joined = (
        rows.withColumn("a", F.least("origin_id", "destination_id")).withColumn("b", F.greatest("origin_id", "destination_id"))
        .join(payers, ["origin_id", "step"], "left")
        .join(of("origin_id", "_payer"), ["origin_id", "step"], "left")
        .join(receivers, ["destination_id", "step"], "left")
        .join(of("destination_id", "_receiver"), ["destination_id", "step"], "left")
        .join(twice.withColumnRenamed("known", "_both"), ["a", "b", "step"], "left")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    receiver = F.when(F.col("origin_id").eqNullSafe(F.col("destination_id")), F.lit(0)).otherwise(zero("_receiver"))
    return joined.select(
        F.col("step").cast("int").alias("step"),
        "origin_id",
        "destination_id",
        "amount",
        "fraud",
        zero("payer_prior").alias("payer_prior"),
        "hours_since_last",
        zero("receiver_payers").alias("receiver_payers"),
        (zero("_payer") + receiver - zero("_both")).alias("known_cases"),
    )


def transaction_risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of every clean transaction of the feed, from earlier hours and earlier case decisions only."""
    return risk_features(clean_feed(spark, root), read_table(spark, root, "case_updates"))


TRANSACTION_RISK_FEATURES_SQL = CLEAN_TRANSACTIONS_CTE + """
, t AS (SELECT * FROM clean WHERE step IS NOT NULL),
hours AS (SELECT DISTINCT step FROM t),
latest AS (SELECT h.step AS at, c.* FROM hours h JOIN case_updates c ON c.updated_ts < TIMESTAMP '2024-03-01 00:00:00' + to_hours(CAST(h.step AS BIGINT) - 1)
           QUALIFY row_number() OVER (PARTITION BY h.step, case_id ORDER BY updated_ts DESC, update_id DESC) = 1),
payer AS (SELECT t.origin_id, t.step, count(p.step) AS n, max(p.step) AS last FROM (SELECT DISTINCT origin_id, step FROM t) t
          LEFT JOIN t p ON p.origin_id = t.origin_id AND p.step < t.step GROUP BY ALL),
receiver AS (SELECT t.destination_id, t.step, count(DISTINCT p.origin_id) AS n FROM (SELECT DISTINCT destination_id, step FROM t) t
             LEFT JOIN t p ON p.destination_id = t.destination_id AND p.step < t.step GROUP BY ALL),
named AS (SELECT k.step, k.origin_id, k.destination_id, count(*) AS n FROM (SELECT DISTINCT step, origin_id, destination_id FROM t) k
          JOIN latest l ON l.at = k.step AND l.fraud AND (l.origin_id = k.origin_id OR l.origin_id = k.destination_id
                                                          OR l.destination_id = k.origin_id OR l.destination_id = k.destination_id) GROUP BY ALL)
SELECT t.step, t.origin_id, t.destination_id, t.amount, t.fraud, coalesce(p.n, 0) AS payer_prior, CAST(t.step - p.last AS BIGINT) AS hours_since_last,
       coalesce(r.n, 0) AS receiver_payers, coalesce(k.n, 0) AS known_cases
FROM t LEFT JOIN payer p ON p.origin_id = t.origin_id AND p.step = t.step
LEFT JOIN receiver r ON r.destination_id = t.destination_id AND r.step = t.step
LEFT JOIN named k ON k.step = t.step AND k.origin_id IS NOT DISTINCT FROM t.origin_id AND k.destination_id IS NOT DISTINCT FROM t.destination_id
"""
