"""Feed-quality reports: rejects, lateness, redelivery, reconciliation, checks.

These look at feed lines before or beside deduplication: how many fail and
why, whether lines fall in their file's window, which payloads were already
delivered, how the feed agrees with the loaded ledger, and whether labels,
flags, balances and steps are consistent.  All are aggregations combined
map-side; joins with the landed-file table let Spark's planner broadcast it
when its measured size is small and shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.convert import clean_string
from feedlake.functions.json_text import json_channel
from feedlake.operators.intervals import MICROS_PER_HOUR, floor_div, micros_between
from feedlake.operators.shape import field_fails
from feedlake.plans import transactions as tx
from feedlake.plans.transactions import CLEAN_TRANSACTIONS_CTE, NORMALIZED_FEED_SQL
from feedlake.sources.files import read_table

MONTH_START = "2024-03-01 00:00:00"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_feed")


# --- quarantine_summary -----------------------------------------------------------

def quarantine_summary_of(feed: DataFrame) -> DataFrame:
    """Per failing raw field: failing lines, distinct failing texts and share of all lines."""
    failures = F.array_compact(
        F.array(
            *[
                F.when(field_fails(f), F.struct(F.lit(f.source).alias("field"), F.col(f.source).alias("raw")))
                for f in tx.TRANSACTION_FIELDS
            ]
        )
    )
    total = feed.select(F.count(F.lit(1))).scalar()
    exploded = feed.select(F.explode(failures).alias("_f")).select("_f.field", "_f.raw")
    return exploded.groupBy("field").agg(
        F.count(F.lit(1)).cast("bigint").alias("failing_lines"),
        F.countDistinct("raw").cast("bigint").alias("distinct_values"),
    ).withColumn("rejected_share", F.col("failing_lines") / total)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_summary_of(_feed(spark, root))


_RAW_BY_FIELD = " ".join(f"WHEN '{c}' THEN raw_{c}" for c in tx.RAW_FIELD_COLUMNS)
QUARANTINE_SUMMARY_SQL = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL}),
fails AS (SELECT field, CASE field {_RAW_BY_FIELD} END AS raw
          FROM (SELECT unnest(bad_fields) AS field, * FROM normalized))
SELECT field, count(*) AS failing_lines, count(DISTINCT raw) AS distinct_values,
       count(*) / (SELECT count(*) FROM txn_feed) AS rejected_share
FROM fails GROUP BY field
"""


# --- late_arrival_report -----------------------------------------------------------

def late_arrivals(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: lines before, inside and after its window, untimed lines, delay."""
    windows = files.select("file_id", "window_start", "window_end")
    ts = F.col("event_ts")
    counted = feed.select("file_id", "event_ts").join(windows, "file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(ts < F.col("window_start")).cast("bigint").alias("late_lines"),
        F.count_if(ts >= F.col("window_end")).cast("bigint").alias("early_lines"),
        F.count_if((ts >= F.col("window_start")) & (ts < F.col("window_end"))).cast("bigint").alias("in_window_lines"),
        F.count_if(ts.isNull()).cast("bigint").alias("untimed_lines"),
    )
    delay = floor_div(micros_between(F.col("window_end"), F.col("landed_ts")), 60_000_000).alias("delay_minutes")
    out = files.select("file_id", delay).join(counted, "file_id", "left")
    counts = ["lines", "late_lines", "early_lines", "in_window_lines", "untimed_lines"]
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], "delay_minutes")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_feed(spark, root), read_table(spark, root, "landing_files"))


LATE_ARRIVAL_REPORT_SQL = """
SELECT f.file_id, count(t.file_id) AS lines,
       count(*) FILTER (WHERE t.event_ts < f.window_start) AS late_lines,
       count(*) FILTER (WHERE t.event_ts >= f.window_end) AS early_lines,
       count(*) FILTER (WHERE t.event_ts >= f.window_start AND t.event_ts < f.window_end) AS in_window_lines,
       count(*) FILTER (WHERE t.file_id IS NOT NULL AND t.event_ts IS NULL) AS untimed_lines,
       CAST(floor(date_diff('microsecond', f.window_end, f.landed_ts) / 60000000.0) AS BIGINT) AS delay_minutes
FROM landing_files f LEFT JOIN txn_feed t ON t.file_id = f.file_id
GROUP BY f.file_id, f.window_end, f.landed_ts
"""


# --- redelivery_report -------------------------------------------------------------

PAYLOAD_COLUMNS = ["event_ts", *tx.FEED_TEXT_COLUMNS]


def redeliveries(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file with lines: lines, repeats of earlier payloads, and their share.

    A payload's original is its first line in feed order; every other line
    with that payload is a repeat.  Counted as lines per file minus
    originals per file, two map-side combined aggregations, so a payload
    delivered a billion times costs no more than one delivered twice.
    """
    placed = tx.with_feed_position(feed, files, how="inner")
    originals = placed.groupBy(*PAYLOAD_COLUMNS).agg(F.min("_pos").alias("_first")).groupBy(
        F.col("_first.file_id").alias("file_id")
    ).agg(F.count(F.lit(1)).alias("_originals"))
    lines = placed.groupBy("file_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    out = lines.join(originals, "file_id", "left")
    repeats = (F.col("lines") - F.coalesce(F.col("_originals"), F.lit(0))).cast("bigint")
    return out.select("file_id", "lines", repeats.alias("repeat_lines"), (repeats / F.col("lines")).alias("repeat_share"))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return redeliveries(_feed(spark, root), read_table(spark, root, "landing_files"))


_PAYLOAD_SQL = ", ".join(f'"{c}"' for c in PAYLOAD_COLUMNS)
REDELIVERY_REPORT_SQL = f"""
WITH ordered AS (
  SELECT t.file_id, row_number() OVER (PARTITION BY {", ".join(f't."{c}"' for c in PAYLOAD_COLUMNS)}
                                       ORDER BY f.landed_ts, t.file_id, t.line_no) AS rn
  FROM txn_feed t JOIN landing_files f ON f.file_id = t.file_id)
SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE rn > 1) AS repeat_lines,
       (count(*) FILTER (WHERE rn > 1)) / count(*) AS repeat_share
FROM ordered GROUP BY file_id
"""


# --- feed_ledger_reconciliation ------------------------------------------------------

def reconcile(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count transaction keys by (in_feed, in_ledger, agree).

    ``agree`` is true when some feed row and some ledger row of the key are
    equal in the other seven columns (NULL equals NULL, NaN equals NaN).
    One union and three aggregations; no join on a possibly hot key.
    """
    cols = tx.TRANSACTION_COLUMNS
    keyed = [F.col(k).isNotNull() for k in tx.TRANSACTION_KEY]
    has_key = keyed[0] & keyed[1] & keyed[2]
    feed_side = clean.filter(has_key).select(*cols, F.lit(True).alias("_f"), F.lit(False).alias("_l"))
    ledger_side = ledger.filter(has_key).select(*cols, F.lit(False).alias("_f"), F.lit(True).alias("_l"))
    per_row = feed_side.unionByName(ledger_side).groupBy(*cols).agg(F.max("_f").alias("_f"), F.max("_l").alias("_l"))
    per_key = per_row.groupBy(*tx.TRANSACTION_KEY).agg(
        F.max("_f").alias("in_feed"), F.max("_l").alias("in_ledger"), F.max(F.col("_f") & F.col("_l")).alias("agree")
    )
    return per_key.groupBy("in_feed", "in_ledger", "agree").agg(F.count(F.lit(1)).cast("bigint").alias("keys"))


def feed_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(tx.clean(_feed(spark, root)), read_table(spark, root, "ledger"))


_TEN = ", ".join(tx.TRANSACTION_COLUMNS)
FEED_LEDGER_RECONCILIATION_SQL = CLEAN_TRANSACTIONS_CTE + f"""
, both_sides AS (
  SELECT {_TEN}, TRUE AS f, FALSE AS l FROM clean
  UNION ALL SELECT {_TEN}, FALSE, TRUE FROM ledger),
per_row AS (
  SELECT {_TEN}, bool_or(f) AS f, bool_or(l) AS l FROM both_sides
  WHERE step IS NOT NULL AND origin_id IS NOT NULL AND destination_id IS NOT NULL GROUP BY ALL),
per_key AS (
  SELECT step, origin_id, destination_id, bool_or(f) AS in_feed, bool_or(l) AS in_ledger, bool_or(f AND l) AS agree
  FROM per_row GROUP BY ALL)
SELECT in_feed, in_ledger, agree, count(*) AS keys FROM per_key GROUP BY ALL
"""


# --- balance_consistency_check -------------------------------------------------------

def balance_checks(clean: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per upper-cased type: rows whose payer or receiver balance does not move by the amount."""
    rows = tx.upper_type(clean)
    cash_in = F.coalesce(F.col("type") == "CASH_IN", F.lit(False))
    sign = F.when(cash_in, F.lit(1.0)).otherwise(F.lit(-1.0))

    def bad(c: str):
        return F.col(c).isNull() | F.isnan(F.col(c))

    amt = F.col("amount")
    o_unknown = bad("amount") | bad("origin_old_balance") | bad("origin_new_balance")
    d_unknown = bad("amount") | bad("destination_old_balance") | bad("destination_new_balance")
    o_gap = F.abs(F.col("origin_old_balance") + sign * amt - F.col("origin_new_balance"))
    d_gap = F.abs(F.col("destination_old_balance") - sign * amt - F.col("destination_new_balance"))
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~o_unknown & (o_gap > tolerance)).cast("bigint").alias("origin_mismatch"),
        F.count_if(~d_unknown & (d_gap > tolerance)).cast("bigint").alias("destination_mismatch"),
        F.count_if(o_unknown).cast("bigint").alias("origin_unknown"),
        F.count_if(d_unknown).cast("bigint").alias("destination_unknown"),
    )


def balance_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return balance_checks(tx.clean(_feed(spark, root)))


BALANCE_CONSISTENCY_CHECK_SQL = CLEAN_TRANSACTIONS_CTE + """
, r AS (SELECT *, upper(type) AS t, CASE WHEN upper(type) = 'CASH_IN' THEN 1.0 ELSE -1.0 END AS sgn,
        (amount IS NULL OR isnan(amount) OR origin_old_balance IS NULL OR isnan(origin_old_balance)
         OR origin_new_balance IS NULL OR isnan(origin_new_balance)) AS ou,
        (amount IS NULL OR isnan(amount) OR destination_old_balance IS NULL OR isnan(destination_old_balance)
         OR destination_new_balance IS NULL OR isnan(destination_new_balance)) AS du
        FROM clean)
SELECT t AS type, count(*) AS rows,
       count(*) FILTER (WHERE NOT ou AND abs(origin_old_balance + sgn * amount - origin_new_balance) > 0.01) AS origin_mismatch,
       count(*) FILTER (WHERE NOT du AND abs(destination_old_balance - sgn * amount - destination_new_balance) > 0.01) AS destination_mismatch,
       count(*) FILTER (WHERE ou) AS origin_unknown,
       count(*) FILTER (WHERE du) AS destination_unknown
FROM r GROUP BY t
"""


# --- flag_rule_review ----------------------------------------------------------------

def flag_review(feed: DataFrame) -> DataFrame:
    """Confusion counts of the sender's alert flag against the fraud label, per type."""
    rows = tx.prepared(feed, keep=["isFlaggedFraud"])
    flag = clean_string("isFlaggedFraud")
    flagged = F.when(flag == "1", F.lit(True)).when(flag == "0", F.lit(False))
    return (
        rows.select(F.upper("type").alias("type"), "fraud", flagged.alias("flagged"))
        .groupBy("type", "fraud", "flagged")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def flag_rule_review(spark: SparkSession, root: str) -> DataFrame:
    return flag_review(_feed(spark, root))


FLAG_RULE_REVIEW_SQL = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL})
SELECT upper(type) AS type, fraud,
       CASE trim(raw_isFlaggedFraud, {tx._WS_SQL}) WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS flagged,
       count(*) AS lines
FROM normalized WHERE len(bad_fields) = 0 GROUP BY ALL
"""


# --- case_latest_decisions -------------------------------------------------------------

def latest_decisions(cases: DataFrame) -> DataFrame:
    """Per case: its latest decision (by updated_ts, then update_id), count and whether it changed."""
    latest = F.max(F.struct("updated_ts", "update_id", "step", "origin_id", "destination_id", "fraud")).alias("_w")
    agg = cases.groupBy("case_id").agg(
        latest,
        F.count(F.lit(1)).cast("bigint").alias("decisions"),
        (F.countDistinct("fraud") >= 2).alias("changed"),
    )
    return agg.select(
        "case_id", "_w.update_id", "_w.step", "_w.origin_id", "_w.destination_id", "_w.fraud", "_w.updated_ts",
        "decisions", "changed",
    )


def case_latest_decisions(spark: SparkSession, root: str) -> DataFrame:
    return latest_decisions(read_table(spark, root, "case_updates"))


CASE_LATEST_DECISIONS_SQL = """
SELECT case_id, update_id, step, origin_id, destination_id, fraud, updated_ts, decisions, changed
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY updated_ts DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY case_id) AS decisions,
             count(DISTINCT fraud) OVER (PARTITION BY case_id) >= 2 AS changed
      FROM case_updates)
WHERE rn = 1
"""


# --- channel_fraud_summary ---------------------------------------------------------------

def channel_summary(feed: DataFrame) -> DataFrame:
    """Fraud rate of accepted lines per sales channel named in the line's JSON meta."""
    rows = tx.prepared(feed, keep=["meta"]).select(json_channel("meta")["channel"].alias("channel"), "fraud")
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count("fraud").cast("bigint").alias("labelled"),
        F.count_if(F.col("fraud")).cast("bigint").alias("fraud_lines"),
    )
    return agg.withColumn(
        "fraud_rate", F.when(F.col("labelled") > 0, F.col("fraud_lines") / F.col("labelled"))
    )


def channel_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return channel_summary(_feed(spark, root))


# --- step_time_check ----------------------------------------------------------------------

def step_time_mismatches(feed: DataFrame) -> DataFrame:
    """Files whose accepted lines carry a step other than the hour of their event time."""
    rows = tx.prepared(feed, keep=["file_id", "event_ts"]).filter(
        F.col("step").isNotNull() & F.col("event_ts").isNotNull()
    )
    start = F.lit(MONTH_START).cast("timestamp_ntz")
    expected = floor_div(micros_between(start, F.col("event_ts")), MICROS_PER_HOUR) + 1
    gap = F.abs(F.col("step").cast("bigint") - expected)
    agg = rows.select("file_id", gap.alias("_gap")).groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(F.col("_gap") != 0).cast("bigint").alias("mismatched"),
        F.max("_gap").cast("bigint").alias("max_gap"),
    )
    return agg.filter(F.col("mismatched") > 0)


def step_time_check(spark: SparkSession, root: str) -> DataFrame:
    return step_time_mismatches(_feed(spark, root))


STEP_TIME_CHECK_SQL = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL}),
r AS (SELECT file_id, abs(step - (CAST(floor(date_diff('microsecond', TIMESTAMP '2024-03-01 00:00:00', event_ts) / 3600000000.0) AS BIGINT) + 1)) AS gap
      FROM normalized WHERE len(bad_fields) = 0 AND step IS NOT NULL AND event_ts IS NOT NULL)
SELECT file_id, count(*) AS checked, count(*) FILTER (WHERE gap <> 0) AS mismatched, max(gap) AS max_gap
FROM r GROUP BY file_id HAVING count(*) FILTER (WHERE gap <> 0) > 0
"""
