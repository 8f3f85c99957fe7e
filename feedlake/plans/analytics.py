"""Reports over clean transactions: the distinct accepted rows of the feed.

Each report is a function of the clean-transactions DataFrame plus a job
``<name>(spark, root)`` that reads the feed table under ``root``.  Sums skip
NULL and NaN amounts and are 0 over no amounts.  The day of a row is
2024-03-01 plus ``floor((step - 1) / 24)`` days, since ``step`` is the hour
of the month starting at 1.

Every report is a projection, filter, join or aggregation that Spark
combines map-side; the per-account windows run over tables pre-aggregated
to one row per (account, step), so their size is bounded by distinct steps,
not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators import stats
from feedlake.operators.stats import finite_sum, not_nan
from feedlake.plans import transactions as tx
from feedlake.plans.transactions import CLEAN_TRANSACTIONS_CTE
from feedlake.sources.files import read_table
from feedlake.sources.tables import computed_once

MONTH_START = "2024-03-01"


def clean_feed(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions of the feed table under ``root``."""
    return tx.clean(read_table(spark, root, "txn_feed"))


def step_day(step: str = "step"):
    """The calendar day of an hourly step (1 is the first hour of the month)."""
    return F.date_add(F.lit(MONTH_START).cast("date"), F.floor((F.col(step).cast("bigint") - 1) / 24).cast("int"))


_DAY_SQL = "(DATE '2024-03-01' + CAST(floor((step - 1) / 24) AS INTEGER))"
_SUM_SQL = "coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)"


# --- top_destinations_by_amount ------------------------------------------------

def top_destinations(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` receiving accounts with the largest total received.

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged on one task,
    so only ``k`` rows per partition move; the rank is added to those rows.
    """
    totals = clean.filter(F.col("destination_id").isNotNull()).groupBy("destination_id").agg(
        finite_sum("amount").alias("total_amount"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    top = totals.orderBy(F.col("total_amount").desc(), F.col("destination_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("destination_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "destination_id", "total_amount", "rows")


def top_destinations_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return top_destinations(clean_feed(spark, root))


TOP_DESTINATIONS_BY_AMOUNT_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, destination_id) AS INTEGER) AS rank,
       destination_id, total_amount, rows
FROM (SELECT destination_id, {_SUM_SQL} AS total_amount, count(*) AS rows
      FROM clean WHERE destination_id IS NOT NULL GROUP BY destination_id)
ORDER BY total_amount DESC, destination_id LIMIT 20
"""


# --- origin_account_summary ------------------------------------------------------

def origin_summary(clean: DataFrame) -> DataFrame:
    """Per paying account: activity counts, amount sent, first and last step."""
    return clean.filter(F.col("origin_id").isNotNull()).groupBy("origin_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        finite_sum("amount").alias("total_sent"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.countDistinct("destination_id").cast("bigint").alias("destinations"),
        F.count_if(F.col("fraud")).cast("bigint").alias("fraud_rows"),
        F.count_if((F.col("origin_new_balance") == 0) & (F.col("origin_old_balance") > 0)).cast("bigint").alias("drained"),
    )


def origin_account_summary(spark: SparkSession, root: str) -> DataFrame:
    return origin_summary(clean_feed(spark, root))


ORIGIN_ACCOUNT_SUMMARY_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT origin_id, count(*) AS rows, {_SUM_SQL} AS total_sent, min(step) AS first_step,
       max(step) AS last_step, count(DISTINCT destination_id) AS destinations,
       count(*) FILTER (WHERE fraud) AS fraud_rows,
       count(*) FILTER (WHERE origin_new_balance = 0 AND origin_old_balance > 0) AS drained
FROM clean WHERE origin_id IS NOT NULL GROUP BY origin_id
"""


# --- rolling_24h_origin_spend ---------------------------------------------------

def rolling_origin_spend(clean: DataFrame, steps: int = 24) -> DataFrame:
    """Per row, the count and amount of its payer's rows in the trailing ``steps`` steps.

    Rows are first reduced to one row per (origin, step); the range window
    runs over that table, and the totals are joined back to the rows.
    """
    rows = clean.filter(F.col("origin_id").isNotNull() & F.col("step").isNotNull())
    per_step = rows.groupBy("origin_id", "step").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("_s")
    )
    trailing = Window.partitionBy("origin_id").orderBy(F.col("step").cast("bigint")).rangeBetween(-(steps - 1), 0)
    rolled = per_step.select(
        "origin_id",
        "step",
        F.sum("_n").over(trailing).cast("bigint").alias("count_24h"),
        F.coalesce(F.sum("_s").over(trailing), F.lit(0.0)).alias("spend_24h"),
    )
    return rows.select("origin_id", "step", "destination_id", "amount").join(rolled, ["origin_id", "step"])


def rolling_24h_origin_spend(spark: SparkSession, root: str) -> DataFrame:
    return rolling_origin_spend(clean_feed(spark, root))


ROLLING_24H_ORIGIN_SPEND_SQL = CLEAN_TRANSACTIONS_CTE + """
SELECT a.origin_id, a.step, a.destination_id, a.amount,
       (SELECT count(*) FROM clean b WHERE b.origin_id = a.origin_id AND b.step BETWEEN a.step - 23 AND a.step) AS count_24h,
       (SELECT coalesce(sum(b.amount) FILTER (WHERE NOT isnan(b.amount)), 0) FROM clean b
         WHERE b.origin_id = a.origin_id AND b.step BETWEEN a.step - 23 AND a.step) AS spend_24h
FROM clean a WHERE a.origin_id IS NOT NULL AND a.step IS NOT NULL
"""


# --- mule_fan_in ------------------------------------------------------------------

def fan_in(clean: DataFrame, min_payers: int = 3) -> DataFrame:
    """Customer accounts receiving transfers from at least ``min_payers`` payers in a day."""
    rows = clean.filter(
        (F.upper("type") == "TRANSFER") & F.col("destination_id").startswith("C") & F.col("step").isNotNull()
    ).withColumn("day", step_day())
    agg = rows.groupBy("destination_id", "day").agg(
        F.countDistinct("origin_id").cast("bigint").alias("payers"),
        F.count(F.lit(1)).cast("bigint").alias("transfers"),
        finite_sum("amount").alias("amount"),
    )
    return agg.filter(F.col("payers") >= min_payers)


def mule_fan_in(spark: SparkSession, root: str) -> DataFrame:
    return fan_in(clean_feed(spark, root))


MULE_FAN_IN_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT destination_id, {_DAY_SQL} AS day, count(DISTINCT origin_id) AS payers, count(*) AS transfers,
       {_SUM_SQL} AS amount
FROM clean WHERE upper(type) = 'TRANSFER' AND starts_with(destination_id, 'C') AND step IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT origin_id) >= 3
"""


# --- transfer_then_cashout ---------------------------------------------------------

def transfer_cashouts(clean: DataFrame, within_steps: int = 2) -> DataFrame:
    """Transfers whose exact amount the receiver cashes out within ``within_steps`` steps.

    The step band becomes equality: each transfer is repeated once per step
    it can pair with, and the join key is (account, amount, step), so the
    plan is a plain equi-join with no band filter or nested loop.
    """
    base = clean.filter(not_nan("amount") & F.col("step").isNotNull())
    transfers = base.filter(F.upper("type") == "TRANSFER").filter(F.col("destination_id").isNotNull())
    cashouts = base.filter(F.upper("type") == "CASH_OUT").filter(F.col("origin_id").isNotNull())
    t = transfers.select(
        F.col("destination_id").alias("mule_id"),
        F.col("origin_id").alias("transfer_origin"),
        F.col("step").alias("transfer_step"),
        F.col("amount"),
        F.col("fraud").alias("_t_fraud"),
        F.explode(F.sequence(F.col("step").cast("bigint"), F.col("step").cast("bigint") + within_steps)).alias("cashout_step"),
    )
    c = cashouts.select(
        F.col("origin_id").alias("mule_id"),
        F.col("step").cast("bigint").alias("cashout_step"),
        F.col("amount"),
        F.col("destination_id").alias("cashout_destination"),
        F.col("fraud").alias("_c_fraud"),
    )
    pairs = t.join(c, ["mule_id", "cashout_step", "amount"])
    return pairs.select(
        "mule_id",
        "transfer_origin",
        "transfer_step",
        F.col("cashout_step").cast("int").alias("cashout_step"),
        "amount",
        "cashout_destination",
        (F.coalesce(F.col("_t_fraud"), F.lit(False)) & F.coalesce(F.col("_c_fraud"), F.lit(False))).alias("both_fraud"),
    )


def transfer_then_cashout(spark: SparkSession, root: str) -> DataFrame:
    return transfer_cashouts(clean_feed(spark, root))


TRANSFER_THEN_CASHOUT_SQL = CLEAN_TRANSACTIONS_CTE + """
SELECT t.destination_id AS mule_id, t.origin_id AS transfer_origin, t.step AS transfer_step,
       c.step AS cashout_step, t.amount, c.destination_id AS cashout_destination,
       coalesce(t.fraud AND c.fraud, FALSE) AS both_fraud
FROM clean t JOIN clean c
  ON t.destination_id = c.origin_id AND c.step BETWEEN t.step AND t.step + 2 AND t.amount = c.amount
WHERE upper(t.type) = 'TRANSFER' AND upper(c.type) = 'CASH_OUT' AND NOT isnan(t.amount)
"""


# --- drained_account_transfers -----------------------------------------------------

def drained_accounts(clean: DataFrame) -> DataFrame:
    """Transfers and cash-outs that move the payer's whole positive balance."""
    return clean.filter(
        F.upper("type").isin("TRANSFER", "CASH_OUT")
        & (F.col("origin_old_balance") > 0)
        & (F.col("amount") == F.col("origin_old_balance"))
        & (F.col("origin_new_balance") == 0)
        & ~F.isnan("amount")
        & ~F.isnan("origin_old_balance")
    )


def drained_account_transfers(spark: SparkSession, root: str) -> DataFrame:
    return drained_accounts(clean_feed(spark, root))


DRAINED_ACCOUNT_TRANSFERS_SQL = CLEAN_TRANSACTIONS_CTE + """
SELECT * FROM clean
WHERE upper(type) IN ('TRANSFER', 'CASH_OUT') AND origin_old_balance > 0 AND amount = origin_old_balance
  AND origin_new_balance = 0 AND NOT isnan(amount) AND NOT isnan(origin_old_balance)
"""


# --- merchant_daily_intake ---------------------------------------------------------

def merchant_intake(clean: DataFrame) -> DataFrame:
    """Daily payments received by each merchant account.

    One merchant may hold a large share of rows; the aggregation is combined
    map-side, and the distinct payer count is planned as a two-level
    aggregation keyed first by (merchant, day, payer).
    """
    rows = clean.filter(F.col("destination_id").startswith("M") & F.col("step").isNotNull()).withColumn("day", step_day())
    return rows.groupBy("destination_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.countDistinct("origin_id").cast("bigint").alias("payers"),
        finite_sum("amount").alias("amount"),
    )


def merchant_daily_intake(spark: SparkSession, root: str) -> DataFrame:
    return merchant_intake(clean_feed(spark, root))


MERCHANT_DAILY_INTAKE_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT destination_id, {_DAY_SQL} AS day, count(*) AS payments, count(DISTINCT origin_id) AS payers,
       {_SUM_SQL} AS amount
FROM clean WHERE starts_with(destination_id, 'M') AND step IS NOT NULL GROUP BY 1, 2
"""


# --- origin_activity_sessions ------------------------------------------------------

def activity_sessions(clean: DataFrame, max_gap: int = 3) -> DataFrame:
    """Split each payer's steps into sessions separated by gaps above ``max_gap``.

    The window runs over one row per (origin, step), never over raw rows.
    """
    rows = clean.filter(F.col("origin_id").isNotNull() & F.col("step").isNotNull())
    per_step = rows.groupBy("origin_id", "step").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("_s")
    )
    by_step = Window.partitionBy("origin_id").orderBy("step")
    starts = per_step.withColumn(
        "_new", F.when(F.lag("step").over(by_step).isNull() | (F.col("step").cast("bigint") - F.lag("step").over(by_step) > max_gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "session_no", F.sum("_new").over(by_step.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy("origin_id", "session_no").agg(
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.sum("_n").cast("bigint").alias("transactions"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("amount"),
    )


def origin_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity_sessions(clean_feed(spark, root))


ORIGIN_ACTIVITY_SESSIONS_SQL = CLEAN_TRANSACTIONS_CTE + """
, steps AS (
  SELECT origin_id, step, count(*) AS n, sum(amount) FILTER (WHERE NOT isnan(amount)) AS s
  FROM clean WHERE origin_id IS NOT NULL AND step IS NOT NULL GROUP BY 1, 2),
flagged AS (
  SELECT *, CASE WHEN lag(step) OVER (PARTITION BY origin_id ORDER BY step) IS NULL
                  OR step - lag(step) OVER (PARTITION BY origin_id ORDER BY step) > 3 THEN 1 ELSE 0 END AS new
  FROM steps),
numbered AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY origin_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no
  FROM flagged)
SELECT origin_id, session_no, min(step) AS first_step, max(step) AS last_step,
       sum(n) AS transactions, coalesce(sum(s), 0) AS amount
FROM numbered GROUP BY origin_id, session_no
"""


# --- fraud_rate_by_type -------------------------------------------------------------

def fraud_by_type(clean: DataFrame) -> DataFrame:
    """Fraud share and fraud amount per upper-cased transaction type."""
    labelled = F.count("fraud").cast("bigint")
    fraud_rows = F.count_if(F.col("fraud")).cast("bigint")
    agg = tx.upper_type(clean).groupBy("type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        labelled.alias("labelled"),
        fraud_rows.alias("fraud_rows"),
        finite_sum("amount").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("fraud") & ~F.isnan("amount"), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    return agg.select(
        "type",
        "rows",
        "labelled",
        "fraud_rows",
        F.when(F.col("labelled") > 0, F.col("fraud_rows") / F.col("labelled")).alias("fraud_rate"),
        "amount",
        "fraud_amount",
    )


def fraud_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    return fraud_by_type(clean_feed(spark, root))


FRAUD_RATE_BY_TYPE_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT upper(type) AS type, count(*) AS rows, count(fraud) AS labelled,
       count(*) FILTER (WHERE fraud) AS fraud_rows,
       CASE WHEN count(fraud) > 0 THEN (count(*) FILTER (WHERE fraud)) / count(fraud) END AS fraud_rate,
       {_SUM_SQL} AS amount,
       coalesce(sum(amount) FILTER (WHERE fraud AND NOT isnan(amount)), 0) AS fraud_amount
FROM clean GROUP BY 1
"""


# --- hourly_step_volume ---------------------------------------------------------------

def step_volume(clean: DataFrame) -> DataFrame:
    """Per hourly step: rows, amount, fraud rows, transfers and cash-outs."""
    t = F.upper("type")
    return clean.filter(F.col("step").isNotNull()).groupBy("step").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        finite_sum("amount").alias("amount"),
        F.count_if(F.col("fraud")).cast("bigint").alias("fraud_rows"),
        F.count_if(t == "TRANSFER").cast("bigint").alias("transfers"),
        F.count_if(t == "CASH_OUT").cast("bigint").alias("cash_outs"),
    )


def hourly_step_volume(spark: SparkSession, root: str) -> DataFrame:
    return step_volume(clean_feed(spark, root))


HOURLY_STEP_VOLUME_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT step, count(*) AS rows, {_SUM_SQL} AS amount, count(*) FILTER (WHERE fraud) AS fraud_rows,
       count(*) FILTER (WHERE upper(type) = 'TRANSFER') AS transfers,
       count(*) FILTER (WHERE upper(type) = 'CASH_OUT') AS cash_outs
FROM clean WHERE step IS NOT NULL GROUP BY step
"""


# --- daily_fraud_summary -----------------------------------------------------------------

def daily_summary(clean: DataFrame) -> DataFrame:
    """Daily totals of rows, amount, fraud and distinct accounts."""
    rows = clean.filter(F.col("step").isNotNull()).withColumn("day", step_day())
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        finite_sum("amount").alias("amount"),
        F.count_if(F.col("fraud")).cast("bigint").alias("fraud_rows"),
        F.coalesce(F.sum(F.when(F.col("fraud") & ~F.isnan("amount"), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
        F.countDistinct("origin_id").cast("bigint").alias("distinct_origins"),
        F.countDistinct("destination_id").cast("bigint").alias("distinct_destinations"),
    )


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_summary(clean_feed(spark, root))


DAILY_FRAUD_SUMMARY_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT {_DAY_SQL} AS day, count(*) AS rows, {_SUM_SQL} AS amount, count(*) FILTER (WHERE fraud) AS fraud_rows,
       coalesce(sum(amount) FILTER (WHERE fraud AND NOT isnan(amount)), 0) AS fraud_amount,
       count(DISTINCT origin_id) AS distinct_origins, count(DISTINCT destination_id) AS distinct_destinations
FROM clean WHERE step IS NOT NULL GROUP BY 1
"""


# --- amount_percentiles_by_type -------------------------------------------------------------

def amount_percentiles(clean: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 (linear interpolation) and max amount per upper-cased type."""
    rows = computed_once(tx.upper_type(clean).filter(not_nan("amount")).select("type", "amount"), "amounts")
    return stats.exact_percentiles(rows, ["type"], "amount", [0.5, 0.9, 0.99, 1.0], ["p50", "p90", "p99", "max"])


def amount_percentiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return amount_percentiles(clean_feed(spark, root))


AMOUNT_PERCENTILES_BY_TYPE_SQL = CLEAN_TRANSACTIONS_CTE + """
SELECT upper(type) AS type, count(*) AS n, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max
FROM clean WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY 1
"""


# --- amount_outliers_by_type ------------------------------------------------------------------

def amount_outliers(clean: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Rows whose amount lies more than ``threshold`` scaled MADs from the type's median."""
    rows = tx.upper_type(clean).filter(not_nan("amount") & (F.abs("amount") != float("inf")))
    rows = computed_once(rows.select("type", "origin_id", "destination_id", "step", "amount"), "amounts")
    med = computed_once(stats.exact_percentiles(rows, ["type"], "amount", [0.5], ["_m"]).select(F.col("type").alias("_t"), "_m"), "medians")
    with_m = rows.join(med, rows["type"].eqNullSafe(med["_t"])).drop("_t")
    dev = with_m.withColumn("_d", F.abs(F.col("amount") - F.col("_m")))
    mad = computed_once(stats.exact_percentiles(dev, ["type"], "_d", [0.5], ["_mad"]).select(F.col("type").alias("_t"), "_mad"), "deviations")
    scored = dev.join(mad, dev["type"].eqNullSafe(mad["_t"])).filter(F.col("_mad") > 0)
    scored = scored.withColumn("score", F.col("_d") / (F.lit(1.4826) * F.col("_mad")))
    return scored.filter(F.col("score") > threshold).select("type", "origin_id", "destination_id", "step", "amount", "score")


def amount_outliers_by_type(spark: SparkSession, root: str) -> DataFrame:
    return amount_outliers(clean_feed(spark, root))


AMOUNT_OUTLIERS_BY_TYPE_SQL = CLEAN_TRANSACTIONS_CTE + """
, rows AS (SELECT upper(type) AS type, origin_id, destination_id, step, amount FROM clean
           WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)),
med AS (SELECT type, quantile_cont(amount, 0.5) AS m FROM rows GROUP BY type),
dev AS (SELECT r.*, abs(r.amount - med.m) AS d FROM rows r JOIN med ON r.type IS NOT DISTINCT FROM med.type),
mad AS (SELECT type, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY type)
SELECT dev.type, origin_id, destination_id, step, amount, d / (1.4826 * mad.mad) AS score
FROM dev JOIN mad ON dev.type IS NOT DISTINCT FROM mad.type
WHERE mad.mad > 0 AND d / (1.4826 * mad.mad) > 6
"""


# --- daily_type_pivot ---------------------------------------------------------------------------

# The five known transaction types and their output column names.
PIVOT_TYPES = [("CASH_IN", "cash_in"), ("CASH_OUT", "cash_out"), ("DEBIT", "debit"), ("PAYMENT", "payment"), ("TRANSFER", "transfer")]


def type_pivot(clean: DataFrame) -> DataFrame:
    """Daily counts with one column per known type, ``other`` and ``total``.

    Written as conditional counts in one aggregation, so no pass is needed
    to discover the pivot values.
    """
    t = F.upper("type")
    known = [v for v, _ in PIVOT_TYPES]
    rows = clean.filter(F.col("step").isNotNull()).withColumn("day", step_day())
    return rows.groupBy("day").agg(
        *[F.count_if(t == v).cast("bigint").alias(name) for v, name in PIVOT_TYPES],
        F.count_if(t.isNull() | ~t.isin(*known)).cast("bigint").alias("other"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )


def daily_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return type_pivot(clean_feed(spark, root))


DAILY_TYPE_PIVOT_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT {_DAY_SQL} AS day,
       count(*) FILTER (WHERE upper(type) = 'CASH_IN') AS cash_in,
       count(*) FILTER (WHERE upper(type) = 'CASH_OUT') AS cash_out,
       count(*) FILTER (WHERE upper(type) = 'DEBIT') AS debit,
       count(*) FILTER (WHERE upper(type) = 'PAYMENT') AS payment,
       count(*) FILTER (WHERE upper(type) = 'TRANSFER') AS transfer,
       count(*) FILTER (WHERE type IS NULL OR upper(type) NOT IN ('CASH_IN','CASH_OUT','DEBIT','PAYMENT','TRANSFER')) AS other,
       count(*) AS total
FROM clean WHERE step IS NOT NULL GROUP BY 1
"""


# --- approximate reports ------------------------------------------------------------------------

def approx_distinct_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily HyperLogLog++ estimates of distinct payers and receivers."""
    rows = clean.filter(F.col("step").isNotNull()).withColumn("day", step_day())
    return rows.groupBy("day").agg(
        stats.approx_distinct("origin_id", rsd).cast("bigint").alias("origins_est"),
        stats.approx_distinct("destination_id", rsd).cast("bigint").alias("destinations_est"),
    )


def approx_distinct_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_daily(clean_feed(spark, root))


def approx_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles per upper-cased type, rank error at most n / accuracy."""
    rows = tx.upper_type(clean).filter(not_nan("amount"))
    return stats.approx_percentiles(rows, ["type"], "amount", [0.5, 0.9, 0.99], ["q50", "q90", "q99"], accuracy)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(clean_feed(spark, root))


def heavy_hitters(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Receiving accounts holding at least ``share`` of all rows.

    Counts are exact (a map-side combined count per account, so the error
    bound is zero).  The share's denominator is a scalar subquery over the
    same per-account counts (NULL accounts included), not a second pass
    over the rows.
    """
    counts = clean.groupBy("destination_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows_est"))
    total = counts.select(F.sum("rows_est")).scalar()
    return counts.filter(F.col("destination_id").isNotNull() & (F.col("rows_est") >= F.lit(share) * total)).select(
        "destination_id", "rows_est", (F.col("rows_est") / total).alias("share_est")
    )


def heavy_hitter_destinations(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(clean_feed(spark, root))
