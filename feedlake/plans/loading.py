"""Loading the transactions table: append, interval loads, merges, sinks, triggers.

Tables live in the session catalog as Parquet tables under a warehouse
folder.  Writes are single Spark jobs:

* an append is one ``insertInto`` job (the file committer publishes all of
  its files or none);
* an interval load overwrites the interval partitions it has rows for
  (``partitionOverwriteMode=dynamic``) and drops those it has none for, so
  rerunning a range replaces its intervals and nothing else;
* a merge computes the new table as joins of the current rows and the
  source, writes it to a fresh folder and repoints the table in one step.

No step collects table rows to Spark's driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import convert
from feedlake.operators import dedup, intervals, profile, shape
from feedlake.operators.intervals import MICROS_PER_HOUR, MICROS_PER_MINUTE, add_micros, floor_div, micros_between, ntz
from feedlake.plans import transactions as tx
from feedlake.plans.analytics import step_day
from feedlake.plans.preparation import _WIDTH_SQL, PLACED_ROWS_CTE
from feedlake.plans.transactions import CLEAN_TRANSACTIONS_CTE, NORMALIZED_FEED_SQL
from feedlake.sources import tables
from feedlake.sources.files import read_table

INTERVAL_COLUMNS = ["interval_start", "interval_end"]
INTERVAL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("interval_start", T.TimestampNTZType(), True),
        T.StructField("interval_end", T.TimestampNTZType(), True),
        *tx.TABLE_SCHEMA.fields,
    ]
)
INTERVAL_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("interval_start", T.TimestampNTZType(), True),
        T.StructField("interval_end", T.TimestampNTZType(), True),
        *tx.REJECT_SCHEMA.fields,
    ]
)
DEFAULT_INTERVAL = timedelta(hours=4)
DEFAULT_SLICE_MINUTES = 240


@dataclass(frozen=True)
class LoadReport:
    """Counts of one load: lines read, rejected, repeated and rows appended."""

    input_rows: int
    rejected_rows: int
    repeated_rows: int
    appended_rows: int


# --- warehouse helpers ----------------------------------------------------------------

def new_warehouse(spark: SparkSession, label: str = "monitor") -> tuple[str, str]:
    """A fresh namespace and its folder under the shared scratch root."""
    folder = tables.fresh_folder(spark, label)
    namespace = f"{label}_{uuid.uuid4().hex[:12]}"
    tables.create_namespace(spark, namespace, folder)
    return namespace, folder


def ensure_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: T.StructType = tx.TABLE_SCHEMA,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create the namespace and table if absent."""
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        tables.create_namespace(spark, namespace)
    tables.create_table(spark, name, schema, f"{folder.rstrip('/')}/{name.rsplit('.', 1)[-1]}", partition_by)


def staged_ledger(spark: SparkSession, root: str) -> tuple[str, str]:
    """A fresh ``transactions`` table holding the ledger's rows as its current state.

    Returns the table name and its warehouse folder.
    """
    namespace, folder = new_warehouse(spark)
    name = f"{namespace}.transactions"
    ensure_table(spark, name, folder)
    tables.append(spark, name, read_table(spark, root, "ledger"))
    return name, folder


def table_rows(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*tx.TABLE_COLUMNS)


# --- append load ----------------------------------------------------------------------

def load_transactions(spark: SparkSession, feed: DataFrame, table: str, folder: str, on_error: str = "drop") -> LoadReport:
    """Prepare the feed, drop exact repeats and append to ``table`` in one job.

    Rejected lines go to ``<table>_rejects``; with ``on_error="fail"`` any
    rejected line raises ``ValueError`` before anything is written.  Nothing
    is written when no line is accepted.  The append never compares with
    stored rows.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    if on_error == "fail" and not tx.rejected(feed).isEmpty():
        raise ValueError("feed has lines that do not convert")
    ensure_table(spark, table, folder)
    quarantine = f"{table}_rejects"
    ensure_table(spark, quarantine, folder, tx.REJECT_SCHEMA)
    rejected_obs = Observation("rejected")
    rejected = tx.rejected(feed).observe(rejected_obs, F.count(F.lit(1)).alias("n"))
    tables.append(spark, quarantine, rejected)
    n_rejected = int(rejected_obs.get["n"])
    accepted = tx.prepared(feed)
    if accepted.isEmpty():
        return LoadReport(n_rejected, n_rejected, 0, 0)
    accepted_obs = Observation("accepted")
    appended_obs = Observation("appended")
    rows = dedup.exact(accepted.observe(accepted_obs, F.count(F.lit(1)).alias("n")))
    tables.append(spark, table, rows.observe(appended_obs, F.count(F.lit(1)).alias("n")))
    n_accepted = int(accepted_obs.get["n"])
    n_appended = int(appended_obs.get["n"])
    return LoadReport(n_accepted + n_rejected, n_rejected, n_accepted - n_appended, n_appended)


def transactions_load(spark: SparkSession, root: str) -> DataFrame:
    """The ledger table after loading the whole landed feed once."""
    table, folder = staged_ledger(spark, root)
    load_transactions(spark, read_table(spark, root, "txn_feed"), table, folder)
    return table_rows(spark, table)


_TEN = ", ".join(tx.TRANSACTION_COLUMNS)
TRANSACTIONS_LOAD_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT * FROM ledger UNION ALL SELECT CAST(NULL AS TIMESTAMP) AS created_ts, {_TEN} FROM clean
"""


# --- interval loads --------------------------------------------------------------------

def _interval_of(ts: str, start: datetime, end: datetime, step: timedelta) -> tuple:
    step_us = int(step / timedelta(microseconds=1))
    if step_us <= 0:
        raise ValueError("interval step must be positive")
    begin = ntz(start)
    k = floor_div(micros_between(begin, F.col(ts)), step_us)
    first = add_micros(begin, k * F.lit(step_us))
    return first, F.least(add_micros(first, F.lit(step_us)), ntz(end))


def load_range(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    folder: str,
    fetch_start: datetime,
    fetch_end: datetime,
    step: timedelta = DEFAULT_INTERVAL,
) -> None:
    """Load ``[fetch_start, fetch_end)`` by event time in intervals anchored at the start.

    Each row's interval is computed arithmetically (no join); repeats are
    removed per interval; the table is partitioned by interval, and a rerun
    replaces the range's intervals, also those that get no rows any more.
    The range filter is pushed into the scan.
    """
    if step <= timedelta(0):
        raise ValueError("interval step must be positive")
    if fetch_start < fetch_end:
        _write_intervals(spark, *_place(feed, "event_ts", fetch_start, fetch_end, step), table, folder)


def _place(rows: DataFrame, ts: str, start: datetime, end: datetime, step: timedelta) -> tuple[DataFrame, DataFrame]:
    """Rows of ``[start, end)`` with the bounds of their interval, and all intervals of that range."""
    first, last = _interval_of(ts, start, end, step)
    placed = rows.filter((F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(end))).withColumn("interval_start", first).withColumn("interval_end", last)
    whole = rows.sparkSession.range(1).select(ntz(start).alias("start"), ntz(end).alias("end"))
    return placed, intervals.split_ranges(whole, "start", "end", int(step / timedelta(microseconds=1)))


def load_source(
    spark: SparkSession,
    source: DataFrame,
    time_column: str,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    folder: str,
    fetch_start: datetime,
    fetch_end: datetime,
    step: timedelta = DEFAULT_INTERVAL,
) -> None:
    """Load ``[fetch_start, fetch_end)`` of any source in intervals, after ``transform``.

    ``transform`` gets the rows of all intervals at once, each with its
    ``interval_start`` and ``interval_end``.  It has to keep these two columns
    and to group by them where it compares rows, so that an interval's result
    depends on that interval only.  A rerun replaces the range's intervals,
    also those that get no rows any more.
    """
    if step <= timedelta(0):
        raise ValueError("interval step must be positive")
    if fetch_start >= fetch_end:
        return
    placed, wanted = _place(source, time_column, fetch_start, fetch_end, step)
    rows = transform(placed)
    ensure_table(spark, table, folder, rows.schema, tuple(INTERVAL_COLUMNS))
    _replace_intervals(spark, table, rows, wanted)


def load_intervals(spark: SparkSession, feed: DataFrame, plan: DataFrame, table: str, folder: str) -> None:
    """Load every interval of ``plan`` (``interval_start``, ``interval_end``) once, in one job.

    Feed rows are paired with intervals by an hour-bucket equi-join, so
    overlapping intervals each get their own rows.
    """
    wanted = plan.select(*INTERVAL_COLUMNS).distinct()
    placed = intervals.join_intervals(feed, "event_ts", wanted)
    _write_intervals(spark, placed, wanted, table, folder)


def _stored_intervals(spark: SparkSession, table: str, wanted: DataFrame) -> set[tuple]:
    """Start, end and first file of each of the ``wanted`` intervals that ``table`` holds."""
    files = spark.table(table).select(*INTERVAL_COLUMNS, F.col("_metadata.file_path").alias("file"))
    first = files.groupBy(*INTERVAL_COLUMNS).agg(F.min("file").alias("file"))
    return {tuple(r) for r in first.join(wanted, INTERVAL_COLUMNS, "left_semi").collect()}


def _write_intervals(spark: SparkSession, placed: DataFrame, wanted: DataFrame, table: str, folder: str) -> None:
    """Replace the ``wanted`` intervals of the table and its rejects by the rows of ``placed``."""
    ensure_table(spark, table, folder, INTERVAL_TABLE_SCHEMA, tuple(INTERVAL_COLUMNS))
    quarantine = f"{table}_rejects"
    ensure_table(spark, quarantine, folder, INTERVAL_REJECT_SCHEMA, tuple(INTERVAL_COLUMNS))
    rows = dedup.exact(tx.prepared(placed, keep=INTERVAL_COLUMNS))
    rejected = shape.rejects(placed, tx.TRANSACTION_FIELDS, [*INTERVAL_COLUMNS, *tx.LINE_ID])
    _replace_intervals(spark, table, rows, wanted)
    _replace_intervals(spark, quarantine, rejected, wanted)


def _replace_intervals(spark: SparkSession, name: str, df: DataFrame, wanted: DataFrame) -> None:
    """Replace the ``wanted`` intervals of one table by the rows of ``df``."""
    grouped = shape.conform(df, spark.table(name).schema).hint("rebalance", *INTERVAL_COLUMNS)
    before = _stored_intervals(spark, name, wanted)
    overwrite_partitions(spark, name, grouped)
    # An interval that still has its old files got no rows.
    for start, end, _ in before & _stored_intervals(spark, name, wanted):
        spark.sql(f"ALTER TABLE {tables.quote(name)} DROP IF EXISTS PARTITION (interval_start = '{start}', interval_end = '{end}')")


def overwrite_partitions(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Overwrite only the partitions of ``name`` that ``df`` has rows for.

    Callers hint ``rebalance`` on the partition columns first: AQE then
    groups each partition's rows into few files, splitting a partition that
    holds a large share of the rows over several tasks.

    ``insertInto`` reads the overwrite mode from the session, so it is set
    to dynamic for this write and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)


INTERVAL_OUTPUT = [*INTERVAL_COLUMNS, *tx.TABLE_COLUMNS]


def transactions_interval_load(spark: SparkSession, root: str) -> DataFrame:
    """The feed loaded from 2024-03-01T01:30 to 2024-04-01T00:00 in 4-hour intervals."""
    namespace, folder = new_warehouse(spark)
    table = f"{namespace}.transactions_by_interval"
    feed = read_table(spark, root, "txn_feed")
    load_range(spark, feed, table, folder, datetime(2024, 3, 1, 1, 30), datetime(2024, 4, 1), DEFAULT_INTERVAL)
    return spark.table(table).select(*INTERVAL_OUTPUT)


TRANSACTIONS_INTERVAL_LOAD_SQL = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL}),
placed AS (SELECT *, TIMESTAMP '2024-03-01 01:30:00' + to_microseconds(CAST(floor(date_diff('microsecond', TIMESTAMP '2024-03-01 01:30:00', event_ts) / 14400000000.0) AS BIGINT) * 14400000000) AS interval_start
           FROM normalized WHERE len(bad_fields) = 0 AND event_ts >= TIMESTAMP '2024-03-01 01:30:00' AND event_ts < TIMESTAMP '2024-04-01 00:00:00')
SELECT DISTINCT interval_start, least(interval_start + INTERVAL 4 HOUR, TIMESTAMP '2024-04-01 00:00:00') AS interval_end,
       CAST(NULL AS TIMESTAMP) AS created_ts, {_TEN} FROM placed
"""


def last_decisions(placed: DataFrame) -> DataFrame:
    """Per interval and case, the decision with the latest updated_ts, ties by larger update_id."""
    return dedup.keep_last(placed, [*INTERVAL_COLUMNS, "case_id"], ["updated_ts", "update_id"])


def decision_interval_load(spark: SparkSession, root: str) -> DataFrame:
    """Fraud-case decisions of March and April 2024 in 4-hour intervals, the last one per case and interval."""
    namespace, folder = new_warehouse(spark)
    table = f"{namespace}.decisions_by_interval"
    cases = read_table(spark, root, "case_updates")
    load_source(spark, cases, "updated_ts", last_decisions, table, folder, datetime(2024, 3, 1), datetime(2024, 5, 1))
    return spark.table(table).select(
        *INTERVAL_COLUMNS, "case_id", "update_id", "step", "origin_id", "destination_id", "fraud", "updated_ts", "reviewer"
    )


DECISION_INTERVAL_LOAD_SQL = """
WITH placed AS (SELECT *, time_bucket(INTERVAL 4 HOUR, updated_ts, TIMESTAMP '2024-03-01 00:00:00') AS interval_start
                FROM case_updates WHERE updated_ts >= TIMESTAMP '2024-03-01 00:00:00' AND updated_ts < TIMESTAMP '2024-05-01 00:00:00')
SELECT interval_start, interval_start + INTERVAL 4 HOUR AS interval_end, case_id, update_id, step, origin_id, destination_id,
       fraud, updated_ts, reviewer FROM placed
QUALIFY row_number() OVER (PARTITION BY interval_start, case_id ORDER BY updated_ts DESC, update_id DESC) = 1
"""


def wall_clock(as_of: datetime, as_of_zone: str, data_zone: str) -> datetime:
    """``as_of`` (naive, wall-clock in ``as_of_zone``) as naive wall-clock time in ``data_zone``."""
    if as_of_zone == data_zone:
        return as_of
    aware = as_of.replace(tzinfo=ZoneInfo(as_of_zone))
    return aware.astimezone(ZoneInfo(data_zone)).replace(tzinfo=None)


def load_trailing(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    folder: str,
    as_of: datetime,
    lookback: timedelta = DEFAULT_INTERVAL,
    as_of_zone: str = "UTC",
    data_zone: str = "UTC",
) -> tuple[datetime, datetime]:
    """Load the ``lookback`` before ``as_of`` as one interval; returns its bounds.

    ``as_of`` is an argument, never read from a clock, and is converted from
    its own zone to the zone-less wall-clock time of ``event_ts``.
    """
    end = wall_clock(as_of, as_of_zone, data_zone)
    start = end - lookback
    load_range(spark, feed, table, folder, start, end, lookback)
    return start, end


def transactions_trailing_load(spark: SparkSession, root: str) -> DataFrame:
    """The triggered run for as-of 2024-03-20T06:00:00: the four hours before it."""
    namespace, folder = new_warehouse(spark)
    table = f"{namespace}.transactions_by_interval"
    start, end = load_trailing(spark, read_table(spark, root, "txn_feed"), table, folder, datetime(2024, 3, 20, 6))
    loaded = spark.table(table).filter((F.col("interval_start") == ntz(start)) & (F.col("interval_end") == ntz(end)))
    return loaded.select(*tx.TABLE_COLUMNS)


TRANSACTIONS_TRAILING_LOAD_SQL = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL})
SELECT DISTINCT CAST(NULL AS TIMESTAMP) AS created_ts, {_TEN} FROM normalized
WHERE len(bad_fields) = 0 AND event_ts >= TIMESTAMP '2024-03-20 02:00:00' AND event_ts < TIMESTAMP '2024-03-20 06:00:00'
"""


# --- merges ------------------------------------------------------------------------------

def _key_match(keys: list[str], prefix: str, null_safe: bool = False):
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) if null_safe else F.col(k) == F.col(f"{prefix}{k}")
        cond = term if cond is None else cond & term
    return cond


def _missing_keys(source: DataFrame, target: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    """Source rows whose key equals no target key (NULL parts never match unless ``null_safe``)."""
    target_keys = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_t_{k}")) if null_safe else F.col(k) == F.col(f"_t_{k}")
        cond = term if cond is None else cond & term
    return source.join(target_keys, cond, "left_anti")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    set_columns: list[str],
    schema: T.StructType,
    null_safe: bool = False,
) -> DataFrame:
    """Target rows with a matching key take ``set_columns`` from the source; new keys are added.

    ``source`` must hold one row per key.  Keys match by equality, so a key
    with a NULL part never matches and such source rows are always added.
    Planned as a left join of the target with the keyed source (AQE can
    split a hot target key) plus a left anti join of the source with the
    target's distinct keys; both sides are shuffled on the key, or the
    source is broadcast when Spark measures it as small.
    """
    prefix = "_s_"
    src = source.select(*[F.col(c).alias(f"{prefix}{c}") for c in source.columns], F.lit(True).alias("_matched"))
    joined = target.join(src, _key_match(keys, prefix, null_safe), "left")
    updated = joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"{prefix}{c}")).otherwise(F.col(c)).alias(c) if c in set_columns else F.col(c)
            for c in target.columns
        ]
    )
    inserted = _missing_keys(source, target, keys, null_safe)
    return shape.conform(updated, schema).unionByName(shape.conform(inserted, schema))


def merge_into(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    keys: list[str] | None = None,
    set_columns: list[str] | None = None,
    order_by: list[str] | None = None,
    null_safe: bool = False,
) -> None:
    """Merge ``source`` into ``table`` in one commit.

    With ``set_columns`` matched rows are updated (upsert) and the table is
    replaced; without, rows with new keys are appended and the table's files
    stay as they are.  ``keys=None`` uses every source
    column as the key.  The source is deduplicated first: exact copies, then,
    when ``order_by`` names source columns, the last row per key by that
    order (those columns are not stored).  Without ``order_by``, a key that
    the source repeats raises ``ValueError``.  Keys compare with ``=`` so NULL key
    parts never match, as in SQL ``MERGE``; ``null_safe=True`` lets NULL
    equal NULL instead.  An empty source raises ``ValueError``.
    """
    rows = dedup.exact(source)
    names = list(keys) if keys is not None else [c for c in source.columns if c not in (order_by or [])]
    if order_by:
        rows = dedup.keep_last(rows, names, order_by).drop(*order_by)
    # The deduplicated source feeds the emptiness check and both joins:
    # compute it once into the shared checkpoint folder.
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        raise ValueError("no records to merge")
    if keys is not None and not order_by:
        complete = rows if null_safe else rows.dropna(subset=names)
        if not complete.groupBy(*names).count().filter("count > 1").isEmpty():
            raise ValueError("the source repeats a key; name the columns that order its rows")
    current = spark.table(table)
    if set_columns:
        tables.replace(spark, table, upsert(current, rows, names, set_columns, current.schema, null_safe))
    else:
        tables.append(spark, table, _missing_keys(rows, current, names, null_safe))


def transactions_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after upserting the latest feed row per transaction key."""
    table, _ = staged_ledger(spark, root)
    source = tx.latest_per_key(read_table(spark, root, "txn_feed"), read_table(spark, root, "landing_files"))
    set_columns = [c for c in tx.TRANSACTION_COLUMNS if c not in tx.TRANSACTION_KEY]
    merge_into(spark, table, source, tx.TRANSACTION_KEY, set_columns)
    return table_rows(spark, table)


def transactions_merge_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after inserting feed rows whose transaction key it lacks."""
    table, _ = staged_ledger(spark, root)
    source = tx.latest_per_key(read_table(spark, root, "txn_feed"), read_table(spark, root, "landing_files"))
    merge_into(spark, table, source, tx.TRANSACTION_KEY)
    return table_rows(spark, table)


def transactions_merge_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after adding clean feed rows no ledger row equals in all ten columns."""
    table, _ = staged_ledger(spark, root)
    merge_into(spark, table, tx.clean(read_table(spark, root, "txn_feed")))
    return table_rows(spark, table)


def latest_case_decisions(cases: DataFrame) -> DataFrame:
    """Per transaction key, the decision with the latest updated_ts, ties by larger update_id."""
    rows = cases.select(*tx.TRANSACTION_KEY, "fraud", "updated_ts", "update_id")
    return dedup.keep_last(rows, tx.TRANSACTION_KEY, ["updated_ts", "update_id"]).select(*tx.TRANSACTION_KEY, "fraud")


def apply_labels(spark: SparkSession, table: str, decisions: DataFrame) -> None:
    """Set ``fraud`` from the latest decision per key and add unmatched decisions, in one commit."""
    schema = spark.table(table).schema
    result = upsert(spark.table(table), decisions, tx.TRANSACTION_KEY, ["fraud"], schema)
    tables.replace(spark, table, result)


def fraud_label_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after applying the latest fraud-case decision per transaction key."""
    table, _ = staged_ledger(spark, root)
    apply_labels(spark, table, latest_case_decisions(read_table(spark, root, "case_updates")))
    return table_rows(spark, table)


_SET_SQL = ", ".join(
    f"CASE WHEN s.step IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" if c not in tx.TRANSACTION_KEY else f"t.{c}"
    for c in tx.TRANSACTION_COLUMNS
)
_KEY_EQ = "t.step = s.step AND t.origin_id = s.origin_id AND t.destination_id = s.destination_id"


def _merge_sql(updated_select: str) -> str:
    return PLACED_ROWS_CTE + f"""
, src AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY step, origin_id, destination_id
                               ORDER BY landed_ts DESC NULLS LAST, file_id DESC, line_no DESC) AS rk FROM last_copy) WHERE rk = 1)
SELECT t.created_ts, {updated_select} FROM ledger t LEFT JOIN src s ON {_KEY_EQ}
UNION ALL
SELECT CAST(NULL AS TIMESTAMP), {", ".join(f"s.{c}" for c in tx.TRANSACTION_COLUMNS)} FROM src s
WHERE NOT EXISTS (SELECT 1 FROM ledger t WHERE {_KEY_EQ})
"""


TRANSACTIONS_MERGE_UPSERT_SQL = _merge_sql(_SET_SQL)
TRANSACTIONS_MERGE_INSERT_ONLY_SQL = _merge_sql(", ".join(f"t.{c}" for c in tx.TRANSACTION_COLUMNS))
_ALL_EQUAL = " AND ".join(f"t.{c} = s.{c}" for c in tx.TRANSACTION_COLUMNS)
TRANSACTIONS_MERGE_ALL_COLUMNS_SQL = CLEAN_TRANSACTIONS_CTE + f"""
SELECT * FROM ledger
UNION ALL
SELECT CAST(NULL AS TIMESTAMP), s.* FROM clean s WHERE NOT EXISTS (SELECT 1 FROM ledger t WHERE {_ALL_EQUAL})
"""
FRAUD_LABEL_UPSERT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step, origin_id, destination_id
                                                        ORDER BY updated_ts DESC, update_id DESC) AS rk FROM case_updates) WHERE rk = 1)
SELECT t.created_ts, t.step, t.type, t.amount, t.origin_id, t.origin_old_balance, t.origin_new_balance, t.destination_id,
       t.destination_old_balance, t.destination_new_balance, CASE WHEN d.step IS NOT NULL THEN d.fraud ELSE t.fraud END AS fraud
FROM ledger t LEFT JOIN d ON t.step = d.step AND t.origin_id = d.origin_id AND t.destination_id = d.destination_id
UNION ALL
SELECT NULL, d.step, NULL, NULL, d.origin_id, NULL, NULL, d.destination_id, NULL, NULL, d.fraud FROM d
WHERE NOT EXISTS (SELECT 1 FROM ledger t WHERE t.step = d.step AND t.origin_id = d.origin_id AND t.destination_id = d.destination_id)
"""


# --- maintenance -------------------------------------------------------------------------

def rewrite_distinct(spark: SparkSession, table: str) -> None:
    """Rewrite ``table`` without whole-row repeats, in one commit."""
    tables.replace(spark, table, dedup.exact(spark.table(table)))


def ledger_dedup_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """The ledger table after removing whole-row repeats."""
    table, _ = staged_ledger(spark, root)
    rewrite_distinct(spark, table)
    return table_rows(spark, table)


LEDGER_DEDUP_REWRITE_SQL = "SELECT DISTINCT * FROM ledger"


def refresh(spark: SparkSession, table: str, folder: str, feed: DataFrame, files: DataFrame, cases: DataFrame) -> None:
    """Merge the feed, apply fraud-case decisions and drop whole-row repeats, in one commit of ``table``.

    Rejected lines go to ``<table>_rejects``, whose earlier rows they replace.
    """
    quarantine = f"{table}_rejects"
    ensure_table(spark, quarantine, folder, tx.REJECT_SCHEMA)
    tables.replace(spark, quarantine, tx.rejected(feed))
    schema = spark.table(table).schema
    source = tables.computed_once(tx.latest_per_key(feed, files), "latest")
    set_columns = [c for c in tx.TRANSACTION_COLUMNS if c not in tx.TRANSACTION_KEY]
    merged = tables.computed_once(upsert(spark.table(table), source, tx.TRANSACTION_KEY, set_columns, schema), "merged")
    labelled = upsert(merged, latest_case_decisions(cases), tx.TRANSACTION_KEY, ["fraud"], schema)
    tables.replace(spark, table, dedup.exact(labelled))


def daily_figures(rows: DataFrame) -> DataFrame:
    """Per day and type: rows, amount, fraud and undecided rows.  Rows without a step are left out."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return rows.filter("step IS NOT NULL").groupBy(step_day().alias("day"), F.upper("type").alias("type")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"),
        F.count_if("fraud").alias("fraud_rows"),
        F.coalesce(F.sum(F.when(F.col("fraud"), amount)), F.lit(0.0)).alias("fraud_amount"),
        F.count_if(F.col("fraud").isNull()).alias("undecided"),
    )


def nightly_fraud_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run over the ledger; its daily figures are stored as a table beside it."""
    table, folder = staged_ledger(spark, root)
    feed, files, cases = (read_table(spark, root, name) for name in ("txn_feed", "landing_files", "case_updates"))
    refresh(spark, table, folder, feed, files, cases)
    figures = daily_figures(spark.table(table))
    published = f"{table}_daily"
    ensure_table(spark, published, folder, figures.schema)
    tables.replace(spark, published, figures)
    return spark.table(published)


_VALID_AMOUNT = "amount IS NOT NULL AND NOT isnan(amount)"
NIGHTLY_FRAUD_REFRESH_SQL = f"""
WITH merged AS ({TRANSACTIONS_MERGE_UPSERT_SQL}),
labelled AS ({FRAUD_LABEL_UPSERT_SQL.replace("ledger t", "merged t")}),
kept AS (SELECT DISTINCT * FROM labelled)
SELECT DATE '2024-03-01' + CAST(floor((step - 1) / 24) AS INTEGER) AS day, upper(type) AS type, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE {_VALID_AMOUNT}), 0) AS amount, count(*) FILTER (WHERE fraud) AS fraud_rows,
       coalesce(sum(amount) FILTER (WHERE fraud AND {_VALID_AMOUNT}), 0) AS fraud_amount, count(*) FILTER (WHERE fraud IS NULL) AS undecided
FROM kept WHERE step IS NOT NULL GROUP BY ALL
"""


def table_setup(spark: SparkSession, root: str) -> DataFrame:
    """Set up the transactions table, fill it with the ledger, set up again; its columns and their filled rows."""
    table, folder = staged_ledger(spark, root)
    ensure_table(spark, table, folder)
    rows = spark.table(table)
    columns = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count(f.name).alias("filled"))
        for i, f in enumerate(rows.schema.fields, 1)
    ]
    return rows.agg(F.array(*columns).alias("columns")).selectExpr("inline(columns)")


TABLE_SETUP_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count({f.name}) AS filled FROM ledger"
    for i, f in enumerate(tx.TABLE_SCHEMA.fields, 1)
)


# --- sinks ----------------------------------------------------------------------------------

def clean_table_rows(feed: DataFrame) -> DataFrame:
    """Clean transactions in table shape, ``created_ts`` NULL."""
    return shape.conform(tx.clean(feed), tx.TABLE_SCHEMA)


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions written as GZIP Parquet into a fresh folder, read back."""
    folder = tables.fresh_folder(spark, "warehouse")
    tables.write_parquet(clean_table_rows(read_table(spark, root, "txn_feed")), folder, "gzip")
    return spark.read.schema(tx.TABLE_SCHEMA).parquet(folder)


PARQUET_SINK_SQL = CLEAN_TRANSACTIONS_CTE + f"SELECT CAST(NULL AS TIMESTAMP) AS created_ts, {_TEN} FROM clean"


def write_in_batches(clean: DataFrame) -> DataFrame:
    """Clean transactions written in one job with no file above the profile's batch size.

    Returns one row per data file: its name and row count.
    """
    spark, clean = clean.sparkSession, tables.computed_once(clean, "clean")
    batch_rows = profile.load_profile(clean).first()["batch_rows"]
    folder = tables.fresh_folder(spark, "sized")
    tables.sized_write(shape.conform(clean, tx.TABLE_SCHEMA), folder, int(batch_rows or profile.MAX_BATCH_ROWS))
    return tables.file_row_counts(spark, folder)


def sized_write(spark: SparkSession, root: str) -> DataFrame:
    """Files of the feed's clean transactions, none above the profile's batch size."""
    return write_in_batches(tx.clean(read_table(spark, root, "txn_feed")))


def table_sql(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with step 100 to 200 from the ledger table, parameters bound as values."""
    namespace, _ = new_warehouse(spark)
    name = f"{namespace}.transactions"
    ledger_path = f"{root.rstrip('/')}/ledger.parquet"
    spark.sql(f"CREATE TABLE {tables.quote(name)} USING parquet LOCATION '{ledger_path}'")
    text = (
        "SELECT created_ts, step, type, amount, origin_id, origin_old_balance, origin_new_balance, destination_id, "
        "destination_old_balance, destination_new_balance, fraud FROM IDENTIFIER(:table) "
        "WHERE type = :type AND step BETWEEN :low AND :high"
    )
    return tables.run_sql(spark, text, {"table": name, "type": "TRANSFER", "low": 100, "high": 200})


TABLE_SQL_SQL = "SELECT * FROM ledger WHERE type = 'TRANSFER' AND step BETWEEN 100 AND 200"


# --- intervals and load triggers -----------------------------------------------------------

def interval_split(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's window split into one-hour intervals anchored at its start."""
    files = read_table(spark, root, "landing_files")
    return intervals.split_ranges(files, "window_start", "window_end", MICROS_PER_HOUR, keep=["file_id"])


INTERVAL_SPLIT_SQL = """
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY s) AS INTEGER) AS interval_no, s AS interval_start,
       least(s + INTERVAL 1 HOUR, window_end) AS interval_end
FROM (SELECT file_id, window_end, unnest(range(window_start, window_end, INTERVAL 1 HOUR)) AS s FROM landing_files
      WHERE window_start < window_end)
"""

LOAD_METHOD = "load_transactions"


def dispatch(requests: DataFrame) -> DataFrame:
    """Validate load triggers and expand valid ones into their intervals.

    Whole-row repeats count once.  Invalid triggers get one row with the
    first failing check as ``reason``; valid ones one row per interval.
    """
    req = requests.distinct()
    start = convert.clean_timestamp("fetch_start").value
    end = convert.clean_timestamp("fetch_end").value
    minutes = F.coalesce(F.col("interval_minutes"), F.lit(DEFAULT_SLICE_MINUTES))
    reason = (
        F.when(F.coalesce(F.col("method") != LOAD_METHOD, F.lit(True)), F.lit("method"))
        .when(start.isNull(), F.lit("fetch_start"))
        .when(end.isNull(), F.lit("fetch_end"))
        .when(minutes <= 0, F.lit("interval_minutes"))
    )
    checked = req.select("request_id", start.alias("_start"), end.alias("_end"), minutes.alias("_minutes"), reason.alias("reason"))
    valid = checked.filter(F.col("reason").isNull())
    expanded = intervals.split_ranges(
        valid, "_start", "_end", F.col("_minutes").cast("bigint") * F.lit(MICROS_PER_MINUTE), keep=["request_id"]
    ).withColumn("reason", F.lit(None).cast("string"))
    invalid = checked.filter(F.col("reason").isNotNull()).select(
        "request_id",
        F.lit(None).cast("int").alias("interval_no"),
        F.lit(None).cast("timestamp_ntz").alias("interval_start"),
        F.lit(None).cast("timestamp_ntz").alias("interval_end"),
        "reason",
    )
    return expanded.unionByName(invalid)


def load_request_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Intervals of every valid load trigger, and invalid triggers with their reason."""
    return dispatch(read_table(spark, root, "load_requests"))


def run_requests(spark: SparkSession, requests: DataFrame, feed: DataFrame, table: str, folder: str) -> DataFrame:
    """Dispatch triggers and run every valid interval's load once, in one job.

    Returns the plan with the rows that each interval now holds as
    ``loaded_rows``, which is NULL for an invalid trigger.
    """
    plan = dispatch(requests)
    load_intervals(spark, feed, plan.filter(F.col("reason").isNull()), table, folder)
    stored = spark.table(table).groupBy(*INTERVAL_COLUMNS).agg(F.count(F.lit(1)).alias("loaded_rows"))
    loaded = F.when(F.col("reason").isNull(), F.coalesce("loaded_rows", F.lit(0)))
    return plan.join(stored, INTERVAL_COLUMNS, "left").select(*plan.columns, loaded.alias("loaded_rows"))


def load_requests_run(spark: SparkSession, root: str) -> DataFrame:
    """The table that all valid load triggers together make of the feed."""
    namespace, folder = new_warehouse(spark)
    table = f"{namespace}.transactions_by_interval"
    run_requests(spark, read_table(spark, root, "load_requests"), read_table(spark, root, "txn_feed"), table, folder)
    return spark.table(table).select(*INTERVAL_OUTPUT)


_TS_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
DISPATCH_CTE = f"""
WITH req AS (SELECT DISTINCT * FROM load_requests),
chk AS (SELECT request_id,
          CASE WHEN regexp_full_match(fetch_start, '{_TS_RE}') THEN try_strptime(fetch_start, '%Y-%m-%dT%H:%M:%S') END AS s,
          CASE WHEN regexp_full_match(fetch_end, '{_TS_RE}') THEN try_strptime(fetch_end, '%Y-%m-%dT%H:%M:%S') END AS e,
          coalesce(interval_minutes, 240) AS m, method FROM req),
why AS (SELECT *, CASE WHEN method IS NULL OR method <> 'load_transactions' THEN 'method'
                       WHEN s IS NULL THEN 'fetch_start' WHEN e IS NULL THEN 'fetch_end'
                       WHEN m <= 0 THEN 'interval_minutes' END AS reason FROM chk),
iv AS (SELECT request_id, e, m, unnest(range(s, e, to_minutes(CAST(m AS BIGINT)))) AS st FROM why WHERE reason IS NULL AND s < e),
plan AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY st) AS INTEGER) AS interval_no,
         st AS interval_start, least(st + to_minutes(CAST(m AS BIGINT)), e) AS interval_end, CAST(NULL AS VARCHAR) AS reason
  FROM iv
  UNION ALL
  SELECT request_id, NULL, NULL, NULL, reason FROM why WHERE reason IS NOT NULL)
"""
LOAD_REQUEST_DISPATCH_SQL = DISPATCH_CTE + "SELECT * FROM plan"
LOAD_REQUESTS_RUN_SQL = DISPATCH_CTE + f"""
, normalized AS ({NORMALIZED_FEED_SQL})
SELECT DISTINCT p.interval_start, p.interval_end, CAST(NULL AS TIMESTAMP) AS created_ts, {", ".join("n." + c for c in tx.TRANSACTION_COLUMNS)}
FROM plan p JOIN normalized n ON n.event_ts >= p.interval_start AND n.event_ts < p.interval_end
WHERE p.reason IS NULL AND len(n.bad_fields) = 0
"""


def batch_plan(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Per valid interval: distinct prepared rows it would load and the write batches they need."""
    wanted = plan.filter(F.col("reason").isNull()).select("request_id", "interval_no", *INTERVAL_COLUMNS)
    placed = intervals.join_intervals(feed, "event_ts", wanted)
    rows = tx.prepared(placed, keep=["request_id", "interval_no"]).distinct()
    width = profile.record_bytes(rows.select(*tx.TRANSACTION_COLUMNS))
    stats = rows.groupBy("request_id", "interval_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(width).cast("double").alias("record_bytes")
    )
    out = wanted.select("request_id", "interval_no").join(stats, ["request_id", "interval_no"], "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    per_batch, batches = profile.batch_plan(n, F.col("record_bytes"))
    return out.select(
        "request_id",
        "interval_no",
        n.alias("rows"),
        "record_bytes",
        F.when(n > 0, per_batch).alias("batch_rows"),
        F.when(n > 0, batches).otherwise(F.lit(0)).cast("bigint").alias("batches"),
    )


def load_batch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Rows and write batches of every valid load-trigger interval."""
    return batch_plan(dispatch(read_table(spark, root, "load_requests")), read_table(spark, root, "txn_feed"))


LOAD_BATCH_PLAN_SQL = DISPATCH_CTE + f"""
, normalized AS ({NORMALIZED_FEED_SQL}),
lines AS (SELECT DISTINCT p.request_id, p.interval_no, {", ".join("n." + c for c in tx.TRANSACTION_COLUMNS)}
          FROM plan p JOIN normalized n ON n.event_ts >= p.interval_start AND n.event_ts < p.interval_end
          WHERE p.reason IS NULL AND len(n.bad_fields) = 0),
st AS (SELECT request_id, interval_no, count(*) AS rows, avg({_WIDTH_SQL}) AS record_bytes FROM lines GROUP BY ALL),
j AS (SELECT p.request_id, p.interval_no, coalesce(st.rows, 0) AS rows, st.record_bytes,
             CASE WHEN st.rows > 0 THEN CAST(least(greatest(floor(15728640 / st.record_bytes), 1000), 200000) AS BIGINT) END AS batch_rows
      FROM plan p LEFT JOIN st ON st.request_id = p.request_id AND st.interval_no = p.interval_no WHERE p.reason IS NULL)
SELECT request_id, interval_no, rows, record_bytes, batch_rows,
       CAST(CASE WHEN rows = 0 THEN 0 ELSE ceil(rows / batch_rows) END AS BIGINT) AS batches FROM j
"""
