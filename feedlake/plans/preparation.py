"""Jobs for each preparation step on its own: columns, casts, rejects, dedup, sizing.

Each job takes ``(spark, root)``, reads the tables under ``root`` and returns
a lazy DataFrame.  They expose the individual steps of the load so each can
be inspected, tested and reused; the load itself composes the same
functions in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import convert
from feedlake.functions.json_text import json_channel
from feedlake.operators import dedup, profile, shape
from feedlake.plans import transactions as tx
from feedlake.plans.transactions import CLEAN_TRANSACTIONS_CTE, NORMALIZED_FEED_SQL
from feedlake.sources.files import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_feed")


_TEN = ", ".join(f'"{c}"' for c in tx.TRANSACTION_COLUMNS)
_RAW_TEN = ", ".join(f'"{c}"' for c in tx.RAW_FIELD_COLUMNS)
_WS = tx._WS_SQL
_INT_RE = tx._INT_RE
_DEC_RE = tx._DEC_RE
_SPECIAL_RE = tx._SPECIAL_RE


# --- column_range --------------------------------------------------------------------

def column_range(spark: SparkSession, root: str) -> DataFrame:
    """The feed columns from ``step`` to ``isFraud`` inclusive, by header position."""
    return shape.column_range(_feed(spark, root), "step", "isFraud")


COLUMN_RANGE_SQL = f"SELECT {_RAW_TEN} FROM txn_feed"


# --- rename_cast ------------------------------------------------------------------------

def rename_cast(spark: SparkSession, root: str) -> DataFrame:
    """The ten fields picked, renamed and cast leniently: no trimming, rounding or rejects."""
    return shape.rename_cast(_feed(spark, root), tx.TRANSACTION_FIELDS)


def _lenient_sql(f: shape.Field) -> str:
    raw = f'"{f.source}"'
    t = f"trim({raw}, {_WS})"
    digits = f"replace({t}, '_', '')"
    if f.kind == shape.STRING:
        return f'{raw} AS "{f.target}"'
    if f.kind == shape.INT:
        return f"CASE WHEN regexp_full_match({t}, '{_INT_RE}') THEN TRY_CAST({digits} AS INTEGER) END AS \"{f.target}\""
    if f.kind == shape.TRUTH:
        return (
            f"CASE WHEN regexp_full_match({t}, '{_INT_RE}') THEN NOT regexp_full_match({digits}, '[+-]?0+') END "
            f'AS "{f.target}"'
        )
    return (
        f"CASE WHEN regexp_full_match({t}, '{_SPECIAL_RE}') THEN (CASE WHEN lower({t}) LIKE '%nan' THEN 'nan'::DOUBLE "
        f"WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
        f"WHEN regexp_full_match({t}, '{_DEC_RE}') THEN TRY_CAST({digits} AS DOUBLE) END AS \"{f.target}\""
    )


RENAME_CAST_SQL = "SELECT " + ", ".join(_lenient_sql(f) for f in tx.TRANSACTION_FIELDS) + " FROM txn_feed"


# --- normalize_rows / reject_invalid / transactions_prepare ------------------------------

def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line converted, with the raw names of failing fields; nothing dropped."""
    return tx.normalized(_feed(spark, root))


NORMALIZE_ROWS_SQL = f"WITH normalized AS ({NORMALIZED_FEED_SQL}) SELECT file_id, line_no, {_TEN}, bad_fields FROM normalized"


def reject_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with a failing field: line identity, raw fields and the failing names."""
    return tx.rejected(_feed(spark, root))


_RAW_AS = ", ".join(f'raw_{c} AS "{c}"' for c in tx.RAW_FIELD_COLUMNS)
REJECT_INVALID_SQL = (
    f"WITH normalized AS ({NORMALIZED_FEED_SQL}) SELECT file_id, line_no, {_RAW_AS}, bad_fields "
    f"FROM normalized WHERE len(bad_fields) > 0"
)


def transactions_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Accepted feed lines as the ten typed, trimmed columns, repeats kept."""
    return tx.prepared(_feed(spark, root))


TRANSACTIONS_PREPARE_SQL = CLEAN_TRANSACTIONS_CTE + "SELECT * FROM prepared"


# --- dedup_exact / dedup_keep_last / dedup_report -------------------------------------------

def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each prepared row over the ten columns."""
    return tx.clean(_feed(spark, root))


DEDUP_EXACT_SQL = CLEAN_TRANSACTIONS_CTE + "SELECT * FROM clean"


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction key, the distinct prepared row placed last in feed order."""
    return tx.latest_per_key(_feed(spark, root), read_table(spark, root, "landing_files"))


_POS_ORDER = "landed_ts DESC NULLS LAST, file_id DESC, line_no DESC"
PLACED_ROWS_CTE = f"""
WITH normalized AS ({NORMALIZED_FEED_SQL}),
placed AS (SELECT n.*, f.landed_ts FROM normalized n LEFT JOIN landing_files f ON f.file_id = n.file_id
           WHERE len(n.bad_fields) = 0),
last_copy AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_TEN} ORDER BY {_POS_ORDER}) AS rc FROM placed)
              WHERE rc = 1)
"""
DEDUP_KEEP_LAST_SQL = PLACED_ROWS_CTE + f"""
SELECT {_TEN} FROM (SELECT *, row_number() OVER (PARTITION BY step, origin_id, destination_id ORDER BY {_POS_ORDER}) AS rk
                    FROM last_copy) WHERE rk = 1
"""


def dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Input rows, exact repeats, key repeats and remaining rows for prepared rows."""
    return dedup.report(tx.prepared(_feed(spark, root)), tx.TRANSACTION_KEY)


DEDUP_REPORT_SQL = CLEAN_TRANSACTIONS_CTE + """
SELECT (SELECT count(*) FROM prepared) AS input_rows,
       (SELECT count(*) FROM prepared) - (SELECT count(*) FROM clean) AS exact_duplicates,
       (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT step, origin_id, destination_id FROM clean)) AS key_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT step, origin_id, destination_id FROM clean)) AS output_rows
"""


# --- load_profile --------------------------------------------------------------------------

def load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, mean record width, rows per write batch and batches for the clean rows."""
    return profile.load_profile(tx.clean(_feed(spark, root)))


_WIDTH_SQL = (
    "(CASE WHEN step IS NULL THEN 0 ELSE 4 END + coalesce(octet_length(encode(type)), 0)"
    " + CASE WHEN amount IS NULL THEN 0 ELSE 8 END + coalesce(octet_length(encode(origin_id)), 0)"
    " + CASE WHEN origin_old_balance IS NULL THEN 0 ELSE 8 END + CASE WHEN origin_new_balance IS NULL THEN 0 ELSE 8 END"
    " + coalesce(octet_length(encode(destination_id)), 0)"
    " + CASE WHEN destination_old_balance IS NULL THEN 0 ELSE 8 END"
    " + CASE WHEN destination_new_balance IS NULL THEN 0 ELSE 8 END + CASE WHEN fraud IS NULL THEN 0 ELSE 1 END)"
)
LOAD_PROFILE_SQL = CLEAN_TRANSACTIONS_CTE + f"""
, s AS (SELECT count(*) AS rows, avg({_WIDTH_SQL}) AS record_bytes FROM clean),
b AS (SELECT rows, record_bytes, CAST(least(greatest(floor(15728640 / record_bytes), 1000), 200000) AS BIGINT) AS batch_rows FROM s)
SELECT rows, record_bytes, batch_rows, CAST(CASE WHEN rows = 0 THEN 0 ELSE ceil(rows / batch_rows) END AS BIGINT) AS batches FROM b
"""


# --- per-value converters over distinct raw values ---------------------------------------------

def _distinct_raw(spark: SparkSession, root: str, column: str) -> DataFrame:
    return _feed(spark, root).select(F.col(column).alias("raw")).distinct()


def clean_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw amount: its value rounded to 8 places and whether it converts."""
    conv = convert.clean_decimal("raw", 8)
    return _distinct_raw(spark, root, "amount").select("raw", conv.value.alias("value"), conv.ok.alias("ok"))


def _python_number_sql(kind: str) -> tuple[str, str]:
    t = f"trim(raw, {_WS})"
    digits = f"replace({t}, '_', '')"
    if kind == "decimal":
        special = f"regexp_full_match({t}, '{_SPECIAL_RE}')"
        numeric = f"regexp_full_match({t}, '{_DEC_RE}')"
        parsed = (
            f"CASE WHEN {special} THEN (CASE WHEN lower({t}) LIKE '%nan' THEN 'nan'::DOUBLE "
            f"WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) WHEN {numeric} THEN TRY_CAST({digits} AS DOUBLE) END"
        )
        value = f"CASE WHEN isnan(v) OR isinf(v) THEN v ELSE CAST(printf('%.8f', v) AS DOUBLE) END"
        return f"(SELECT {value} FROM (SELECT {parsed} AS v))", f"({special} OR {numeric})"
    ok = f"(regexp_full_match({t}, '{_INT_RE}') AND TRY_CAST({digits} AS BIGINT) IS NOT NULL)"
    return f"CASE WHEN {ok} THEN TRY_CAST({digits} AS BIGINT) END", ok


_DEC_VALUE, _DEC_OK = _python_number_sql("decimal")
CLEAN_DECIMAL_SQL = f"""
SELECT raw, CASE WHEN {_DEC_OK} THEN {_DEC_VALUE} END AS value, CASE WHEN raw IS NOT NULL THEN {_DEC_OK} END AS ok
FROM (SELECT DISTINCT amount AS raw FROM txn_feed)
"""


def clean_integer(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw step: its 64-bit integer value and whether it is integer text."""
    conv = convert.clean_integer("raw", "bigint")
    return _distinct_raw(spark, root, "step").select("raw", conv.value.alias("value"), conv.ok.alias("ok"))


_INT_VALUE, _INT_OK = _python_number_sql("integer")
CLEAN_INTEGER_SQL = f"""
SELECT raw, {_INT_VALUE} AS value, CASE WHEN raw IS NOT NULL THEN {_INT_OK} END AS ok
FROM (SELECT DISTINCT step AS raw FROM txn_feed)
"""


def clean_string(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw type trimmed of leading and trailing Unicode white space."""
    return _distinct_raw(spark, root, "type").select("raw", convert.clean_string("raw").alias("value"))


CLEAN_STRING_SQL = f"SELECT raw, trim(raw, {_WS}) AS value FROM (SELECT DISTINCT type AS raw FROM txn_feed)"


def clean_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw fraud label's truth as text and as an integer."""
    return _distinct_raw(spark, root, "isFraud").select(
        "raw", convert.text_truth("raw").alias("as_text"), convert.integer_truth("raw").value.alias("as_integer")
    )


CLEAN_BOOLEAN_SQL = f"""
SELECT raw, length(raw) > 0 AS as_text,
       CASE WHEN regexp_full_match(trim(raw, {_WS}), '{_INT_RE}')
            THEN NOT regexp_full_match(replace(trim(raw, {_WS}), '_', ''), '[+-]?0+') END AS as_integer
FROM (SELECT DISTINCT isFraud AS raw FROM txn_feed)
"""


def clean_json(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw meta text: JSON validity and its top-level string ``channel``."""
    parsed = json_channel("raw")
    return _distinct_raw(spark, root, "meta").select("raw", parsed["ok"].alias("ok"), parsed["channel"].alias("channel"))


def clean_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct load bound text parsed as YYYY-MM-DDTHH:MM:SS and formatted back."""
    req = read_table(spark, root, "load_requests")
    raw = req.select(F.col("fetch_start").alias("raw")).union(req.select(F.col("fetch_end").alias("raw"))).distinct()
    ts = convert.clean_timestamp("raw").value
    return raw.select("raw", ts.alias("ts"), convert.format_timestamp(ts).alias("text"))


CLEAN_TIMESTAMP_SQL = """
WITH raw AS (SELECT fetch_start AS raw FROM load_requests UNION SELECT fetch_end FROM load_requests),
parsed AS (SELECT raw, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                            THEN try_strptime(raw, '%Y-%m-%dT%H:%M:%S') END AS ts FROM raw)
SELECT raw, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS text FROM parsed
"""
