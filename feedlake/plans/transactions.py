"""The transactions feed: field spec, preparation, clean rows and feed order.

A landed feed line carries twelve text fields.  Ten of them (``step`` to
``isFraud``) become the typed columns of the ``transactions`` table; a line
whose non-empty field fails to convert is set aside with its raw values.

Everything here is a lazy DataFrame transform; nothing runs until a caller
writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.convert import WHITESPACE
from feedlake.operators import dedup, shape
from feedlake.operators.shape import DECIMAL, INT, STRING, TRUTH, Field

# Feed text columns in header order, and the line identity that precedes them.
FEED_TEXT_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud", "meta",
]
LINE_ID = ["file_id", "line_no"]

# The ten feed fields and the table columns they become (raw name, column, kind).
TRANSACTION_FIELDS = [
    Field("step", "step", INT),
    Field("type", "type", STRING),
    Field("amount", "amount", DECIMAL),
    Field("nameOrig", "origin_id", STRING),
    Field("oldbalanceOrg", "origin_old_balance", DECIMAL),
    Field("newbalanceOrig", "origin_new_balance", DECIMAL),
    Field("nameDest", "destination_id", STRING),
    Field("oldbalanceDest", "destination_old_balance", DECIMAL),
    Field("newbalanceDest", "destination_new_balance", DECIMAL),
    Field("isFraud", "fraud", TRUTH),
]
TRANSACTION_COLUMNS = [f.target for f in TRANSACTION_FIELDS]
RAW_FIELD_COLUMNS = [f.source for f in TRANSACTION_FIELDS]
TRANSACTION_KEY = ["step", "origin_id", "destination_id"]

TRANSACTION_SCHEMA = T.StructType([T.StructField(f.target, f.spark_type, True) for f in TRANSACTION_FIELDS])
TABLE_SCHEMA = T.StructType([T.StructField("created_ts", T.TimestampNTZType(), True), *TRANSACTION_SCHEMA.fields])
TABLE_COLUMNS = [f.name for f in TABLE_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        *[T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS],
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        *[T.StructField(c, T.StringType(), True) for c in RAW_FIELD_COLUMNS],
        T.StructField("bad_fields", T.ArrayType(T.StringType(), False), False),
    ]
)


def normalized(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every feed line converted, with ``bad_fields`` listing the raw names that fail."""
    return shape.normalize(feed, TRANSACTION_FIELDS, keep if keep is not None else LINE_ID)


def prepared(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The accepted lines as the ten typed columns, repeats kept.

    ``keep`` names feed columns to carry in front (for example ``event_ts``).
    """
    return shape.accepted(feed, TRANSACTION_FIELDS, keep or [])


def rejected(feed: DataFrame) -> DataFrame:
    """Lines with a failing field: line identity, raw fields and ``bad_fields``."""
    return shape.rejects(feed, TRANSACTION_FIELDS, LINE_ID)


def clean(feed: DataFrame) -> DataFrame:
    """Clean transactions: one copy of each distinct accepted row."""
    return dedup.exact(prepared(feed))


def upper_type(df: DataFrame) -> DataFrame:
    """The same rows with ``type`` upper-cased."""
    return df.withColumn("type", F.upper("type"))


def with_feed_position(feed: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Add ``_pos``: the line's place in feed order (landed_ts, file_id, line_no).

    ``files`` is the landed-file table; it is joined on ``file_id`` and is
    broadcast by Spark's planner only when its measured size allows.  With
    ``how="inner"`` lines of unknown files are dropped.
    """
    landed = files.select("file_id", "landed_ts")
    return feed.join(landed, "file_id", how).withColumn(
        "_pos", F.struct("landed_ts", "file_id", "line_no")
    ).drop("landed_ts")


def placed_distinct(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct accepted rows, each with ``_pos`` at its last occurrence in feed order."""
    rows = prepared(with_feed_position(feed, files), keep=["_pos"])
    return rows.groupBy(*TRANSACTION_COLUMNS).agg(F.max("_pos").alias("_pos"))


def latest_per_key(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per transaction key, the distinct accepted row placed latest in feed order.

    NULL key parts group together here.  Two map-side-combined
    aggregations; no window over a possibly hot key.
    """
    placed = placed_distinct(feed, files)
    return dedup.keep_last(placed, TRANSACTION_KEY, ["_pos"]).drop("_pos")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same preparation, used by tests to check the Spark plans.
# ---------------------------------------------------------------------------

_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_INT_RE = "[+-]?[0-9](_?[0-9])*"
_DEC_RE = r"[+-]?(([0-9](_?[0-9])*)?\.[0-9](_?[0-9])*|[0-9](_?[0-9])*\.?)([eE][+-]?[0-9](_?[0-9])*)?"
_SPECIAL_RE = "(?i)[+-]?(nan|inf|infinity)"


def _sql_trim(raw: str) -> str:
    return f"trim({raw}, {_WS_SQL})"


def _sql_field(f: Field) -> tuple[str, str]:
    """DuckDB (value, fails) expressions for one field."""
    raw = f'"{f.source}"'
    blank = f"({raw} IS NULL OR {raw} = '')"
    t = _sql_trim(raw)
    digits = f"replace({t}, '_', '')"
    if f.kind == STRING:
        return f"CASE WHEN {blank} THEN NULL ELSE {t} END", "FALSE"
    if f.kind == INT:
        ok = f"(regexp_full_match({t}, '{_INT_RE}') AND TRY_CAST({digits} AS INTEGER) IS NOT NULL)"
        return f"CASE WHEN NOT {blank} AND {ok} THEN TRY_CAST({digits} AS INTEGER) END", f"(NOT {blank} AND NOT {ok})"
    if f.kind == TRUTH:
        ok = f"regexp_full_match({t}, '{_INT_RE}')"
        value = f"NOT regexp_full_match({digits}, '[+-]?0+')"
        return f"CASE WHEN NOT {blank} AND {ok} THEN {value} END", f"(NOT {blank} AND NOT {ok})"
    if f.kind == DECIMAL:
        special = f"regexp_full_match({t}, '{_SPECIAL_RE}')"
        numeric = f"regexp_full_match({t}, '{_DEC_RE}')"
        parsed = (
            f"CASE WHEN {special} THEN (CASE WHEN lower({t}) LIKE '%nan' THEN 'nan'::DOUBLE "
            f"WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
            f"WHEN {numeric} THEN TRY_CAST({digits} AS DOUBLE) END"
        )
        rounded = (
            f"CASE WHEN isnan(v) OR isinf(v) THEN v ELSE CAST(printf('%.{f.places}f', v) AS DOUBLE) END"
        )
        value = f"(SELECT {rounded} FROM (SELECT {parsed} AS v))"
        ok = f"({special} OR {numeric})"
        return f"CASE WHEN NOT {blank} AND {ok} THEN {value} END", f"(NOT {blank} AND NOT {ok})"
    raise ValueError(f.kind)


def _normalized_sql() -> str:
    values = []
    fails = []
    for f in TRANSACTION_FIELDS:
        v, bad = _sql_field(f)
        values.append(f'{v} AS "{f.target}"')
        fails.append(f"CASE WHEN {bad} THEN '{f.source}' END")
    raw = ", ".join(f'"{c}" AS "raw_{c}"' for c in FEED_TEXT_COLUMNS)
    return (
        f"SELECT file_id, line_no, event_ts, {raw}, {', '.join(values)}, "
        f"list_filter([{', '.join(fails)}], lambda x: x IS NOT NULL) AS bad_fields FROM txn_feed"
    )


# Every feed line with raw_<field> text, the ten converted columns and bad_fields.
NORMALIZED_FEED_SQL = _normalized_sql()
_TEN = ", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS)
# Prefix of CTEs: normalized, prepared (accepted lines) and clean (distinct accepted rows).
CLEAN_TRANSACTIONS_CTE = (
    f"WITH normalized AS ({NORMALIZED_FEED_SQL}), "
    f"prepared AS (SELECT {_TEN} FROM normalized WHERE len(bad_fields) = 0), "
    f"clean AS (SELECT DISTINCT * FROM prepared) "
)
