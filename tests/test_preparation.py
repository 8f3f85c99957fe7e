"""Preparation steps agree with DuckDB SQL; edge cases follow Python's built-ins."""

from __future__ import annotations

import json
import math

import pytest
from table_helpers import assert_same_rows, duck, table_root
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.json_text import json_channel
from feedlake.functions import convert
from feedlake.operators import dedup, shape
from feedlake.plans import preparation as p
from feedlake.plans import transactions as tx

JOBS = [
    (p.column_range, p.COLUMN_RANGE_SQL),
    (p.rename_cast, p.RENAME_CAST_SQL),
    (p.normalize_rows, p.NORMALIZE_ROWS_SQL),
    (p.reject_invalid, p.REJECT_INVALID_SQL),
    (p.transactions_prepare, p.TRANSACTIONS_PREPARE_SQL),
    (p.dedup_exact, p.DEDUP_EXACT_SQL),
    (p.dedup_keep_last, p.DEDUP_KEEP_LAST_SQL),
    (p.dedup_report, p.DEDUP_REPORT_SQL),
    (p.load_profile, p.LOAD_PROFILE_SQL),
    (p.clean_decimal, p.CLEAN_DECIMAL_SQL),
    (p.clean_integer, p.CLEAN_INTEGER_SQL),
    (p.clean_string, p.CLEAN_STRING_SQL),
    (p.clean_boolean, p.CLEAN_BOOLEAN_SQL),
    (p.clean_timestamp, p.CLEAN_TIMESTAMP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_duckdb_sql(spark, scale, job, sql):
    root = table_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", T.StringType() if dtype == "string" else T.DoubleType())]))
    return df.select(expr(F.col("x")).alias("v")).first()["v"]


def test_decimal_rounds_exact_binary_value(spark):
    rows = [("2.675", 2, 2.67), ("0.125", 2, 0.12), ("1e3", 8, 1000.0), ("5e-9", 8, 1e-8), ("-5e-9", 8, -1e-8), ("1_000.5", 8, 1000.5)]
    for text, places, expected in rows:
        assert _one(spark, lambda c: convert.clean_decimal(c, places).value, text) == expected, text
    for text in ["1,5", "n/a", "", "0x10", "1.5d", "1__0"]:
        assert _one(spark, lambda c: convert.clean_decimal(c).ok, text) is False, text
    assert math.isnan(_one(spark, lambda c: convert.clean_decimal(c).value, " NaN "))
    assert _one(spark, lambda c: convert.clean_decimal(c).value, "-Infinity") == -math.inf
    assert _one(spark, lambda c: convert.clean_decimal(c).ok, None) is None


def test_integer_follows_python_int(spark):
    for text, expected in [(" 12 ", 12), ("+7", 7), ("1_000", 1000), ("-0", 0)]:
        assert _one(spark, lambda c: convert.clean_integer(c).value, text) == expected
    for text in ["1.5", "", "NaN", "12.0", "h12", "1e3", "   ", "99999999999999999999"]:
        assert _one(spark, lambda c: convert.clean_integer(c).ok, text) is False, text


def test_string_trims_python_whitespace(spark):
    assert _one(spark, convert.clean_string, " a b\t") == "a b"
    assert _one(spark, convert.clean_string, " x　") == "x"
    assert _one(spark, convert.clean_string, "  ") == ""
    assert _one(spark, convert.clean_string, "​q﻿") == "​q﻿"


def test_boolean_truthiness(spark):
    for text, as_text in [("0", True), ("false", True), ("", False)]:
        assert _one(spark, convert.text_truth, text) is as_text
    for text, as_int in [("0", False), (" 1", True), ("2", True), ("-00", False), ("yes", None), ("", None)]:
        assert _one(spark, lambda c: convert.integer_truth(c).value, text) is as_int, text


def test_timestamp_strict_and_round_trip(spark):
    ts = _one(spark, lambda c: convert.format_timestamp(convert.clean_timestamp(c).value), "2024-3-1T4:00:00")
    assert ts == "2024-03-01T04:00:00"
    for bad in ["2024-01-01", "junk", " 2024-03-01T04:00:00", "2024-13-01T00:00:00", "2024-02-30T00:00:00", "2024-03-01T04:00:00\n"]:
        assert _one(spark, lambda c: convert.clean_timestamp(c).ok, bad) is False, bad


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12), min_size=1, max_size=200))
def test_rounding_matches_python_format(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(convert.round_places(F.col("x"), 8).alias("y")).collect()]
    assert got == [float(f"{v:.8f}") for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-_.eE \t naif", max_size=8), min_size=1, max_size=100))
def test_number_grammar_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    dec = convert.parse_double(F.col("x"))
    num = convert.clean_integer(F.col("x"))
    rows = df.select("x", dec.ok.alias("d"), num.ok.alias("i"), num.value.alias("iv")).collect()
    for r in rows:
        try:
            float(r.x)
            py_d = True
        except ValueError:
            py_d = False
        try:
            py_iv = int(r.x)
            py_i = -(2**63) <= py_iv < 2**63
        except ValueError:
            py_i, py_iv = False, None
        assert r.d == py_d, r.x
        assert r.i == py_i, r.x
        if py_i:
            assert r.iv == py_iv


def test_clean_json_matches_python(spark, sf001):
    got = {r.raw: (r.ok, r.channel) for r in p.clean_json(spark, sf001).collect()}
    for raw, (ok, channel) in got.items():
        if raw is None:
            assert (ok, channel) == (None, None)
            continue
        try:
            value = json.loads(raw)
            expected = (True, value.get("channel") if isinstance(value, dict) and isinstance(value.get("channel"), str) else None)
        except ValueError:
            expected = (False, None)
        assert (ok, channel) == expected, raw


def test_column_range_needs_both_bounds(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/txn_feed.parquet")
    with pytest.raises(ValueError):
        shape.column_range(feed.drop("isFraud"), "step", "isFraud")


def test_conform_refuses_unknown_columns(spark):
    df = spark.createDataFrame([(1, "x")], "step int, isFlaggedFraud string")
    with pytest.raises(ValueError, match="isFlaggedFraud"):
        shape.conform(df, tx.TABLE_SCHEMA)


def test_conform_matches_by_name(spark):
    df = spark.createDataFrame([(True, "T", 3)], "fraud boolean, type string, step int")
    row = shape.conform(df, tx.TABLE_SCHEMA).first()
    assert list(row.asDict()) == tx.TABLE_COLUMNS
    assert (row.created_ts, row.step, row.type, row.fraud, row.amount) == (None, 3, "T", True, None)


def test_keep_last_small_case(spark):
    # Rows (k, v) in feed order: (1,a) (1,b) (1,a) (NULL,x) (NULL,y).
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "a", 3), (None, "x", 4), (None, "y", 5)], "k int, v string, seq int")
    placed = df.groupBy("k", "v").agg(F.max("seq").alias("seq"))
    got = sorted(dedup.keep_last(placed, ["k"], ["seq"]).select("k", "v").collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (None, "y")]
    report = dedup.report(df.drop("seq"), ["k"]).first()
    assert (report.input_rows, report.exact_duplicates, report.key_duplicates, report.output_rows) == (5, 1, 2, 2)


def test_exact_dedup_is_idempotent(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/txn_feed.parquet")
    once = tx.clean(feed)
    assert dedup.exact(once).count() == once.count()
    assert dedup.exact(tx.prepared(feed).repartition(3)).count() == once.count()


def test_prepare_accounts_for_every_line(spark, odd):
    feed = spark.read.parquet(f"{odd}/txn_feed.parquet")
    assert tx.prepared(feed).count() + tx.rejected(feed).count() == feed.count()


def test_half_a_surrogate_pair_does_not_end_the_job(spark):
    texts = spark.createDataFrame([('{"channel": "a\\ud800"}',), ('{"channel": "b"}',)], "meta string")
    got = texts.select(json_channel("meta").alias("x")).select("x.ok", "x.channel").collect()
    assert [tuple(r) for r in got] == [(True, "a?"), (True, "b")]


def test_long_integers_are_valid_json(spark):
    texts = spark.createDataFrame([('{"channel": "a", "n": ' + "7" * 5000 + "}",), ('{"channel": 5}',), ("9" * 5000,)], "meta string")
    got = texts.select(json_channel("meta").alias("x")).select("x.ok", "x.channel").collect()
    assert [tuple(r) for r in got] == [(True, "a"), (True, None), (True, None)]
