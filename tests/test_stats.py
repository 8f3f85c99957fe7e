"""Exact percentiles agree with numpy's linear percentiles on skewed, repeated groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlake.operators import stats
from feedlake.operators.profile import load_profile


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 400))) for _ in range(6000)]
    rows += [("hot", 7.0)] * 2000
    rows += [("wide", rng.uniform(-1e6, 1e6)) for _ in range(500)]
    rows += [(None, 1.0), (None, 2.0), (None, 10.0), ("one", 5.5)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.5, 0.9, 0.99, 1.0]
    got = {r.g: r for r in stats.exact_percentiles(df, ["g"], "x", probs, ["p0", "p50", "p90", "p99", "p100"], buckets=16).collect()}
    for g in ["hot", "wide", None, "one"]:
        values = np.array([x for k, x in rows if k == g])
        assert got[g].n == len(values)
        for p, name in zip(probs, ["p0", "p50", "p90", "p99", "p100"]):
            assert got[g][name] == pytest.approx(float(np.percentile(values, p * 100)), rel=1e-12, abs=1e-9), (g, p)


def test_percentiles_next_to_infinite_values(spark):
    inf = float("inf")
    rows = [("high", 1.0), ("high", inf), ("low", -inf), ("low", 1.0), ("same", inf), ("same", inf)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.p50 for r in stats.exact_percentiles(df, ["g"], "x", [0.5], ["p50"]).collect()}
    assert got == {"high": inf, "low": -inf, "same": inf}


def test_batches_of_rows_without_any_value(spark):
    row = load_profile(spark.createDataFrame([(None,), (None,)], "x string")).first()
    assert (row.rows, row.record_bytes, row.batch_rows, row.batches) == (2, 0.0, 200_000, 1)
