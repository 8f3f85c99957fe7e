"""Deduplication: exact copies, last row per key, and a count report.

All three are aggregations, so Spark combines map-side before the shuffle:
a row repeated a billion times, or a key holding a third of the input, sends
at most one partial row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINNER = "_winner"


def exact(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in ``columns`` (all columns by default).

    NULL equals NULL and NaN equals NaN, as in Spark's grouping.
    """
    cols = list(columns) if columns is not None else df.columns
    if cols == df.columns:
        return df.distinct()
    return df.dropDuplicates(cols)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that comes last by ``order_by``.

    NULL key parts group together.  Ties on ``order_by`` are broken by the
    remaining columns, so the result never depends on partitioning.  The
    ``order_by`` columns are used for ordering only and are dropped unless
    they are input columns.

    Planned as ``max(struct(order, payload))`` per key: a partial aggregate
    before the shuffle, which keeps a hot key from landing whole on one task.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    payload = [c for c in df.columns if c not in keys]
    order_names = [f"_order{i}" for i in range(len(order))]
    ranked = F.struct(*[o.alias(n) for o, n in zip(order, order_names)], *[F.col(c) for c in payload])
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias(WINNER))
        .select(*[F.col(c) if c in keys else F.col(f"{WINNER}.{c}").alias(c) for c in df.columns])
    )


def report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count input rows, exact repeats, key repeats and the rows that remain.

    One row: ``input_rows = exact_duplicates + key_duplicates + output_rows``.
    Three aggregations, each combined map-side.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_distinct")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("output_rows"),
    )
    return totals.select(
        "input_rows",
        (F.col("input_rows") - F.col("distinct_rows")).alias("exact_duplicates"),
        (F.col("distinct_rows") - F.col("output_rows")).alias("key_duplicates"),
        "output_rows",
    )
