"""Order statistics and sketches over grouped values.

``exact_percentiles`` ranks only the values near a wanted rank.  Approximate
quantile sketches say where these lie, and counts of the values below them,
combined map-side, give exact rank offsets.  No task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.sources.tables import computed_once


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int = 256,
) -> DataFrame:
    """Per group: ``n`` and, per probability, linear interpolation at ``p * (n - 1)``.

    Values must be non-NULL and non-NaN (filter before calling).  Groups
    with NULL keys are groups too; probability 1.0 gives the maximum.
    Output columns: groups, ``n``, names.

    Exact selection without one task per group: a mergeable quantile sketch
    gives bounds just below and above each wanted rank, which cut the group's
    values into ranges.  Counting the ranges gives their rank offsets, and only
    those holding a wanted rank are ranked exactly, each in its own window
    partition of about 1/``buckets`` of the group's values.  ``df`` is read
    three times, so it should be stored rows.
    """
    groups = list(groups)
    g = [F.col(c) for c in groups]
    cuts = sorted({min(max(p + d / (2 * buckets), 0.0), 1.0) for p in probs for d in (-1, 1)})
    bounds = df.groupBy(*groups).agg(F.percentile_approx(value, cuts, 10_000).alias("_bounds"))
    bounds = computed_once(bounds.select(*[F.col(c).alias(f"_g_{c}") for c in groups], "_bounds"), "bounds")
    on = F.lit(True)
    for c in groups:
        on = on & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    bucketed = df.join(bounds, on).select(*g, value, F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_bucket"))
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    in_group = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *g,
        "_bucket",
        "_bc",
        (F.sum("_bc").over(in_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_bc").over(in_group).cast("bigint").alias("n"),
    ).withColumn("_off", F.coalesce(F.col("_off"), F.lit(0)))
    wanted = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("n") - 1)
        k = F.floor(pos).cast("bigint")
        wanted.append((pos, k, F.least(k + 1, F.col("n") - 1)))
    holds = F.lit(False)
    for _, k, k1 in wanted:
        for idx in (k, k1):
            holds = holds | ((F.col("_off") <= idx) & (idx < F.col("_off") + F.col("_bc")))
    needed = offsets.filter(holds).select(*[F.col(c).alias(f"_g_{c}") for c in groups], F.col("_bucket").alias("_nb"), "_off", "n")
    needed = computed_once(needed, "ranges")
    on = F.col("_bucket") == F.col("_nb")
    for c in groups:
        on = on & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    picked = bucketed.join(needed, on).groupBy(*groups, "_bucket", "_off", "n", value).agg(F.count(F.lit(1)).alias("_c"))
    local = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = picked.withColumn("_hi", F.col("_off") + F.sum("_c").over(local) - 1).withColumn(
        "_lo", F.col("_hi") - F.col("_c") + 1
    )
    aggs = []
    for i, (_, k, k1) in enumerate(wanted):
        aggs.append(F.max(F.when((F.col("_lo") <= k) & (k <= F.col("_hi")), F.col(value))).alias(f"_a{i}"))
        aggs.append(F.max(F.when((F.col("_lo") <= k1) & (k1 <= F.col("_hi")), F.col(value))).alias(f"_b{i}"))
    per_group = ranked.groupBy(*groups, "n").agg(*aggs)
    out = [F.col(c) for c in groups] + [F.col("n")]
    for i, (name, (pos, k, _)) in enumerate(zip(names, wanted)):
        frac = pos - k
        lo, hi = F.col(f"_a{i}"), F.col(f"_b{i}")
        # Between infinity and a number lies infinity; their difference would give NaN.
        settled = (frac == 0) | (lo == hi) | ((lo == F.lit(float("-inf"))) & (hi < F.lit(float("inf"))))
        out.append(F.when(settled, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return per_group.select(*out)


def approx_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact ``n`` and approximate percentiles from a mergeable sketch.

    Spark's ``percentile_approx`` returns values from the input whose rank is
    within ``n / accuracy`` of the exact rank; its sketches merge map-side.
    """
    q = F.percentile_approx(value, list(probs), accuracy).alias("_q")
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q)
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(c: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd)


def not_nan(c: str) -> Column:
    """True for values that are neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def finite_sum(c: str) -> Column:
    """Sum skipping NULL and NaN; 0 over no values."""
    return F.coalesce(F.sum(F.when(~F.isnan(F.col(c)), F.col(c))), F.lit(0.0))
