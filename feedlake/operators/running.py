"""Running totals per key, over values that are added up first.

Values are summed for each key and place in order before any ordering, which
Spark does where the rows lie.  What is left of a key, however many rows it
has, is one row for each of its places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(events: DataFrame, lookups: DataFrame, keys: Sequence[str], order: str, value: str, inclusive: bool = False) -> DataFrame:
    """For each distinct key and place in ``lookups``, the sum of ``value`` over the key's ``events`` before it.

    With ``inclusive``, events at the same place count too.  Returns the keys,
    ``order`` and ``value``, which is 0 if there are no such events.  NULL keys
    and places match nothing.
    """
    columns = [*keys, order]
    wanted = lookups.select(*columns, F.lit(0).cast("bigint").alias(value), F.lit(True).alias("_wanted"))
    both = wanted.unionByName(events.select(*columns, value, F.lit(False).alias("_wanted"))).dropna(subset=columns)
    per_place = both.groupBy(*columns).agg(F.sum(value).alias(value), F.max("_wanted").alias("_wanted"))
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    totals = per_place.withColumn(value, F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return totals.filter("_wanted").drop("_wanted")
