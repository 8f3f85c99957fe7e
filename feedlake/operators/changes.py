"""Differences between two states of a table whose rows have no key.

A table is a bag of rows: equal rows may occur several times, so copies are
counted with a sign, and what cancels out has not changed.  Rows are equal if
all columns are; NULL equals NULL and NaN equals NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``change`` and ``copies``.

    ``change`` is ``insert`` if ``after`` has more copies and ``delete`` if
    ``before`` has; ``copies`` is the difference.  Columns are matched by name
    and must not be called ``change`` or ``copies``.  Copies are added up
    before rows are exchanged, so a row repeated any number of times sends one
    row for each task.
    """
    columns = before.columns
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
    counts = signed.groupBy(*columns).agg(F.sum("_sign").alias("_more")).filter("_more != 0")
    return counts.select(*columns, F.when(F.col("_more") > 0, "insert").otherwise("delete").alias("change"), F.abs("_more").alias("copies"))


def apply_changes(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The rows of ``table`` after the ``changes`` in ``feed``, repeats included.

    Deleting more copies than there are leaves none.
    """
    columns = table.columns
    sign = F.when(F.col("change") == "delete", -F.col("copies")).otherwise(F.col("copies"))
    counts = table.withColumn("_copies", F.lit(1).cast("bigint")).unionByName(feed.select(*columns, sign.alias("_copies")))
    left = counts.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).filter("_copies > 0")
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).select(*columns)
