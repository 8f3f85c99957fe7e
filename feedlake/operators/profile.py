"""Load sizing: how many rows a write batch holds under a byte budget.

The rule: ``batch_rows = clamp(floor(budget / record_bytes), 1,000, 200,000)``
and ``batches = ceil(rows / batch_rows)``, with a 15 MiB budget.  The record
width is the mean over rows of fixed bytes per primitive plus the UTF-8
length of each string, NULL counting 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The loader's sizing constants: a 15 MiB byte budget per write batch and
# batch sizes clamped to 1,000 .. 200,000 rows.
TARGET_BATCH_BYTES = 15 * 1024 * 1024
MIN_BATCH_ROWS = 1_000
MAX_BATCH_ROWS = 200_000

_FIXED_BYTES = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def field_bytes(field: T.StructField) -> Column:
    """Bytes one value of a column counts for: fixed per type, UTF-8 length for text."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        size = F.octet_length(c)
    else:
        fixed = _FIXED_BYTES.get(type(field.dataType))
        if fixed is None:
            raise ValueError(f"no width rule for column {field.name} of type {field.dataType}")
        size = F.lit(fixed)
    return F.when(c.isNull(), F.lit(0)).otherwise(size)


def record_bytes(df: DataFrame) -> Column:
    """Width of one row: the sum of its columns' widths."""
    total = F.lit(0)
    for f in df.schema.fields:
        total = total + field_bytes(f)
    return total


def batch_plan(rows: Column, width: Column) -> tuple[Column, Column]:
    """Rows per batch and number of batches from a row count and mean width.

    Rows narrower than a byte fill the largest batch, like rows of one byte.
    """
    width = F.when(width < 1, F.lit(1.0)).otherwise(width)
    per_batch = F.least(
        F.greatest(F.floor(F.lit(TARGET_BATCH_BYTES) / width), F.lit(MIN_BATCH_ROWS)),
        F.lit(MAX_BATCH_ROWS),
    ).cast("bigint")
    batches = F.when(rows == 0, F.lit(0)).otherwise(F.ceil(rows / per_batch)).cast("bigint")
    return per_batch, batches


def load_profile(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``record_bytes``, ``batch_rows`` and ``batches``.

    A single global aggregate; for an empty input ``rows`` and ``batches``
    are 0 and the width and batch size are NULL.
    """
    stats = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(record_bytes(df)).cast("double").alias("record_bytes"),
    )
    per_batch, batches = batch_plan(F.col("rows"), F.col("record_bytes"))
    return stats.select("rows", "record_bytes", per_batch.alias("batch_rows"), batches.alias("batches"))
