"""Reading input tables and landed CSV files.

CSV is read with every column as text and bound by header name: Spark binds
an explicit CSV schema by position, so the header is read first and the
declared columns are selected by name.  Nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``.

    A row group is read by one task, so large tables should be written with
    many.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV files under ``path``."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    options: dict[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header under a declared schema, binding by name.

    Every column is read as text, white space kept, then cast to the declared
    type.  A declared column missing from the header raises ``ValueError``;
    extra header columns are ignored.  Empty and quoted-empty fields read as
    NULL.  Files are split across tasks; set ``multi_line`` when quoted
    values may hold line breaks, which makes each file one task.
    """
    header = csv_header(spark, path)
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {', '.join(missing)}")
    text_schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
    reader = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
    """Write text columns as CSV with a header, keeping white space; NULL is an empty field."""
    writer = (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("quoteAll", False)
        .mode("errorifexists")
    )
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.csv(path)
