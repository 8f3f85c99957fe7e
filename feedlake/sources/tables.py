"""Catalog tables on Parquet: create, append, replace in one commit, query.

Tables are external Parquet tables in the session catalog.  Each table keeps
its data under ``<table root>/v-<id>``; replacing a table writes a complete
new version folder and then points the table at it with
``ALTER TABLE ... SET LOCATION``, so readers see the old rows or the new
rows, never a mix.  Old version folders are left in place for readers that
still hold them.  Identifiers are quoted, never pasted raw into SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.shape import conform


def quote(identifier: str) -> str:
    """Quote a dotted identifier for Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in identifier.split("."))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); raises when neither is set.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the scratch root."""
    return f"{scratch_root(spark)}/feedlake/{label}-{uuid.uuid4().hex}"


def ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def list_namespaces(spark: SparkSession) -> list[str]:
    """Names of the catalog's namespaces (``SHOW NAMESPACES``)."""
    return [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]


def drop_namespace(spark: SparkSession, namespace: str, cascade: bool = False) -> None:
    """Drop a namespace from the catalog, with its tables when ``cascade`` is set.

    Tables made here are external, so their data files stay where they are;
    only catalog entries are removed.  Dropping is always an explicit call.
    """
    spark.sql(f"DROP NAMESPACE IF EXISTS {quote(namespace)}{' CASCADE' if cascade else ''}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    root: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a typed Parquet table under ``root`` if it does not exist."""
    if table_exists(spark, name):
        return
    columns = ", ".join(f"{quote(f.name)} {ddl_type(f.dataType)}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING parquet{parts} LOCATION '{location}'")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.table(name).schema


def append(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows in one write job, matched to the table by column name."""
    schema = table_schema(spark, name)
    conform(df, schema).write.insertInto(name)


def append_distinct(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append one copy of each distinct row of ``df`` in one commit; an empty batch raises ``ValueError``.

    Stored rows are neither compared nor changed.
    """
    if df.isEmpty():
        raise ValueError("no records to append")
    append(spark, name, df.distinct())


def _row_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in columns])


def not_stored(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One copy of each distinct row of ``batch`` that ``stored`` lacks; NULL equals NULL and NaN equals NaN.

    A bit filter over the batch keeps most stored rows out of the exact
    comparison: every batch row sets one of 64 bits of a word, picked by its
    hash, and stored rows whose bit isn't set are dropped where they are read.
    There are about 16 bits for each batch row, so few others pass.  Spark sends
    the words to all tasks if they are few enough and shuffles hashes otherwise.
    """
    columns = batch.columns
    rows = batch.distinct().withColumn("_hash", _row_hash(columns)).checkpoint()
    words = max(1, rows.count() // 4)
    word, bit = F.pmod(F.col("_hash"), F.lit(words)), F.pmod(F.shiftright("_hash", 40), F.lit(64)).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_mask")
    filled = rows.groupBy(word.alias("_word")).agg(mask)
    candidates = stored.select(*columns).withColumn("_hash", _row_hash(columns)).withColumn("_word", word).join(filled, "_word")
    candidates = candidates.filter(F.call_function("getbit", F.col("_mask"), bit) == 1)
    # Equal rows group together, NULL and NaN included; a row counts if only the batch has it.
    both = rows.select(*columns, F.lit(False).alias("_old")).unionByName(candidates.select(*columns, F.lit(True).alias("_old")))
    return both.groupBy(*columns).agg(F.max("_old").alias("_old")).filter("NOT _old").select(*columns)


def append_missing(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append one copy of each distinct row of ``df`` that the table doesn't hold yet, in one commit.

    Appending a batch again, also after a failure halfway, stores nothing
    twice.  Stored rows stay as they are.
    """
    schema = table_schema(spark, name)
    # The rows to add are settled before the table that they were compared with grows.
    append(spark, name, not_stored(spark.table(name), conform(df, schema)).checkpoint())


def current_version(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows as they are now, readable also after ``replace``."""
    return spark.read.schema(table_schema(spark, name)).parquet(table_location(spark, name))


def replace(spark: SparkSession, name: str, df: DataFrame, compression: str | None = None) -> None:
    """Replace a table's rows in one commit.

    The new rows are written to a fresh version folder beside the current one,
    then the table is repointed.  A failure before the repoint leaves the
    table as it was.  Only unpartitioned tables can be repointed this way.
    """
    if _is_partitioned(spark, name):
        raise ValueError(f"{name} is partitioned; replace rewrites unpartitioned tables only")
    schema = table_schema(spark, name)
    current = table_location(spark, name).rstrip("/")
    base = current.rsplit("/", 1)[0]
    target = f"{base}/v-{uuid.uuid4().hex}"
    writer = conform(df, schema).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(target)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))



def write_parquet(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a fresh folder of Parquet files with the given codec; never overwrites."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)


def computed_once(df: DataFrame, label: str) -> DataFrame:
    """``df``, written to a fresh folder under the scratch root and read back.

    Steps that use the rows several times then don't compute them again, read
    only the columns they need, and are planned by the rows' real size.
    """
    folder = fresh_folder(df.sparkSession, label)
    write_parquet(df, folder, "zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sized_write(df: DataFrame, path: str, max_rows: int) -> None:
    """Write a fresh folder in one job so that no file holds more than ``max_rows`` rows."""
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    df.write.mode("errorifexists").option("maxRecordsPerFile", int(max_rows)).parquet(path)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path``: its name within the folder and its row count."""
    files = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file_name"))
    return files.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL; values are bound as parameters, never pasted into the text."""
    return spark.sql(text, args=args or {})
