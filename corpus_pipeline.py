"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask secrets and encode.

Every stage takes the session, the documents that the stage before left, and
the folder of the input tables.  All but the last return the columns of their
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import bpe, contamination, near_duplicates, secret_spans, toxicity
from feedlake.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents predicted to be toxic, learning from ``labels`` under ``root``."""
    model = toxicity.train(docs, toxicity.learnable(spark.read.parquet(f"{root}/labels.parquet")))
    return _without(docs, toxicity.score(docs, model).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).filter("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold items of ``benchmark`` under ``root``."""
    return _without(docs, contamination.leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in texts; all documents stay."""
    return secret_spans.masked(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with checksums."""
    return bpe.encode(docs, bpe.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
