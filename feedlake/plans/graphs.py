"""Money-flow graphs of clean transactions: rings, rank, reachability, communities.

Accounts are vertices and transfers (and, for flow, cash-outs) are edges.
Types are compared upper-cased; accounts compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import graph
from feedlake.plans import transactions as tx
from feedlake.plans.analytics import clean_feed
from feedlake.sources.tables import computed_once

FLOW_TYPES = ["TRANSFER", "CASH_OUT"]


def _edges(clean: DataFrame, types: list[str]) -> DataFrame:
    rows = tx.upper_type(clean).filter(
        F.col("type").isin(*types) & F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull()
    )
    return rows.select(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"))


def transfer_components(clean: DataFrame) -> DataFrame:
    """Per account linked by transfers: its component (least account id) and component size."""
    comps = graph.component_sizes(graph.connected_components(_edges(clean, ["TRANSFER"])))
    return comps.select(F.col("v").alias("account_id"), F.col("component").alias("component_id"), "component_size")


def transfer_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return transfer_components(clean_feed(spark, root))


def account_ranks(clean: DataFrame) -> DataFrame:
    """PageRank of accounts on distinct transfer and cash-out edges."""
    ranks = graph.pagerank(_edges(clean, FLOW_TYPES))
    return ranks.select(F.col("v").alias("account_id"), "rank")


def account_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return account_ranks(clean_feed(spark, root))


def fraud_hops(clean: DataFrame, max_hops: int = 4) -> DataFrame:
    """Accounts within ``max_hops`` transfer or cash-out hops downstream of a fraud sender."""
    clean = computed_once(clean.select("type", "origin_id", "destination_id", "fraud"), "flows")
    seeds = clean.filter(F.col("fraud") & F.col("origin_id").isNotNull()).select(F.col("origin_id").alias("v"))
    reached = graph.hops_from(_edges(clean, FLOW_TYPES), seeds, max_hops)
    return reached.select(F.col("v").alias("account_id"), F.col("hops").cast("int").alias("hops"), F.col("via").alias("via_seed"))


def fraud_reachability_hops(spark: SparkSession, root: str) -> DataFrame:
    return fraud_hops(clean_feed(spark, root))


def transfer_communities(clean: DataFrame) -> DataFrame:
    """Communities of accounts that transfer mostly among themselves, with their sizes.

    Edge weight is the number of distinct transfers between two accounts.
    """
    edges = _edges(clean, ["TRANSFER"]).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    labels = graph.label_propagation(edges)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).cast("bigint").alias("community_size"))
    return labels.join(sizes, "community").select(F.col("v").alias("account_id"), "community", "community_size").withColumnRenamed(
        "community", "community_id"
    )


def mule_ring_communities(spark: SparkSession, root: str) -> DataFrame:
    return transfer_communities(clean_feed(spark, root))
