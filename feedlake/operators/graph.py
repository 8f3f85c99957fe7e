"""Graph algorithms on edge DataFrames, as iterated joins and aggregations.

Each round is a join of the edges with the current vertex values followed by
a per-vertex aggregation, which Spark combines map-side, so a hub vertex
with millions of edges sends one partial row per map task.  Spark's driver only
loops and reads one number per round to test convergence; every round's
result is checkpointed (``DataFrame.checkpoint`` to the session's
checkpoint folder) so lineage stays short and a lost executor recomputes
one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self-loops or repeats, as (src, dst)."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per vertex: ``component``, the least vertex id of its connected component.

    ``edges`` holds (src, dst); direction is ignored.  A vertex with no edge
    but to itself is a component of its own.  Rounds alternate a
    minimum over neighbours with pointer jumping (a vertex takes its label's
    label), which converges in far fewer rounds than the graph diameter.
    Labels only fall, so the rounds end.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    e = _cut(undirected(edges))
    labels = _cut(edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct().withColumn("c", F.col("v")))
    while True:
        from_neighbours = e.join(labels.withColumnRenamed("v", "dst"), "dst").select(F.col("src").alias("v"), "c")
        own = labels.withColumn("_old", F.col("c"))
        best = from_neighbours.unionByName(own, allowMissingColumns=True).groupBy("v").agg(F.min("c").alias("c"), F.max("_old").alias("_old"))
        pointer = best.select(F.col("v").alias("_pv"), F.col("c").alias("_pc"))
        jumped = best.join(pointer, best["c"] == pointer["_pv"], "left").select(
            "v", F.least(F.col("c"), F.coalesce(F.col("_pc"), F.col("c"))).alias("c"), "_old"
        )
        jumped = _cut(jumped)
        settled = jumped.filter(F.col("c") != F.col("_old")).isEmpty()
        labels = jumped.select("v", "c")
        if settled:
            return labels.withColumnRenamed("c", "component")


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of vertices sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return components.join(sizes, "component")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank of every vertex on distinct directed edges (src, dst), src != dst.

    ``r(v) = (1 - d) / N + d * (sum over u->v of r(u) / out(u) + D / N)``,
    where ``D`` is the rank held by vertices without out-edges; ranks sum to
    1.  What ``D`` adds is the same for all vertices, so ranks are in
    proportion to the fixed point of ``x(v) = 1 + d * sum of x(u) / out(u)``,
    which is found without it.  That takes as many rounds as the longest path
    has edges, or, where edges form rings, until no value changes by more than
    ``tol`` of itself.  Each round shrinks the error by ``damping``.
    """
    e = _cut(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = _cut(e.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("_out")).alias("_w")))
    values = _cut(e.select(F.explode(F.array("src", "dst")).alias("v")).distinct().withColumn("x", F.lit(1.0)))
    while True:
        spread = weighted.join(values.withColumnRenamed("v", "src"), "src").groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("x") * F.col("_w")).alias("_in"))
        new = _cut(values.join(spread, "v", "left").select("v", (1 + F.coalesce("_in", F.lit(0.0))).alias("x"), F.col("x").alias("_old")))
        change, total = new.agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")), F.sum("x")).first()
        values = new.select("v", "x")
        if change is None or change < tol:
            return values.select("v", (F.col("x") / F.lit(total)).alias("rank"))


def hops_from(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Shortest directed distance from any seed, up to ``max_hops``, with the least seed at it.

    ``seeds`` has one column ``v``.  Output: ``v``, ``hops`` and ``via``.
    Breadth-first: each round expands only the newest frontier.
    """
    e = _cut(edges.select("src", "dst").distinct())
    frontier = _cut(seeds.select("v").distinct().select("v", F.col("v").alias("via"), F.lit(0).alias("hops")))
    reached = frontier
    for h in range(1, max_hops + 1):
        step = frontier.join(e.withColumnRenamed("src", "v"), "v").groupBy("dst").agg(F.min("via").alias("via"))
        fresh = step.withColumnRenamed("dst", "v").join(reached.select("v"), "v", "left_anti").withColumn("hops", F.lit(h))
        fresh = _cut(fresh)
        if fresh.isEmpty():
            break
        reached = _cut(reached.unionByName(fresh))
        frontier = fresh
    return reached


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by label propagation: each vertex takes its neighbours' most common label.

    Edges (src, dst, weight) are undirected; ties go to the least label.
    Output: ``v`` and ``community``.

    In each round a different half of the vertices may change, picked by a
    hash.  If all changed at once, neighbours could swap labels for ever.  A
    vertex that changes alone adds to the weight within communities, or
    lowers its label at the same weight, so the rounds end.
    """
    e = edges.select("src", "dst", "weight")
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    both = _cut(both.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    labels = _cut(both.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")))
    for turn in count():
        votes = both.join(labels.withColumnRenamed("v", "dst"), "dst").groupBy("src", "label").agg(F.sum("weight").alias("_votes"))
        pick = votes.groupBy(F.col("src").alias("v")).agg(F.min(F.struct((-F.col("_votes")).alias("_neg"), F.col("label"))).alias("_p"))
        wished = _cut(pick.join(labels, "v").select("v", "label", F.col("_p.label").alias("_wish")))
        if wished.filter("_wish != label").isEmpty():
            return labels.withColumnRenamed("label", "community")
        may_change = F.pmod(F.xxhash64("v", F.lit(turn)), F.lit(2)) == 0
        labels = wished.select("v", F.when(may_change, F.col("_wish")).otherwise(F.col("label")).alias("label"))
