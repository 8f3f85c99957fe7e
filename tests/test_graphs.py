"""Graph jobs agree with direct Python computations on the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F
from table_helpers import table_root

from feedlake.operators import graph
from feedlake.plans import graphs
from feedlake.plans import transactions as tx
from feedlake.sources.files import read_table


@pytest.fixture(scope="module")
def clean(spark):
    return tx.clean(read_table(spark, table_root("sf0.01"), "txn_feed")).cache()


def _edges(clean, types):
    rows = tx.upper_type(clean).filter(F.col("type").isin(*types)).select("origin_id", "destination_id").collect()
    return [(r.origin_id, r.destination_id) for r in rows if r.origin_id is not None and r.destination_id is not None]


def test_components_match_union_find(clean):
    edges = _edges(clean, ["TRANSFER"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    vertices = {v for edge in edges for v in edge}
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.account_id: (r.component_id, r.component_size) for r in graphs.transfer_components(clean).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(clean):
    edges = {(a, b) for a, b in _edges(clean, graphs.FLOW_TYPES) if a != b}
    vertices = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    r = [1.0 / n] * n
    for _ in range(1000):
        nxt = [0.0] * n
        dangling = sum(r[i] for i in range(n) if i not in out)
        for i, targets in out.items():
            share = r[i] / len(targets)
            for j in targets:
                nxt[j] += share
        nxt = [0.15 / n + 0.85 * (x + dangling / n) for x in nxt]
        if max(abs(a - b) for a, b in zip(nxt, r)) < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.account_id: row.rank for row in graphs.account_ranks(clean).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert got[v] == pytest.approx(r[index[v]], rel=1e-5)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_reachability_matches_bfs(clean):
    edges = _edges(clean, graphs.FLOW_TYPES)
    succ = defaultdict(set)
    for a, b in edges:
        succ[a].add(b)
    seeds = {r.origin_id for r in clean.filter(F.col("fraud") & F.col("origin_id").isNotNull()).collect()}
    dist, via = {}, {}
    queue = deque()
    for s in seeds:
        dist[s], via[s] = 0, s
        queue.append(s)
    order = sorted(seeds)
    frontier = order
    for h in range(1, 5):
        nxt = {}
        for u in frontier:
            for v in succ[u]:
                if v not in dist:
                    nxt[v] = min(nxt.get(v, via[u]), via[u])
        for v, s in nxt.items():
            dist[v], via[v] = h, s
        frontier = list(nxt)
    got = {r.account_id: (r.hops, r.via_seed) for r in graphs.fraud_hops(clean).collect()}
    assert got == {v: (dist[v], via[v]) for v in dist}


def test_communities_cover_transfer_accounts(clean):
    got = graphs.transfer_communities(clean).collect()
    accounts = {v for a, b in _edges(clean, ["TRANSFER"]) if a != b for v in (a, b)}
    assert {r.account_id for r in got} == accounts
    sizes = defaultdict(int)
    for r in got:
        sizes[r.community_id] += 1
    assert all(r.community_size == sizes[r.community_id] for r in got)
    assert all(r.community_id in accounts for r in got)


def test_account_linked_only_with_itself_is_a_component(spark):
    edges = spark.createDataFrame([("a", "a"), ("b", "c")], "src string, dst string")
    assert {tuple(r) for r in graph.connected_components(edges).select("v", "component").collect()} == {("a", "a"), ("b", "b"), ("c", "b")}


@pytest.mark.parametrize(
    "edges,communities",
    [
        ([("b", "a", 1)], [{"a", "b"}]),
        ([("hub", x, 2) for x in "acxz"], [{"hub", *"acxz"}]),
        ([("a", "b", 9), ("b", "c", 9), ("c", "a", 9), ("c", "x", 1), ("x", "y", 9), ("y", "z", 9), ("z", "x", 9)], [set("abc"), set("xyz")]),
    ],
    ids=["pair", "star", "two rings"],
)
def test_partners_share_a_community(spark, edges, communities):
    rows = graph.label_propagation(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()
    found = {}
    for r in rows:
        found.setdefault(r["community"], set()).add(r["v"])
    assert sorted(found.values(), key=min) == communities
