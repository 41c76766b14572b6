"""Zone flow graph jobs against plain-Python versions of the same algorithms."""

from collections import deque

import numpy as np
import pytest

from cabwork import tables
from cabwork.plans import flows


def _edges(spark, tables_dir):
    return {(r.src, r.dst): r.weight for r in flows.trip_edges(tables.yellow(spark, tables_dir)).collect()}


def test_pagerank_matches_power_iteration(spark, tables_dir):
    edges = _edges(spark, tables_dir)
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    g = 0.85 * p + 0.15 / n
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = r @ g
    got = {row.location_id: row.rank for row in flows.zone_flow_rank_job(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def test_hops_match_bfs(spark, tables_dir):
    edges = _edges(spark, tables_dir)
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
    dist, queue = {161: 0}, deque([161])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.location_id: r.hops for r in flows.zone_hop_distance_job(spark, tables_dir).collect()}
    assert got == dist


def test_label_propagation_separates_two_groups(spark):
    from cabwork.operators.graph import label_propagation
    rows = []
    for group in ((1, 2, 3, 4), (10, 11, 12, 13)):
        rows += [(a, b, 5.0) for a in group for b in group if a < b]
    rows.append((4, 10, 1.0))
    labels = dict(label_propagation(spark.createDataFrame(rows, "src long, dst long, weight double")).collect())
    assert len({labels[i] for i in (1, 2, 3, 4)}) == 1
    assert len({labels[i] for i in (10, 11, 12, 13)}) == 1
    assert labels[1] != labels[10]


def test_alternating_labels_are_an_error(spark):
    from cabwork.operators.graph import label_propagation
    with pytest.raises(RuntimeError, match="alternate"):
        label_propagation(spark.createDataFrame([(1, 2, 1.0)], "src long, dst long, weight double"))


def test_communities_cover_every_zone_once(spark, tables_dir):
    edges = _edges(spark, tables_dir)
    nodes = {u for u, _ in edges} | {v for _, v in edges}
    rows = flows.zone_communities_job(spark, tables_dir).collect()
    assert sorted(r.location_id for r in rows) == sorted(nodes)
    sizes = {}
    for r in rows:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(r.community_size == sizes[r.community] for r in rows)
