"""Account graphs against brute-force computations on the driver over small inputs."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from ledgerline.plans import fraud as plans


def _edges_and_seeds(spark, folder):
    tx = spark.read.parquet(f"{folder}/payments.parquet")
    rows = tx.select("type", "nameOrig", "nameDest", "isFraud").collect()
    edges = {(r.nameOrig, r.nameDest) for r in rows
             if r.type in ("TRANSFER", "CASH_OUT") and r.nameOrig and r.nameDest}
    seeds = {a for r in rows if r.isFraud == 1 for a in (r.nameOrig, r.nameDest) if a}
    return edges, seeds


def _adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_components_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    edges, _ = _edges_and_seeds(spark, path)
    adj = _adjacency(edges)
    want, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        comp, todo = {start}, [start]
        while todo:
            for nb in adj[todo.pop()]:
                if nb not in comp:
                    comp.add(nb)
                    todo.append(nb)
        seen |= comp
        for a in comp:
            want[a] = (min(comp), len(comp))
    got = {r.account: (r.component, r.size) for r in plans.money_flow_components(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_hops_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    edges, seeds = _edges_and_seeds(spark, path)
    adj = _adjacency(edges)
    want = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        a = q.popleft()
        for nb in adj[a]:
            if nb not in want:
                want[nb] = want[a] + 1
                q.append(nb)
    got = {r.account: r.hops for r in plans.hops_from_fraud(spark, path).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf_small):
    edges, _ = _edges_and_seeds(spark, sf_small)
    nodes = sorted({a for e in edges for a in e})
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {a: 1.0 / n for a in nodes}
    for _ in range(500):
        dangling = sum(rank[a] for a in nodes if a not in out)
        new = {a: 0.15 / n + 0.85 * dangling / n for a in nodes}
        for a, targets in out.items():
            share = 0.85 * rank[a] / len(targets)
            for b in targets:
                new[b] += share
        rank = new
    got = {r.account: r.rank for r in plans.receiver_pagerank(spark, sf_small).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for a, r in rank.items():
        assert abs(got[a] - r) <= 1e-3 * r
