"""Approximate aggregates against exact answers computed by plain SQL."""

from __future__ import annotations

import pytest

from ledgerline.operators import sketches
from ledgerline.plans import fraud as plans
from tests.oracle import run_sql


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_senders_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = run_sql(path, "SELECT nameDest, count(DISTINCT nameOrig) AS n FROM payments GROUP BY nameDest")
    got = {r.nameDest: r.est_senders for r in plans.approx_distinct_senders(spark, path).collect()}
    assert set(got) == set(exact.nameDest)
    for name, n in zip(exact.nameDest, exact.n):
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(got[name] - n) <= allowed, (name, n, got[name])


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_quantiles_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = plans.approx_amount_quantiles_by_type(spark, path).collect()
    amounts = run_sql(path, "SELECT type, amount FROM payments WHERE amount IS NOT NULL")
    groups = {t: sorted(g.amount) for t, g in amounts.groupby(amounts.type.fillna("<null>"))}
    assert {("<null>" if r.type is None else r.type) for r in rows} == set(groups)
    for r in rows:
        values = groups["<null>" if r.type is None else r.type]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_heavy_receivers(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = run_sql(path, "SELECT nameDest, count(*) AS n, sum(count(*)) OVER () AS total FROM payments GROUP BY nameDest")
    total = int(exact.total.iloc[0])
    got = {r.nameDest: r.est_count for r in plans.approx_heavy_receivers(spark, path).collect()}
    counts = dict(zip(exact.nameDest, exact.n))
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.009 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total


def test_misra_gries_under_many_partitions(spark):
    hot = [("H",)] * 300 + [("W",)] * 120
    tail = [(f"K{i}",) for i in range(6000)]
    df = spark.createDataFrame(hot + tail, "nameDest string").repartition(7)
    got = {r.nameDest: r.est_count for r in sketches.heavy_hitters(df, "nameDest", 0.01, 0.001).collect()}
    n = len(hot) + len(tail)
    assert set(got) == {"H", "W"} and abs(got["H"] - 300) <= 0.001 * n and abs(got["W"] - 120) <= 0.001 * n
