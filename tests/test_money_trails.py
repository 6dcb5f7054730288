"""Stolen money trails, payment velocity and the rule scorecard against SQL and brute force."""

from __future__ import annotations

import random

import pytest

from ledgerline.operators import velocity
from ledgerline.operators.fraud import TX_ALL
from ledgerline.plans import fraud as jobs
from tests.oracle import assert_same_rows, run_sql

PAYMENTS = ("tx_id long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
            "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int")


@pytest.mark.parametrize("name,sql", [("payment_velocity", velocity.PAYMENT_VELOCITY_SQL),
                                      ("fraud_rule_scorecard", velocity.FRAUD_RULE_SCORECARD_SQL)])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), run_sql(path, sql), rel=1e-9)


def made_up(seed: int, rows: int = 400) -> list[tuple]:
    """Random payments among few accounts, one of which takes a third of them; made up for the tests."""
    rnd = random.Random(seed)
    out = []
    for i in range(rows):
        dest = "HOT" if rnd.random() < 0.33 else f"C{rnd.randrange(25)}"
        amount = rnd.choice([None, 0.0, 5.0, 7.5, 100.0])
        out.append((i, rnd.randrange(1, 90), rnd.choice(["TRANSFER", "CASH_OUT", "PAYMENT", "transfer", None]), amount,
                    f"C{rnd.randrange(25)}", amount, rnd.choice([0.0, 1.0, None]), dest, 0.0, 0.0, int(rnd.random() < 0.02), rnd.choice([0, 1, None])))
    return out + out[:20]


def plain_trail(rows: list[tuple]) -> dict[str, tuple[int, int]]:
    """Every reachable (account, hour) with its fewest payments, found one payment at a time."""
    moves = {(r[4], r[7], r[1], r[10]) for r in rows if r[2] in ("TRANSFER", "CASH_OUT") and (r[3] or 0) > 0}
    level = {(dst, step) for _, dst, step, fraud in moves if fraud}
    seen, hops = dict.fromkeys(level, 1), 1
    while level:
        hops += 1
        level = {(dst, step) for account, hour in level for src, dst, step, _ in moves if src == account and step >= hour} - seen.keys()
        seen |= dict.fromkeys(level, hops)
    return {a: (min(s for b, s in seen if b == a), min(h for (b, _), h in seen.items() if b == a)) for a, _ in seen}


def test_trail_of_a_folder(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/payments.parquet").select(TX_ALL).collect()]
    got = {r.account: (r.first_step, r.hops) for r in jobs.stolen_money_trail(spark, sf_small).collect()}
    assert got == plain_trail(rows)


def test_velocity_of_a_hot_account(spark):
    rows = made_up(3)
    once = list({r[0]: r for r in rows}.values())
    want = set()
    for r in once:
        sent = [p for p in once if p[4] == r[4] and r[1] - 24 <= p[1] < r[1]]
        got = [p for p in once if p[7] == r[7] and r[1] - 24 <= p[1] < r[1]]
        want.add((r[0], len(sent), sum(p[3] or 0 for p in sent), len(got), sum(p[3] or 0 for p in got), len({p[4] for p in got})))
    found = list(map(tuple, velocity.payment_velocity(spark.createDataFrame(rows, PAYMENTS)).collect()))
    assert set(found) == want and len(found) == len(want)
