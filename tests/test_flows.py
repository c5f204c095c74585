"""Money-flow queries against plain searches over small random ledgers, made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from ledgerlens.operators.cleaning import silver_transform
from ledgerlens.operators.flows import flagged_money_exposure, pass_through_accounts, round_trip_accounts
from ledgerlens.operators.profiles import risk_profiles
from tests.helpers import bronze_df


def ledger(seed: int, n: int, accounts: int, steps: int):
    rng = random.Random(seed)
    amounts = [1.0, 2.5, 10.000001, 7.25, 0.0, 100.0, float("nan"), float("inf"), 9e31]
    rows = []
    for _ in range(n):
        a, b = (f"C{rng.randrange(accounts):05d}" for _ in range(2))
        kind = rng.choice(["TRANSFER", "TRANSFER", "CASH_IN", None, "PAYMENT"])
        amount = rng.choice(amounts[: 8 if seed else 9])
        rows.append((rng.choice([None, *range(1, steps)]), kind, amount, a, 5.0, 5.0, b, None, None, 0, rng.choice([0] * 9 + [1])))
    return rows


def edges(rows):
    return [(r.originator_id, r.beneficiary_id, r.step, r.amount) for r in rows if r.tx_type != "CASH_IN" and r.originator_id != r.beneficiary_id]


@pytest.fixture(scope="module", params=[0, 1, 2])
def silver(request, spark):
    rows = ledger(request.param, 120, 12 + 6 * request.param, 90)
    return silver_transform(bronze_df(spark, rows)).persist()


def test_passed_on_money_is_the_greatest_matching(silver):
    flows = [e for e in edges(silver.collect()) if e[2] is not None and abs(e[3]) < float("inf")]
    micro = lambda x: round(x * 10**6)
    expected = {}
    for account in {a for e in flows for a in e[:2]}:
        received = sorted([s, micro(x)] for _, b, s, x in flows if b == account)
        sent = sorted((s, micro(x)) for a, _, s, x in flows if a == account)
        passed = 0
        for step, left in sent:
            for own in received:  # the oldest valid money first
                if 0 <= step - own[0] < 24:
                    used = min(left, own[1])
                    own[1], left, passed = own[1] - used, left - used, passed + used
        if passed:
            total = sum(micro(x) for _, b, _, x in flows if b == account)
            expected[account] = (total / 1e6, sum(x for _, x in sent) / 1e6, passed / 1e6, passed / total)
    got = {r.account_id: tuple(r)[1:] for r in pass_through_accounts(silver).collect()}
    assert got.keys() == expected.keys()
    for account, row in got.items():
        assert row == pytest.approx(expected[account], rel=1e-9, abs=0.0051)


@pytest.mark.parametrize("max_hops", [2, 3, 4])
def test_round_trips_equal_a_search_of_all_paths(silver, max_hops):
    flows = {e[:3] for e in edges(silver.collect()) if e[2] is not None}
    expected = {}
    paths = [(a, b, s, s) for a, b, s in flows]
    for hops in range(2, max_hops + 1):
        paths = {(a, d, first, s) for a, b, first, last in paths for c, d, s in flows if b == c and s >= last}
        for a, b, first, last in paths:
            if a == b:
                old = expected.get(a, (99, 999, 999))
                expected[a] = (min(old[0], hops), min(old[1], last), min(old[2], last - first))
    assert {r.account_id: tuple(r)[1:] for r in round_trip_accounts(silver, max_hops).collect()} == expected


def test_exposure_solves_its_equations(silver):
    gold = risk_profiles(silver)
    flagged = {r.account_id for r in gold.collect() if (r.has_prior_system_flags or 0) > 0}
    flows = [e[:2] for e in edges(silver.collect())]
    accounts = {a for r in silver.collect() for a in (r.originator_id, r.beneficiary_id)}
    sent = {a: sum(x == a for x, _ in flows) for a in accounts}
    exact = dict.fromkeys(accounts, 0.0)
    for _ in range(400):
        new = {a: float(a in flagged) for a in accounts}
        for a, b in flows:
            new[b] += 0.85 * exact[a] / sent[a]
        exact = new
    got = {r.account_id: (r.is_flagged, r.exposure) for r in flagged_money_exposure(silver, gold).collect()}
    assert got.keys() == accounts
    for account, (is_flagged, exposure) in got.items():
        assert is_flagged == (account in flagged) and exposure == pytest.approx(exact[account], rel=1e-4, abs=0)
    clean = silver.filter("is_system_flagged = 0")
    assert {r.exposure for r in flagged_money_exposure(clean, risk_profiles(clean)).collect()} == {0.0}


def test_empty_ledger(spark):
    none = silver_transform(bronze_df(spark, []))
    assert pass_through_accounts(none).count() == round_trip_accounts(none).count() == 0
    assert flagged_money_exposure(none, risk_profiles(none)).count() == 0


def test_hops_follow_each_other_in_time(spark):
    trip = list(itertools.pairwise(["C00001", "C00002", "C00003", "C00001"]))
    rows = lambda steps: [(s, "TRANSFER", 1.0, a, None, None, b, None, None, 0, 0) for s, (a, b) in zip(steps, trip, strict=True)]
    found = lambda steps: {r.account_id for r in round_trip_accounts(silver_transform(bronze_df(spark, rows(steps)))).collect()}
    assert found([1, 2, 2]) == {"C00001"} and found([5, 5, 5]) == {"C00001", "C00002", "C00003"} and not found([3, 1, 2]) - {"C00002"}
