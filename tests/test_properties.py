"""Property-based tests of accrual invariants on generated ledgers."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhour import Inputs, Terms
from tallyhour.plans.accrual import Accrual
from tests.support.compare import to_row_tuples
from tests.support.tables import (
    MID_RATE,
    at,
    make_call,
    as_date,
    make_snapshot,
    make_transfer,
)

START = at("2026-03-30")
AS_OF = at("2026-04-07")
ONE_WEEK = Terms(weeks=1)
PARTNERS = {"A": "alpha", "B1": "beta", "B2": "beta"}
SUPPLY = 10**12

fast_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
owners = st.sampled_from([*PARTNERS, "X", None])
amounts = st.integers(0, 10**15).map(lambda millionths: Decimal(millionths).scaleb(-6))
times = st.integers(0, 7 * 24 * 2 - 1).map(
    lambda half_hours: START + timedelta(minutes=30 * half_hours)
)
ledgers = st.lists(st.tuples(times, owners, owners, amounts), min_size=15, max_size=40)


@pytest.fixture(scope="module")
def method(spark, frame):
    base_inputs = Inputs(
        spark,
        registry=frame("registry", PARTNERS.items()),
        bonuses=frame("bonuses", []),
        traces=frame("traces", [make_call("2026-01-01", MID_RATE)]),
    )

    def build_accrual(transfers, opening=0.0, partitions=1):
        balances = [make_snapshot("2026-03-29", "A", opening)]
        balances += [
            make_snapshot(as_date("2026-03-30") + timedelta(n), "X", SUPPLY)
            for n in range(7)
        ]
        inputs = base_inputs.replace(
            transfers=frame("transfers", transfers).repartition(partitions),
            balances=frame("balances", balances),
        )
        return Accrual.at(spark, inputs, AS_OF, ONE_WEEK)

    return build_accrual


@fast_settings
@given(balance=amounts)
def test_constant_balance_accrues_seven_days_of_apy(method, balance):
    apy = (MID_RATE / 1e27) ** 31_536_000 - 1
    boost = (
        method([], opening=float(balance))
        .rollup.filter("partner = 'alpha'")
        .first()
        .boost
    )
    assert boost == pytest.approx(float(balance) * apy * 7 / 365, rel=1e-12)


@fast_settings
@given(ledger=ledgers, partitions=st.integers(1, 7), order=st.randoms())
def test_balances_match_ledger_and_sum_to_supply(method, ledger, partitions, order):
    rows = [
        make_transfer(time, sender, receiver, float(amount))
        for time, sender, receiver, amount in ledger
    ]
    rows += [row | {"token_symbol": "kPEGD"} for row in rows] + [
        row | {"to_owner": row["from_owner"]} for row in rows
    ]
    order.shuffle(rows)

    hourly_totals = defaultdict(Decimal)
    for partner, hour, balance in to_row_tuples(
        method(rows, partitions=partitions).balances
    ):
        hourly_totals[hour] += balance
        if partner != "residual":
            signed_amounts = [
                amount
                * (
                    (PARTNERS.get(receiver) == partner)
                    - (PARTNERS.get(sender) == partner)
                )
                for time, sender, receiver, amount in ledger
                if time <= hour
            ]
            assert balance == sum(signed_amounts)
    assert list(hourly_totals.values()) == [SUPPLY] * 168
