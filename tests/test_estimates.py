"""Compare sketch results with exact values on a synthetic dataset large enough to force approximation."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tallyhour.plans import estimates
from tallyhour.sources.schemas import InputError
from tests.support.compare import to_row_tuples
from tests.support.ledger import (
    read_deposits_and_withdrawals,
    read_partners_by_address,
    read_token_transfers,
)
from tests.support.tables import at, make_transfer, write_tables


@pytest.fixture(scope="module")
def crowd(tmp_path_factory, awkward_rows):
    rng = random.Random(6)
    receivers = ["Aa1", "Bb1", "Bb2", "just_over", "just_under", None]
    rows = list(awkward_rows["transfers"])
    for receiver in rng.choices(receivers, [500, 150, 50, 5.6, 3.6, 290], k=120_000):
        time = at("2026-02-01") + timedelta(days=rng.choice([0, 0, 0, 1, 6, 7, 20]))
        sender, random_receiver = (f"u{rng.randrange(150_000)}" for _ in range(2))
        rows.append(
            make_transfer(
                time,
                sender,
                receiver or random_receiver,
                round(rng.lognormvariate(3, 2), 6),
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        transfers=rows,
        registry=awkward_rows["registry"],
    )


@pytest.fixture(scope="module")
def transfers(crowd):
    return read_token_transfers(crowd)


@pytest.fixture(scope="module")
def moves(crowd):
    return read_deposits_and_withdrawals(crowd)


def test_active_addresses(spark, crowd, transfers):
    addresses_by_day = defaultdict(set)
    for row in transfers:
        for address in {row["from_owner"], row["to_owner"]} - {None}:
            addresses_by_day[row["block_date"]].add(address)
    result = to_row_tuples(estimates.approx_active_addresses(spark, crowd))
    assert sorted(row[0] for row in result) == sorted(addresses_by_day)
    for day, *counts in result:
        exact = [
            len(
                set().union(
                    *(addresses_by_day.get(day - timedelta(n), ()) for n in range(days))
                )
            )
            for days in (1, 7, 30)
        ]
        assert counts == pytest.approx(exact, rel=0.05, abs=2)


def test_transfer_quantiles(spark, crowd, moves):
    amounts_by_group = defaultdict(list)
    for partner, _, time, delta in moves:
        week_start = time.date() - timedelta(time.weekday())
        amounts_by_group[
            week_start, partner, "deposit" if delta > 0 else "withdrawal"
        ].append(float(abs(delta)))
    result = to_row_tuples(estimates.approx_transfer_quantiles(spark, crowd))
    assert sorted(row[:4] for row in result) == sorted(
        (*key, len(amounts)) for key, amounts in amounts_by_group.items()
    )
    for row in result:
        amounts, n = sorted(amounts_by_group[row[:3]]), row[3]
        for q, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert (
                value
                in amounts[
                    max(math.floor((q - 0.002) * n) - 1, 0) : math.ceil((q + 0.002) * n)
                ]
            )


def test_busiest_addresses(spark, crowd, transfers):
    inbound_counts = Counter(
        (row["block_month"], row["to_owner"])
        for row in transfers
        if row["to_owner"] is not None
    )
    monthly_totals = Counter(month for month, _ in inbound_counts.elements())
    partners = read_partners_by_address(crowd)
    result = to_row_tuples(estimates.approx_busiest_addresses(spark, crowd))
    assert {row[:2] for row in result} >= {
        key for key, n in inbound_counts.items() if n >= 0.005 * monthly_totals[key[0]]
    }
    for month, address, partner, estimate in result:
        assert inbound_counts[month, address] >= 0.004 * monthly_totals[month]
        assert (
            abs(estimate - inbound_counts[month, address])
            <= 0.001 * monthly_totals[month]
        )
        assert partner == partners.get(address)


def test_depositor_overlap(spark, crowd, moves):
    depositors = defaultdict(set)
    for flow in moves:
        if flow.delta > 0:
            depositors[flow.partner].add(flow.address)
    result = to_row_tuples(estimates.approx_depositor_overlap(spark, crowd))
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(depositors), 2)
    )
    for a, b, union_count, intersection_count in result:
        exact = len(depositors[a] | depositors[b]), len(depositors[a] & depositors[b])
        assert (union_count, intersection_count) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= intersection_count <= union_count


def test_depositor_overlap_rejects_too_many_partners(spark, sample, monkeypatch):
    monkeypatch.setattr(estimates, "MAX_PAIRED_PARTNERS", 2)
    with pytest.raises(InputError, match="more than 2 partners"):
        estimates.approx_depositor_overlap(spark, sample)
