"""Test that skipping days on which a balance cannot be negative does not change the negative balance periods."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhour.operators import broadcasts, reconciliation, running
from tests.support.compare import assert_same_rows, to_row_tuples
from tests.support.tables import at

FLOWS_SCHEMA = "address string, block_time timestamp, delta double"
START = at("2026-02-02")


def hour(n):
    return START + timedelta(hours=n)


def reference_negative_periods(flows):
    net_deltas = Counter()
    balances = Counter()
    open_periods = {}
    closed_periods = []
    for address, time, delta in flows:
        net_deltas[address, time] += delta or 0
    for (address, time), delta in sorted(net_deltas.items()):
        balances[address] += delta
        if balances[address] < 0:
            started_at, min_balance = open_periods.get(address, (time, 0))
            open_periods[address] = started_at, min(min_balance, balances[address])
        elif address in open_periods:
            started_at, min_balance = open_periods.pop(address)
            closed_periods.append((address, started_at, time, min_balance))
    return closed_periods + [
        (address, started_at, None, min_balance)
        for address, (started_at, min_balance) in open_periods.items()
    ]


def test_sorts_only_flows_on_potentially_negative_days(frame, monkeypatch):
    sliced_row_counts = []

    def slice_and_count(*args):
        sliced_df = running.sliced_evenly(*args)
        sliced_row_counts.append(sliced_df.count())
        return sliced_df

    monkeypatch.setattr(reconciliation, "sliced_evenly", slice_and_count)
    flows = [("a", hour(-1), 1000), *(("a", hour(n), -1) for n in range(480))]
    flows += [("a", hour(481), -521), ("a", hour(482), 1)]
    assert to_row_tuples(
        reconciliation.find_negative_balance_periods(frame(FLOWS_SCHEMA, flows))
    ) == [("a", hour(481), hour(482), -1)]
    assert sliced_row_counts == [3]


@pytest.mark.parametrize(
    "case", ["few days", "too many days to broadcast", "all hashes collide"]
)
def test_negative_periods_match_reference_implementation(frame, monkeypatch, case):
    if case == "too many days to broadcast":
        monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 10)
    if case == "all hashes collide":
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 1)
    rng = random.Random(5)
    deltas = [None, *range(-4, 5)]
    flows = [
        (f"a{rng.randrange(30)}", hour(6 * rng.randrange(80)), rng.choice(deltas))
        for _ in range(1500)
    ]
    flows += flows[:200]
    assert_same_rows(
        to_row_tuples(
            reconciliation.find_negative_balance_periods(frame(FLOWS_SCHEMA, flows))
        ),
        reference_negative_periods(flows),
    )


def test_null_timestamps_sort_first_and_null_addresses_form_one_group(frame):
    flows = [
        ("a", None, -2),
        ("a", hour(1), 2),
        ("b", None, 5),
        ("b", hour(1), -6),
        ("c", hour(1), None),
    ]
    flows += [(None, hour(1), -3), (None, hour(30), 3)]
    assert_same_rows(
        to_row_tuples(
            reconciliation.find_negative_balance_periods(frame(FLOWS_SCHEMA, flows))
        ),
        [
            ("a", None, hour(1), -2),
            ("b", hour(1), None, -1),
            (None, hour(1), hour(30), -3),
        ],
    )


def test_empty_input_returns_no_periods(frame):
    assert reconciliation.find_negative_balance_periods(
        frame(FLOWS_SCHEMA, [])
    ).isEmpty()
