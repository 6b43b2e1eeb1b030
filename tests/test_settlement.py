"""Test that payouts are allocated to the cent and payment instructions are never duplicated."""

from decimal import Decimal

import pytest

from tallyhour import Store
from tallyhour.operators import settlement
from tallyhour.plans.settlement import INSTRUCTIONS, REVIEW, recipient_settlement
from tests.support.compare import to_row_tuples
from tests.support.failures import fail_at_publish
from tests.support.tables import as_date

FIRST = as_date("2026-01-12")
SECOND = as_date("2026-01-19")
LINE_KEY_SCHEMA = "week_start date, partner string, recipient string"


def test_leftover_cents_are_allocated_by_largest_remainder_then_lowest_address(frame):
    payouts = [(FIRST, "even", 101), (FIRST, "close", 1), (FIRST, "alone", 7)]
    totals = frame("week_start date, partner string, cents long", payouts)
    shares = [("even", name, 5) for name in ("b", "B", "a")] + [("unpaid", "x", 1)]
    # As doubles, these two weights would be equal.
    shares += [("close", "x", 10**13), ("close", "y", 10**13 + Decimal("0.000001"))]
    weights = frame(
        f"{LINE_KEY_SCHEMA}, weight decimal(38,6)",
        [(FIRST, *keys, Decimal(weight)) for *keys, weight in shares],
    )
    allocations = settlement.allocate_totals(totals, weights)
    expected = {"B": 34, "a": 34, "b": 33, "x": 0, "y": 1, "unassigned": 7}
    assert sorted(row[2:] for row in to_row_tuples(allocations)) == sorted(
        expected.items()
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        settlement.validate_allocations(totals, allocations.filter("recipient != 'y'"))


def test_amounts_covered_by_previous_instructions_are_excluded(frame):
    # Each recipient's latest instruction covers a first-week entitlement of 100.
    lines = {
        "waiting": [(FIRST, 100, 30)],
        "next week": [(FIRST, 100, 30), (SECOND, 50, 0)],
        "paid since": [(FIRST, 100, 100), (SECOND, 50, 10)],
        "raised": [(FIRST, 120, 30)],
        "lowered": [(FIRST, 80, 30), (SECOND, 50, 0)],
    }
    rows = [
        (week, "p", name, *amounts)
        for name, weeks in lines.items()
        for week, *amounts in weeks
    ]
    previous_instructions = [
        (FIRST, "p", name, *instruction)
        for name in lines
        for instruction in [(110, 1), (100, 2)]
    ]
    uninstructed = settlement.compute_uninstructed_amounts(
        frame(
            f"{LINE_KEY_SCHEMA}, entitled long, paid long",
            [*rows, (SECOND, "p", "new", 5, 0)],
        ),
        frame(f"{LINE_KEY_SCHEMA}, entitled long, batch int", previous_instructions),
    )
    expected = {
        "next week": 50,
        "paid since": 40,
        "raised": 20,
        "lowered": 30,
        "new": 5,
    }
    assert dict(row[1:] for row in to_row_tuples(uninstructed)) == expected


def test_settlement_is_atomic_and_idempotent(spark, sample, tmp_path):
    with fail_at_publish():
        recipient_settlement(spark, sample, tmp_path)
    assert INSTRUCTIONS not in Store(spark, tmp_path)
    with fail_at_publish(after=True):
        recipient_settlement(spark, sample, tmp_path)
    accounts = recipient_settlement(spark, sample, tmp_path).collect()
    store = Store(spark, tmp_path)

    issued = sorted(
        (1, row.partner, row.recipient, row.due)
        for row in accounts
        if row.status == "issued"
    )
    assert (
        issued
        and sorted(to_row_tuples(store.read(INSTRUCTIONS).drop("instruction_id")))
        == issued
    )
    assert sorted(store.read(REVIEW).collect()) == sorted(
        row for row in accounts if row.status in ("held", "overpaid")
    )
