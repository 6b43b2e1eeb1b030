"""A synthetic ledger small enough to verify by hand: three partners, nine days, three rates."""

from __future__ import annotations

from datetime import timedelta

from tests.support.tables import (
    HIGH_RATE,
    LOW_RATE,
    MID_RATE,
    at,
    make_call,
    encode_call_data,
    as_date,
    make_snapshot,
    make_transfer,
)

AS_OF = at("2026-04-07 06:30")


def build_example_tables() -> dict[str, list]:
    holdings = [
        ("2026-03-29", 1, {"A": 2_000_000, "B": 1_000_000, "X": 7_000_000}),
        ("2026-03-30", 1, {"A": 3_000_000, "B": 1_000_000, "X": 6_000_000}),
        ("2026-03-31", 3, {"A": 2_600_000, "B": 1_400_000, "X": 6_000_000}),
        (
            "2026-04-03",
            3,
            {"A": 2_600_000, "B": 1_400_000, "C": 250_000, "X": 6_000_000},
        ),
        (
            "2026-04-06",
            1,
            {"A": 2_600_000, "B": 1_300_000, "C": 250_000, "X": 6_000_000},
        ),
    ]
    return {
        "registry": [("A", "alpha"), ("B", "beta"), ("C", "gamma")],
        "bonuses": [("alpha", 50_000.0)],
        "traces": [
            make_call("2024-08-31 12:00", HIGH_RATE),
            make_call("2026-03-01 12:00", MID_RATE),
            make_call("2026-04-01 09:00", HIGH_RATE),
            make_call("2026-04-01 14:30", LOW_RATE),
            make_call("2026-04-02 10:00", HIGH_RATE, success=False),
            make_call("2026-04-02 11:00", HIGH_RATE, to=b"\x11" * 20),
            make_call(
                "2026-04-02 12:00",
                encode_call_data(HIGH_RATE, selector=b"\xde\xad\xbe\xef"),
            ),
            make_call("2026-04-02 13:00", encode_call_data(HIGH_RATE, key=b"x")),
            make_call("2026-04-02 14:00", encode_call_data(HIGH_RATE)[:40]),
            make_call("2026-04-06 12:00", MID_RATE),
        ],
        "transfers": [
            make_transfer("2026-03-29 23:00", "X", "A", 500),
            make_transfer("2026-03-30 00:00", "X", "A", 1_000_000),
            make_transfer("2026-03-31 10:15", "A", "B", 400_000),
            make_transfer("2026-04-01 10:10", "X", "B", 900_000),
            make_transfer("2026-04-01 10:50", "B", "X", 900_000),
            make_transfer("2026-04-02 08:00", "A", "A", 777),
            make_transfer("2026-04-02 09:00", "X", "A", 5_000_000, "kPEGD"),
            make_transfer("2026-04-03 12:00", None, "C", 250_000),
            make_transfer("2026-04-06 05:30", "B", None, 100_000),
            make_transfer("2026-04-07 06:10", "X", "A", 123),
        ],
        "balances": [
            make_snapshot(as_date(first_day) + timedelta(n), address, balance)
            for first_day, n_days, balances in holdings
            for n in range(n_days)
            for address, balance in balances.items()
        ],
    }
