"""Generate a small synthetic dataset dominated by edge cases.

Timestamps cluster on hour, week and cutoff boundaries, a few amounts recur so that balances return to
exactly zero, corrections can change any column, and the first weeks have no rate. The misspelled symbols
and addresses are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support.tables import (
    HIGH_RATE,
    LOW_RATE,
    MID_RATE,
    TOKEN,
    at,
    make_call,
    encode_call_data,
    make_payment,
    make_snapshot,
    make_transfer,
)

REGISTRY = [
    ("Aa1", "alpha"),
    ("Bb1", "beta"),
    ("Bb2", "beta"),
    ("Kk1", "gamma"),
    ("Dd1", "delta"),
    ("Ee1", "idle"),
]
TRACKED_ADDRESSES = ["Aa1", "Aa1", "Aa1", "Bb1", "Bb2", "Kk1", "Dd1"]
UNTRACKED_ADDRESSES = [
    *(f"w{n}" for n in range(24)),
    "aa1",
    "AA1",
    "Kk1",
    "Aa1 ",
    "",
    "ｚ",
    "\U0001f600",
]
SYMBOLS = [TOKEN] * 25 + ["kPEGD", "pegd", "PEGD ", "PЕGD", "", None]
AMOUNTS = [0.1, 0.2, 0.3, 100.0, 100.0, 2500.5, 0.000001, 0.0, -40.25, None]

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
FIRST_MONDAY = at("2026-01-05")
MONDAYS = [FIRST_MONDAY + 7 * n * DAY for n in range(14)]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "transfers": _generate_transfers(rng),
        "balances": _balances(rng),
        "traces": _generate_traces(rng),
        "payments": _generate_payments(rng),
        "address_labels": [
            (
                rng.choice(UNTRACKED_ADDRESSES + TRACKED_ADDRESSES),
                rng.choice(["saver", "bot", None]),
                rng.choice(MONDAYS).date(),
            )
            for _ in range(40)
        ],
        "registry": REGISTRY,
        "bonuses": [("alpha", 50_000.0), ("delta", 312.5), ("stranger", 900.0)],
        "tolerances": [
            ("alpha", None, 1e6),
            ("beta", 400.0, None),
            ("gamma", None, None),
            ("Delta", 1e9, 1e9),
        ],
        "memberships": [
            ("alpha", at("2025-01-01"), None),
            ("alpha", at("2025-01-01"), None),
            ("beta", at("2025-06-02"), at("2026-02-16")),
            ("beta", at("2026-02-02"), at("2026-03-04 09:30")),
            ("gamma", at("2026-02-09"), at("2026-02-02")),
            ("gamma", at("2026-02-11 12:00"), at("2026-02-11 12:00")),
            ("gamma", at("2026-02-20 11:20"), at("2026-03-30")),
            ("delta", at("2026-03-01 23:59:59"), None),
            ("stranger", at("2025-01-01"), at("2026-03-01")),
        ],
    }


def _random_time(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return FIRST_MONDAY + timedelta(seconds=rng.uniform(-2 * 86_400, 95 * 86_400))
    hour = (
        rng.choice([*MONDAYS, at("2026-04-08 14:00"), at("2026-03-01")])
        + rng.choice([0, 0, 1, -1, 72]) * HOUR
    )
    return (
        hour
        + rng.choice([0, 0, 0, -5, 5, -2, 3, 10, 30]) * MINUTE
        + rng.choice([0, 0, 0, 1, -1]) * TICK
    )


def _random_arrival_time(rng: random.Random, event_time: datetime) -> datetime:
    if rng.random() < 0.8:
        return event_time + rng.choice([0, 1, 90, 360, -1]) * MINUTE
    cutoffs = [
        monday + hours * HOUR
        for monday in MONDAYS
        for hours in (0, 6)
        if monday > event_time
    ]
    return rng.choice(cutoffs[:6] or [event_time + DAY]) + rng.choice([0, -1]) * TICK


def _random_amount(rng: random.Random) -> float | None:
    return (
        rng.choice(AMOUNTS)
        if rng.random() < 0.7
        else round(10 ** rng.uniform(-1, 6), 6)
    )


def _random_owner(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices(
            [TRACKED_ADDRESSES, UNTRACKED_ADDRESSES[:3], UNTRACKED_ADDRESSES, [None]],
            [8, 5, 6, 1],
        )[0]
    )


def _generate_transfers(rng: random.Random) -> list[dict]:
    rows = []
    for transfer_id in rng.sample(range(-50, 5000), 2000):
        fields = [
            _random_time(rng),
            _random_owner(rng),
            _random_owner(rng),
            _random_amount(rng),
            rng.choice(SYMBOLS),
        ]
        if rows and rng.random() < 0.25:
            previous = rows[-1]
            reversal_time = (
                previous["block_time"]
                + rng.choice([0, 4, 5, 5, 10, 60]) * MINUTE
                + rng.choice([0, 0, -1]) * TICK
            )
            fields = [
                reversal_time,
                previous["to_owner"],
                previous["from_owner"],
                previous["amount"],
                TOKEN,
            ]
        ingested_at = _random_arrival_time(rng, fields[0])
        while True:
            rows += [
                make_transfer(*fields, transfer_id=transfer_id, arrived=ingested_at)
            ] * rng.choice([1] * 9 + [3])
            if rng.random() > 0.15:
                break
            ingested_at += rng.choice([TICK, HOUR, 10 * DAY, 45 * DAY])
            corrected = [
                _random_time(rng),
                _random_owner(rng),
                _random_owner(rng),
                _random_amount(rng),
                rng.choice(SYMBOLS[-8:]),
            ]
            fields = [
                new if rng.random() < 0.2 else old
                for old, new in zip(fields, corrected)
            ]
    rng.shuffle(rows)
    return rows


def _balances(rng: random.Random) -> list[dict]:
    missing_days = {
        "2026-04-03",
        "2026-03-10",
        *(f"2026-02-{day}" for day in range(16, 23)),
    }
    null_balance_days = {"2026-03-31", "2026-02-05"}
    rows = []
    for account_id, address in enumerate(
        [*TRACKED_ADDRESSES, *UNTRACKED_ADDRESSES, "w0", "w1", None]
    ):
        balance = round(10 ** rng.uniform(2, 6.5), 6)
        for day_start in (FIRST_MONDAY + n * DAY for n in range(-2, 96)):
            day = day_start.date()
            if (
                str(day) in missing_days
                or rng.random() < 0.1
                or (address, str(day)) == ("Kk1", "2026-01-11")
            ):
                continue
            balance = balance if rng.random() < 0.8 else _random_amount(rng)
            reported_balance = None if str(day) in null_balance_days else balance
            ingested_at = _random_arrival_time(rng, day_start + DAY)
            row = make_snapshot(
                day,
                address,
                reported_balance,
                rng.choice(SYMBOLS),
                account_id=account_id,
                arrived=ingested_at,
            )
            rows += [row] * rng.choice([1] * 19 + [2])
            if rng.random() < 0.08:
                correction = rng.choice(
                    [
                        {"balance": reported_balance and 7.5},
                        {"token_symbol": "PEGE"},
                        {"address": "w2"},
                        {},
                    ]
                )
                rows.append(
                    row
                    | correction
                    | {"ingested_at": ingested_at + rng.choice([TICK, 40 * DAY])}
                )
    rng.shuffle(rows)
    return rows


def _generate_traces(rng: random.Random) -> list[dict]:
    rows = [make_call("2024-08-31 23:59:59.999999", HIGH_RATE, trace_id=-1)]
    for trace_id in range(260):
        time = _random_time(rng)
        ray = rng.choice([LOW_RATE, MID_RATE, HIGH_RATE, MID_RATE + 1, 10**27])
        invalid_overrides = [
            {"success": False},
            {"success": None},
            {"to_address": None},
            {"to_address": b"\x11" * 20},
            {"input": None},
            {"input": encode_call_data(ray)[: rng.choice([0, 3, 4, 40, 67])]},
            {"input": encode_call_data(ray, selector=b"\xde\xad\xbe\xef")},
            *(
                {
                    "input": encode_call_data(
                        rng.choice([0, 2**64, 2**256 - 1, rng.getrandbits(256)]), key
                    )
                }
                for key in (
                    b"SSR",
                    b"ssr ",
                    b"ssr\0x",
                    b"",
                    b"\xff",
                    b"ssr\n",
                    b"k" * 32,
                )
            ),
        ]
        row = make_call(
            time,
            encode_call_data(ray) + rng.choice([b"", b"tail"]),
            trace_id=trace_id,
            arrived=_random_arrival_time(rng, time),
        )
        is_rate_call = time > at("2026-01-28") and rng.random() < 0.35
        rows += [
            row if is_rate_call else row | rng.choice(invalid_overrides)
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_payments(rng: random.Random) -> list[dict]:
    rows = []
    for payment_id in rng.sample(range(1000), 400):
        monday = rng.choice(MONDAYS)
        row = make_payment(
            monday.date(),
            rng.choice(
                ["alpha"] * 6
                + ["beta", "beta", "gamma", "delta", "residual", "Alpha", "stranger"]
            ),
            rng.choice([0.1, 0.2, 150.35, 150.35, 150.35, -150.35, 0.0, None]),
            rng.choice(["p1", "p1", "P1", None]),
            payment_id=payment_id,
            paid_at=monday
            + rng.choice([-9, 8, 8, 14, 21, 60]) * DAY
            + rng.choice([0, -1]) * TICK,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows
