"""Read the ledger as plain Python values for brute-force reference implementations of the jobs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from tests.support.tables import TOKEN, read_rows


class Move(NamedTuple):
    partner: str
    address: str
    time: datetime
    delta: Decimal


def read_partners_by_address(folder: str) -> dict[str, str]:
    return {
        row["lookup_address"]: row["partner"] for row in read_rows(folder, "registry")
    }


def read_token_transfers(folder: str) -> list[dict]:
    return [
        row for row in read_rows(folder, "transfers") if row["token_symbol"] == TOKEN
    ]


def read_positive_transfers(folder: str) -> list[dict]:
    return [row for row in read_token_transfers(folder) if (row["amount"] or 0) > 0]


def read_deposits_and_withdrawals(folder: str) -> list[Move]:
    partners = read_partners_by_address(folder)
    moves = []
    for row in read_positive_transfers(folder):
        for owner, counterparty, sign in (
            (row["to_owner"], row["from_owner"], 1),
            (row["from_owner"], row["to_owner"], -1),
        ):
            if (
                owner in partners
                and counterparty is not None
                and counterparty not in partners
            ):
                moves.append(
                    Move(
                        partners[owner],
                        counterparty,
                        row["block_time"],
                        sign * Decimal(str(row["amount"])),
                    )
                )
    return moves
