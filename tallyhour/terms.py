"""Payout programme configuration: the eligible token and the source of its savings rate."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Terms:
    """Programme parameters that are constant across runs.

    Attributes:
        token: Symbol of the eligible token. It is matched exactly to exclude deposit shares
            and look-alike symbols.
        vault: Address of the contract that stores the savings rate.
        selector: Four-byte function selector of the contract's parameter setter.
        rate_key: Name of the savings rate parameter.
        start_date: First date from which rate-setting calls are included.
        ray_scale: Fixed-point scale of the rate, which is a per-second growth factor.
        days_per_year: Day-count basis for interest, also used in leap years.
        weeks: Number of completed weeks that the weekly reports cover.
        residual_label: Partner name under which untracked supply is reported.
        ledger_start: First date that the transfer ledger covers.
    """

    token: str = "PEGD"
    vault: bytes = bytes.fromhex("5a" * 20)
    selector: bytes = bytes.fromhex("29ae8114")
    rate_key: str = "ssr"
    start_date: date = date(2024, 9, 1)
    ray_scale: float = 1e27
    days_per_year: int = 365
    weeks: int = 12
    residual_label: str = "residual"
    ledger_start: date = date(2026, 1, 5)

    def __post_init__(self) -> None:
        if len(self.selector) != 4:
            raise ValueError("selector must be four bytes long")
        if not self.rate_key.isascii() or len(self.rate_key) > 32:
            raise ValueError("rate_key must be at most 32 ASCII characters")
        if self.weeks < 1:
            raise ValueError("weeks must be at least 1")

    @property
    def hours_per_year(self) -> int:
        return self.days_per_year * 24

    @property
    def seconds_per_year(self) -> int:
        return self.hours_per_year * 3600


DEFAULT_TERMS = Terms()

# Jobs never read the wall clock, so that every run is reproducible. They use this as-of timestamp when
# the caller does not provide one; the CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2026, 4, 8, 15, 30, tzinfo=UTC)
