"""The payout calculation, defined as a pipeline of named stages shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhour.functions.money import round_columns_to_cents
from tallyhour.functions.utc import hour_ceiling, week_start_from_timestamp
from tallyhour.operators import (
    broadcasts,
    calendars,
    flows,
    ledger,
    payouts,
    rates,
    supply,
)
from tallyhour.periods import DAY, Period, completed_weeks, to_utc, weeks_to_date
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_balances, scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.terms import Terms


class Accrual:
    """The weekly report pipeline for one period, with a single opening snapshot and no fallback for missing supply.

    Each stage is a lazy DataFrame. Only ``boundaries``, ``opening``, ``hourly_flows`` and
    ``daily_supply`` scan a large table, and each reduces it before its first shuffle. All
    downstream stages have at most one row per partner and hour.

    A stage can be overridden, to share it between jobs or to run a what-if scenario::

        Accrual(inputs, period, terms, boundaries=proposed_rates).report
    """

    def __init__(
        self, inputs: Inputs, period: Period, terms: Terms, **stage_overrides: DataFrame
    ):
        self.inputs = inputs
        self.period = period
        self.terms = terms
        for name, df in stage_overrides.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise TypeError(f"{name} is not a stage of {type(self).__name__}")
            setattr(self, name, df)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source: Source,
        as_of: datetime,
        terms: Terms,
        **stage_overrides: DataFrame,
    ) -> Self:
        """Build the pipeline for the reporting period that applies at ``as_of``."""
        return cls(
            Inputs.of(spark, source),
            completed_weeks(as_of, terms.weeks),
            terms,
            **stage_overrides,
        )

    def keeping(self, *stage_names: str) -> Self:
        """Materialize the named stages so they can be reused without rescanning the sources."""
        for name in stage_names:
            setattr(self, name, materialize(getattr(self, name)))
        return self

    def partner_flows(self, keep_columns: Sequence[str] = ("block_time",)) -> DataFrame:
        """Return one row per signed partner transfer in the period."""
        return flows.attribute_transfers(
            self.transfers, self.inputs.registry, keep_columns
        )

    def accrue(self, balances: DataFrame) -> DataFrame:
        """Add the rate and accrued interest to hourly balances within the period."""
        hourly_rates = broadcasts.broadcast_hourly(self.rates, self.period)
        return payouts.hourly_accrual(balances, hourly_rates, self.terms.hours_per_year)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendars.hour_calendar(self.inputs.spark, self.period)

    @cached_property
    def grid(self) -> DataFrame:
        return calendars.partner_hour_grid(self.inputs.registry, self.period)

    @cached_property
    def boundaries(self) -> DataFrame:
        return rates.build_rate_boundaries(self.inputs.traces, self.terms)

    @cached_property
    def rates(self) -> DataFrame:
        return rates.asof_rates(self.calendar, self.boundaries, self.period)

    @cached_property
    def transfers(self) -> DataFrame:
        return scan_transfers(
            self.inputs.transfers,
            self.terms.token,
            self.period.first_day,
            self.period.end_day,
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        return scan_balances(
            self.inputs.balances,
            self.terms.token,
            self.period.anchor_day,
            self.period.end_day,
        )

    @cached_property
    def holder_flows(self) -> DataFrame:
        """Signed flows for every address, tracked or not, starting from its opening snapshot."""
        return flows.build_flows_from_snapshot(
            self.snapshots, self.transfers, self.period.first_day
        )

    @cached_property
    def opening(self) -> DataFrame:
        return ledger.opening_balances(
            self.inputs.registry, self.snapshots, [self.period.first_day]
        )

    @cached_property
    def hourly_flows(self) -> DataFrame:
        return ledger.hourly_flows(self.partner_flows())

    @cached_property
    def partner_hourly(self) -> DataFrame:
        return ledger.hourly_balances(self.opening, self.hourly_flows, self.grid)

    @cached_property
    def daily_supply(self) -> DataFrame:
        return supply.daily_supply(self.snapshots)

    @cached_property
    def hourly_supply(self) -> DataFrame:
        return supply.hourly_supply(
            self.calendar, broadcasts.broadcast_hourly(self.daily_supply, self.period)
        )

    @cached_property
    def balances(self) -> DataFrame:
        return supply.all_balances(
            self.partner_hourly, self.hourly_supply, self.terms.residual_label
        )

    @cached_property
    def accruals(self) -> DataFrame:
        return self.accrue(self.balances)

    @cached_property
    def rollup(self) -> DataFrame:
        return payouts.weekly_rollup(self.accruals)

    @cached_property
    def owed(self) -> DataFrame:
        return payouts.flat_bonus(self.rollup, self.inputs.bonuses)

    @cached_property
    def report(self) -> DataFrame:
        """Amounts owed, rounded to cents. Row order is not guaranteed."""
        return round_columns_to_cents(
            self.owed.select("week_start", "partner", *payouts.AMOUNT_COLUMNS),
            *payouts.AMOUNT_COLUMNS,
        )


class CurrentAccrual(Accrual):
    """Accrual for last week and the week to date. Supply gaps use the latest supply, and the bonus is pro-rated."""

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source: Source,
        as_of: datetime,
        terms: Terms,
        **stage_overrides: DataFrame,
    ) -> Self:
        return cls(
            Inputs.of(spark, source), weeks_to_date(as_of, 1), terms, **stage_overrides
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return calendars.week_to_date_calendar(self.inputs.spark, self.period.end)

    @cached_property
    def snapshots(self) -> DataFrame:
        return get_snapshots_to_date(
            self.inputs, self.period, self.terms, as_of=self.period.end
        )

    @cached_property
    def hourly_supply(self) -> DataFrame:
        return supply.hourly_supply_with_fallback(self.calendar, self.daily_supply)

    @cached_property
    def rollup(self) -> DataFrame:
        return payouts.period_rollup(self.accruals)

    @cached_property
    def owed(self) -> DataFrame:
        return payouts.prorate_bonus(self.rollup, self.inputs.bonuses)

    @cached_property
    def report(self) -> DataFrame:
        return round_columns_to_cents(
            payouts.pivot_periods(self.owed), *payouts.PIVOTED_AMOUNTS
        )


class WeekByWeekAccrual(Accrual):
    """Accrual that starts each week from its own snapshot, so a missing transfer affects only that week."""

    @cached_property
    def opening(self) -> DataFrame:
        return ledger.opening_balances(
            self.inputs.registry, self.snapshots, self.period.week_starts
        )

    @cached_property
    def hourly_flows(self) -> DataFrame:
        # Transfers after a week's last hourly sample are already included in the next week's opening snapshot.
        is_sampled_in_same_week = week_start_from_timestamp(
            "block_time"
        ) == week_start_from_timestamp(hour_ceiling("block_time"))
        return ledger.hourly_flows(self.partner_flows().filter(is_sampled_in_same_week))

    @cached_property
    def partner_hourly(self) -> DataFrame:
        return ledger.hourly_balances(
            self.opening, self.hourly_flows, self.grid, restart_weekly=True
        )


class RunningAccrual(WeekByWeekAccrual):
    """Accrual that forward-fills from the latest available snapshots when newer ones have not arrived yet."""

    @cached_property
    def opening(self) -> DataFrame:
        inputs = self.inputs
        token = self.terms.token
        end = self.period.last_week
        history = scan_balances(inputs.balances, token, end=end), scan_transfers(
            inputs.transfers, token, end=end
        )
        return ledger.forward_fill_opening_balances(
            inputs.registry, *history, self.period.week_starts
        )

    @cached_property
    def hourly_supply(self) -> DataFrame:
        return supply.forward_fill_hourly_supply(self.calendar, self.daily_supply)


class MembershipAccrual(Accrual):
    """Accrual in which a partner earns only while a member. At other times its balance counts as residual."""

    @cached_property
    def partner_hourly(self) -> DataFrame:
        hourly_balances = ledger.hourly_balances(
            self.opening, self.hourly_flows, self.grid
        )
        return ledger.active_partner_balances(hourly_balances, self.inputs.memberships)

    @cached_property
    def owed(self) -> DataFrame:
        return payouts.prorate_bonus(self.rollup, self.inputs.bonuses)


def get_snapshots_to_date(
    inputs: Inputs, period: Period, terms: Terms, as_of: datetime
) -> DataFrame:
    """Return snapshots from the period's anchor day through the ``as_of`` date, so replays never read later ones."""
    return scan_balances(
        inputs.balances, terms.token, period.anchor_day, to_utc(as_of).date() + DAY
    )
