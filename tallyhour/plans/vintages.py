"""Variants of the payout calculation that exclude duplicate or late-arriving records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from tallyhour.functions.utc import (
    explode_weeks,
    midnight,
    shift_timestamp,
    week_start_from_date,
    week_start_from_timestamp,
)
from tallyhour.operators import deliveries, flows, ledger, rates, supply
from tallyhour.periods import HOUR
from tallyhour.plans.accrual import Accrual
from tallyhour.sources.inputs import Inputs
from tallyhour.sources.scratch import materialize

# Delay between the end of a week and its first payout report.
REPORTING_DELAY = 6 * HOUR


def _mask_untracked_addresses(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return (
        flows.nullify_untracked_addresses(
            inputs.transfers, inputs.registry, "from_owner", "to_owner"
        ),
        flows.nullify_untracked_addresses(inputs.balances, inputs.registry, "address"),
    )


def deduplicate_inputs(inputs: Inputs) -> Inputs:
    """Return partner payout inputs with only the latest record for each transfer and snapshot.

    Untracked addresses are set to null.
    """
    transfers, balances = _mask_untracked_addresses(inputs)
    latest = {
        "transfers": deliveries.get_latest_transfers(transfers),
        "balances": deliveries.get_latest_snapshots(balances),
    }
    return inputs.replace(**latest)


def with_redeliveries_reversed(inputs: Inputs) -> Inputs:
    """Return the inputs as changelogs whose totals match ``deduplicate_inputs`` as of any ingestion time.

    Corrections take effect when they are ingested, and unchanged redeliveries have no net effect.
    """
    transfers, balances = _mask_untracked_addresses(inputs)
    return inputs.replace(
        transfers=deliveries.to_changelog(transfers, deliveries.TRANSFER_KEY, "amount"),
        balances=deliveries.to_changelog(balances, deliveries.SNAPSHOT_KEY, "balance"),
    )


class Vintages:
    """Transfers, balances and traces, each read once and pre-aggregated by ``vintage``.

    A row's vintage is the first week whose report ran after the row was ingested. The row is visible
    to that report and all later ones.
    """

    def __init__(self, accrual: Accrual, reporting_delay: timedelta = REPORTING_DELAY):
        self._accrual = accrual
        inputs, period = accrual.inputs, accrual.period
        arrival_week = week_start_from_timestamp(
            shift_timestamp("ingested_at", -reporting_delay)
        )
        vintage_columns = {"vintage": greatest(arrival_week, lit(period.first_day))}

        address_flows = flows.build_flows_from_snapshot(
            accrual.snapshots, accrual.transfers, period.first_day, ["ingested_at"]
        )
        partner_flows = flows.filter_tracked(address_flows, inputs.registry)
        rate_calls = rates.decode_rate_calls(inputs.traces, accrual.terms)
        self._hourly = materialize(
            ledger.hourly_flows(
                partner_flows.withColumns(vintage_columns), ["partner", "vintage"]
            )
        )
        self._supply = materialize(
            supply.daily_supply(
                accrual.snapshots.withColumns(vintage_columns), ["vintage"]
            )
        )
        self._calls = materialize(
            rates.last_change_per_day(
                rate_calls.withColumns(vintage_columns), keys=["vintage"]
            )
        )

    def final(self) -> Accrual:
        """Return the accrual over all rows, including late-arriving data."""
        opening_flows = self._hourly.filter(col("hr") == self._accrual.period.start)
        subsequent_flows = self._hourly.filter(col("hr") > self._accrual.period.start)
        return self._with(
            opening=opening_flows.selectExpr(
                "partner", "hr AS opened_at", "delta AS anchor_balance"
            ),
            hourly_flows=subsequent_flows,
            daily_supply=_sum_supply_by_day(self._supply),
            boundaries=rates.build_rate_steps(
                rates.last_change_per_day(self._calls), self._accrual.terms
            ),
        )

    def first_reported(self) -> Accrual:
        """Return the point-in-time accrual, using only the rows ingested before each week's first report."""
        accrual = self._accrual
        last_week = lit(accrual.period.last_week)
        event_week = week_start_from_timestamp("hr")

        # Of the flows visible at report time, earlier weeks sum to the opening balance and the week's own update it.
        opening_balances = (
            self._hourly.withColumn(
                "week",
                explode_weeks(greatest("vintage", date_add(event_week, 7)), last_week),
            )
            .groupBy("partner", midnight("week").alias("opened_at"))
            .agg(F.sum("delta").alias("anchor_balance"))
        )
        on_time_flows = self._hourly.filter(col("vintage") <= event_week)

        visible_calls = self._calls.withColumn(
            "for_week", explode_weeks("vintage", last_week)
        )
        last_daily_calls = rates.last_change_per_day(visible_calls, keys=["for_week"])
        rate_steps = rates.build_rate_steps(
            last_daily_calls, accrual.terms, ["for_week"]
        )
        return self._with(
            hourly_flows=on_time_flows,
            partner_hourly=ledger.hourly_balances(
                opening_balances, on_time_flows, accrual.grid, restart_weekly=True
            ),
            daily_supply=_sum_supply_by_day(
                self._supply.filter(col("vintage") <= week_start_from_date("day"))
            ),
            rates=rates.asof_rates_by_week(accrual.calendar, rate_steps),
        )

    def _with(self, **stages: DataFrame) -> Accrual:
        return Accrual(
            self._accrual.inputs, self._accrual.period, self._accrual.terms, **stages
        )


def _sum_supply_by_day(supply_by_vintage: DataFrame) -> DataFrame:
    return supply_by_vintage.groupBy("day").agg(
        F.sum("total_supply").alias("total_supply")
    )
