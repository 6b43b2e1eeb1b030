"""Jobs that expose each intermediate stage of the payout pipeline, for debugging incorrect results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhour.functions.money import cast_decimals_to_double
from tallyhour.operators import flows, ledger, payouts, rates, supply
from tallyhour.plans.accrual import Accrual, CurrentAccrual, MembershipAccrual
from tallyhour.sources import scans
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "scan_traces",
    "filter_calls",
    "decode_calls",
    "annualize_rates",
    "last_change_per_day",
    "asof_rates",
    "scan_transfers",
    "signed_flows",
    "attribute_transfers",
    "scan_balances",
    "opening_balances",
    "ledger_events",
    "running_balance",
    "active_partner_balances",
    "tracked_total",
    "latest_supply",
    "hourly_supply",
    "hourly_supply_with_fallback",
    "residual_balance",
    "all_balances",
    "hourly_accrual",
    "weekly_rollup",
    "flat_bonus",
    "period_rollup",
    "prorate_bonus",
    "pivot_periods",
    "order_report",
]


def scan_traces(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the traces in the date range searched for rate calls."""
    return scans.scan_traces(Inputs.of(spark, source).traces, terms.start_date)


def filter_calls(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the raw calls that set the savings rate."""
    return rates.filter_calls(
        scan_traces(spark, source, terms), terms.vault, terms.selector, terms.rate_key
    )


def decode_calls(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each rate call with its decoded per-second growth factor."""
    return rates.decode_rate_calls(Inputs.of(spark, source).traces, terms)


def annualize_rates(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each rate call with its APY, including calls superseded on the same day."""
    return rates.annualize_rates(
        decode_calls(spark, source, terms), terms.ray_scale, terms.seconds_per_year
    )


def last_change_per_day(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the timestamp and value of each day's last rate call."""
    last_daily_calls = rates.last_change_per_day(decode_calls(spark, source, terms))
    return last_daily_calls.select("block_date", "block_time", "rate_per_second_ray")


def asof_rates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the rate boundary in effect at each hour of the previous week and the week to date."""
    return CurrentAccrual.at(spark, source, as_of, terms).rates


def scan_transfers(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the transfers read by the weekly report."""
    return Accrual.at(spark, source, as_of, terms).transfers


def signed_flows(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the weekly report's transfers as signed balance changes for the sender and recipient."""
    return flows.signed_flows(scan_transfers(spark, source, as_of, terms))


def attribute_transfers(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the weekly report's transfers as signed balance changes for each partner involved."""
    return Accrual.at(spark, source, as_of, terms).partner_flows()


def scan_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the snapshots read by the weekly report, starting the day before its first week."""
    return Accrual.at(spark, source, as_of, terms).snapshots


def opening_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's opening balance for the first week of the weekly report."""
    return cast_decimals_to_double(Accrual.at(spark, source, as_of, terms).opening)


def ledger_events(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's ledger events: opening balance (kind 0), transfers (1) and hourly sample points (2)."""
    accrual = Accrual.at(spark, source, as_of, terms)
    return cast_decimals_to_double(
        ledger.ledger_events(accrual.opening, accrual.partner_flows(), accrual.grid)
    )


def running_balance(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's running balance after every ledger event, including hourly sample points."""
    accrual = Accrual.at(spark, source, as_of, terms)
    events = ledger.ledger_events(
        accrual.opening, accrual.partner_flows(), accrual.grid
    )
    return cast_decimals_to_double(ledger.running_balance(events))


def active_partner_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's hourly balances while its membership is active."""
    return cast_decimals_to_double(
        MembershipAccrual.at(spark, source, as_of, terms).partner_hourly
    )


def tracked_total(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the total balance across all partners at the start of each hour."""
    return cast_decimals_to_double(
        supply.tracked_total(Accrual.at(spark, source, as_of, terms).partner_hourly)
    )


def latest_supply(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the latest daily supply, which the current report uses as a fallback."""
    return cast_decimals_to_double(
        supply.latest_supply(
            CurrentAccrual.at(spark, source, as_of, terms).daily_supply
        )
    )


def hourly_supply(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the weekly report's hourly supply, which is null on days without snapshots."""
    return cast_decimals_to_double(
        Accrual.at(spark, source, as_of, terms).hourly_supply
    )


def hourly_supply_with_fallback(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the current report's hourly supply, filling gaps with the latest daily supply."""
    return cast_decimals_to_double(
        CurrentAccrual.at(spark, source, as_of, terms).hourly_supply
    )


def residual_balance(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the hourly residual balance on which interest accrues."""
    accrual = Accrual.at(spark, source, as_of, terms)
    return cast_decimals_to_double(
        supply.residual_balance(
            accrual.partner_hourly, accrual.hourly_supply, terms.residual_label
        )
    )


def all_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the hourly interest-bearing balances of all partners and the residual."""
    return cast_decimals_to_double(Accrual.at(spark, source, as_of, terms).balances)


def hourly_accrual(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the interest per partner and hour for the previous week and the week to date."""
    accruals = CurrentAccrual.at(spark, source, as_of, terms).accruals
    return cast_decimals_to_double(
        accruals.select(
            "partner", "hr", "window_label", "balance", "ssr_apy", "boost_hour"
        )
    )


def weekly_rollup(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the unrounded mean balance and interest per partner and week."""
    return cast_decimals_to_double(Accrual.at(spark, source, as_of, terms).rollup)


def flat_bonus(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the unrounded weekly rollup with the flat bonus added."""
    return cast_decimals_to_double(Accrual.at(spark, source, as_of, terms).owed)


def period_rollup(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's unrounded mean balance and interest for the previous week and the week to date."""
    return cast_decimals_to_double(
        CurrentAccrual.at(spark, source, as_of, terms).rollup
    )


def prorate_bonus(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the unrounded rollup for the previous and current weeks, with the bonus prorated by hour."""
    return cast_decimals_to_double(CurrentAccrual.at(spark, source, as_of, terms).owed)


def pivot_periods(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the unrounded results for the previous and current weeks, pivoted to one row per partner."""
    return cast_decimals_to_double(
        payouts.pivot_periods(CurrentAccrual.at(spark, source, as_of, terms).owed)
    )


def order_report(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the weekly payouts ranked by descending amount across all weeks."""
    return payouts.order_report(
        Accrual.at(spark, source, as_of, terms).report, "total_boost", "week_start"
    )
