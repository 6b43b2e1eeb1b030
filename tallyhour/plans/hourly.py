"""Hourly time series for auditing the payout calculation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhour.functions.money import coalesce_zero, cast_decimals_to_double
from tallyhour.functions.utc import week_start_from_timestamp
from tallyhour.operators import ledger, supply
from tallyhour.operators.running import cumulative_window
from tallyhour.periods import completed_weeks, weeks_to_date
from tallyhour.plans.accrual import Accrual, get_snapshots_to_date
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "hourly_rates",
    "hourly_balances",
    "hourly_residual",
    "hourly_accruals",
    "time_weighted_balances",
]


def hourly_rates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the APY in effect, and its effective time, for each completed hour that the reports cover."""
    accrual = Accrual(
        Inputs.of(spark, source), weeks_to_date(as_of, terms.weeks), terms
    )
    return accrual.rates.select("hr", "effective_time", "ssr_apy")


def hourly_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each partner's balance at every hour start from a single opening snapshot and the ledger.

    A transfer exactly on the hour is included in that hour; one a microsecond later is included from the next.
    """
    return cast_decimals_to_double(
        Accrual.at(spark, source, as_of, terms).partner_hourly
    )


def hourly_residual(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute the untracked supply at every hour start, with and without a fallback for missing snapshots.

    On a day without a snapshot, ``residual`` is null, as in the weekly report. ``fallback_residual`` uses
    the latest day's supply, as in the current report.
    """
    inputs = Inputs.of(spark, source)
    period = completed_weeks(as_of, terms.weeks)
    accrual = Accrual(
        inputs,
        period,
        terms,
        snapshots=get_snapshots_to_date(inputs, period, terms, as_of),
    )
    latest_supply = supply.latest_supply(accrual.daily_supply).select("supply").scalar()
    residuals = accrual.hourly_supply.join(
        supply.tracked_total(accrual.partner_hourly), "hr", "left"
    ).select(
        "hr",
        "total_supply",
        coalesce_zero("tracked_total").alias("tracked_total"),
        supply.untracked_supply("total_supply", "tracked_total").alias("residual"),
        supply.untracked_supply(
            coalesce("total_supply", latest_supply), "tracked_total"
        ).alias("fallback_residual"),
    )
    return cast_decimals_to_double(residuals)


def hourly_accruals(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the payout audit trail: balance, rate, interest and week-to-date interest per partner and hour."""
    accruals = Accrual.at(spark, source, as_of, terms).accruals
    week_to_date = F.sum("boost_hour").over(
        cumulative_window(["partner", week_start_from_timestamp("hr")], "hr")
    )
    audit_trail = accruals.select("partner", "hr", "balance", "ssr_apy", "boost_hour")
    return cast_decimals_to_double(audit_trail.withColumn("week_to_date", week_to_date))


def time_weighted_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's hourly time-weighted average balance alongside the hour-start sample that payouts use."""
    accrual = Accrual.at(spark, source, as_of, terms).keeping("hourly_flows")
    return cast_decimals_to_double(
        ledger.time_weighted_balances(accrual.partner_hourly, accrual.hourly_flows)
    )
