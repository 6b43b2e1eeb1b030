"""Payer-facing reports on rate history and partner payouts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, grouping_id, lit

from tallyhour.functions.money import round_columns_to_cents
from tallyhour.functions.utc import utc_date
from tallyhour.operators import payouts, rates, trends
from tallyhour.plans.accrual import Accrual, CurrentAccrual, MembershipAccrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "rate_history",
    "weekly_payouts",
    "current_payouts",
    "membership_payouts",
    "monthly_accrual_rollup",
    "week_over_week",
    "boost_change_attribution",
]


def rate_history(
    spark: SparkSession,
    source: Source,
    start_date: date | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the closing savings rate and its APY for each day on which the rate was set, oldest first.

    A day is included even if the rate was set to its previous value. ``start_date`` defaults to ``terms.start_date``.
    """
    terms = replace(terms, start_date=start_date or terms.start_date)
    return rates.build_daily_rate_history(
        rates.build_rate_boundaries(Inputs.of(spark, source).traces, terms)
    )


def weekly_payouts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute weekly payouts for each partner and the untracked residual over the latest completed weeks.

    Balances are sampled at the start of each hour and accrue simple interest at that hour's APY. ``boost``
    is the week's interest and ``bonus`` is an additional flat amount. Sorted by week, then payout, both descending.
    """
    return payouts.order_report(
        Accrual.at(spark, source, as_of, terms).report, "week_start", "total_boost"
    )


def current_payouts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's payout for last week and its accrual over this week's completed hours.

    The bonus is prorated hourly, and the latest snapshot is forward-filled for days not yet ingested.
    In Monday's first hour there are 0 current hours and the current amounts are null.
    """
    return payouts.order_report(
        CurrentAccrual.at(spark, source, as_of, terms).report, "past_week_total"
    )


def membership_payouts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute weekly payouts, accruing only for the hours in which each partner was a member.

    Balances outside the membership period count toward the residual, and the bonus is prorated.
    """
    owed = MembershipAccrual.at(spark, source, as_of, terms).owed
    return round_columns_to_cents(owed, *payouts.AMOUNT_COLUMNS)


def monthly_accrual_rollup(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Aggregate payouts by calendar month and partner, with subtotals for each and a grand total.

    Weeks are split at month boundaries and the bonus accrues hourly. ``grain`` is the aggregation level,
    and rolled-up dimensions are set to ``all``. Each row is rounded after summing unrounded hourly amounts.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    month = date_format(utc_date("hr"), "yyyy-MM").alias("month")
    monthly = payouts.prorate_bonus(
        payouts.rollup(accrual.accruals, month, "partner"), accrual.inputs.bonuses
    )
    grain = lit(["detail", "month", "partner", "total"])[grouping_id().cast("int")]
    totals = (
        monthly.cube("month", "partner")
        .agg(
            grain.alias("grain"),
            F.sum("boost").alias("boost"),
            F.sum("bonus").alias("bonus"),
        )
        .selectExpr(
            "grain",
            "coalesce(month, 'all') AS accrual_month",
            "coalesce(partner, 'all') AS partner",
            "boost",
            "bonus",
            "boost + bonus AS total_boost",
        )
    )
    return round_columns_to_cents(totals, "boost", "bonus", "total_boost")


def week_over_week(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute the week-over-week change in each partner's reported average balance and boost."""
    weekly = Accrual.at(spark, source, as_of, terms).rollup
    return trends.week_over_week(round_columns_to_cents(weekly, "avg_balance", "boost"))


def boost_change_attribution(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Decompose each week's change in boost into a balance effect and a rate effect."""
    accruals = Accrual.at(spark, source, as_of, terms).accruals
    effects = trends.decompose_boost_change(accruals, terms.hours_per_year)
    return round_columns_to_cents(effects, "balance_effect", "rate_effect")
