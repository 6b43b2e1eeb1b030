"""Compute payouts from hourly balances and rates. No rounding is applied in this module."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_last, expr

from tallyhour.functions import ColumnOrName
from tallyhour.functions.money import coalesce_zero
from tallyhour.functions.utc import week_start_from_timestamp
from tallyhour.operators import broadcasts
from tallyhour.operators.calendars import CURRENT_WEEK, PAST_WEEK
from tallyhour.periods import HOURS_PER_WEEK

AMOUNT_COLUMNS = ("avg_balance", "boost", "bonus", "total_boost")

# Maps each amount column of the two-week report to its (window label, measure).
PIVOTED_AMOUNTS = {
    "past_week_avg_balance": (PAST_WEEK, "avg_balance"),
    "past_week_boost": (PAST_WEEK, "boost"),
    "past_week_bonus": (PAST_WEEK, "bonus"),
    "past_week_total": (PAST_WEEK, "total_boost"),
    "current_week_avg_balance": (CURRENT_WEEK, "avg_balance"),
    "current_week_boost_so_far": (CURRENT_WEEK, "boost"),
    "current_week_bonus_so_far": (CURRENT_WEEK, "bonus"),
    "current_week_total_so_far": (CURRENT_WEEK, "total_boost"),
}


def hourly_accrual(
    balances: DataFrame, hourly_rates: DataFrame, hours_per_year: int
) -> DataFrame:
    """Add the hourly rate and ``boost_hour``: one hour of simple interest, null if the balance or rate is null."""
    interest = col("balance") * col("ssr_apy") / hours_per_year
    return balances.join(hourly_rates, "hr").withColumn("boost_hour", interest)


def rollup(accruals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate accruals into ``*keys, hours_counted, avg_balance, boost``.

    Null values are ignored in the amounts, but their hours are still included in ``hours_counted``.
    """
    return accruals.groupBy(*keys).agg(
        count("*").alias("hours_counted"),
        avg("balance").alias("avg_balance"),
        F.sum("boost_hour").alias("boost"),
    )


def weekly_rollup(accruals: DataFrame) -> DataFrame:
    """Aggregate accruals by ``week_start`` and ``partner``."""
    return rollup(
        accruals, week_start_from_timestamp("hr").alias("week_start"), "partner"
    )


def period_rollup(accruals: DataFrame) -> DataFrame:
    """Aggregate accruals by ``partner`` and ``window_label``."""
    return rollup(accruals, "partner", "window_label")


def _with_bonus(
    period_totals: DataFrame, bonuses: DataFrame, bonus: Column
) -> DataFrame:
    joined = period_totals.join(
        broadcasts.broadcast_if_small(bonuses), "partner", "left"
    )
    return joined.select(
        *period_totals.columns,
        bonus.alias("bonus"),
        (col("boost") + bonus).alias("total_boost"),
    )


def flat_bonus(weekly_totals: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Add the partner's full weekly ``bonus`` (default 0) and ``total_boost`` (null if ``boost`` is null)."""
    return _with_bonus(weekly_totals, bonuses, coalesce_zero("weekly_bonus"))


def prorate_bonus(period_totals: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Add the same columns as ``flat_bonus``, prorating the bonus by ``hours_counted``."""
    return _with_bonus(
        period_totals,
        bonuses,
        coalesce_zero("weekly_bonus") * col("hours_counted") / HOURS_PER_WEEK,
    )


def pivot_periods(period_totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot to one row per ``keys`` and partner, with columns for the past and current week.

    A missing window has null amounts and 0 hours.
    """

    def pivot_measure(window_label: str, measure: str) -> Column:
        return expr(f"max({measure}) FILTER (WHERE window_label = '{window_label}')")

    return period_totals.groupBy(*keys, "partner").agg(
        *(
            pivot_measure(window_label, measure).alias(name)
            for name, (window_label, measure) in PIVOTED_AMOUNTS.items()
        ),
        coalesce_zero(pivot_measure(CURRENT_WEEK, "hours_counted")).alias(
            "current_week_hours"
        ),
    )


def order_report(report: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys`` descending with nulls last, breaking ties by partner name for a deterministic order."""
    return report.orderBy(*(desc_nulls_last(key) for key in keys), "partner")
