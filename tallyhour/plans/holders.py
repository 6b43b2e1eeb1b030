"""Supply distribution and hypothetical earnings for all token holders, tracked or untracked."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, expr

from tallyhour.functions.money import (
    exact_decimal_sum,
    round_columns_to_cents,
    cast_decimals_to_double,
)
from tallyhour.functions.utc import week_start_from_date
from tallyhour.operators import (
    broadcasts,
    flows,
    interest,
    positions,
    ranking,
    rates,
    supply,
)
from tallyhour.periods import completed_weeks, period_covering_days
from tallyhour.plans.accrual import Accrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_balances
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "daily_supply",
    "residual_top_holders",
    "holder_concentration",
    "daily_holder_accrual",
    "holder_weekly_boost",
    "holder_compounded_yield",
]


def daily_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Return the supply and the number of holders with a positive balance per token and snapshot day."""
    snapshots = Inputs.of(spark, source).balances.filter("token_symbol IS NOT NULL")
    latest_day = F.max("day").over(Window.partitionBy("token_symbol"))
    return (
        supply.daily_supply(snapshots, ["token_symbol", "address"])
        .groupBy("day", "token_symbol")
        .agg(
            F.sum("total_supply").cast("double").alias("total_supply"),
            count_if(expr("address IS NOT NULL AND total_supply > 0")).alias(
                "n_holders"
            ),
        )
        .withColumn("is_latest", col("day") == latest_day)
    )


def residual_top_holders(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    top: int = 20,
) -> DataFrame:
    """Return the ``top`` largest untracked holders per week, as candidates for the registry.

    ``avg_balance`` is averaged over the days on which any holder has a snapshot, and ``share`` is
    relative to all untracked holders with a positive average.
    """
    inputs = Inputs.of(spark, source)
    period = completed_weeks(as_of, terms.weeks)
    snapshots = (
        scan_balances(inputs.balances, terms.token, period.first_day, period.end_day)
        .filter("balance IS NOT NULL")
        .withColumn("week_start", week_start_from_date("day"))
    )
    weights = (
        flows.filter_untracked(snapshots, inputs.registry)
        .groupBy("week_start", "address")
        .agg(exact_decimal_sum("balance").alias("weight"))
        .filter("weight > 0")
    )
    weekly_totals = weights.groupBy("week_start").agg(F.sum("weight").alias("total"))
    day_counts = snapshots.groupBy("week_start").agg(
        count_distinct("day").alias("n_days")
    )
    return (
        ranking.top_n_per_group(
            weights, ["week_start"], [desc("weight"), "address"], top, "holder_rank"
        )
        .join(weekly_totals.join(day_counts, "week_start"), "week_start")
        .selectExpr(
            "week_start",
            "holder_rank",
            "address",
            "double(weight) / n_days AS avg_balance",
            "double(weight) / double(total) AS share",
        )
    )


def holder_concentration(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute daily concentration metrics for the untracked supply.

    The metrics are the Gini coefficient, the share of the ten largest holders, and the minimum number
    of holders that together hold more than half (the Nakamoto coefficient).
    """
    inputs = Inputs.of(spark, source)
    snapshots = flows.filter_untracked(
        scan_balances(inputs.balances, terms.token), inputs.registry
    )
    metrics = ranking.compute_concentration_metrics(
        supply.aggregate_daily_holdings(snapshots).filter("balance > 0"), top=10
    )
    return cast_decimals_to_double(
        metrics.withColumnRenamed("top_share", "top_ten_share")
    )


def daily_holder_accrual(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute daily interest on each holder's snapshot balance at that day's closing rate."""
    inputs = Inputs.of(spark, source)
    first_day, last_day = inputs.balances.agg(F.min("day"), F.max("day")).first()
    period = period_covering_days(
        first_day or terms.ledger_start, last_day or terms.ledger_start
    )
    closing_rates = rates.get_closing_rates(
        rates.build_rate_boundaries(inputs.traces, terms), period
    )
    holdings = cast_decimals_to_double(
        supply.aggregate_daily_holdings(scan_balances(inputs.balances, terms.token))
    )
    return holdings.join(
        broadcasts.broadcast_hourly(closing_rates, period), "day"
    ).withColumn("accrual", col("balance") * col("ssr_apy") / terms.days_per_year)


def holder_weekly_boost(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Apply the partner payout method to every address, for each week in which it has a balance."""
    accrual = Accrual.at(spark, source, as_of, terms)
    intervals = positions.compute_balance_intervals(
        accrual.holder_flows, ["address"], accrual.period
    )
    return positions.compute_weekly_boost(
        intervals, ["address"], accrual.rates, accrual.period, terms.hours_per_year
    )


def holder_compounded_yield(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute what each address would earn over the reported weeks with per-second compounding.

    ``principal`` is the closing balance excluding interest, and ``savings_yield`` is the interest.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    yields = interest.compute_compounded_yield(
        accrual.holder_flows, accrual.boundaries, accrual.period, terms
    )
    return round_columns_to_cents(yields, "principal", "savings_yield")
