"""Measure how the methodology affects payouts: hourly sampling and use of source rows as delivered."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_distinct, lit

from tallyhour.functions.money import (
    cents_difference,
    cents_percent,
    exact_decimal_sum,
    coalesce_zero,
    round_cents,
)
from tallyhour.functions.utc import week_start_from_date, week_start_from_timestamp
from tallyhour.operators import calendars, flows, interest, ledger, rates
from tallyhour.operators.payments import PAYOUT_KEY
from tallyhour.plans.accrual import Accrual
from tallyhour.plans.vintages import REPORTING_DELAY, Vintages, deduplicate_inputs
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "sampling_error",
    "continuous_accrual",
    "snapshot_only_boost",
    "redelivery_impact",
    "payout_restatements",
]


def sampling_error(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compare each partner's weekly boost from hour-start samples with its boost from time-weighted balances."""
    accrual = Accrual.at(spark, source, as_of, terms).keeping("hourly_flows")
    hourly_balances = ledger.time_weighted_balances(
        accrual.partner_hourly, accrual.hourly_flows
    )
    weighted_hourly_boost = (
        col("weighted_balance") * col("ssr_apy") / terms.hours_per_year
    )
    error = cents_difference("sampled_boost", "weighted_boost")
    return (
        accrual.accrue(hourly_balances.withColumnRenamed("sampled_balance", "balance"))
        .groupBy(week_start_from_timestamp("hr").alias("week_start"), "partner")
        .agg(
            round_cents(F.sum("boost_hour")).alias("sampled_boost"),
            round_cents(F.sum(weighted_hourly_boost)).alias("weighted_boost"),
        )
        .withColumns(
            {"boost_error": error, "error_pct": cents_percent(error, "weighted_boost")}
        )
    )


def continuous_accrual(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each partner's weekly boost with transfers and rate calls applied at their exact timestamps."""
    accrual = Accrual.at(spark, source, as_of, terms)
    rate_calls = materialize(rates.decode_rate_calls(accrual.inputs.traces, terms))
    tracked_flows = flows.filter_tracked(accrual.holder_flows, accrual.inputs.registry)
    hourly = interest.compute_continuous_hourly_interest(
        tracked_flows, accrual.grid, rate_calls, accrual.period, terms
    )
    by_partner_week = hourly.groupBy(
        week_start_from_timestamp("hr").alias("week_start"), "partner"
    )
    return by_partner_week.agg(round_cents(F.sum("boost_hour")).alias("boost"))


def snapshot_only_boost(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Estimate weekly boost from snapshots, as a cross-check independent of the transfer ledger.

    The estimate is seven days of interest on the mean daily snapshot balance at the mean APY. Balances are
    averaged over the ``n_days`` with a snapshot for any holder; a partner without one that day counts as 0.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    registry = accrual.inputs.registry
    period = accrual.period
    label = lit(terms.residual_label)
    snapshots = accrual.snapshots.filter(
        (col("day") >= period.first_day) & col("balance").isNotNull()
    )
    daily_balances = materialize(
        flows.with_partner(snapshots, registry)
        .groupBy(
            week_start_from_date("day").alias("week_start"),
            "day",
            coalesce("partner", label).alias("partner"),
        )
        .agg(exact_decimal_sum("balance").alias("balance"))
    )
    balance_sums = daily_balances.groupBy(PAYOUT_KEY).agg(
        F.sum("balance").cast("double").alias("held")
    )
    day_counts = daily_balances.groupBy("week_start").agg(
        count_distinct("day").alias("n_days")
    )
    weekly_apy = accrual.rates.groupBy(
        week_start_from_timestamp("hr").alias("week_start")
    ).agg(avg("ssr_apy").alias("apy"))
    partners_with_residual = registry.select("partner").union(
        spark.range(1).select(label)
    )
    avg_balance = coalesce_zero("held") / col("n_days")
    return (
        calendars.partner_week_grid(partners_with_residual, period)
        .join(weekly_apy.join(day_counts, "week_start", "left"), "week_start")
        .join(balance_sums, PAYOUT_KEY, "left")
        .select(
            *PAYOUT_KEY,
            coalesce_zero("n_days").alias("n_days"),
            avg_balance.alias("avg_balance"),
            (avg_balance * col("apy") * 7 / terms.days_per_year).alias("boost"),
        )
    )


def redelivery_impact(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compare weekly payouts before and after removing duplicate and superseded input rows."""
    inputs = Inputs.of(spark, source)

    def build_prefixed_report(report_inputs: Inputs, prefix: str) -> DataFrame:
        report = Accrual.at(spark, report_inputs, as_of, terms).report
        return report.selectExpr(
            *PAYOUT_KEY,
            f"avg_balance AS {prefix}_avg_balance",
            f"total_boost AS {prefix}_total",
        )

    return (
        build_prefixed_report(inputs, "raw")
        .join(build_prefixed_report(deduplicate_inputs(inputs), "clean"), PAYOUT_KEY)
        .select(
            *PAYOUT_KEY,
            "raw_avg_balance",
            "clean_avg_balance",
            "raw_total",
            "clean_total",
        )
        .withColumn("overcount", cents_difference("raw_total", "clean_total"))
    )


def payout_restatements(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    reporting_delay: timedelta = REPORTING_DELAY,
) -> DataFrame:
    """Compute how late-arriving rows changed each weekly payout after it was first reported.

    ``first_total`` uses only rows ingested by ``reporting_delay`` after the week's end. This cutoff also
    applies to all earlier history. Each source is read once, even though every week has its own cutoff.
    """
    vintages = Vintages(Accrual.at(spark, source, as_of, terms), reporting_delay)
    first = vintages.first_reported().report.selectExpr(
        *PAYOUT_KEY, "total_boost AS first_total"
    )
    final = vintages.final().report.selectExpr(
        *PAYOUT_KEY, "total_boost AS final_total"
    )
    return first.join(final, PAYOUT_KEY).withColumn(
        "restatement", cents_difference("final_total", "first_total")
    )
