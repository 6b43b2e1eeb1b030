"""Reports on the external addresses that deposit with partners.

A deposit is a transfer of a positive amount of the token from an untracked address to a partner,
and a withdrawal is the reverse. Mints, burns and transfers between partners are excluded.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_sub, expr, lead, least, when

from tallyhour.functions.money import (
    exact_decimal_sum,
    coalesce_zero,
    round_cents,
    cast_decimals_to_double,
)
from tallyhour.functions.utc import (
    explode_weeks,
    hour_ceiling,
    shift_timestamp,
    week_start_from_date,
    within,
)
from tallyhour.operators import broadcasts, flows, lots, payouts, positions, ranking
from tallyhour.operators.payments import PAYOUT_KEY
from tallyhour.operators.running import cumulative_window
from tallyhour.periods import DAY, HOUR, WEEK, completed_weeks
from tallyhour.plans.accrual import Accrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "depositor_pass_through",
    "depositor_retention",
    "deposit_holding_times",
    "hour_boundary_round_trips",
    "partner_top_counterparties",
]

HOLDING_LIMITS = {"under_1h": HOUR, "under_1d": DAY, "under_7d": WEEK}


def compute_depositor_weights(accrual: Accrual) -> DataFrame:
    """Return ``week_start, partner, depositor, weight``, where the weight sums positive hour-start positions."""
    registry = accrual.inputs.registry
    period = accrual.period
    transfers = scan_transfers(
        accrual.inputs.transfers, accrual.terms.token, end=period.end_day
    )
    intervals = positions.compute_balance_intervals(
        flows.get_counterparty_flows(transfers, registry),
        ["partner", "address"],
        period,
    )
    return materialize(
        intervals.filter("balance > 0")
        .groupBy(*PAYOUT_KEY, col("address").alias("depositor"))
        .agg(expr("sum(balance * hours) AS weight"))
    )


def depositor_pass_through(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Allocate each partner's weekly boost to its depositors, pro rata to their hourly positions.

    A position is the cumulative amount an address sent to the partner minus the amount it received back,
    and counts only while it is positive. The bonus is not passed through.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    registry = accrual.inputs.registry
    weights = compute_depositor_weights(accrual)
    boosts = payouts.weekly_rollup(accrual.accrue(accrual.partner_hourly))
    pools = (
        weights.groupBy(PAYOUT_KEY)
        .agg(F.sum("weight").alias("pool_weight"))
        .join(
            boosts.select(*PAYOUT_KEY, round_cents("boost").alias("boost")), PAYOUT_KEY
        )
    )
    share = expr("double(weight) / double(pool_weight)")
    return weights.join(
        broadcasts.broadcast_per_partner(pools, registry, terms.weeks), PAYOUT_KEY
    ).select(
        *PAYOUT_KEY,
        "depositor",
        share.alias("share"),
        (share * col("boost")).alias("allocated"),
    )


def depositor_retention(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute weekly retention for each partner's weekly cohorts of new depositors.

    An address belongs to the cohort of its first deposit, and is retained in a week if its cumulative
    deposits exceed its cumulative withdrawals at the end of that week.
    """
    inputs = Inputs.of(spark, source)
    period = completed_weeks(as_of, terms.weeks)
    transfers = scan_transfers(inputs.transfers, terms.token, end=period.end_day)
    account_keys = ["partner", "address"]
    active_weeks = (
        flows.get_depositor_flows(transfers, inputs.registry, ["block_date"])
        .groupBy(*account_keys, week_start_from_date("block_date").alias("week"))
        .agg(
            exact_decimal_sum("delta").alias("net"),
            bool_or(col("delta") > 0).alias("deposited"),
        )
    )
    running_window = cumulative_window(account_keys, "week")
    next_active_week = lead("week", default=period.end_day).over(
        Window.partitionBy(account_keys).orderBy("week")
    )
    position_intervals = active_weeks.select(
        "partner",
        "week",
        date_sub(next_active_week, 7).alias("unchanged_through"),
        F.min(when(col("deposited"), col("week")))
        .over(running_window)
        .alias("cohort_week"),
        F.sum("net").over(running_window).alias("position"),
    )
    retained_position = when(col("position") > 0, col("position"))
    return (
        position_intervals.filter("cohort_week IS NOT NULL")
        .withColumn("week", explode_weeks("week", "unchanged_through"))
        .groupBy(
            "partner",
            "cohort_week",
            expr("int(datediff(week, cohort_week) / 7) AS weeks_later"),
        )
        .agg(
            count("*").alias("cohort_size"),
            count(retained_position).alias("n_retained"),
            coalesce_zero(F.sum(retained_position))
            .cast("double")
            .alias("retained_amount"),
        )
    )


def deposit_holding_times(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute deposit holding times per partner, matching each depositor's withdrawals to deposits FIFO.

    Amounts in ``under_1h`` are held too briefly for hourly sampling to price accurately.
    """
    inputs = Inputs.of(spark, source)
    depositor_flows = flows.get_depositor_flows(
        scan_transfers(inputs.transfers, terms.token), inputs.registry
    )
    return cast_decimals_to_double(
        lots.compute_holding_times(
            depositor_flows, ["partner", "address"], ["partner"], HOLDING_LIMITS
        )
    )


def hour_boundary_round_trips(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    margin: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find funds deposited within ``margin`` before an hour start and withdrawn within ``margin`` after it.

    These funds are included in the hourly sample, so they earn a full hour's interest, reported as ``boost_gained``.
    """
    if not timedelta(0) < margin <= HOUR:
        raise ValueError("margin must be positive and at most an hour")
    accrual = Accrual.at(spark, source, as_of, terms)
    period = accrual.period
    transfers = scan_transfers(
        accrual.inputs.transfers, terms.token, period.anchor_day, period.end_day
    )
    # Assign a deposit to the first sample at or after it, and a withdrawal to the last sample before it.
    next_sample_hour = hour_ceiling("block_time")
    block_time = col("block_time")
    sample_hour = when(col("delta") > 0, next_sample_hour).otherwise(
        shift_timestamp(next_sample_hour, -HOUR)
    )
    round_trips = (
        flows.get_depositor_flows(transfers, accrual.inputs.registry)
        .withColumn("hr", sample_hour)
        .filter(
            (block_time > shift_timestamp("hr", -margin))
            & (block_time <= shift_timestamp("hr", margin))
        )
        .filter(within("hr", period.start, period.end))
        .groupBy("partner", "hr", "address")
        .agg(
            exact_decimal_sum(flows.inflow_amount()).alias("paid_in"),
            exact_decimal_sum(flows.outflow_amount()).alias("taken_out"),
        )
        .filter("paid_in IS NOT NULL AND taken_out IS NOT NULL")
        .withColumn("balance", least("paid_in", "taken_out"))
    )
    accruals = accrual.accrue(round_trips).selectExpr(
        "partner",
        "hr",
        "address",
        "paid_in",
        "taken_out",
        "balance AS parked",
        "boost_hour AS boost_gained",
    )
    return cast_decimals_to_double(accruals)


def partner_top_counterparties(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` external addresses by absolute net flow for each partner and week."""
    accrual = Accrual.at(spark, source, as_of, terms)
    weekly_flows = (
        flows.get_depositor_flows(
            accrual.transfers, accrual.inputs.registry, ["block_date"]
        )
        .groupBy(
            week_start_from_date("block_date").alias("week_start"), "partner", "address"
        )
        .agg(
            coalesce_zero(exact_decimal_sum(flows.inflow_amount())).alias("deposited"),
            coalesce_zero(exact_decimal_sum(flows.outflow_amount())).alias("withdrawn"),
        )
        .withColumn("net_flow", expr("deposited - withdrawn"))
    )
    order_by = [
        F.abs("net_flow").desc(),
        expr("deposited + withdrawn").desc(),
        "address",
    ]
    ranked = ranking.top_n_per_group(
        weekly_flows, PAYOUT_KEY, order_by, top, "mover_rank"
    )
    return cast_decimals_to_double(
        ranked.select(
            *PAYOUT_KEY, "mover_rank", "address", "deposited", "withdrawn", "net_flow"
        )
    )
