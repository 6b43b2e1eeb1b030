"""Reports on partner balance changes and counterparty flows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tallyhour.functions.money import (
    exact_decimal_sum,
    coalesce_zero,
    cast_decimals_to_double,
)
from tallyhour.functions.utc import (
    shift_timestamp,
    utc_date,
    week_start_from_date,
    within,
)
from tallyhour.operators import broadcasts, calendars, flows, positions, rates
from tallyhour.operators.running import (
    TRANSFER_ORDER,
    with_running_sums,
    slice_transfers,
)
from tallyhour.periods import DAY, HOUR, completed_weeks
from tallyhour.plans.accrual import Accrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "partner_statement",
    "balance_swings",
    "all_token_partner_balances",
    "partner_flow_matrix",
    "rate_change_response",
]


def partner_statement(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's transfers with signed amounts and the running balance after each one.

    Lines are ordered by time, then transfer ID. A transfer between a partner's own addresses nets to 0.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    transfer_deltas = (
        accrual.partner_flows(TRANSFER_ORDER)
        .groupBy("partner", *TRANSFER_ORDER)
        .agg(coalesce_zero(exact_decimal_sum("delta")).alias("delta"))
    )
    sliced = slice_transfers(transfer_deltas, ["partner"], accrual.transfers)
    statement = (
        with_running_sums(sliced, ["partner"], TRANSFER_ORDER, {"moved": "delta"})
        .join(
            broadcasts.broadcast_per_partner(
                accrual.opening, accrual.inputs.registry, 1
            ),
            "partner",
        )
        .selectExpr(
            "partner", *TRANSFER_ORDER, "delta", "anchor_balance + moved AS balance"
        )
    )
    return cast_decimals_to_double(statement)


def balance_swings(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each partner's weekly OHLC balances and maximum drawdown, including swings that hourly samples miss."""
    accrual = Accrual.at(spark, source, as_of, terms)
    partner_weeks = calendars.partner_week_grid(accrual.inputs.registry, accrual.period)
    return cast_decimals_to_double(
        positions.compute_weekly_ohlc(
            accrual.opening, accrual.partner_flows(), partner_weeks
        )
    )


def all_token_partner_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute weekly average and closing balances per partner and token, including tokens that earn no boost."""
    inputs = Inputs.of(spark, source)
    period = completed_weeks(as_of, terms.weeks)
    holder_flows = flows.build_flows_from_snapshot(
        inputs.balances,
        scan_transfers(inputs.transfers, None, period.first_day, period.end_day),
        period.first_day,
        ["token_symbol"],
    )
    tracked_flows = flows.filter_tracked(
        holder_flows.filter("token_symbol IS NOT NULL"), inputs.registry
    )
    return cast_decimals_to_double(
        positions.compute_weekly_balances(
            tracked_flows, ["partner", "token_symbol"], period
        )
    )


def partner_flow_matrix(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Aggregate weekly flows among the partners, the residual, ``(mint)`` and ``(burn)``.

    ``net_amount`` is the amount minus that week's flow in the opposite direction.
    """
    accrual = Accrual.at(spark, source, as_of, terms)

    def resolve_party(side: str, null_owner_label: str) -> Column:
        name = coalesce(f"{side}_partner", lit(terms.residual_label))
        return when(col(f"{side}_owner").isNull(), null_owner_label).otherwise(name)

    transfers_with_owner = accrual.transfers.filter(
        "from_owner IS NOT NULL OR to_owner IS NOT NULL"
    )
    gross_flows = (
        flows.with_transfer_partners(transfers_with_owner, accrual.inputs.registry)
        .groupBy(
            week_start_from_date("block_date").alias("week_start"),
            resolve_party("from", "(mint)").alias("source"),
            resolve_party("to", "(burn)").alias("target"),
        )
        .agg(
            count("*").alias("n_transfers"),
            coalesce_zero(exact_decimal_sum("amount")).alias("amount"),
        )
    )
    pair_window = Window.partitionBy(
        "week_start", least("source", "target"), greatest("source", "target")
    )
    net = when(expr("source = target"), 0).otherwise(
        2 * col("amount") - F.sum("amount").over(pair_window)
    )
    return cast_decimals_to_double(gross_flows.withColumn("net_amount", net))


def rate_change_response(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    reach: timedelta = 72 * HOUR,
) -> DataFrame:
    """Compute each partner's net flow in windows of length ``reach`` before and after each savings rate change.

    A day's closing rate call is a change if its rate differs from the previous closing call. When
    windows overlap, a transfer counts toward each of the changes.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    inputs, period = accrual.inputs, accrual.period
    changes = materialize(rates.find_rate_changes(accrual.boundaries, period))

    # Explode each change to one row per date in its window, turning the range join into an equi-join on date.
    start = shift_timestamp("changed_at", -reach)
    end = shift_timestamp("changed_at", reach)
    changes_by_date = changes.select(
        "changed_at",
        explode(sequence(utc_date(start), utc_date(end))).alias("block_date"),
    )
    max_rows = (period.hours // 24) * (2 * reach.days + 3)
    transfers = scan_transfers(
        inputs.transfers,
        terms.token,
        (period.start - reach).date(),
        (period.end + reach).date() + DAY,
    )
    is_before_change = col("block_time") < col("changed_at")
    net_flows = (
        flows.attribute_transfers(
            transfers, inputs.registry, ["block_date", "block_time"]
        )
        .join(broadcasts.broadcast_if_few_rows(changes_by_date, max_rows), "block_date")
        .filter(within("block_time", start, end))
        .groupBy("changed_at", "partner")
        .agg(
            exact_decimal_sum(when(is_before_change, col("delta")))
            .cast("double")
            .alias("net_before"),
            exact_decimal_sum(when(~is_before_change, col("delta")))
            .cast("double")
            .alias("net_after"),
        )
    )
    return (
        calendars.partner_day_grid(inputs.registry, period)
        .join(changes, col("day") == utc_date("changed_at"))
        .drop("day")
        .join(net_flows, ["changed_at", "partner"], "left")
        .fillna(0.0, ["net_before", "net_after"])
    )
