"""Source data quality checks to run before relying on a report or making a payout."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    median,
    when,
)

from tallyhour.functions.money import (
    cents_difference,
    cents_percent,
    exact_decimal_sum,
    coalesce_zero,
    cast_decimals_to_double,
)
from tallyhour.functions.text import ascii_lower
from tallyhour.functions.utc import midnight, seconds_between, week_start_from_date
from tallyhour.operators import (
    broadcasts,
    deliveries,
    flows,
    ledger,
    reconciliation,
    sampling,
)
from tallyhour.operators.calendars import PAST_WEEK, day_calendar
from tallyhour.periods import HOUR, completed_weeks, period_covering_days, to_utc
from tallyhour.plans.accrual import Accrual, CurrentAccrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_balances, scan_transfers
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "payout_precheck",
    "source_completeness",
    "registry_coverage",
    "snapshot_drift",
    "supply_reconciliation",
    "negative_balance_spells",
    "transfer_audit_sample",
]


def payout_precheck(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    max_gap_pct: float = 0.5,
) -> DataFrame:
    """Return each partner's payout for last week, with any data quality issues that should block it.

    ``history_gap`` is the difference between the current report's ``amount`` and the weekly report's,
    which starts from an older snapshot. ``closing_gap`` is the change in the partner's snapshots that its
    transfers do not explain. A payout is ``cleared`` if every hour has a rate, no balance is negative,
    every day it depends on has supply data, and the history gap is within ``max_gap_pct`` percent.
    """
    current = CurrentAccrual.at(spark, source, as_of, terms)
    current.keeping("boundaries", "daily_supply", "partner_hourly")
    # Reuse the current report's supply: it covers the last week, which is all that is needed from the history.
    shared = {"boundaries": current.boundaries, "daily_supply": current.daily_supply}
    history = Accrual.at(spark, current.inputs, as_of, terms, **shared)
    last_week = Accrual(current.inputs, completed_weeks(as_of, 1), terms)

    history_payouts = history.report.filter(
        col("week_start") == last_week.period.first_day
    )
    issue_counts = (
        current.accruals.filter(col("window_label") == PAST_WEEK)
        .groupBy("partner")
        .agg(
            count_if(col("ssr_apy").isNull()).alias("unrated_hours"),
            count_if(col("balance") < 0).alias("negative_hours"),
        )
    )
    week_supply = current.daily_supply.filter(
        col("day").between(last_week.period.first_day, last_week.period.last_day)
    )
    days_without_supply = week_supply.select(7 - count("total_supply")).scalar()
    is_residual = col("partner") == terms.residual_label
    is_within_tolerance = (col("history_gap") == 0) | (
        F.abs(cents_percent("history_gap", "amount")) <= max_gap_pct
    )
    has_no_issues = expr("unrated_hours + negative_hours + supply_gap_days = 0")
    return (
        current.report.join(issue_counts, "partner")
        .join(history_payouts, "partner", "left")
        .join(_compute_closing_gaps(last_week), "partner", "left")
        .select(
            "partner",
            col("past_week_total").alias("amount"),
            cents_difference("past_week_total", "total_boost").alias("history_gap"),
            "closing_gap",
            "unrated_hours",
            "negative_hours",
            when(is_residual, days_without_supply)
            .otherwise(0)
            .alias("supply_gap_days"),
        )
        .withColumn("cleared", (has_no_issues & is_within_tolerance).eqNullSafe(True))
    )


def _compute_closing_gaps(accrual: Accrual) -> DataFrame:
    """Return ``partner, closing_gap``: the closing snapshot minus the opening snapshot and net transfers."""
    period = accrual.period
    balances = ledger.opening_balances(
        accrual.inputs.registry, accrual.snapshots, [period.first_day, period.end_day]
    )
    sign = when(col("opened_at") == period.end, 1).otherwise(-1)
    net_outflows = (
        accrual.partner_flows()
        .groupBy("partner")
        .agg((-exact_decimal_sum("delta")).alias("part"))
    )
    gap_components = net_outflows.union(
        balances.select("partner", sign * col("anchor_balance"))
    )
    return gap_components.groupBy("partner").agg(
        F.sum("part").cast("double").alias("closing_gap")
    )


def source_completeness(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    late_after: timedelta = 6 * HOUR,
) -> DataFrame:
    """Report daily row counts and ingestion lag for traces, transfers and balances since the ledger start.

    A day is ``missing`` if it has no rows and ``thin`` if it has less than half the table's median daily
    row count. Snapshot lag is measured from the end of the snapshot's day.
    """
    inputs = Inputs.of(spark, source)
    first_day = terms.ledger_start
    last_day = to_utc(as_of).date()
    date_spine = day_calendar(
        spark, period_covering_days(first_day, last_day)
    ).withColumn("lag", lit(None))

    def compute_ingestion_lags(
        table_name: str, date_col: str, event_time: Column
    ) -> DataFrame:
        lags = date_spine.union(
            inputs.table(table_name).select(
                date_col, seconds_between(event_time, "ingested_at")
            )
        )
        return lags.filter(col("day").between(first_day, last_day)).withColumn(
            "source", lit(table_name)
        )

    table_lags = [
        compute_ingestion_lags("traces", "block_date", col("block_time")),
        compute_ingestion_lags("transfers", "block_date", col("block_time")),
        compute_ingestion_lags("balances", "day", midnight(date_add("day", 1))),
    ]
    n_rows = col("n_rows")
    median_rows = median(n_rows).over(Window.partitionBy("source"))
    return (
        reduce(DataFrame.union, table_lags)
        .groupBy("source", "day")
        .agg(
            count("lag").alias("n_rows"),
            count_if(col("lag") > late_after.total_seconds()).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .withColumn(
            "status",
            when(n_rows == 0, "missing")
            .when(n_rows < median_rows / 2, "thin")
            .otherwise("ok"),
        )
    )


def registry_coverage(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Report data coverage for each tracked address, since a mistyped address silently counts as zero.

    ``has_anchor`` indicates whether the address has an opening snapshot for the weekly report.
    ``n_lookalikes`` counts the addresses in the ledger that differ from it only in case.
    """
    inputs = Inputs.of(spark, source)
    registry = inputs.registry
    is_exact_match = col("address") == col("lookup_address")
    transfer_stats = (
        flows.signed_flows(scan_transfers(inputs.transfers, terms.token))
        .groupBy("address")
        .agg(
            count("*").alias("n"),
            F.min("block_time").alias("first"),
            F.max("block_time").alias("last"),
        )
        .join(
            broadcasts.broadcast_if_small(registry),
            ascii_lower("address") == ascii_lower("lookup_address"),
        )
        .groupBy("lookup_address")
        .agg(
            F.max(when(is_exact_match, col("n"))).alias("n_transfers"),
            F.max(when(is_exact_match, col("first"))).alias("first_transfer"),
            F.max(when(is_exact_match, col("last"))).alias("last_transfer"),
            count_if(~is_exact_match).alias("n_lookalikes"),
        )
    )
    is_anchor_day = col("day") == completed_weeks(as_of, terms.weeks).anchor_day
    snapshot_stats = (
        flows.filter_tracked(
            scan_balances(inputs.balances, terms.token).filter("balance IS NOT NULL"),
            registry,
        )
        .groupBy(col("address").alias("lookup_address"))
        .agg(
            count_distinct("day").alias("snapshot_days"),
            exact_decimal_sum(when(is_anchor_day, col("balance")))
            .cast("double")
            .alias("anchor"),
        )
    )
    return (
        registry.join(transfer_stats, "lookup_address", "left")
        .join(snapshot_stats, "lookup_address", "left")
        .select(
            "lookup_address",
            "partner",
            coalesce_zero("n_transfers").alias("n_transfers"),
            "first_transfer",
            "last_transfer",
            coalesce_zero("snapshot_days").alias("snapshot_days"),
            coalesce_zero("anchor").alias("anchor_balance"),
            col("anchor").isNotNull().alias("has_anchor"),
            coalesce_zero("n_lookalikes").alias("n_lookalikes"),
        )
    )


def snapshot_drift(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Find days on which the change in a holder's snapshot balance does not match its net transfers.

    Each snapshot is compared with the holder's previous one, regardless of age. ``drift`` is the change
    that the transfers in between do not explain.
    """
    inputs = Inputs.of(spark, source)
    deltas = flows.signed_flows(
        scan_transfers(inputs.transfers, terms.token), ["block_date"]
    )
    intervals = reconciliation.aggregate_between_snapshots(
        scan_balances(inputs.balances, terms.token),
        deltas.withColumnRenamed("block_date", "day"),
        "address",
        ["delta"],
    )
    mismatches = flows.with_partner(
        intervals.filter("change != delta"), inputs.registry
    ).selectExpr(
        "address",
        "day",
        "partner",
        "previous_day",
        "change AS snapshot_change",
        "delta AS net_transfers",
        "change - delta AS drift",
    )
    return cast_decimals_to_double(mismatches)


def supply_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each token's daily change in snapshot supply with the ledger's mints and burns.

    The residual is derived from this supply, so any ``unexplained`` amount directly affects its payout.
    """
    inputs = Inputs.of(spark, source)
    supply_flows = inputs.transfers.filter(
        "from_owner IS NULL OR to_owner IS NULL"
    ).selectExpr(
        "token_symbol",
        "block_date AS day",
        "CASE WHEN to_owner IS NOT NULL THEN amount END AS minted",
        "CASE WHEN from_owner IS NOT NULL THEN amount END AS burned",
    )
    intervals = reconciliation.aggregate_between_snapshots(
        inputs.balances, supply_flows, "token_symbol", ["minted", "burned"]
    )
    reconciled = intervals.withColumn("unexplained", expr("change - minted + burned"))
    return cast_decimals_to_double(
        reconciled.withColumnRenamed("change", "supply_change")
    )


def negative_balance_spells(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Find every period in which an address's reconstructed balance is negative.

    Real balances cannot be negative, so each period indicates a missing opening snapshot or transfer.
    """
    return cast_decimals_to_double(
        reconciliation.find_negative_balance_periods(
            Accrual.at(spark, source, as_of, terms).holder_flows
        )
    )


def transfer_audit_sample(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    points: int = 25,
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each partner's weekly transfers to verify against the chain.

    Transfers are deduplicated to their latest delivery. Each week and partner has ``points`` hits in total.
    """
    inputs = Inputs.of(spark, source)
    period = completed_weeks(as_of, terms.weeks)
    masked = flows.nullify_untracked_addresses(
        inputs.transfers, inputs.registry, "from_owner", "to_owner"
    )
    transfers = scan_transfers(
        deliveries.get_latest_transfers(masked),
        terms.token,
        period.first_day,
        period.end_day,
    )
    partners = array_distinct(array("from_partner", "to_partner"))
    population = (
        flows.with_transfer_partners(transfers, inputs.registry)
        .withColumns(
            {
                "week_start": week_start_from_date("block_date"),
                "partner": explode(partners),
            }
        )
        .filter("partner IS NOT NULL")
        .select("week_start", "partner", "block_time", "transfer_id", "amount")
    )
    return sampling.monetary_unit_sample(
        population, ["week_start", "partner"], points
    ).drop("block_time")
