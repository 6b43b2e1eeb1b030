"""Streaming aggregations. State is one row per day, or per partner and time window, regardless of input volume."""

from __future__ import annotations

import time
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, last, lit, struct, window

from tallyhour.functions.money import (
    exact_decimal_sum,
    round_columns_to_cents,
    cast_decimals_to_double,
)
from tallyhour.functions.utc import midnight, utc_date
from tallyhour.operators import calendars, flows, ledger, merges, payouts, rates, supply
from tallyhour.periods import start_of_hour, start_of_week
from tallyhour.plans.accrual import CurrentAccrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_balances, scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.sources.store import Store
from tallyhour.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "stream_rate_history",
    "stream_hourly_flows",
    "stream_week_to_date",
    "stream_outflow_alerts",
]

RATE_HISTORY = "rate_history"
HOURLY_FLOWS = "hourly_flows"
NET_FLOWS, OPENING, RATES = "net_flows", "opening", "rates"
WEEK_TO_DATE = "week_to_date"
ALERTS = "alerts"


def stream_rate_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each day's closing rate, updating it when a later rate call for that day arrives."""
    store = Store.open(spark, output)
    store.pin(
        stream="rate_history",
        rate_calls=(terms.vault, terms.selector, terms.rate_key, terms.start_date),
    )
    rate_calls = rates.decode_rate_calls(
        Inputs.of(spark, source).stream("traces", pace.max_files_per_batch), terms
    )
    closing_rates = (
        rate_calls.groupBy(col("block_date").alias("effective_date"))
        .agg(F.max(struct("block_time", "rate_per_second_ray")).alias("call"))
        .select("effective_date", "call.*")
    )

    def process_batch(updates: DataFrame) -> None:
        merges.upsert(
            store, RATE_HISTORY, updates, ["effective_date"], col("effective_date")
        )

    run_stream(
        rates.build_rate_steps(closing_rates, terms, ["effective_date"]),
        store,
        process_batch,
        pace,
        "update",
    )
    return merges.read_summary(store, RATE_HISTORY)


def stream_hourly_flows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each partner's hourly inflow and outflow by event time, excluding intra-partner transfers."""
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    store.pin(
        stream="hourly_flows", token=terms.token, registry=inputs.digest("registry")
    )
    transfers = scan_transfers(
        inputs.stream("transfers", pace.max_files_per_batch), terms.token
    )
    hourly_totals = flows.aggregate_hourly_activity(transfers, inputs.registry)

    def process_batch(updates: DataFrame) -> None:
        merges.upsert(store, HOURLY_FLOWS, updates, ["partner", "hr"], utc_date("hr"))

    run_stream(
        cast_decimals_to_double(hourly_totals), store, process_batch, pace, "update"
    )
    return merges.read_summary(store, HOURLY_FLOWS)


def stream_week_to_date(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each partner's week-to-date payout as transfers arrive.

    Results match the current report at ``as_of``. When polling, the report time advances from ``as_of``,
    and the report is refreshed hourly with the rates and snapshots of that time, even if no transfers
    arrive. The streaming state is each partner's hourly net flow, so a later run may use any ``as_of``.
    """
    inputs, store = Inputs.of(spark, source), Store.open(spark, output)
    store.pin(
        stream="week_to_date", token=terms.token, registry=inputs.digest("registry")
    )
    transfers = scan_transfers(
        inputs.stream("transfers", pace.max_files_per_batch), terms.token
    )
    # Keep block_date: Sunday's last transfers get the same hr as Monday's first, but are already in Sunday's snapshot.
    partner_flows = flows.attribute_transfers(
        transfers, inputs.registry, ["block_date", "block_time"]
    )
    merge_keys = ["partner", "block_date", "hr"]
    hourly_flows = ledger.hourly_flows(partner_flows, ["partner", "block_date"]).select(
        *merge_keys, "delta"
    )
    start_time, reported_at = time.monotonic(), None

    def get_report_hour() -> datetime:
        return start_of_hour(
            as_of
            + timedelta(seconds=time.monotonic() - start_time if pace.poll_every else 0)
        )

    def write_report() -> None:
        nonlocal reported_at
        # The traces and balances tables are large, so reload them once per hour rather than per batch.
        if reported_at != (now := get_report_hour()):
            refreshed_plan = CurrentAccrual.at(
                spark, inputs.reopened("traces", "balances"), now, terms
            )
            store.replace(OPENING, refreshed_plan.opening)
            store.replace(RATES, refreshed_plan.rates)
            reported_at, store.progress["as_of"] = now, now.isoformat()
        plan = CurrentAccrual.at(
            spark,
            inputs,
            now,
            terms,
            opening=store.read(OPENING),
            rates=store.read(RATES),
        )
        period_flows = store.read(NET_FLOWS).filter(
            col("block_date") >= plan.period.first_day
        )
        balances = ledger.hourly_balances(plan.opening, period_flows, plan.grid)
        accruals = plan.accrue(balances.filter(col("hr") >= start_of_week(now)))
        partner_payouts = payouts.prorate_bonus(
            payouts.rollup(accruals, "partner"), inputs.bonuses
        )
        report = calendars.distinct_partners(inputs.registry).join(
            partner_payouts, "partner", "left"
        )
        store.replace(
            WEEK_TO_DATE,
            round_columns_to_cents(
                report.fillna(0, ["hours_counted"]), *payouts.AMOUNT_COLUMNS
            ),
        )

    def process_batch(updates: DataFrame) -> None:
        merges.upsert(store, NET_FLOWS, updates, merge_keys, col("block_date"))
        write_report()

    def refresh_report_if_stale() -> None:
        """Refresh the report while the stream is idle, as the report hour or the other tables may have changed."""
        if NET_FLOWS in store and reported_at != get_report_hour():
            write_report()
            store.publish()

    run_stream(
        hourly_flows, store, process_batch, pace, "update", refresh_report_if_stale
    )
    if pace.poll_every is None:
        refresh_report_if_stale()
    return store.read(WEEK_TO_DATE)


def stream_outflow_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    max_outflow_pct: float = 5.0,
) -> DataFrame:
    """Flag one-hour windows in which a partner's net outflow exceeds ``max_outflow_pct`` percent of its balance.

    Windows slide every 15 minutes. The balance is the partner's latest snapshot before the window's
    date. An alert is retracted when late-arriving rows bring the net outflow back under the threshold.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    store.pin(
        stream="outflow_alerts",
        token=terms.token,
        registry=inputs.digest("registry"),
        limit=max_outflow_pct,
    )
    snapshots = flows.filter_tracked(
        scan_balances(inputs.balances, terms.token), inputs.registry
    )
    snapshot_balances = materialize(
        supply.aggregate_daily_holdings(snapshots, ["partner"]).select(
            "partner", midnight(date_add("day", 1)).alias("window_start"), "balance"
        )
    )
    transfers = scan_transfers(
        inputs.stream("transfers", pace.max_files_per_batch), terms.token
    )
    outflows = (
        flows.attribute_transfers(transfers, inputs.registry)
        .groupBy("partner", window("block_time", "1 hour", "15 minutes"))
        .agg((-exact_decimal_sum("delta")).alias("net_outflow"))
        .selectExpr("partner", "window.start AS window_start", "net_outflow")
    )
    latest_balance = last("balance", ignorenulls=True).over(
        Window.partitionBy("partner").orderBy("window_start")
    )
    threshold = col("base_balance") * lit(Decimal(str(max_outflow_pct)))
    is_alert = (col("base_balance") > 0) & (col("net_outflow") * 100 > threshold)

    def process_batch(updates: DataFrame) -> None:
        windows = materialize(
            updates.unionByName(snapshot_balances, allowMissingColumns=True)
            .select(*updates.columns, latest_balance.alias("base_balance"))
            .filter("net_outflow IS NOT NULL")
        )
        merges.upsert(
            store,
            ALERTS,
            windows,
            ["partner", "window_start"],
            utc_date("window_start"),
            keep=is_alert,
        )

    run_stream(outflows, store, process_batch, pace, "update")
    return cast_decimals_to_double(merges.read_summary(store, ALERTS))
