"""Scheduled jobs that refresh stored results: the dashboard, the payout book and hourly balances.

Each job writes to the ``Store`` at ``output`` (by default, a new one in the session's scratch space) and
returns results read back from it. An interrupted run leaves the last published state readable.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhour.functions.money import cents_sum, coalesce_zero
from tallyhour.operators import layout, ledger, payments, payouts, rates
from tallyhour.periods import (
    WEEK,
    Period,
    completed_weeks,
    to_utc,
    week_range,
    weeks_to_date,
)
from tallyhour.plans.accrual import Accrual, CurrentAccrual, WeekByWeekAccrual
from tallyhour.plans.hourly_table import HourlyBalanceTable
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scratch import materialize
from tallyhour.sources.store import Store
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = ["dashboard_refresh", "weekly_close", "hourly_balance_refresh"]

PAYOUT_BOOK = "payout_book"


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute the three reports and both backtest views for a single ``as_of``, and publish them together.

    Each view is written to a table named after its job. Returns a row count and a control total per view.
    """
    store = Store.open(spark, output)
    for name, view in dashboard_views(Inputs.of(spark, source), as_of, terms).items():
        store.replace(name, view)
    store.publish(as_of=to_utc(as_of).isoformat())

    control_totals = {
        "rate_history": F.sum("ssr_apy"),
        "weekly_payouts": cents_sum("total_boost"),
        "current_payouts": cents_sum("past_week_total"),
        "reconcile_payouts": cents_sum("paid"),
        "weekly_totals": cents_sum("computed_total"),
    }
    summaries = [
        store.read(view_name).select(
            lit(view_name).alias("view_name"),
            count("*").alias("n_rows"),
            coalesce_zero(total).alias("control_total"),
        )
        for view_name, total in control_totals.items()
    ]
    return reduce(DataFrame.union, summaries)


def dashboard_views(
    inputs: Inputs, as_of: datetime, terms: Terms
) -> dict[str, DataFrame]:
    """Build the five dashboard views, keyed by name. All inputs are validated before any computation starts."""
    for table in ("traces", "transfers", "balances", "registry", "bonuses", "payments"):
        inputs.table(table)

    # Scan each large table once for both reports. A flow's block_date determines which opening snapshot includes it.
    period = completed_weeks(as_of, terms.weeks)
    last_week = completed_weeks(as_of, 1)
    combined_accrual = CurrentAccrual(
        inputs, weeks_to_date(as_of, terms.weeks), terms
    ).keeping("boundaries", "daily_supply")
    dated_flows = combined_accrual.partner_flows(["block_date", "block_time"])
    hourly_flows = materialize(
        ledger.hourly_flows(dated_flows, ["partner", "block_date"])
    )
    shared_stages = {
        "boundaries": combined_accrual.boundaries,
        "daily_supply": combined_accrual.daily_supply,
        "hourly_flows": hourly_flows,
    }
    recent_stages = {
        "daily_supply": combined_accrual.daily_supply.filter(
            col("day") >= last_week.anchor_day
        ),
        "hourly_flows": hourly_flows.filter(col("block_date") >= last_week.first_day),
    }
    weekly_accrual = Accrual(inputs, period, terms, **shared_stages)
    current_accrual = CurrentAccrual.at(
        inputs.spark, inputs, as_of, terms, **shared_stages | recent_stages
    )

    report = materialize(weekly_accrual.report)
    reconciled = materialize(payments.reconcile_payouts(report, inputs.payments))
    return {
        "rate_history": rates.build_daily_rate_history(combined_accrual.boundaries),
        "weekly_payouts": payouts.order_report(report, "week_start", "total_boost"),
        "current_payouts": payouts.order_report(
            current_accrual.report, "past_week_total"
        ),
        "reconcile_payouts": reconciled,
        "weekly_totals": payments.weekly_totals(reconciled),
    }


def weekly_close(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    first_week: date | None = None,
    last_week: date | None = None,
    reopen: bool = False,
    weeks_per_step: int = 13,
) -> DataFrame:
    """Close each week from its own opening snapshot, write it to ``payout_book``, and return that table.

    ``first_week`` and ``last_week`` are Mondays and default to the weekly report's range. Closed weeks are
    recorded and skipped on later runs, unless ``reopen`` is set to overwrite them. Each batch of up to
    ``weeks_per_step`` weeks shares one scan of the sources, and an interrupted run loses at most one batch.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    report_period = completed_weeks(as_of, terms.weeks)
    requested_period = week_range(
        first_week or report_period.first_day, last_week or report_period.last_week
    )
    if requested_period.end > report_period.end:
        raise ValueError(
            f"the week of {requested_period.last_week} has not ended by {as_of}"
        )

    closed_weeks = set(store.progress.get("closed_weeks", []))
    pending_weeks = [
        week
        for week in requested_period.week_starts
        if reopen or week.isoformat() not in closed_weeks
    ]
    for offset in range(0, len(pending_weeks), weeks_per_step):
        batch_weeks = pending_weeks[offset : offset + weeks_per_step]
        report = WeekByWeekAccrual(
            inputs, week_range(batch_weeks[0], batch_weeks[-1]), terms
        ).report
        batch_df = layout.repartition_for_write(
            report.filter(col("week_start").isin(batch_weeks)), "week_start"
        )
        store.replace_partitions(PAYOUT_BOOK, batch_df, "week_start", batch_weeks)
        closed_weeks.update(week.isoformat() for week in batch_weeks)
        store.publish(closed_weeks=sorted(closed_weeks))
    return store.read(PAYOUT_BOOK)


def hourly_balance_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Extend stored hourly partner balances through last week, and correct hours affected by late-arriving data.

    A new table is first backfilled to its state as of the start of last week. ``correction`` is the change
    in a balance since it was first stored; it is null for the most recently added hours.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    table = HourlyBalanceTable(store, terms)
    period = completed_weeks(as_of, terms.weeks)
    if table.period is None and terms.weeks > 1:
        table.refresh(
            inputs,
            Period(period.start, period.end - WEEK),
            arrived_before=period.end - WEEK,
        )
    table.refresh(inputs, period)
    return table.read()
