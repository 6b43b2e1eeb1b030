"""Payout forecasting and anomaly detection, for use before the current week closes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    unix_seconds,
    weekday,
    when,
)

from tallyhour.functions.money import (
    coalesce_zero,
    round_columns_to_cents,
    cast_decimals_to_double,
)
from tallyhour.functions.utc import SECONDS_PER_DAY, utc_date
from tallyhour.operators import flows, forecasting, payouts
from tallyhour.operators.running import preceding_rows_window
from tallyhour.periods import (
    HOUR,
    HOURS_PER_WEEK,
    WEEK,
    start_of_hour,
    start_of_week,
    weeks_to_date,
)
from tallyhour.plans.accrual import Accrual, RunningAccrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import filter_by_arrival_time
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = ["payout_forecast", "unusual_partner_hours"]


def payout_forecast(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    confidence: float = 0.95,
) -> DataFrame:
    """Forecast each partner's payout for the current and next week, so that funds can be reserved.

    Only rows ingested by ``as_of`` are used. The current week's opening balances come from each address's
    latest prior snapshot, as they will once the week closes. ``accrued_boost`` is the boost earned so far.
    The ``hours_left`` accrue at the latest rate on the latest balance, adjusted for the partner's mean
    reversion. ``low_total`` and ``high_total`` bound the prediction interval at the given ``confidence``,
    based on historical forecast errors: over the reported weeks for the balance, and since the first
    rate call for the rate.
    """
    inputs = Inputs.of(spark, source)
    inputs_as_of = inputs.replace(
        **{
            name: filter_by_arrival_time(inputs.table(name), end=as_of)
            for name in ("traces", "transfers", "balances")
        }
    )
    week_start = start_of_week(as_of)
    hours_left = (week_start + WEEK - start_of_hour(as_of)) // HOUR
    horizons = {
        week_start.date(): range(hours_left),
        (week_start + WEEK).date(): range(hours_left, hours_left + HOURS_PER_WEEK),
    }

    ledger_weeks = max(
        1, min(terms.weeks, (week_start.date() - terms.ledger_start) // WEEK)
    )
    rate_weeks = max(1, (week_start.date() - terms.start_date) // WEEK + 1)
    history = RunningAccrual(
        inputs_as_of, weeks_to_date(as_of, ledger_weeks), terms
    ).keeping("boundaries", "balances")
    past_rates = Accrual(
        inputs_as_of,
        weeks_to_date(as_of, rate_weeks),
        terms,
        boundaries=history.boundaries,
    ).rates
    balance_forecast = forecasting.forecast_drift(
        history.balances, ["partner"], "balance", horizons, confidence
    )
    rate_forecast = forecasting.forecast_drift(
        past_rates, [], "ssr_apy", horizons, confidence
    )
    current_state = history.accruals.groupBy("partner").agg(
        F.sum(when(col("hr") >= week_start, col("boost_hour"))).alias("accrued"),
        max_by("balance", expr("nvl2(balance, hr, NULL)")).alias("balance"),
        max_by("ssr_apy", "hr").alias("apy"),
    )

    is_current_week = col("week_start") == week_start.date()
    years_left = col("hours_left") / terms.hours_per_year
    projected = (
        current_state.join(balance_forecast, "partner")
        .join(
            rate_forecast.selectExpr("week_start", "margin AS apy_margin"), "week_start"
        )
        .withColumns(
            {
                "hours_left": when(is_current_week, hours_left).otherwise(
                    HOURS_PER_WEEK
                ),
                "accrued_boost": coalesce_zero(when(is_current_week, col("accrued"))),
                # Floor the forecast at zero, or at the current balance if it is already negative.
                "balance": greatest(
                    col("balance") + coalesce_zero("drift"), least("balance", lit(0))
                ),
            }
        )
        .withColumn("boost", col("accrued_boost") + expr("balance * apy") * years_left)
    )
    margin = expr("hypot(margin * apy, balance * apy_margin)") * years_left
    forecast = payouts.flat_bonus(projected, inputs.bonuses).select(
        "week_start",
        "partner",
        "hours_left",
        "accrued_boost",
        col("boost").alias("forecast_boost"),
        "bonus",
        col("total_boost").alias("forecast_total"),
        (col("total_boost") - margin).alias("low_total"),
        (col("total_boost") + margin).alias("high_total"),
    )
    return round_columns_to_cents(forecast, *forecast.columns[3:])


def unusual_partner_hours(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    min_score: float = 3.5,
    min_balance_share: float = 0.01,
) -> DataFrame:
    """Flag hours with anomalous flows relative to the partner's own baseline, for review before payment.

    ``reason`` is ``large_inflow`` or ``large_outflow`` for an amount far above those of the partner's
    other active hours, ``burst`` for far more transfers than is usual at that time of day, and
    ``rare_activity`` for any flow of a partner that is active in fewer than 1% of hours. ``score``
    is in standard deviations. Amounts under ``min_balance_share`` of the balance are never flagged.
    """
    accrual = Accrual(
        Inputs.of(spark, source), weeks_to_date(as_of, terms.weeks), terms
    )
    activity = flows.aggregate_hourly_activity(
        accrual.transfers, accrual.inputs.registry
    )
    start_balance = col("anchor_balance") + coalesce_zero(
        F.sum("net_flow").over(preceding_rows_window(["partner"], "hr"))
    )
    hourly = cast_decimals_to_double(
        accrual.grid.join(activity, ["partner", "hr"], "left")
        .join(accrual.opening, "partner")
        .select(*activity.columns, start_balance.alias("balance"))
        .fillna(0)
    )

    def flag_anomaly(
        reason: str, score: Column, amount: Column | None = None
    ) -> Column:
        is_material = (
            lit(True)
            if amount is None
            else amount > min_balance_share * F.abs("balance")
        )
        return when(
            is_material & (score >= min_score),
            struct(score.alias("score"), lit(reason).alias("reason")),
        )

    inflow = col("inflow")
    outflow = col("outflow")
    time_of_day = unix_seconds("hr") % SECONDS_PER_DAY
    is_weekend = weekday(utc_date("hr")) >= 5
    is_dormant = expr("avg(sign(n_transfers)) OVER (PARTITION BY partner) < 0.01")
    top_anomaly = greatest(
        flag_anomaly("large_inflow", forecasting.amount_z_score(inflow), inflow),
        flag_anomaly("large_outflow", forecasting.amount_z_score(outflow), outflow),
        flag_anomaly(
            "burst",
            forecasting.count_z_score(col("n_transfers"), time_of_day, is_weekend),
        ),
        flag_anomaly(
            "rare_activity", when(is_dormant, float(min_score)), inflow + outflow
        ),
    )
    return (
        hourly.withColumn("finding", top_anomaly)
        .filter("finding IS NOT NULL")
        .select(*hourly.columns, "finding.*")
    )
