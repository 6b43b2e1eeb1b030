"""Root-cause analysis of differences between computed and actual payouts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, last, median, when

from tallyhour.functions.money import cents_difference, coalesce_zero, round_cents
from tallyhour.functions.utc import shift_timestamp, utc_date, week_start_from_timestamp
from tallyhour.operators import ledger, payments, payouts, supply
from tallyhour.operators.payments import PAYOUT_KEY
from tallyhour.operators.running import cumulative_window
from tallyhour.periods import HOUR, Period, week_range
from tallyhour.plans.accrual import Accrual, RunningAccrual
from tallyhour.plans.vintages import (
    REPORTING_DELAY,
    Vintages,
    with_redeliveries_reversed,
)
from tallyhour.sources.inputs import Source
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = ["payout_gap_diagnosis"]

# Known flaws in the payout method, in the order in which they are removed. Step 0 is the payout as
# reported, and step n is the payout without the first n flaws.
FLAWS = (
    "repeated_rows",
    "missing_snapshots",
    "sub_hour_swings",
    "late_rows",
    "membership",
)
CAUSES = (*FLAWS, "not_computed", "payer_error")

_STEPS = range(len(FLAWS) + 1)


def payout_gap_diagnosis(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    reporting_delay: timedelta = REPORTING_DELAY,
) -> DataFrame:
    """Decompose each back-test difference into causes that sum to the ``gap`` to the cent.

    ``gap`` is computed minus paid, treating a missing value as 0. The payout is recomputed with the flaws
    removed cumulatively, and each cause is the amount by which its step reduced the payout:

    - ``repeated_rows``: deduplicate transfers and snapshots, keeping the latest delivery.
    - ``missing_snapshots``: forward-fill missing or abnormally low daily supply, and missing opening snapshots.
    - ``sub_hour_swings``: use each hour's time-weighted average balance instead of its hour-start balance.
    - ``late_rows``: exclude the rows and corrections that had not arrived when the week was first reported.
    - ``membership``: pay a partner only for the hours in which it was a member. If that does not bring the
      payout closer to the payment, the payer is assumed to have ignored membership too, and this cause is 0.

    The remaining difference from the payment is ``payer_error``, or ``not_computed`` if no payout could be
    computed, such as for a week outside the report. ``main_cause`` is the cause with the largest
    contribution in the direction of the gap.
    """
    raw = Accrual.at(spark, source, as_of, terms)
    vintages = Vintages(
        Accrual(with_redeliveries_reversed(raw.inputs), raw.period, terms),
        reporting_delay,
    )
    clean = vintages.final()
    on_time = vintages.first_reported()

    supply_and_rates = materialize(
        _build_supply_and_rates(
            _expand_by_step(
                raw.daily_supply,
                {
                    "repeated_rows": clean.daily_supply,
                    "late_rows": on_time.daily_supply,
                },
            ),
            _expand_by_step(clean.rates, {"late_rows": on_time.rates}),
        )
    )
    sampled_balances = _expand_by_step(
        raw.partner_hourly,
        {"repeated_rows": clean.partner_hourly, "late_rows": on_time.partner_hourly},
    )
    adjusted_balances = _compute_adjusted_balances(materialize(sampled_balances), clean)
    accruals = (
        supply.all_balances(
            adjusted_balances, supply_and_rates, terms.residual_label, ["step", "hr"]
        )
        .join(supply_and_rates, ["step", "hr"])
        .withColumn(
            "boost_hour", col("balance") * col("ssr_apy") / terms.hours_per_year
        )
    )
    weekly_payouts = payouts.rollup(
        accruals, week_start_from_timestamp("hr").alias("week_start"), "partner", "step"
    )
    totals = (
        payouts.prorate_bonus(weekly_payouts, raw.inputs.bonuses)
        .groupBy(PAYOUT_KEY)
        .pivot("step", list(_STEPS))
        .agg(round_cents(F.max("total_boost")))
    )
    return _decompose_gap(
        totals, payments.aggregate_weekly_payments(raw.inputs.payments), raw.period
    )


def _is_flaw_removed(flaw: str) -> Column:
    """Return whether ``flaw`` has been removed at the row's ``step``."""
    return col("step") > FLAWS.index(flaw)


def _expand_by_step(
    reported_df: DataFrame, replacements: Mapping[str, DataFrame]
) -> DataFrame:
    """Replicate ``reported_df`` per ``step``, switching to a flaw's replacement from the step that removes it."""
    step_bounds = [0, *(FLAWS.index(flaw) + 1 for flaw in replacements), _STEPS.stop]
    versions = [
        df.withColumn("step", expr(f"explode(sequence({start}, {end - 1}))"))
        for df, (start, end) in zip(
            [reported_df, *replacements.values()], pairwise(step_bounds)
        )
    ]
    return reduce(DataFrame.unionByName, versions)


def _build_supply_and_rates(
    daily_supply: DataFrame, hourly_rates: DataFrame
) -> DataFrame:
    """Return ``step, hr, total_supply, ssr_apy``. A supply below half of its weekly median counts as missing."""
    median_supply = median("total_supply").over(
        Window.partitionBy("step", week_start_from_timestamp("hr"))
    )
    valid_supply = when(col("total_supply") >= median_supply / 2, col("total_supply"))
    forward_filled_supply = last("sound", ignorenulls=True).over(
        cumulative_window(["step"], "hr")
    )
    adjusted_supply = when(
        _is_flaw_removed("missing_snapshots"), forward_filled_supply
    ).otherwise(col("total_supply"))
    return (
        hourly_rates.withColumn("day", utc_date("hr"))
        .join(daily_supply, ["step", "day"], "left")
        .withColumn("sound", valid_supply)
        .select("step", "hr", adjusted_supply.alias("total_supply"), "ssr_apy")
    )


def _compute_adjusted_balances(
    sampled_balances: DataFrame, clean: Accrual
) -> DataFrame:
    """Return ``partner, hr, step, balance`` with each step's adjustments, excluding hours ineligible at that step."""
    flow_hour = shift_timestamp("hr", -HOUR).alias("hr")
    intra_hour_adjustments = clean.hourly_flows.groupBy("partner", flow_hour).agg(
        F.sum("unsampled").alias("swing")
    )
    member_balances = ledger.active_partner_balances(
        sampled_balances.filter(_is_flaw_removed("membership")),
        clean.inputs.memberships,
    )
    balance = (
        col("balance")
        + coalesce_zero(
            when(_is_flaw_removed("missing_snapshots"), col("missing_opening"))
        )
        + coalesce_zero(when(_is_flaw_removed("sub_hour_swings"), col("swing")))
    )
    return (
        sampled_balances.filter(~_is_flaw_removed("membership"))
        .union(member_balances)
        .join(intra_hour_adjustments, ["partner", "hr"], "left")
        .join(materialize(_estimate_missing_openings(clean)), "partner", "left")
        .select("partner", "hr", "step", balance.alias("balance"))
    )


def _estimate_missing_openings(clean: Accrual) -> DataFrame:
    """Return ``partner, missing_opening``, using the latest snapshot of each address without an opening snapshot."""
    first_week = week_range(clean.period.first_day, clean.period.first_day)
    forward_filled_openings = RunningAccrual(
        clean.inputs, first_week, clean.terms
    ).opening.select("partner", "anchor_balance")
    signed_balances = forward_filled_openings.union(
        clean.opening.selectExpr("partner", "-anchor_balance")
    )
    return signed_balances.groupBy("partner").agg(
        F.sum("anchor_balance").alias("missing_opening")
    )


def _decompose_gap(
    totals: DataFrame, weekly_payments: DataFrame, period: Period
) -> DataFrame:
    """Compute each cause from the differences between per-step payouts (columns named by step number) and ``paid``."""
    step_columns = [str(step) for step in _STEPS]
    # Within the reported weeks, a partner absent from the report is owed 0. Any other missing payout is unknown.
    joined = totals.withColumn("unknown", coalesce(*step_columns).isNull()).join(
        weekly_payments, PAYOUT_KEY, "full"
    )
    is_unknown = coalesce(
        "unknown", ~col("week_start").between(period.first_day, period.last_week)
    )

    *step_amounts, members_only_amount = map(coalesce_zero, step_columns)
    paid = coalesce_zero("paid")
    payer_checked_membership = F.abs(members_only_amount - paid) < F.abs(
        step_amounts[-1] - paid
    )
    owed = when(payer_checked_membership, members_only_amount).otherwise(
        step_amounts[-1]
    )
    step_amounts += [owed, when(is_unknown, paid).otherwise(owed), paid]
    breakdown = joined.select(
        *PAYOUT_KEY,
        col("0").alias("computed"),
        "paid",
        cents_difference(step_amounts[0], paid).alias("gap"),
        *(
            cents_difference(*pair).alias(cause)
            for cause, pair in zip(CAUSES, pairwise(step_amounts))
        ),
    )
    contributions = (
        expr(f"struct({cause} * sign(gap) AS size, '{cause}' AS name)")
        for cause in CAUSES
    )
    return breakdown.withColumn(
        "main_cause", when(col("gap") != 0, greatest(*contributions)["name"])
    )
