"""Reconcile computed payouts against actual payments. All amounts are whole cents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from tallyhour.functions.money import (
    cents_difference,
    cents_percent,
    cents_sum,
    coalesce_zero,
)
from tallyhour.functions.utc import (
    explode_weeks,
    midnight,
    shift_timestamp,
    week_start_from_timestamp,
)
from tallyhour.operators import broadcasts
from tallyhour.operators.calendars import distinct_partners
from tallyhour.operators.skew import join_lookup
from tallyhour.periods import Period
from tallyhour.sources.scratch import materialize

PAYOUT_KEY = ["week_start", "partner"]


def deduplicate_payments(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per payment.

    Rows that share a ``payment_id`` are exact duplicates, so only the required columns are shuffled.
    """
    return payments.select("payment_id", *PAYOUT_KEY, "paid", *extra_columns).distinct()


def aggregate_weekly_payments(payments: DataFrame) -> DataFrame:
    """Aggregate each payout's instalments, net of refunds, into ``week_start, partner, n_payments, paid``."""
    aggregations = count("*").alias("n_payments"), cents_sum("paid").alias("paid")
    return deduplicate_payments(payments).groupBy(PAYOUT_KEY).agg(*aggregations)


def _with_delta(df: DataFrame, computed_column: str, paid_column: str) -> DataFrame:
    delta = cents_difference(computed_column, paid_column)
    return df.withColumns(
        {"delta": delta, "delta_pct": cents_percent(delta, paid_column)}
    )


def reconcile_payouts(report: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join payouts and payments into ``week_start, partner, computed, paid, delta, delta_pct``."""
    computed = report.select(*PAYOUT_KEY, col("total_boost").alias("computed"))
    joined = computed.join(
        aggregate_weekly_payments(payments).drop("n_payments"), PAYOUT_KEY, "full"
    )
    return _with_delta(joined, "computed", "paid")


def weekly_totals(reconciled: DataFrame) -> DataFrame:
    """Return each week's computed and paid totals, their difference, and the number of unmatched rows."""
    totals = reconciled.groupBy("week_start").agg(
        cents_sum("computed").alias("computed_total"),
        cents_sum("paid").alias("paid_total"),
        count_if(expr("computed IS NULL OR paid IS NULL")).alias("n_unmatched"),
    )
    return _with_delta(totals, "computed_total", "paid_total").select(
        "week_start",
        "computed_total",
        "paid_total",
        "delta",
        "delta_pct",
        "n_unmatched",
    )


def payout_accuracy(reconciled: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Return each partner's error range and the number of weeks within the absolute or percentage tolerance.

    A missing tolerance is never satisfied.
    """
    within_tolerance = expr("abs(delta) <= max_abs OR abs(delta_pct) <= max_pct")
    return (
        reconciled.join(broadcasts.broadcast_if_small(tolerances), "partner", "left")
        .groupBy("partner")
        .agg(
            count("delta").alias("weeks_compared"),
            count_if(within_tolerance).alias("weeks_within"),
            F.min("delta").alias("min_delta"),
            F.max("delta").alias("max_delta"),
            F.min("delta_pct").alias("min_delta_pct"),
            F.max("delta_pct").alias("max_delta_pct"),
        )
    )


def compute_running_arrears(
    report: DataFrame, payments: DataFrame, period: Period, grace_period: timedelta
) -> DataFrame:
    """Return ``week_start, partner, owed_to_date, paid_to_date, arrears`` for each row of ``report``.

    Each week includes payments for that week and earlier weeks of ``period``, made up to ``grace_period``
    after the week ends. An amount is booked in the first week that includes it, then carried forward.
    """
    booking_week = greatest(
        "week_start",
        week_start_from_timestamp(shift_timestamp("paid_at", -grace_period)),
    )
    paid = (
        deduplicate_payments(
            payments.filter(
                col("week_start").between(period.first_day, period.last_week)
            ),
            "paid_at",
        )
        .groupBy("partner", booking_week.alias("booked"))
        .agg(cents_sum("paid").alias("paid"))
    )
    owed = report.selectExpr(
        "partner", "week_start AS booked", "total_boost AS owed", "true AS reported"
    )
    return (
        owed.unionByName(paid, allowMissingColumns=True)
        .withColumn("week_start", explode_weeks("booked", lit(period.last_week)))
        .groupBy(PAYOUT_KEY)
        .agg(
            coalesce_zero(cents_sum("owed")).alias("owed_to_date"),
            coalesce_zero(cents_sum("paid")).alias("paid_to_date"),
            bool_or(expr("reported AND booked = week_start")).alias("reported"),
        )
        .filter("reported")
        .drop("reported")
        .withColumn("arrears", cents_difference("owed_to_date", "paid_to_date"))
    )


def double_payments(payments: DataFrame) -> DataFrame:
    """Return payments that duplicate an earlier one under a new id, each with the ``original_id``.

    Duplicates share a week, partner, recipient and positive amount. The original is found by aggregation
    and joined back, so a large group of duplicates is never sorted in a single task.
    """
    duplicate_key = [*PAYOUT_KEY, "recipient", "paid"]
    candidates = payments.filter("recipient IS NOT NULL AND paid > 0")
    earliest_id = F.min(struct("paid_at", "payment_id"))["payment_id"]
    originals = (
        candidates.groupBy(duplicate_key)
        .agg(
            earliest_id.alias("original_id"),
            expr("min(payment_id) < max(payment_id) AS has_twins"),
        )
        .filter("has_twins")
    )
    duplicates = join_lookup(candidates, materialize(originals), duplicate_key).filter(
        "payment_id != original_id"
    )
    return duplicates.select("payment_id", "original_id", *duplicate_key).distinct()


def ineligible_payments(
    payments: DataFrame,
    registry: DataFrame,
    memberships: DataFrame,
    residual_label: str,
) -> DataFrame:
    """Find payments to partners that are unregistered or had no active membership that week.

    Returns ``week_start, partner, reason, n_payments, paid``.
    """
    known_partners = distinct_partners(registry).withColumn("known", lit(True))
    weekly_payments = aggregate_weekly_payments(
        payments.filter(col("partner") != residual_label)
    )
    valid_memberships = broadcasts.broadcast_if_small(memberships).filter(
        "valid_to IS NULL OR valid_from < valid_to"
    )
    is_active_member = (
        expr("known AND partner = member")
        & (col("valid_from") < midnight(date_add("week_start", 7)))
        & (col("valid_to").isNull() | (col("valid_to") > midnight("week_start")))
    )
    reason = when(col("known"), "not_member").otherwise("unknown_partner")
    return (
        weekly_payments.join(
            broadcasts.broadcast_per_partner(known_partners, registry, 1),
            "partner",
            "left",
        )
        .join(
            valid_memberships.withColumnRenamed("partner", "member"),
            is_active_member,
            "left_anti",
        )
        .select(*PAYOUT_KEY, reason.alias("reason"), "n_payments", "paid")
    )
