"""Backtest jobs that reconcile computed payouts with actual payments and validate the payment records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhour.operators import payments
from tallyhour.periods import WEEK
from tallyhour.plans.accrual import Accrual
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "reconcile_payouts",
    "weekly_totals",
    "payout_accuracy",
    "payout_arrears",
    "double_payments",
    "ineligible_payments",
]


def reconcile_payouts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compare each computed weekly payout with the amount paid, keeping unmatched rows.

    ``delta`` is computed minus paid, and ``delta_pct`` is ``delta`` as a percentage of the amount paid.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    return payments.reconcile_payouts(accrual.report, accrual.inputs.payments)


def weekly_totals(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Summarize the backtest as total computed versus total paid per week."""
    return payments.weekly_totals(reconcile_payouts(spark, source, as_of, terms))


def payout_accuracy(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each partner's backtest error range and the number of weeks within its tolerance."""
    inputs = Inputs.of(spark, source)
    return payments.payout_accuracy(
        reconcile_payouts(spark, inputs, as_of, terms), inputs.tolerances
    )


def payout_arrears(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    grace: timedelta = WEEK,
) -> DataFrame:
    """Compute running arrears per partner: the cumulative amount owed minus the amount paid on time.

    Each week's row includes payments made up to ``grace`` after the week ends. Negative arrears mean
    that the partner was overpaid.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    return payments.compute_running_arrears(
        accrual.report, accrual.inputs.payments, accrual.period, grace
    )


def double_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find instalments that appear to have been paid twice, as opposed to duplicate records of one payment."""
    return payments.double_payments(Inputs.of(spark, source).payments)


def ineligible_payments(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Find payments to unregistered partners, or for weeks in which the partner was not a member."""
    inputs = Inputs.of(spark, source)
    return payments.ineligible_payments(
        inputs.payments, inputs.registry, inputs.memberships, terms.residual_label
    )
