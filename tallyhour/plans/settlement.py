"""Payout settlement: compute each recipient's outstanding amount and issue payment instructions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, struct, to_json

from tallyhour.functions.money import coalesce_zero, to_integer_cents
from tallyhour.operators import broadcasts, layout, settlement
from tallyhour.operators.payments import PAYOUT_KEY, deduplicate_payments
from tallyhour.operators.settlement import ACCOUNT_KEY, LINE_KEY, UNASSIGNED
from tallyhour.plans.accrual import Accrual
from tallyhour.plans.depositors import compute_depositor_weights
from tallyhour.plans.quality import payout_precheck
from tallyhour.sources.inputs import Source
from tallyhour.sources.scratch import materialize_and_clean_up, materialize
from tallyhour.sources.store import Store
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = ["recipient_settlement"]

INSTRUCTIONS = "payment_instructions"
INSTRUCTED_WEEKS = "instructed_weeks"
REVIEW = "review"


@materialize_and_clean_up
def recipient_settlement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute the amounts due to each partner's depositors for the reported weeks and write payment instructions.

    Each positive payout is allocated to the cent, pro rata by depositor balance, and netted against the
    payments for those weeks. An account is ``held`` if its recipient is unknown or its partner fails
    ``payout_precheck``. Held and overpaid accounts are written to the ``review`` table.

    Other accounts with an amount due are ``issued`` as a new ``batch`` of ``payment_instructions``. Issuing is
    idempotent: amounts instructed in an earlier batch but not yet paid are not reissued in a rerun or a later week.
    """
    accrual = Accrual.at(spark, source, as_of, terms)
    store = Store.open(spark, output)
    store.pin(token=terms.token)
    lines = _build_weekly_lines(accrual)
    prechecks = broadcasts.counted(
        payout_precheck(spark, accrual.inputs, as_of, terms).select(
            "partner", "cleared"
        )
    )
    accounts = materialize(
        lines.withColumn("due", expr("entitled - paid"))
        .groupBy(ACCOUNT_KEY)
        .agg(*((F.sum(name) / 100).alias(name) for name in ("entitled", "paid", "due")))
        .join(prechecks, "partner", "left")
        .withColumn("status", settlement.status("due", "cleared"))
        .drop("cleared")
    )
    _issue_instructions(
        store,
        lines.join(accounts.filter("status = 'issued'"), ACCOUNT_KEY, "left_semi"),
        accrual,
    )
    store.replace(
        REVIEW,
        layout.repartition_for_write(accounts.filter("status IN ('held', 'overpaid')")),
    )
    store.publish()
    return accounts


def _build_weekly_lines(accrual: Accrual) -> DataFrame:
    """Return ``week_start, partner, recipient, entitled, paid`` for registered partners, with amounts in cents."""
    inputs, period = accrual.inputs, accrual.period

    def filter_registered(df: DataFrame) -> DataFrame:
        return df.join(
            broadcasts.broadcast_if_small(inputs.registry), "partner", "left_semi"
        )

    payouts = filter_registered(accrual.report).filter("total_boost > 0")
    totals = materialize(
        payouts.select(*PAYOUT_KEY, to_integer_cents("total_boost").alias("cents"))
    )
    weights = compute_depositor_weights(accrual).withColumnRenamed(
        "depositor", "recipient"
    )
    allocations = materialize(settlement.allocate_totals(totals, weights))
    settlement.validate_allocations(totals, allocations)

    payments = filter_registered(inputs.payments).filter(
        col("week_start").between(period.first_day, period.last_day)
    )
    deduplicated_payments = deduplicate_payments(payments, "recipient").fillna(
        UNASSIGNED, "recipient"
    )
    return materialize(
        allocations.unionByName(deduplicated_payments, allowMissingColumns=True)
        .groupBy(LINE_KEY)
        .agg(
            coalesce_zero(F.sum("cents")).alias("entitled"),
            coalesce_zero(F.sum(to_integer_cents("paid"))).alias("paid"),
        )
    )


def _issue_instructions(store: Store, lines: DataFrame, accrual: Accrual) -> None:
    """Append payment instructions for the uninstructed amounts in ``lines`` and record the weeks they cover."""
    batch = lit(store.version + 1).alias("batch")
    batch_lines = lines.select(*LINE_KEY, "entitled", batch)
    instructed_weeks = (
        store.read(INSTRUCTED_WEEKS)
        if INSTRUCTED_WEEKS in store
        else batch_lines.limit(0)
    )
    recent_instructed_weeks = instructed_weeks.filter(
        col("week_start") >= accrual.period.first_day
    )
    uninstructed = materialize(
        settlement.compute_uninstructed_amounts(lines, recent_instructed_weeks)
    )
    instruction_id = sha2(to_json(struct(batch, *ACCOUNT_KEY)), 256).alias(
        "instruction_id"
    )
    instructions = uninstructed.select(
        instruction_id, batch, *ACCOUNT_KEY, (col("cents") / 100).alias("amount")
    )
    layout.append_to_log(store, INSTRUCTIONS, instructions)
    layout.append_to_log(
        store,
        INSTRUCTED_WEEKS,
        batch_lines.join(uninstructed, ACCOUNT_KEY, "left_semi"),
        "week_start",
    )
