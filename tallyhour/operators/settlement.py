"""Convert payouts into payment instructions. All amounts are integer ``cents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, when

from tallyhour.operators import broadcasts
from tallyhour.operators.payments import PAYOUT_KEY
from tallyhour.operators.running import with_running_sums, sliced_evenly

UNASSIGNED = "unassigned"
ACCOUNT_KEY = ["partner", "recipient"]
LINE_KEY = ["week_start", *ACCOUNT_KEY]


def allocate_totals(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate each payout's ``cents`` to recipients by ``weight``, using the largest remainder method.

    Allocations are rounded down, and the leftover cents go one each to the largest remainders, with ties broken by
    ascending ``recipient``. A payout without recipients is allocated in full to ``UNASSIGNED``. ``weights`` must be
    a materialized table of positive decimals with up to six places. Ranking is distributed, so a payout's
    recipients do not have to fit in a single task.
    """
    scaled_weights = weights.select(
        *LINE_KEY, expr("CAST(weight * 1000000 AS decimal(38, 0)) AS units")
    )
    weight_totals = scaled_weights.groupBy(PAYOUT_KEY).agg(F.sum("units").alias("pool"))
    weight_totals = broadcasts.counted(totals.join(weight_totals, PAYOUT_KEY, "left"))
    base_allocations = scaled_weights.join(weight_totals, PAYOUT_KEY).selectExpr(
        *LINE_KEY,
        "pool",
        "units * cents div pool AS floor",
        "units * cents % pool AS remainder",
        "1L AS one",
    )
    order = [desc("remainder"), "recipient"]
    ranked = with_running_sums(
        sliced_evenly(base_allocations, PAYOUT_KEY, order),
        PAYOUT_KEY,
        order,
        {"rank": "one"},
        totals={"left_over": "remainder"},
    )
    unassigned = weight_totals.filter("pool IS NULL").select(
        *PAYOUT_KEY, lit(UNASSIGNED), "cents"
    )
    return ranked.selectExpr(
        *LINE_KEY, "floor + int(rank <= left_over div pool) AS cents"
    ).union(unassigned)


def validate_allocations(totals: DataFrame, allocations: DataFrame) -> None:
    """Raise ``RuntimeError`` unless each payout's allocated ``cents`` sum to its total."""
    allocated_totals = allocations.groupBy(PAYOUT_KEY).agg(
        F.sum("cents").alias("in_parts")
    )
    if (
        mismatch := totals.join(allocated_totals, PAYOUT_KEY, "full")
        .filter("NOT cents <=> in_parts")
        .first()
    ):
        raise RuntimeError(f"the parts of a payout do not add up: {mismatch}")


def status(due_col: str, cleared_col: str) -> Column:
    """Classify an account as ``settled``, ``overpaid``, ``held`` (for review) or ``issued`` (to be paid)."""
    needs_review = (col("recipient") == UNASSIGNED) | ~col(cleared_col).eqNullSafe(True)
    paid_status = when(col(due_col) == 0, "settled").when(col(due_col) < 0, "overpaid")
    return paid_status.when(needs_review, "held").otherwise("issued")


def compute_uninstructed_amounts(
    lines: DataFrame, prior_instructions: DataFrame
) -> DataFrame:
    """Return ``partner, recipient, cents`` for amounts due in excess of outstanding payment instructions.

    ``lines`` holds the ``entitled`` and ``paid`` amounts per recipient and week. ``prior_instructions`` holds
    the cumulative entitlement that each earlier ``batch`` covered for a week.
    """
    covered = prior_instructions.groupBy(LINE_KEY).agg(
        max_by("entitled", "batch").alias("covered")
    )
    return (
        lines.join(covered, LINE_KEY, "left")
        .groupBy(ACCOUNT_KEY)
        .agg(expr("sum(entitled - paid) - greatest(sum(covered - paid), 0) AS cents"))
        .filter("cents > 0")
    )
