"""FIFO matching of withdrawals to deposits using cumulative sums instead of a queue.

If an account's deposited tokens are numbered in arrival order, each withdrawal consumes a contiguous
range of them. The tokens held for at least a given duration are those up to the cumulative deposits
that long before the withdrawal. Each age bucket is therefore a difference of running totals, which
can be computed in parallel even for a single very large account.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, greatest, least, posexplode

from tallyhour.functions.money import exact_decimal_sum, coalesce_zero
from tallyhour.functions.utc import shift_timestamp
from tallyhour.operators.flows import inflow_amount, outflow_amount
from tallyhour.operators.running import (
    with_preceding_max,
    with_running_sums,
    sliced_evenly,
)
from tallyhour.sources.scratch import materialize_and_clean_up, materialize

LONGER = "longer"
UNMATCHED = "unmatched"
OPEN = "open"


@materialize_and_clean_up
def compute_holding_times(
    flows: DataFrame,
    account: Sequence[str],
    report_by: Sequence[str],
    limits: Mapping[str, timedelta],
) -> DataFrame:
    """Bucket deposited amounts by holding time, returning ``*report_by, bucket, amount`` for non-empty buckets.

    ``flows`` has ``*account, block_time, delta``, with a positive delta for deposits. Deposits are applied
    first when timestamps are equal. ``limits`` maps each bucket name to its exclusive upper bound. Amounts
    withdrawn after the largest bound go to ``longer``, and amounts still held go to ``open``. Withdrawals in
    excess of the balance go to ``unmatched`` and are never offset against later deposits.
    """
    buckets = sorted(limits, key=limits.get)
    totals = _compute_cumulative_totals(
        flows, account, [limits[name] for name in buckets]
    )

    # The cumulative unmatched amount is the running maximum of total withdrawals minus total deposits.
    shortfall = expr("withdrawn - deposited")
    with_unmatched = with_preceding_max(totals, account, ["t"], shortfall, "unmatched")
    ranges = with_unmatched.withColumn(
        "first", expr("withdrawn - withdrawal - greatest(unmatched, 0)")
    ).withColumn("last", expr("least(first + withdrawal, deposited)"))

    age_cutoffs = [
        greatest("first", least("last", f"aged_{n}")) for n in range(len(buckets))
    ]
    bucket_bounds = [col("last"), *age_cutoffs, col("first")]
    amounts = {
        name: upper - lower
        for name, (upper, lower) in zip([*buckets, LONGER], pairwise(bucket_bounds))
    }
    amounts[UNMATCHED] = expr("withdrawal - (last - first)")
    amounts[OPEN] = expr("deposit - (last - first)")
    return (
        ranges.groupBy(*report_by)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .unpivot(list(report_by), list(amounts), "bucket", "amount")
        .filter("amount > 0")
    )


def _compute_cumulative_totals(
    flows: DataFrame, account: Sequence[str], ages: Sequence[timedelta]
) -> DataFrame:
    """Return ``deposit`` and ``withdrawal`` per account and flow timestamp ``t``, with their running totals
    ``deposited`` and ``withdrawn``, and ``aged_<n>``, the total deposited at least ``ages[n]`` earlier.
    """
    gross_flows = flows.groupBy(*account, "block_time").agg(
        exact_decimal_sum(inflow_amount()).alias("deposit"),
        exact_decimal_sum(outflow_amount()).alias("withdrawal"),
    )
    # Replicate each deposit at the time it reaches each age threshold, with a separate column per threshold.
    event_times = array(
        "block_time", *(shift_timestamp("block_time", age) for age in ages)
    )
    events = (
        gross_flows.select("*", posexplode(event_times).alias("echo", "t"))
        .filter("echo = 0 OR deposit IS NOT NULL")
        .selectExpr(
            *account,
            "t",
            "echo",
            "if(echo = 0, withdrawal, NULL) AS withdrawal",
            *(
                f"if(echo = {n}, deposit, NULL) AS deposit_{n}"
                for n in range(len(ages) + 1)
            ),
        )
    )
    sum_columns = {"deposited": "deposit_0", "withdrawn": "withdrawal"}
    sum_columns |= {f"aged_{n}": f"deposit_{n + 1}" for n in range(len(ages))}
    order_by = ["t", desc("echo")]
    totals = with_running_sums(
        sliced_evenly(events, account, order_by), account, order_by, sum_columns
    )
    amounts = coalesce_zero("deposit_0").alias("deposit"), coalesce_zero(
        "withdrawal"
    ).alias("withdrawal")
    return materialize(
        totals.filter("echo = 0").select(*account, "slice", "t", *amounts, *sum_columns)
    )
