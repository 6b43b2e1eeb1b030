"""Reconcile snapshots against the ledger, and detect negative balances that indicate missing transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    lag,
    last,
    least,
    lit,
    when,
    xxhash64,
)

from tallyhour.functions.money import as_money, exact_decimal_sum, coalesce_zero
from tallyhour.functions.utc import midnight, utc_date
from tallyhour.operators.matching import split_by_keys
from tallyhour.operators.running import (
    preceding_rows_window,
    cumulative_window,
    with_running_sums,
    sliced_evenly,
)
from tallyhour.sources.scratch import materialize_and_clean_up, materialize


def aggregate_between_snapshots(
    snapshots: DataFrame, flows: DataFrame, key: str, amount_columns: Sequence[str]
) -> DataFrame:
    """Return ``key, day, previous_day, change, *amount_columns`` for each pair of a key's consecutive snapshots.

    ``snapshots`` has ``key, day, balance``, and ``change`` is the difference between the two days' total
    balances, however far apart they are. ``flows`` has ``key, day, *amount_columns``, and each amount is
    summed over ``(previous_day, day]``. Rows are pre-aggregated to one per key and day before windowing.
    """
    daily_totals = (
        snapshots.select(key, "day", "balance")
        .unionByName(
            flows.select(key, "day", *amount_columns), allowMissingColumns=True
        )
        .filter(col(key).isNotNull())
        .groupBy(key, "day")
        .agg(
            *(
                exact_decimal_sum(name).alias(name)
                for name in ("balance", *amount_columns)
            )
        )
    )
    running_sums = {
        name: coalesce_zero(F.sum(name).over(cumulative_window([key], "day")))
        for name in amount_columns
    }
    key_window = Window.partitionBy(key).orderBy("day")
    return (
        daily_totals.withColumns(running_sums)
        .filter("balance IS NOT NULL")
        .select(
            key,
            "day",
            lag("day").over(key_window).alias("previous_day"),
            (col("balance") - lag("balance").over(key_window)).alias("change"),
            *(
                (col(name) - lag(name).over(key_window)).alias(name)
                for name in amount_columns
            ),
        )
        .filter("previous_day IS NOT NULL")
    )


def _find_overdraft_candidate_days(flows: DataFrame) -> DataFrame:
    """Return ``address, day, carried`` for days on which the balance would be negative if all outflows came first.

    The balance cannot be negative on any other day. ``carried`` is the net flow of the days skipped since the
    address's previous candidate day.
    """
    daily_flows = (
        flows.withColumn("delta", as_money("delta"))
        .groupBy("address", "day")
        .agg(
            coalesce_zero(F.sum("delta")).alias("net"),
            F.sum(least("delta", lit(0))).alias("outflow"),
        )
    )
    previous_closing = lag(expr("opening + net")).over(
        Window.partitionBy("address").orderBy("day")
    )
    return (
        daily_flows.withColumn(
            "opening",
            coalesce_zero(F.sum("net").over(preceding_rows_window(["address"], "day"))),
        )
        .filter("opening + outflow < 0")
        .select(
            "address",
            "day",
            (col("opening") - coalesce_zero(previous_closing)).alias("carried"),
        )
    )


def _prune_flows_to_candidate_days(flows: DataFrame) -> DataFrame:
    """Keep only the flows on overdraft candidate days, preserving all negative balance periods.

    The net flow of skipped days is carried forward as a single row at the start of the next candidate day.
    """
    dated_flows = flows.withColumn("day", utc_date("block_time"))
    candidate_days = materialize(_find_overdraft_candidate_days(dated_flows))
    # Prefilter on a compact hash to drop most flows before any shuffle. The join on the full key removes collisions.
    hash_column = {"key_hash": xxhash64("address", "day")}
    _, prefiltered = split_by_keys(
        dated_flows.withColumns(hash_column),
        candidate_days.withColumns(hash_column),
        ["key_hash"],
    )
    join_condition = expr("flow.address <=> risk.address AND flow.day <=> risk.day")
    matched_flows = prefiltered.alias("flow").join(
        candidate_days.alias("risk"), join_condition, "left_semi"
    )
    carried_forward = candidate_days.filter("carried != 0").select(
        "address", midnight("day"), "carried"
    )
    return matched_flows.select(
        "address", "block_time", as_money("delta").alias("delta")
    ).union(carried_forward)


@materialize_and_clean_up
def find_negative_balance_periods(flows: DataFrame) -> DataFrame:
    """Return ``address, started_at, ended_at, lowest_balance`` for each continuous period of negative balance.

    ``flows`` has ``address, block_time, delta``, and flows with the same timestamp are netted. ``ended_at`` is
    null for a period that is still open. ``flows`` is read twice: daily totals first prune the days that cannot be
    negative, and only the remaining flows are sorted. A high-volume address's periods are split at slice boundaries,
    and only the segments that touch a boundary, at most two per slice, are merged by address.
    """
    candidate_flows = _prune_flows_to_candidate_days(flows)
    net_flows = (
        candidate_flows.groupBy("address", "block_time")
        .agg(exact_decimal_sum("delta").alias("delta"))
        .filter("delta != 0")
    )
    sliced = sliced_evenly(net_flows, ["address"], ["block_time"])
    balances = with_running_sums(
        sliced, ["address"], ["block_time"], {"balance": "delta"}
    )

    is_negative = expr("balance < 0")
    was_negative = expr("balance - delta < 0")
    period_start = when(~was_negative, col("block_time"))
    slice_window = cumulative_window(["slice", "address"], "block_time")
    segments = (
        balances.filter(is_negative | was_negative)
        .withColumn(
            "started_at", last(period_start, ignorenulls=True).over(slice_window)
        )
        .groupBy("address", "slice", "started_at")
        .agg(
            F.max(when(~is_negative, col("block_time"))).alias("ended_at"),
            F.min("balance").alias("lowest_balance"),
        )
    )

    complete_period_key = when(col("ended_at").isNotNull(), col("started_at"))
    cross_slice_window = cumulative_window(
        ["address", complete_period_key], "slice", asc_nulls_first("started_at")
    )
    return (
        segments.withColumn(
            "started_at", last("started_at", ignorenulls=True).over(cross_slice_window)
        )
        .groupBy("address", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.min("lowest_balance").alias("lowest_balance"),
        )
    )
