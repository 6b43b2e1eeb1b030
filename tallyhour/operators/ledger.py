"""Reconstruct partner balances from an opening snapshot and subsequent transfers.

Reconstructed balances are never reconciled with later snapshots. A missing transfer therefore affects
every later hour, and a balance can go negative.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, expr, last, lit

from tallyhour.functions.money import as_money, exact_decimal_sum, coalesce_zero
from tallyhour.functions.utc import (
    SECONDS_PER_HOUR,
    hour_ceiling,
    midnight,
    seconds_between,
    shift_timestamp,
    week_start_from_timestamp,
)
from tallyhour.operators import broadcasts
from tallyhour.operators.flows import signed_flows, filter_tracked
from tallyhour.operators.running import (
    cumulative_window,
    with_running_sums,
    slice_by_time,
)
from tallyhour.periods import DAY, HOUR

# Ledger event types, in the order they are applied when timestamps are equal.
ANCHOR, FLOW, PROBE = 0, 1, 2


def opening_balances(
    registry: DataFrame, balances: DataFrame, start_dates: Sequence[date]
) -> DataFrame:
    """Return ``partner, opened_at, anchor_balance`` for every partner at the start of each of ``start_dates``.

    The balance is the sum of the previous day's snapshots, or 0 if there are none. Older snapshots are not used.
    """
    anchor_days = [start - DAY for start in start_dates]
    snapshots = filter_tracked(balances.filter(col("day").isin(anchor_days)), registry)
    defaults = registry.select(
        "partner", explode(lit(anchor_days)).alias("day"), lit(0.0).alias("balance")
    )
    return (
        snapshots.select(defaults.columns)
        .union(defaults)
        .groupBy("partner", midnight(date_add("day", 1)).alias("opened_at"))
        .agg(exact_decimal_sum("balance").alias("anchor_balance"))
    )


def forward_fill_opening_balances(
    registry: DataFrame,
    balances: DataFrame,
    transfers: DataFrame,
    start_dates: Sequence[date],
) -> DataFrame:
    """Like ``opening_balances``, but forward-fill addresses that have no snapshot for the previous day.

    Such an address gets its latest earlier snapshot, regardless of age, plus subsequent transfers, or 0 if it
    has never had a snapshot. Both tables are reduced to one row per tracked address and day before any shuffle.
    """
    anchor_days = [start - DAY for start in start_dates]
    snapshots = balances.select("address", "day", "balance", lit(None).alias("delta"))
    flows = signed_flows(transfers, ["block_date"]).selectExpr(
        "address", "block_date", "NULL", "delta"
    )
    probes = registry.select(
        "lookup_address", explode(lit(anchor_days)), lit(None), lit(None)
    )
    address_window = cumulative_window(["address"], "day")
    return (
        filter_tracked(
            snapshots.union(flows).union(probes).filter(col("day") <= max(anchor_days)),
            registry,
        )
        .groupBy("partner", "address", "day")
        .agg(
            exact_decimal_sum("balance").alias("balance"),
            exact_decimal_sum("delta").alias("delta"),
        )
        .withColumn("moved", coalesce_zero(F.sum("delta").over(address_window)))
        .withColumn(
            "carried",
            last(expr("balance - moved"), ignorenulls=True).over(address_window)
            + col("moved"),
        )
        .filter(col("day").isin(anchor_days))
        .groupBy("partner", midnight(date_add("day", 1)).alias("opened_at"))
        .agg(coalesce_zero(F.sum("carried")).alias("anchor_balance"))
    )


def ledger_events(
    opening: DataFrame, flows: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Union opening balances, flows and probes into a single ``partner, t, kind, delta`` timeline.

    A probe is a zero-delta event that marks a timestamp at which to sample the balance.
    """

    def to_events(
        df: DataFrame, time_column: str, kind: int, delta_expr: str
    ) -> DataFrame:
        delta = as_money(expr(delta_expr)).alias("delta")
        return df.select(
            "partner", col(time_column).alias("t"), lit(kind).alias("kind"), delta
        )

    timeline = to_events(opening, "opened_at", ANCHOR, "anchor_balance")
    timeline = timeline.union(to_events(flows, "block_time", FLOW, "delta"))
    return (
        timeline
        if probes is None
        else timeline.union(to_events(probes, "hr", PROBE, "0"))
    )


def running_balance(events: DataFrame) -> DataFrame:
    """Compute the running balance over a timeline of any length, returning ``partner, t, kind, delta, balance``.

    Events with the same kind and timestamp have no defined order, so they are aggregated into one row.
    """
    net_events = events.groupBy("partner", "t", "kind").agg(
        coalesce_zero(F.sum("delta")).alias("delta")
    )
    return with_running_sums(
        slice_by_time(net_events, "t"), ["partner"], ["t", "kind"], {"balance": "delta"}
    ).drop("slice")


def hourly_flows(flows: DataFrame, keys: Sequence[str] = ("partner",)) -> DataFrame:
    """Aggregate flows into ``*keys, hr, delta, unsampled``, rounding timestamps up to the hour.

    This reduces the ledger to at most one row per key and hour, regardless of input volume.
    ``unsampled`` is the flows' contribution to the mean balance of the hour before ``hr``, which was
    sampled before they occurred.
    """
    sample_time = hour_ceiling("block_time")
    unsampled = (
        F.sum(col("delta") * seconds_between("block_time", sample_time))
        / SECONDS_PER_HOUR
    )
    return flows.groupBy(*keys, sample_time.alias("hr")).agg(
        exact_decimal_sum("delta").alias("delta"), unsampled.alias("unsampled")
    )


def hourly_balances(
    opening: DataFrame,
    net_flows: DataFrame,
    grid: DataFrame,
    *,
    restart_weekly: bool = False,
) -> DataFrame:
    """Return ``partner, hr, balance`` for each row of ``grid``, including transfers made exactly at ``hr``.

    ``net_flows`` comes from ``hourly_flows``, so each partner's window has at most two rows per hour.
    With ``restart_weekly``, the balance resets each week to that week's opening balance.
    """
    events = ledger_events(
        opening, net_flows.withColumnRenamed("hr", "block_time"), grid
    )
    partition_keys = (
        ["partner", week_start_from_timestamp("t")] if restart_weekly else ["partner"]
    )
    return (
        events.withColumn(
            "balance",
            F.sum("delta").over(cumulative_window(partition_keys, "t", "kind")),
        )
        .filter(col("kind") == PROBE)
        .select("partner", col("t").alias("hr"), "balance")
    )


def time_weighted_balances(
    sampled_balances: DataFrame, net_flows: DataFrame
) -> DataFrame:
    """Return each hour's sample and time-weighted mean as ``partner, hr, sampled_balance, weighted_balance``.

    ``sampled_balances`` comes from ``hourly_balances`` and ``net_flows`` from ``hourly_flows``.
    """
    intra_hour_flows = net_flows.select(
        "partner", shift_timestamp("hr", -HOUR).alias("hr"), "unsampled"
    )
    return sampled_balances.join(intra_hour_flows, ["partner", "hr"], "left").select(
        "partner",
        "hr",
        col("balance").alias("sampled_balance"),
        (col("balance") + coalesce_zero("unsampled")).alias("weighted_balance"),
    )


def active_partner_balances(
    partner_hourly: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Keep rows whose hour starts within one of the partner's membership periods. Overlaps do not duplicate rows."""
    periods = broadcasts.broadcast_if_small(memberships).withColumnRenamed(
        "partner", "member"
    )
    join_condition = expr(
        "partner = member AND valid_from <= hr AND (valid_to IS NULL OR hr < valid_to)"
    )
    return partner_hourly.join(periods, join_condition, "left_semi")
