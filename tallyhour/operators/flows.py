"""Convert transfers to signed flows: balance changes for an address, a partner or a depositor's position."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tallyhour.functions.money import exact_decimal_sum, coalesce_zero
from tallyhour.functions.utc import hour_floor
from tallyhour.operators import broadcasts
from tallyhour.periods import DAY, start_of_day


def with_partner(df: DataFrame, registry: DataFrame, how: str = "left") -> DataFrame:
    """Join to the registry on ``address`` to look up each row's ``partner``, using join type ``how``."""
    lookup = broadcasts.broadcast_if_small(registry).withColumnRenamed(
        "lookup_address", "address"
    )
    return df.join(lookup, "address", how)


def filter_tracked(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows whose ``address`` is in the registry, with their ``partner``."""
    return with_partner(df, registry, "inner")


def filter_untracked(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``address`` that is not in the registry."""
    return with_partner(df.filter("address IS NOT NULL"), registry, "left_anti")


def signed_flows(
    transfers: DataFrame, keep: Sequence[str] = ("block_time",)
) -> DataFrame:
    """Return ``address, *keep, delta``, with one row for each address involved in a transfer.

    The sender is debited and the receiver is credited. A mint or burn has only one leg, and a
    self-transfer produces a single row with a zero delta.
    """
    credit_leg = "to_owner, if(from_owner = to_owner, 0, amount)"
    debit_leg = "nullif(from_owner, to_owner), -amount"
    legs = transfers.selectExpr(
        *keep, f"stack(2, {credit_leg}, {debit_leg}) AS (address, delta)"
    )
    return legs.filter("address IS NOT NULL").select("address", *keep, "delta")


def build_flows_from_snapshot(
    balances: DataFrame, transfers: DataFrame, start: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``address, block_time, *keep, delta``: flows whose running sum is each address's balance.

    Snapshots from the day before ``start`` become opening balances, timestamped at the beginning of ``start``.
    ``transfers`` must begin at the same instant. The ``keep`` columns must exist in both tables.
    """
    snapshots = balances.filter(
        (col("day") == start - DAY) & col("address").isNotNull()
    )
    opening_balances = snapshots.select(
        "address", lit(start_of_day(start)), *keep, "balance"
    )
    return signed_flows(transfers, ["block_time", *keep]).union(opening_balances)


def attribute_transfers(
    transfers: DataFrame, registry: DataFrame, keep: Sequence[str] = ("block_time",)
) -> DataFrame:
    """Return ``partner, *keep, delta``: the signed flows of tracked addresses.

    Unpivoting each transfer into its legs first turns a "sender or receiver" join condition into a plain
    hash join. A transfer between two tracked addresses produces a row for each.
    """
    return filter_tracked(signed_flows(transfers, keep), registry).select(
        "partner", *keep, "delta"
    )


def with_transfer_partners(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``from_partner`` and ``to_partner``, each null where that side is not tracked."""
    lookup = broadcasts.broadcast_if_small(registry)
    for side in ("from", "to"):
        renames = {"lookup_address": f"{side}_owner", "partner": f"{side}_partner"}
        transfers = transfers.join(
            lookup.withColumnsRenamed(renames), f"{side}_owner", "left"
        )
    return transfers


def nullify_untracked_addresses(
    df: DataFrame, registry: DataFrame, *columns: str
) -> DataFrame:
    """Set the untracked addresses in ``columns`` to null, keeping every row.

    Addresses make up most of a row's size, so this reduces shuffle volume for jobs that must shuffle all rows
    but only need partner addresses.
    """
    original_cols = df.columns
    addresses = broadcasts.broadcast_if_small(registry).select("lookup_address")
    for column in columns:
        joined_df = df.join(addresses, col(column) == col("lookup_address"), "left")
        df = joined_df.drop(column).withColumnRenamed("lookup_address", column)
    return df.select(original_cols)


def aggregate_hourly_activity(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``partner, hr, n_transfers, inflow, outflow, net_flow`` for each clock hour with activity.

    Transfers within one partner are excluded, and transfers between two partners count for both.
    """
    unpivot_expr = "stack(2, to_partner, amount, 0D, from_partner, 0D, amount) AS (partner, received, sent)"
    return (
        with_transfer_partners(transfers, registry)
        .filter("from_partner IS DISTINCT FROM to_partner")
        .selectExpr("block_time", unpivot_expr)
        .filter("partner IS NOT NULL")
        .groupBy("partner", hour_floor("block_time").alias("hr"))
        .agg(
            count("*").alias("n_transfers"),
            coalesce_zero(exact_decimal_sum("received")).alias("inflow"),
            coalesce_zero(exact_decimal_sum("sent")).alias("outflow"),
        )
        .withColumn("net_flow", expr("inflow - outflow"))
    )


def get_counterparty_flows(
    transfers: DataFrame, registry: DataFrame, keep: Sequence[str] = ("block_time",)
) -> DataFrame:
    """Return ``partner, address, *keep, delta`` for transfers between a partner and an external address.

    ``delta`` is positive for amounts the external address sent to the partner and negative for amounts it received.
    """
    is_inbound = col("to_partner").isNotNull()
    two_sided_transfers = transfers.filter(
        "from_owner IS NOT NULL AND to_owner IS NOT NULL"
    )
    return (
        with_transfer_partners(two_sided_transfers, registry)
        .filter("(from_partner IS NULL) != (to_partner IS NULL)")
        .select(
            coalesce("to_partner", "from_partner").alias("partner"),
            when(is_inbound, col("from_owner"))
            .otherwise(col("to_owner"))
            .alias("address"),
            *keep,
            when(is_inbound, col("amount")).otherwise(-col("amount")).alias("delta"),
        )
    )


def get_depositor_flows(
    transfers: DataFrame, registry: DataFrame, keep: Sequence[str] = ("block_time",)
) -> DataFrame:
    """Return counterparty flows with a positive amount: deposits where ``delta`` is positive, else withdrawals."""
    return get_counterparty_flows(transfers.filter("amount > 0"), registry, keep)


def inflow_amount() -> Column:
    """Return ``delta`` if it is positive, otherwise null."""
    return expr("CASE WHEN delta > 0 THEN delta END")


def outflow_amount() -> Column:
    """Return the absolute value of ``delta`` if it is negative, otherwise null."""
    return expr("CASE WHEN delta < 0 THEN -delta END")
