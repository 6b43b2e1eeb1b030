"""Total token supply and the residual (the supply not held by any tracked partner)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from tallyhour.functions import ColumnOrName, as_column
from tallyhour.functions.money import (
    clamp_non_negative,
    exact_decimal_sum,
    coalesce_zero,
)
from tallyhour.functions.utc import utc_date


def daily_supply(balances: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum each day's snapshots into ``*keys, day, total_supply``. The total is null if all balances are null."""
    return balances.groupBy(*keys, "day").agg(
        exact_decimal_sum("balance").alias("total_supply")
    )


def aggregate_daily_holdings(
    balances: DataFrame, keys: Sequence[str] = ("address",)
) -> DataFrame:
    """Sum each holder's accounts into ``*keys, day, balance``, ignoring rows with a null key or balance."""
    non_null_balances = balances.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "balance"))
    )
    return non_null_balances.groupBy(*keys, "day").agg(
        exact_decimal_sum("balance").alias("balance")
    )


def latest_supply(daily: DataFrame) -> DataFrame:
    """Return ``day, supply`` for the latest day, or no rows if the input is empty."""
    return (
        daily.orderBy(desc("day"))
        .limit(1)
        .select("day", col("total_supply").alias("supply"))
    )


def hourly_supply(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``total_supply``, the end-of-day supply for each hour's date, or null if it is missing."""
    return calendar.join(daily, utc_date("hr") == col("day"), "left").drop("day")


def hourly_supply_with_fallback(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Like ``hourly_supply``, but fill every gap, including earlier ones, with the latest day's supply.

    Returns no rows if ``daily`` is empty, since there is no fallback value.
    """
    latest = latest_supply(daily).select(struct("day", "supply")).scalar()
    return (
        hourly_supply(
            calendar.withColumn("newest", latest).filter("newest IS NOT NULL"), daily
        )
        .withColumn("total_supply", coalesce("total_supply", "newest.supply"))
        .drop("newest")
    )


def forward_fill_hourly_supply(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Like ``hourly_supply``, but forward-fill the latest supply into later days whose data has not arrived."""
    latest = latest_supply(daily).select(struct("day", "supply")).scalar()
    fill_value = when(utc_date("hr") > col("newest.day"), col("newest.supply"))
    hourly = hourly_supply(calendar.withColumn("newest", latest), daily)
    return hourly.withColumn("total_supply", coalesce("total_supply", fill_value)).drop(
        "newest"
    )


def tracked_total(partner_hourly: DataFrame) -> DataFrame:
    """Sum all partner balances per hour into ``hr, tracked_total``."""
    return partner_hourly.groupBy("hr").agg(F.sum("balance").alias("tracked_total"))


def untracked_supply(total: ColumnOrName, tracked: ColumnOrName) -> Column:
    """Return ``total - tracked``, clamped at zero. Null ``tracked`` counts as zero; null ``total`` gives null."""
    return clamp_non_negative(as_column(total) - coalesce_zero(tracked))


def all_balances(
    partner_hourly: DataFrame,
    supply: DataFrame,
    residual_label: str,
    keys: Sequence[str] = ("hr",),
) -> DataFrame:
    """Return ``partner, *keys, balance`` for all partners, plus the residual as ``residual_label``.

    The residual rows are unioned with the partner rows before computing the tracked total, so that the
    partner balances and their upstream ledger scan appear only once in the query plan.
    """
    residual = supply.select(
        lit(residual_label).alias("partner"), *keys, "total_supply"
    )
    return (
        partner_hourly.unionByName(residual, allowMissingColumns=True)
        .withColumn("tracked", F.sum("balance").over(Window.partitionBy(*keys)))
        .select(
            "partner",
            *keys,
            coalesce("balance", untracked_supply("total_supply", "tracked")).alias(
                "balance"
            ),
        )
    )


def residual_balance(
    partner_hourly: DataFrame, supply: DataFrame, residual_label: str
) -> DataFrame:
    """Return ``partner, hr, balance`` for only the residual rows of ``all_balances``."""
    return all_balances(partner_hourly, supply, residual_label).filter(
        col("partner") == residual_label
    )
