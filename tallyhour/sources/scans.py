"""Filters on traces, transfers and balances, written to allow predicate pushdown and partition pruning."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhour.periods import to_utc


def scan_traces(traces: DataFrame, start_date: date) -> DataFrame:
    """Return the calls made on or after ``start_date``."""
    return traces.filter(col("block_date") >= start_date)


def scan_transfers(
    transfers: DataFrame,
    token: str | None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter transfers by token and date range ``[start, end)``. Pass ``None`` to skip a filter.

    The ledger is partitioned by ``block_month``. Spark cannot infer a month filter from a date filter,
    so each bound is also applied to that column to enable partition pruning.
    """
    if token is not None:
        transfers = transfers.filter(col("token_symbol") == token)
    day = col("block_date")
    month = col("block_month")
    if start is not None:
        transfers = transfers.filter((month >= start.replace(day=1)) & (day >= start))
    if end is not None:
        transfers = transfers.filter((month < end) & (day < end))
    return transfers


def scan_balances(
    balances: DataFrame,
    token: str | None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter snapshots by token and date range ``[start, end)``. Pass ``None`` to skip a filter."""
    if token is not None:
        balances = balances.filter(col("token_symbol") == token)
    if start is not None:
        balances = balances.filter(col("day") >= start)
    if end is not None:
        balances = balances.filter(col("day") < end)
    return balances


def filter_by_arrival_time(
    df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the rows with ``ingested_at`` in the range ``[start, end)``."""
    if start is not None:
        df = df.filter(col("ingested_at") >= to_utc(start))
    if end is not None:
        df = df.filter(col("ingested_at") < to_utc(end))
    return df
