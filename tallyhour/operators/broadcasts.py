"""All of the library's broadcast hints, each guarded by a size threshold.

A DataFrame above the threshold is returned unchanged. It then falls back to a shuffle join, where adaptive
query execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhour.periods import Period
from tallyhour.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on file sizes and very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table, such as the registry, if its estimated size is within the threshold."""
    return (
        broadcast(lookup)
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def broadcast_if_few_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows``, the caller's bound on its row count, is within the threshold."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def counted(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table of data-dependent size, and broadcast it if its row count is within the threshold."""
    materialized_df = materialize(lookup)
    return broadcast_if_few_rows(materialized_df, materialized_df.count())


def broadcast_hourly(df: DataFrame, period: Period) -> DataFrame:
    """Broadcast a DataFrame that has at most one row per hour of ``period``."""
    return broadcast_if_few_rows(df, period.hours)


def broadcast_per_partner(
    df: DataFrame, registry: DataFrame, rows_per_partner: int
) -> DataFrame:
    """Broadcast a narrow DataFrame that has at most ``rows_per_partner`` rows for each partner in ``registry``."""
    return (
        broadcast(df)
        if estimate_size_bytes(registry) * rows_per_partner <= MAX_BROADCAST_BYTES
        else df
    )
