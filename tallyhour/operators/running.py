"""Skew-resistant running totals and maxima.

A window partitioned by a key sorts all of that key's rows in one task, and one address can account for
a third of the ledger. This module instead splits each key's rows into ordered slices. The slices are
summarised with a partial aggregation, and a window over the few summaries gives each slice a header row
holding the aggregate of all earlier slices. A second window then runs within each slice, in parallel.

Input rows need a ``slice`` column, usually from ``slice_by_time`` or ``sliced_evenly``. It must have
bounded cardinality and be non-decreasing along ``order``, which must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, spark_partition_id, struct

from tallyhour.functions import ColumnOrName
from tallyhour.functions.money import coalesce_zero
from tallyhour.functions.utc import time_floor
from tallyhour.sources.scratch import materialize

# About a thousand slots a week: few enough to sort per key, and enough to spread one key over a cluster.
TIME_SLOT = timedelta(minutes=10)

# A time slot is a burst (too large for one task) when it reaches both this row count and this share of all rows.
BURST_ROWS = 10_000
BURST_SHARE = 0.002

TRANSFER_ORDER = ("block_time", "transfer_id")


def cumulative_window(keys: Sequence[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window from a key's first row through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_rows_window(
    keys: Sequence[ColumnOrName], *order: ColumnOrName
) -> WindowSpec:
    """Return a window from a key's first row up to, but excluding, the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def slice_by_time(rows: DataFrame, time_column: str) -> DataFrame:
    """Assign slices by fixed time slots, which need no shuffle and never cross an hour boundary.

    This suits rows netted per timestamp, where a slot holds at most one row per key and block.
    """
    return rows.withColumn("slice", time_floor(time_column, TIME_SLOT))


def sliced_evenly(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition into evenly sized slices regardless of skew, at the cost of a shuffle and a scratch table.

    A small key stays in one slice, so this also suits high-cardinality keys. The range boundaries are
    sampled, so the result is materialized to keep slices consistent across later reads and retries.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order).withColumn("slice", spark_partition_id())
    )


def slice_transfers(
    rows: DataFrame, keys: Sequence[str], ledger: DataFrame
) -> DataFrame:
    """Assign slices to rows that represent individual transfers of ``ledger``, ordered by ``TRANSFER_ORDER``.

    Any number of transfers may share a time slot, so the ledger's rows are first counted per slot. The
    cheaper time-based slicing is used only if there is no burst.
    """
    slot_counts = slice_by_time(ledger, "block_time").groupBy("slice").count()
    max_slot_rows, total_rows = slot_counts.agg(F.max("count"), F.sum("count")).first()
    if total_rows and max_slot_rows >= max(BURST_ROWS, BURST_SHARE * total_rows):
        return sliced_evenly(rows, keys, TRANSFER_ORDER)
    return slice_by_time(rows, "block_time")


def with_running_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and, optionally, per-key totals.

    ``sums`` and ``totals`` map output column names to source columns. A ``sums`` column holds the sum through
    the current row, or 0 if there are no values. A ``totals`` column holds the sum over all of the key's rows.
    """
    totals = totals or {}
    source_columns = dict.fromkeys([*sums.values(), *totals.values()])
    preceding_slices_window = preceding_rows_window(keys, "slice")
    key_window = Window.partitionBy(*keys)
    slice_sums = sliced.groupBy(*keys, "slice").agg(
        *(F.sum(column).alias(column) for column in source_columns)
    )
    headers = slice_sums.select(
        *keys,
        "slice",
        *(
            F.sum(column).over(preceding_slices_window).alias(column)
            for column in source_columns
        ),
        *(
            F.sum(column).over(key_window).alias(name)
            for name, column in totals.items()
        ),
    )
    slice_window = cumulative_window(["slice", *keys], "is_row", *order)
    running_sums = {
        name: coalesce_zero(F.sum(column).over(slice_window))
        for name, column in sums.items()
    }
    return _apply_windows_with_headers(
        sliced,
        headers,
        running_sums | {name: first(name).over(slice_window) for name in totals},
    )


def with_preceding_max(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the column ``name`` with the maximum ``value`` over the key's preceding rows, or null if there are none."""
    sliced = sliced.withColumn(name, value)
    slice_maxima = sliced.groupBy(*keys, "slice").agg(F.max(name).alias(name))
    headers = slice_maxima.withColumn(
        name, F.max(name).over(preceding_rows_window(keys, "slice"))
    )
    slice_window = preceding_rows_window(["slice", *keys], "is_row", *order)
    return _apply_windows_with_headers(
        sliced, headers, {name: F.max(name).over(slice_window)}
    )


def with_previous_value(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the value of ``column`` in the key's previous row, equivalent to ``lag``."""
    with_previous_row = with_preceding_max(
        sliced, keys, order, struct(*order, column), name
    )
    return with_previous_row.withColumn(name, col(name)[column])


def _apply_windows_with_headers(
    sliced: DataFrame, headers: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate ``window_exprs`` over the data and header rows, then drop the headers.

    A header's ``is_row`` is null, so it sorts first within its slice.
    """
    rows = sliced.withColumn("is_row", lit(True)).unionByName(
        headers, allowMissingColumns=True
    )
    return rows.withColumns(window_exprs).filter("is_row").drop("is_row")
