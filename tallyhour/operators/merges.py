"""Merge new rows into stored tables.

Each merge rewrites only the partitions affected by the batch, and leaves publishing to the caller.
Transfer and snapshot merges are idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trunc

from tallyhour.operators import broadcasts, layout
from tallyhour.operators.deliveries import (
    SNAPSHOT_KEY,
    TRANSFER_KEY,
    get_latest_records,
    get_latest_transfers,
)
from tallyhour.operators.layout import repartition_for_write
from tallyhour.operators.matching import split_by_keys
from tallyhour.operators.ranking import top_n_per_group
from tallyhour.sources.scratch import materialize
from tallyhour.sources.store import BUCKET, Store, get_distinct_partitions

LEDGER = "ledger"
DELIVERIES = "deliveries"
SNAPSHOTS = "snapshots"
LEDGER_PARTS = ("block_month", BUCKET)
SNAPSHOT_PARTS = ("day", BUCKET)
_MONTH_COLUMN = "month"


def _with_transfer_bucket(transfers: DataFrame) -> DataFrame:
    return layout.with_id_bucket(transfers, "transfer_id")


@dataclass(frozen=True)
class _DeduplicatedBatch:
    """A deduplicated batch with its id ranges and row counts, computed once to plan both the lookup and the write."""

    rows: DataFrame
    spans: DataFrame
    n_rows: int

    @classmethod
    def of(cls, batch: DataFrame, *partition_columns: str) -> _DeduplicatedBatch:
        rows = get_latest_transfers(batch, to_write=True)
        id_ranges = materialize(
            layout.compute_id_ranges(
                _with_transfer_bucket(rows), "transfer_id", *partition_columns
            )
        )
        return cls(rows, id_ranges, id_ranges.agg(F.sum("n_rows")).first()[0] or 0)


def _lookup_stored_deliveries(
    store: Store, table: str, deduped_batch: _DeduplicatedBatch
) -> DataFrame:
    """Return the stored deliveries of the batch's transfers, adding the batch's ``ingested_at`` as ``arrived``."""
    # A correction may move a transfer to another month, but never to another bucket.
    buckets = get_distinct_partitions(deduped_batch.spans, BUCKET)
    stored = store.read(table, buckets).filter(
        layout.build_id_range_filter(
            deduped_batch.rows, "transfer_id", deduped_batch.spans
        )
    )
    ingestion_times = deduped_batch.rows.selectExpr(
        "transfer_id", "ingested_at AS arrived"
    )
    return stored.join(
        broadcasts.broadcast_if_few_rows(ingestion_times, deduped_batch.n_rows),
        "transfer_id",
    )


def _get_new_and_superseded_rows(
    deduped_batch: _DeduplicatedBatch, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batch rows that are new or newer than their ``existing`` match, and the rows they supersede."""
    existing = materialize(existing)
    up_to_date = existing.filter("ingested_at >= arrived")
    superseded = existing.filter("ingested_at < arrived").drop("arrived")
    if (n_up_to_date := up_to_date.count()) == deduped_batch.n_rows:
        return deduped_batch.rows.limit(0), superseded.limit(0)
    new_rows = (
        split_by_keys(deduped_batch.rows, up_to_date, TRANSFER_KEY)[0]
        if n_up_to_date
        else deduped_batch.rows
    )
    return new_rows, superseded


def merge_transfers(store: Store, batch: DataFrame) -> None:
    """Upsert deliveries into the stored ledger, keeping the latest record for each transfer.

    Only the buckets of the batch's ids are read, and a (month, bucket) partition is rewritten only if it contains a
    row that the batch supersedes.
    """
    store.pin(ledger="latest deliveries")
    layout.validate_bucket_layout(store)
    if LEDGER not in store:
        rows = _with_transfer_bucket(get_latest_transfers(batch, to_write=True))
        store.replace(
            LEDGER, layout.repartition_if_needed(rows, *LEDGER_PARTS), LEDGER_PARTS
        )
        return

    deduped_batch = _DeduplicatedBatch.of(batch, *LEDGER_PARTS)
    existing = _lookup_stored_deliveries(store, LEDGER, deduped_batch).select(
        "transfer_id", "block_month", "ingested_at", "arrived"
    )
    new_rows, superseded = _get_new_and_superseded_rows(deduped_batch, existing)
    partitions = get_distinct_partitions(
        _with_transfer_bucket(superseded), *LEDGER_PARTS
    )
    unchanged, _ = split_by_keys(
        store.read(LEDGER, partitions), superseded, TRANSFER_KEY
    )
    # Give the batch's tasks negative ids so they don't collide with the tasks that read the ledger.
    batch_counts = deduped_batch.spans.selectExpr("-1 - task", *LEDGER_PARTS, "n_rows")
    task_loads = layout.compute_task_loads(
        layout.tag_rows_with_task_id(
            _with_transfer_bucket(unchanged), *LEDGER_PARTS
        ).union(batch_counts),
        *LEDGER_PARTS,
    )
    rows = layout.repartition_if_needed(
        _with_transfer_bucket(unchanged.unionByName(new_rows)),
        *LEDGER_PARTS,
        loads=task_loads,
    )
    store.replace_partitions(LEDGER, rows, LEDGER_PARTS, partitions)


def log_transfers(store: Store, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append new and updated transfers to the delivery log, and return the appended and superseded rows.

    Unlike in the ledger, a correction triggers no rewrite. Superseded rows are dropped when the log is compacted.
    """

    def keep_latest(deliveries: DataFrame) -> DataFrame:
        # Each write contains a transfer at most once, so these window partitions are small.
        return top_n_per_group(
            deliveries, ["transfer_id"], [desc("ingested_at")], 1, "rank"
        ).drop("rank")

    layout.validate_bucket_layout(store)
    if DELIVERIES in store:
        deduped_batch = _DeduplicatedBatch.of(batch, BUCKET)
        new_rows, superseded = _get_new_and_superseded_rows(
            deduped_batch,
            keep_latest(_lookup_stored_deliveries(store, DELIVERIES, deduped_batch)),
        )
        task_loads = layout.compute_task_loads(deduped_batch.spans, BUCKET)
    else:
        new_rows = get_latest_transfers(batch, to_write=True)
        superseded, task_loads = new_rows.limit(0), None
    rows = _with_transfer_bucket(new_rows)
    appended = layout.append_to_log(
        store,
        DELIVERIES,
        rows,
        BUCKET,
        fold=keep_latest,
        sort_by="transfer_id",
        loads=task_loads,
    )
    return appended, superseded


def merge_snapshots(
    store: Store,
    batch: DataFrame,
    summary_table: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, list[date]]:
    """Upsert deliveries into the stored snapshots, rewriting only the affected account buckets.

    The table keeps the latest delivery for each day and account, along with the first ingestion time.
    ``aggregate`` sums snapshots by ``keys``, which must include ``day``. Returns the updated ``summary_table``
    rows for the affected days, and the list of those days. The rows are computed incrementally: the stored
    totals, plus those of the rewritten buckets, minus those of their previous contents.
    """
    layout.validate_bucket_layout(store)
    rows = layout.with_id_bucket(
        batch.withColumn("first_ingested_at", col("ingested_at")), "account_id"
    )
    partitions = get_distinct_partitions(rows, *SNAPSHOT_PARTS)
    days = sorted({day for day, _ in partitions})
    existing = (
        store.read(SNAPSHOTS, partitions, with_bucket=True)
        if SNAPSHOTS in store
        else rows.limit(0)
    )
    merged = get_latest_records(
        rows.unionByName(existing),
        SNAPSHOT_KEY,
        first_ingested_at=F.min("first_ingested_at"),
    )
    store.replace_partitions(
        SNAPSHOTS,
        repartition_for_write(merged, *SNAPSHOT_PARTS),
        SNAPSHOT_PARTS,
        partitions,
    )

    partial_totals = aggregate(store.read(SNAPSHOTS, partitions))
    sum_columns = [name for name in partial_totals.columns if name not in keys]
    if summary_table in store:
        retractions = aggregate(existing).withColumns(
            {name: -col(name) for name in sum_columns}
        )
        stored_totals = store.read(
            summary_table, {day.replace(day=1) for day in days}
        ).filter(col("day").isin(days))
        partial_totals = partial_totals.union(retractions).union(
            stored_totals.select(partial_totals.columns)
        )
    return (
        partial_totals.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        ),
        days,
    )


def upsert(
    store: Store,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    day: Column,
    keep: Column | None = None,
) -> None:
    """Upsert ``updates`` into a summary table, matching rows on ``keys``.

    The table is partitioned by the month of ``day``, which must be determined by ``keys``. An update that
    fails the ``keep`` condition acts as a delete. ``updates`` is read several times.
    """
    updates = updates.withColumn(_MONTH_COLUMN, trunc(day, "month"))
    months = get_distinct_partitions(updates, _MONTH_COLUMN)
    rows = updates if keep is None else updates.filter(keep)
    if table in store:
        rows = rows.unionByName(
            store.read(table, months).join(updates, list(keys), "left_anti")
        )
    store.replace_partitions(
        table, repartition_for_write(rows, _MONTH_COLUMN), _MONTH_COLUMN, months
    )


def replace_days(
    store: Store, table: str, rows: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the given ``days`` of a summary table with ``rows``."""
    months = {day.replace(day=1) for day in days}
    rows = rows.withColumn(_MONTH_COLUMN, trunc("day", "month"))
    if table in store:
        rows = rows.unionByName(
            store.read(table, months).filter(~col("day").isin(list(days)))
        )
    store.replace_partitions(
        table, repartition_for_write(rows, _MONTH_COLUMN), _MONTH_COLUMN, months
    )


def read_summary(store: Store, table: str) -> DataFrame:
    """Read a table maintained by ``upsert`` or ``replace_days``, without its partition column."""
    return store.read(table).drop(_MONTH_COLUMN)
