"""Jobs that maintain cleaned or derived copies of the source tables.

Each job writes to the ``Store`` at ``output``, by default a new one in the session's scratch space, and returns
a result read back from it. An interrupted run never publishes partial writes and is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from tallyhour.functions.money import exact_decimal_sum, cast_decimals_to_double
from tallyhour.operators import deliveries, flows, layout, merges, positions, supply
from tallyhour.operators.merges import LEDGER, LEDGER_PARTS
from tallyhour.periods import DAY, to_utc, start_of_day
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import (
    filter_by_arrival_time,
    scan_balances,
    scan_transfers,
)
from tallyhour.sources.scratch import scratch_scope
from tallyhour.sources.store import Store
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = [
    "load_transfers",
    "upsert_transfers",
    "compact_ledger",
    "upsert_snapshots",
    "rebuild_snapshots",
    "balance_intervals",
]

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
SUPPLY = "supply"
REBUILT_SNAPSHOTS = "rebuilt_snapshots"
INTERVALS = "intervals"


def load_transfers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid transfer rows to ``ledger``, partitioned by month, and invalid rows to ``quarantine``.

    Rows are stored as received, including duplicates. Returns the row count and total amount per day and
    status, which reconcile with the input.
    """
    store = Store.open(spark, output)
    store.pin(ledger="all deliveries")
    transfers = Inputs.of(spark, source).transfers.withColumn(
        "status", deliveries.transfer_status()
    )
    is_accepted = col("status") == deliveries.ACCEPTED
    store.replace(
        LEDGER,
        layout.repartition_for_write(
            transfers.filter(is_accepted).drop("status"), "block_month"
        ),
        "block_month",
    )
    store.replace(QUARANTINE, transfers.filter(~is_accepted).hint("rebalance"))
    store.publish()

    ledger = store.read(LEDGER).withColumn("status", lit(deliveries.ACCEPTED))
    return (
        ledger.unionByName(store.read(QUARANTINE))
        .groupBy("block_date", "status")
        .agg(
            count("*").alias("n_rows"),
            exact_decimal_sum("amount").cast("double").alias("amount"),
        )
    )


def upsert_transfers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cuts: Sequence[datetime] | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert deliveries into ``ledger``, keeping the latest row for each transfer, and return the table.

    Rows are merged in batches by arrival time, split at ``cuts``: by default the start of the ``as_of``
    month and of the previous month. A scheduled run passes ``since`` to read only rows that arrived from
    that time on. Overlap with earlier runs is safe, because an older delivery never overwrites a newer one.
    """
    store = Store.open(spark, output)
    for batch in _iter_arrival_batches(
        Inputs.of(spark, source).transfers, as_of, cuts, since
    ):
        _merge_and_publish(store, batch)
    return store.read(LEDGER)


@scratch_scope()
def _merge_and_publish(store: Store, batch: DataFrame) -> None:
    merges.merge_transfers(store, batch)
    store.publish()
    store.remove_own_replaced()


def compact_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    since: datetime | None = None,
    target_mb: float = 128,
    maintain_only: bool = False,
) -> DataFrame:
    """Upsert deliveries into ``ledger``, compact its small files, and return daily row counts and amounts.

    The latest batch is merged twice, as happens with overlapping scheduled runs; ``maintain_only`` skips merging.
    Afterwards any Parquet reader sees each transfer once at ``Store.location("ledger")``, and the result is computed
    from such a direct read. A partition is skipped unless two of its files total less than half of ``target_mb``.
    A run deletes only files that it wrote: if obsolete files from earlier runs would remain, it rewrites the
    full ledger to a new location and logs the old one for the directory's owner to delete.
    """
    store = Store.open(spark, output)
    if not maintain_only:
        batches = list(
            _iter_arrival_batches(
                Inputs.of(spark, source).transfers, as_of, None, since
            )
        )
        for batch in [*batches, batches[-1]]:
            _merge_and_publish(store, batch)
    if LEDGER not in store:
        raise ValueError(f"{store.root} holds no ledger")
    store.pin(ledger="latest deliveries")

    def format_file_stats() -> str:
        file_sizes = [
            size
            for partition in layout.get_partition_file_sizes(store, LEDGER).values()
            for size in partition
        ]
        return f"{len(file_sizes)} files of {sum(file_sizes)} bytes"

    stats_before = format_file_stats()
    layout.compact(store, LEDGER, LEDGER_PARTS, round(target_mb * 2**20))
    if store.has_unpublished_writes:
        store.publish()
    store.remove_own_replaced()
    log.info(
        "the ledger had %s, and has %s at %s",
        stats_before,
        format_file_stats(),
        store.location(LEDGER),
    )
    if unused_folders := store.unused_folders():
        log.warning(
            "the ledger is at %s; no longer kept up to date: %s",
            store.location(LEDGER),
            " ".join(unused_folders),
        )

    ledger = (
        spark.read.parquet(store.location(LEDGER))
        if store.partitions(LEDGER)
        else store.read(LEDGER)
    )
    return ledger.groupBy("block_date").agg(
        count("*").alias("n_rows"),
        count_distinct("transfer_id").alias("n_transfers"),
        exact_decimal_sum("amount").cast("double").alias("amount"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def upsert_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cuts: Sequence[datetime] | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert late and restated deliveries into ``snapshots``, and return the derived ``supply`` table.

    ``cuts`` and ``since`` are as in ``upsert_transfers``. The supply for each day affected by a batch is published
    together with its snapshots. ``n_restated`` counts the accounts whose snapshot a later delivery replaced.
    """
    store = Store.open(spark, output)
    keys = ["day", "token_symbol"]

    def aggregate_supply(snapshots: DataFrame) -> DataFrame:
        return (
            snapshots.filter("token_symbol IS NOT NULL")
            .groupBy(keys)
            .agg(
                count("*").alias("n_accounts"),
                count_if(expr("first_ingested_at < ingested_at")).alias("n_restated"),
                exact_decimal_sum("balance").alias("total_supply"),
                count("balance").alias("n_balances"),
            )
        )

    for batch in _iter_arrival_batches(
        Inputs.of(spark, source).balances, as_of, cuts, since
    ):
        supply_df, affected_days = merges.merge_snapshots(
            store, batch, SUPPLY, keys, aggregate_supply
        )
        supply_or_null = expr("if(n_balances > 0, total_supply, NULL)")
        merges.replace_days(
            store,
            SUPPLY,
            supply_df.filter("n_accounts > 0").withColumn(
                "total_supply", supply_or_null
            ),
            affected_days,
        )
        store.publish()
    return cast_decimals_to_double(
        merges.read_summary(store, SUPPLY).drop("n_balances")
    )


def _iter_arrival_batches(
    rows: DataFrame,
    as_of: datetime,
    cuts: Sequence[datetime] | None,
    since: datetime | None,
) -> Iterator[DataFrame]:
    if cuts is None:
        month_start = to_utc(as_of).date().replace(day=1)
        cuts = [
            start_of_day((month_start - DAY).replace(day=1)),
            start_of_day(month_start),
        ]
    boundaries = [
        cut for cut in sorted(map(to_utc, cuts)) if since is None or cut > to_utc(since)
    ]
    for start, end in pairwise([since, *boundaries, None]):
        yield filter_by_arrival_time(rows, start, end)


def rebuild_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Rebuild every holder's end-of-day balances from the first snapshot and the ledger, and store them.

    This also backfills days with missing snapshots. Inputs are deduplicated to the latest delivery of each row.
    The result has one row per address and completed day with a nonzero balance.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    start_date = terms.ledger_start
    as_of_date = to_utc(as_of).date()
    holder_flows = flows.build_flows_from_snapshot(
        scan_balances(deliveries.get_latest_snapshots(inputs.balances), terms.token),
        scan_transfers(
            deliveries.get_latest_transfers(inputs.transfers),
            terms.token,
            start_date,
            as_of_date,
        ),
        start_date,
    )
    closing_balances = positions.compute_closing_balances(
        holder_flows, last_day=as_of_date - DAY
    )
    store.replace(
        REBUILT_SNAPSHOTS,
        layout.repartition_for_write(cast_decimals_to_double(closing_balances), "day"),
        "day",
    )
    store.publish()
    return store.read(REBUILT_SNAPSHOTS)


def balance_intervals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Collapse the daily snapshots into validity intervals of constant balance per holder, and store them.

    ``valid_to`` is exclusive. A day without a snapshot ends an interval, so expanding the intervals
    reproduces the daily balances exactly.
    """
    store = Store.open(spark, output)
    keys = ["address", "token_symbol"]
    daily_holdings = supply.aggregate_daily_holdings(
        Inputs.of(spark, source).balances, keys
    )
    store.replace(
        INTERVALS,
        cast_decimals_to_double(positions.balance_intervals(daily_holdings, keys)),
    )
    store.publish()
    return store.read(INTERVALS)
