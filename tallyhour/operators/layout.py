"""Bucketing, partitioning and compaction, so that the cost of a batch scales with the batch, not the table."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from tallyhour.operators import broadcasts
from tallyhour.operators.ranking import top_n_per_group
from tallyhour.sources.folders import HadoopFolder
from tallyhour.sources.store import BUCKET, Store

# Runs of consecutive ids are assigned to buckets round-robin. New ids therefore touch few buckets, and the
# number of directories stays bounded for any id distribution.
ID_BUCKETS, IDS_PER_RUN = 256, 2**20
ADDRESS_BUCKETS = 32

# A log's most recent writes are merged once there are this many of similar size.
MERGE_WIDTH = 4

# Compaction scans each partition separately and combines this many scans into one query plan.
PARTITIONS_PER_WRITE = 64

# Maximum number of address point lookups per bucket. A larger filter would be slower than a full bucket scan.
MAX_PROBES = 64

# Skip the shuffle before a write only if the output files would average at least this many rows.
MIN_ROWS_PER_FILE = 20_000
# Approximate number of rows a task can sort in memory. Larger tasks are read in up to MAX_PASSES passes.
ROWS_PER_SORT, MAX_PASSES = 2_000_000, 8

_MAX_ID_RANGES = 32
# Chosen so that each id range within a run covers about one Parquet page of rows.
_SPANS_PER_RUN = 64


def validate_bucket_layout(store: Store) -> None:
    """Fail if the store was written with a different bucket layout, as lookups would read the wrong buckets."""
    store.pin(layout=(ID_BUCKETS, IDS_PER_RUN, ADDRESS_BUCKETS))


def with_id_bucket(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.withColumn(
        BUCKET, expr(f"int(pmod({id_column} div {IDS_PER_RUN}, {ID_BUCKETS}))")
    )


def with_address_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        BUCKET, expr(f"int(pmod(xxhash64(address), {ADDRESS_BUCKETS}))")
    )


def compute_id_ranges(
    batch: DataFrame, id_column: str, *partition_columns: str
) -> DataFrame:
    """Summarize a batch's row counts and id ranges as ``task, *partition_columns, n_rows, lowest, highest``.

    Ids are grouped by their offset within a run, which bounds the number of ranges per task and partition.
    """
    offset_bin = expr(
        f"pmod({id_column}, {IDS_PER_RUN}) * {_SPANS_PER_RUN} div {IDS_PER_RUN} AS place"
    )
    return (
        tag_rows_with_task_id(batch, *partition_columns, id_column)
        .groupBy("task", *partition_columns, offset_bin)
        .agg(
            count("*").alias("n_rows"),
            F.min(id_column).alias("lowest"),
            F.max(id_column).alias("highest"),
        )
        .drop("place")
    )


def build_id_range_filter(
    batch: DataFrame, id_column: str, spans: DataFrame | None = None
) -> Column:
    """Build a predicate of a few narrow ranges covering the batch's ids, so scans can skip files and row groups.

    If ``spans`` from ``compute_id_ranges`` is given, the batch is read only when a range covers multiple runs.
    """
    id_col = col(id_column)
    point_ranges = batch.select(id_col.alias("lowest"), id_col.alias("highest"))
    spans = point_ranges if spans is None else spans
    crosses_runs = expr(f"lowest div {IDS_PER_RUN} != highest div {IDS_PER_RUN}")
    min_id, max_id, too_wide = spans.agg(
        F.min("lowest"), F.max("highest"), bool_or(crosses_runs)
    ).first()
    if min_id is None:
        return lit(False)
    range_bin = expr(f"lowest div {(max_id - min_id) // _MAX_ID_RANGES + 1}")
    ranges = (
        (point_ranges if too_wide else spans)
        .groupBy(range_bin)
        .agg(F.min("lowest"), F.max("highest"))
        .collect()
    )
    return reduce(operator.or_, (id_col.between(low, high) for _, low, high in ranges))


def scan_address_buckets(
    store: Store, log_name: str, addresses: DataFrame
) -> list[DataFrame]:
    """Return scans of an address-bucketed log that together contain each row for ``addresses`` exactly once.

    Buckets with few requested addresses use point lookups. If the writes are sorted by address, these read about
    one Parquet page per address and write, regardless of log size. Other buckets are scanned in full, so the
    result may also contain rows for other addresses.
    """
    top_addresses = top_n_per_group(
        with_address_bucket(addresses),
        [BUCKET],
        [asc("address")],
        MAX_PROBES + 1,
        "rank",
    )
    # Invalid UTF-8 would be corrupted when collected and turned into a filter literal.
    can_probe = (count("*") <= MAX_PROBES) & bool_and(
        expr("is_valid_utf8(address) IS TRUE")
    )
    keys_by_bucket = dict(
        top_addresses.groupBy(BUCKET)
        .agg(when(can_probe, collect_list("address")))
        .collect()
    )

    def probe_bucket(bucket: int) -> DataFrame:
        # Parquet checks page statistics against each OR operand, but only against the min and max of a long IN list.
        predicate = reduce(
            operator.or_,
            (col("address") == address for address in keys_by_bucket[bucket]),
        )
        return store.read(log_name, [bucket], with_bucket=True).filter(predicate)

    scans = [probe_bucket(bucket) for bucket, keys in keys_by_bucket.items() if keys]
    if full_scan_buckets := [
        bucket for bucket, keys in keys_by_bucket.items() if not keys
    ]:
        scans.append(store.read(log_name, full_scan_buckets, with_bucket=True))
    return scans


def repartition_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows for a partitioned write, so small partitions get few files and large ones get several tasks."""
    return rows.hint("rebalance", *partition_columns)


def tag_rows_with_task_id(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``task, *columns, n_rows``, where ``task`` is the row's Spark partition id and ``n_rows`` is 1."""
    return rows.select(
        spark_partition_id().alias("task"), *columns, lit(1).alias("n_rows")
    )


def compute_task_loads(row_counts: DataFrame, *partition_columns: str) -> DataFrame:
    """Aggregate ``task, *partition_columns, n_rows`` into each task's write load: ``task, n_files, n_rows``."""
    rows_per_file = row_counts.groupBy("task", *partition_columns).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return rows_per_file.groupBy("task").agg(
        count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    )


def repartition_if_needed(
    rows: DataFrame, *partition_columns: str, loads: DataFrame | None = None
) -> DataFrame:
    """Like ``repartition_for_write``, but skip the shuffle for a bucketed table if the rows are already clustered.

    Checking this takes an extra pass over ``rows``, unless ``loads`` provides the output of ``compute_task_loads``
    or upper bounds on it. The counts only affect the execution strategy, never the data.
    """
    if (
        BUCKET not in partition_columns
        or broadcasts.estimate_size_bytes(rows) < 8 * MIN_ROWS_PER_FILE
    ):
        return repartition_for_write(rows, *partition_columns)
    if loads is None:
        loads = compute_task_loads(
            tag_rows_with_task_id(rows, *partition_columns), *partition_columns
        )
    n_files, n_rows, max_task_rows = loads.agg(
        F.sum("n_files"), F.sum("n_rows"), F.max("n_rows")
    ).first()
    if (
        not n_rows
        or n_rows < n_files * MIN_ROWS_PER_FILE
        or max_task_rows > MAX_PASSES * ROWS_PER_SORT
    ):
        return repartition_for_write(rows, *partition_columns)
    n_passes = math.ceil(max_task_rows / ROWS_PER_SORT)
    pass_index = pmod(coalesce(BUCKET, lit(0)), lit(n_passes))
    return reduce(
        DataFrame.union, (rows.filter(pass_index == n) for n in range(n_passes))
    )


def count_writes_to_merge(sizes: Sequence[int]) -> int:
    """Return how many recent writes to merge: the longest suffix whose total is several times its largest write.

    As in size-tiered compaction, a row is only rewritten into a write several times larger. Both write
    amplification and the number of writes therefore grow logarithmically with the size of the log.
    """
    suffixes = (sizes[start:] for start in range(len(sizes) - MERGE_WIDTH + 1))
    return next(
        (
            len(suffix)
            for suffix in suffixes
            if sum(suffix) >= (MERGE_WIDTH - 1) * max(suffix)
        ),
        0,
    )


def append_to_log(
    store: Store,
    log_name: str,
    rows: DataFrame,
    *partition_by: str,
    fold: Callable[[DataFrame], DataFrame] | None = None,
    sort_by: str | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Append ``rows`` to a log, and merge the most recent writes if they are of similar size.

    ``fold`` optionally reduces the merged rows to a smaller, equivalent set. ``sort_by`` is the log's lookup
    column. Each file is sorted by it, so that lookups can skip most of a merged write.
    ``loads`` is passed to ``repartition_if_needed``.
    Returns the appended rows, read back from their files. These remain valid until the store removes replaced files.
    """

    def sort_for_write(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*partition_by, sort_by) if sort_by else df

    existing_writes = set(store.write_sizes(log_name) if log_name in store else ())
    store.append(
        log_name,
        sort_for_write(repartition_if_needed(rows, *partition_by, loads=loads)),
        partition_by,
    )
    sizes = store.write_sizes(log_name)
    appended = store.read_writes(log_name, sizes.keys() - existing_writes)
    if n_to_merge := count_writes_to_merge(list(sizes.values())):
        writes_to_merge = list(sizes)[-n_to_merge:]
        merged = store.read_writes(log_name, writes_to_merge, BUCKET in partition_by)
        repartitioned = repartition_for_write(
            fold(merged) if fold else merged, *partition_by
        )
        store.replace_writes(
            log_name, sort_for_write(repartitioned), partition_by, writes_to_merge
        )
    return appended


def get_partition_file_sizes(store: Store, table: str) -> dict[tuple, list[int]]:
    """Return the file sizes in bytes for each partition of a table, in ascending order."""
    return {
        partition: sorted(
            size
            for path in paths
            for size in HadoopFolder(store.spark, path).data_file_sizes()
        )
        for partition, paths in store.partitions(table).items()
    }


def compact(
    store: Store, table: str, partition_by: Sequence[str], target_bytes: int
) -> None:
    """Compact a published table's small files, so that its ``location`` can end up with no duplicate or stale data.

    A partition is rewritten until no two of its files total less than half of ``target_bytes``. Files from earlier
    runs are never deleted, so if any would be left orphaned, the whole table is rewritten to a new location instead.
    The rewritten rows are verified by checksum. The caller is responsible for publishing the result.
    """

    def get_target_file_counts() -> dict[tuple, int]:
        return {
            partition: min(math.ceil(sum(sizes) / target_bytes), len(sizes) - 1)
            for partition, sizes in get_partition_file_sizes(store, table).items()
            if len(sizes) > 1 and sizes[0] + sizes[1] < target_bytes / 2
        }

    store.remove_own_replaced()
    target_counts, folders = get_target_file_counts(), store.partitions(table)
    has_orphans = any(
        folder.startswith(f"{store.location(table)}/")
        for folder in store.unused_folders()
    )
    if folders and (
        has_orphans
        or not store.wrote(
            path for partition in target_counts for path in folders[partition]
        )
    ):
        current_counts = {
            partition: len(sizes)
            for partition, sizes in get_partition_file_sizes(store, table).items()
        }
        _rewrite_partitions(
            store, table, partition_by, current_counts | target_counts, elsewhere=True
        )
    while target_counts := get_target_file_counts():
        _rewrite_partitions(store, table, partition_by, target_counts)


def _rewrite_partitions(
    store: Store,
    table: str,
    partition_by: Sequence[str],
    file_counts: Mapping[tuple, int],
    elsewhere: bool = False,
) -> None:
    def compute_checksum() -> tuple:
        return (
            store.read(table, file_counts)
            .selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(20)))")
            .first()
        )

    expected_checksum = compute_checksum()
    scans = [
        (part, store.read(table, [part], BUCKET in partition_by).coalesce(n))
        for part, n in file_counts.items()
    ]
    for start in range(0, len(scans), PARTITIONS_PER_WRITE):
        scan_batch = dict(scans[start : start + PARTITIONS_PER_WRITE])
        rows = _union_preserving_partitions(list(scan_batch.values()))
        rows = rows.sortWithinPartitions(*partition_by, rows.columns[0])
        if elsewhere and start == 0:
            store.relocate(table, rows, partition_by)
        else:
            store.replace_partitions(table, rows, partition_by, scan_batch)
    if compute_checksum() != expected_checksum:
        raise RuntimeError(
            f"the rewritten files of {store.root}/{table} do not hold the same rows"
        )


def _union_preserving_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs``, keeping the Spark partitions of each input separate."""
    # Spark runs a union as one task if every input has one partition. Adding a zero-partition range prevents that.
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in dfs[0].schema
    ]
    return reduce(
        DataFrame.union, [*dfs, dfs[0].sparkSession.range(0).select(null_columns)]
    )
