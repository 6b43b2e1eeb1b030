"""Test that small batches read and write few partitions, and that compaction limits file counts and preserves rows."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhour import Store, catalog
from tallyhour.operators import layout
from tallyhour.plans import loading
from tallyhour.sources.store import BUCKET
from tallyhour.streaming import balances, logs
from tallyhour.streaming.runner import TriggerConfig
from tests.support.compare import assert_matches_sql_definition
from tests.support.failures import fail_at_publish
from tests.support.tables import (
    at,
    append_file,
    make_snapshot,
    make_transfer,
    write_tables,
)

LATE_ARRIVAL_TIME = at("2026-05-01")
TRANSFERS = [
    make_transfer(
        at("2026-01-20") + timedelta(hours=n), f"a{n}", f"b{n}", 1, transfer_id=n
    )
    for n in range(1000)
]
SNAPSHOTS = [
    make_snapshot(day, f"a{n}", 1, account_id=n)
    for day in ("2026-02-01", "2026-02-02")
    for n in range(500)
]


@pytest.mark.parametrize(
    ("job", "feed", "most_parts"),
    [
        ("upsert_transfers", "transfers", {"ledger": 1}),
        ("stream_holder_balances", "transfers", {"deliveries": 1, "activity": 2}),
        ("stream_unique_transfers", "transfers", {"transfer_log": 1}),
        ("upsert_snapshots", "balances", {"snapshots": 1}),
        ("stream_daily_supply", "balances", {"snapshots": 1}),
    ],
)
def test_one_correction_reads_and_writes_few_partitions(
    spark, tmp_path, monkeypatch, job, feed, most_parts
):
    monkeypatch.setattr(layout, "IDS_PER_RUN", 50)
    input_dir = write_tables(tmp_path / "raw", transfers=TRANSFERS, balances=SNAPSHOTS)
    output_dir = tmp_path / "store"
    initial_kwargs, incremental_kwargs = (
        ({}, {})
        if job.startswith("stream")
        else ({"cuts": []}, {"since": LATE_ARRIVAL_TIME})
    )
    catalog.JOBS[job](spark, input_dir, output_dir, **initial_kwargs)
    initial_store = Store(spark, output_dir)
    original_read = Store.read
    files_read = set()

    def read_and_record_files(store, *args, **kwargs):
        df = original_read(store, *args, **kwargs)
        files_read.update(
            df.inputFiles() if store.version == initial_store.version else []
        )
        return df

    monkeypatch.setattr(Store, "read", read_and_record_files)
    corrections = {
        "transfers": TRANSFERS[7]
        | {
            "amount": 9.0,
            "block_time": at("2026-01-20"),
            "ingested_at": LATE_ARRIVAL_TIME,
        },
        "balances": SNAPSHOTS[7] | {"balance": 9.0, "ingested_at": LATE_ARRIVAL_TIME},
    }
    append_file(input_dir, feed, [corrections[feed]])
    assert_matches_sql_definition(
        catalog.JOBS[job](spark, input_dir, output_dir, **incremental_kwargs),
        job,
        input_dir,
    )
    for table, max_partitions in most_parts.items():
        old_partitions, new_partitions = initial_store.partitions(table), Store(
            spark, output_dir
        ).partitions(table)
        assert (
            len(old_partitions) >= 20
            and 1
            <= sum(
                old_partitions.get(key) != new_partitions[key] for key in new_partitions
            )
            <= max_partitions
        )
        assert (
            sum(
                any(f"{path}/" in file for path in paths for file in files_read)
                for paths in old_partitions.values()
            )
            <= max_partitions
        )
    if balances.BALANCE_CHANGES in initial_store:
        n_before, n_after = (
            original_read(store, balances.BALANCE_CHANGES).count()
            for store in (initial_store, Store(spark, output_dir))
        )
        assert n_after == n_before + 2 and not any(
            balances.BALANCE_CHANGES in file for file in files_read
        )


def test_outlier_id_does_not_widen_range_filter(spark, frame):
    range_filter = layout.build_id_range_filter(
        frame("id long", [(3,), (9_990,), (9_992,)]), "id"
    )
    assert [row.id for row in spark.range(10_000).filter(range_filter).collect()] == [
        3,
        9_990,
        9_991,
        9_992,
    ]


def count_returned_and_scanned_rows(scans):
    """Return the collected rows and the number of rows read from files before filtering."""
    rows = [row for scan in scans for row in scan.collect()]
    leaves = (
        scan._jdf.queryExecution().executedPlan().collectLeaves().head()
        for scan in scans
    )
    return rows, sum(leaf.metrics().apply("numOutputRows").value() for leaf in leaves)


def test_address_lookup_reads_few_pages_of_compacted_log(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ADDRESS_BUCKETS", 2)
    store = Store(spark, tmp_path)
    n_rows = 1_000_000
    rows_per_page = 20_000
    for offset in range(layout.MERGE_WIDTH):
        batch_df = spark.range(offset, n_rows, layout.MERGE_WIDTH).selectExpr(
            "id", "string(id * 7919 % 500000) AS address"
        )
        layout.append_to_log(
            store,
            "log",
            layout.with_address_bucket(batch_df),
            BUCKET,
            sort_by="address",
        )
    assert len(store.write_sizes("log")) == 1

    addresses_df = frame(
        "address string", [(str(n * 7919 % 500_000),) for n in (2, 7, 12)]
    )
    matched_rows, n_scanned = count_returned_and_scanned_rows(
        layout.scan_address_buckets(store, "log", addresses_df)
    )
    assert sorted(row.id for row in matched_rows) == [
        2,
        7,
        12,
        500_002,
        500_007,
        500_012,
    ]
    assert n_scanned <= 3 * 2 * rows_per_page


@pytest.mark.parametrize(
    "wanted",
    [
        "false",
        "id = 1",
        "id < 9",
        "true",
        "address IS NULL",
        "NOT is_valid_utf8(address)",
    ],
)
def test_bucket_scan_returns_each_match_once_with_or_without_point_lookups(
    spark, tmp_path, monkeypatch, wanted
):
    monkeypatch.setattr(layout, "ADDRESS_BUCKETS", 4)
    monkeypatch.setattr(layout, "MAX_PROBES", 2)
    # The invalid UTF-8 address is a synthetic test case.
    address_expr = "CASE id WHEN 38 THEN NULL WHEN 39 THEN string(X'61FF') ELSE concat('a', id) END AS address"
    store = Store(spark, tmp_path)
    df = spark.range(40).selectExpr("id", address_expr)
    layout.append_to_log(
        store, "log", layout.with_address_bucket(df), BUCKET, sort_by="address"
    )
    returned_ids = [
        row.id
        for scan in layout.scan_address_buckets(store, "log", df.filter(wanted))
        for row in scan.collect()
    ]
    assert len(returned_ids) == len(set(returned_ids)) and set(returned_ids) >= {
        row.id for row in df.filter(wanted).collect()
    }


@given(st.lists(st.integers(1, 10) | st.integers(1, 10**6), min_size=1, max_size=300))
def test_size_tiered_compaction_keeps_write_count_and_amplification_logarithmic(
    batch_sizes,
):
    write_sizes, n_rewritten = [], 0
    for size in batch_sizes:
        write_sizes.append(size)
        if n := layout.count_writes_to_merge(write_sizes):
            write_sizes[-n:] = [sum(write_sizes[-n:])]
            n_rewritten += write_sizes[-1]
        assert len(write_sizes) <= layout.MERGE_WIDTH * (
            1 + math.log2(sum(write_sizes))
        )
    assert n_rewritten <= sum(batch_sizes) * math.log(
        sum(batch_sizes), layout.MERGE_WIDTH - 1
    )


def test_log_compaction_merges_small_writes_and_skips_large_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MERGE_WIDTH", 3)
    input_dir = write_tables(tmp_path / "raw", transfers=TRANSFERS[3:])
    output_dir = tmp_path / "store"
    logs.stream_unique_transfers(spark, input_dir, output_dir)
    [large_write] = Store(spark, output_dir).write_sizes("transfer_log")
    for n in range(3):
        append_file(input_dir, "transfers", [TRANSFERS[n], TRANSFERS[-1]])
    result_df = logs.stream_unique_transfers(
        spark, input_dir, output_dir, TriggerConfig(max_files_per_batch=1)
    )
    assert_matches_sql_definition(result_df, "stream_unique_transfers", input_dir)
    oldest_write, _ = Store(spark, output_dir).write_sizes("transfer_log")
    assert (
        oldest_write == large_write and Store(spark, output_dir).unused_folders() == []
    )


def test_balance_stream_bounds_write_and_space_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ADDRESS_BUCKETS", 2)
    rng = random.Random(1)
    output_dir = tmp_path / "store"
    addresses = [rng.randbytes(20).hex() for _ in range(20_000)]

    def make_batch(batch_id):
        """Return 150 new transfers and up to five corrections that change an earlier transfer's time and both owners."""
        ids = [
            *range(150 * batch_id, 150 * (batch_id + 1)),
            *rng.sample(range(150 * batch_id), min(batch_id, 5)),
        ]
        times = (
            at("2026-01-20") + timedelta(seconds=rng.randrange(10**6)) for _ in ids
        )
        ingested_at = LATE_ARRIVAL_TIME + timedelta(hours=batch_id)
        return [
            make_transfer(
                t, *rng.sample(addresses, 2), 1, transfer_id=n, arrived=ingested_at
            )
            for n, t in zip(ids, times)
        ]

    opening_snapshots = [
        make_snapshot("2026-01-04", address, 5) for address in addresses[:10_000]
    ]
    input_dir = write_tables(
        tmp_path / "raw", transfers=make_batch(0), balances=opening_snapshots
    )
    for batch_id in range(1, 50):
        append_file(input_dir, "transfers", make_batch(batch_id))

    original_publish = Store.publish
    all_file_sizes = {}
    bytes_written = []
    bytes_on_disk = []

    def measure_and_publish(store, **progress):
        current_file_sizes = {
            file: file.stat().st_size for file in output_dir.rglob("*.parquet")
        }
        all_file_sizes.update(current_file_sizes)
        bytes_written.append(sum(all_file_sizes.values()))
        bytes_on_disk.append(sum(current_file_sizes.values()))
        original_publish(store, **progress)

    monkeypatch.setattr(Store, "publish", measure_and_publish)
    result_df = balances.stream_holder_balances(
        spark, input_dir, output_dir, pace=TriggerConfig(max_files_per_batch=1)
    )
    assert_matches_sql_definition(result_df, "stream_holder_balances", input_dir)
    batch_bytes = bytes_written[1] - bytes_written[0]
    assert len(bytes_written) == 51 and Store(spark, output_dir).unused_folders() == []
    for n in range(1, 51):
        assert (
            bytes_written[n] - bytes_written[0] <= 4 * n * batch_bytes
            and bytes_on_disk[n]
            <= 2 * (bytes_on_disk[0] + n * batch_bytes) + batch_bytes
        )


def test_compacted_ledger_has_no_duplicates_when_read_as_plain_parquet(
    spark, awkward, tmp_path
):
    loading.compact_ledger(spark, awkward, tmp_path)
    files = set(tmp_path.rglob("*.parquet"))
    parquet_df = spark.read.parquet(str(tmp_path / "ledger")).select(list(TRANSFERS[0]))
    assert_matches_sql_definition(parquet_df, "upsert_transfers", awkward)
    assert len(files) == len(Store(spark, tmp_path).partitions("ledger"))
    loading.compact_ledger(spark, None, tmp_path, maintain_only=True)
    assert set(tmp_path.rglob("*.parquet")) == files


def test_maintain_only_recovers_from_failure_without_duplicating_rows_or_deleting_old_files(
    spark, awkward, tmp_path
):
    def assert_parquet_matches_reference(path):
        assert_matches_sql_definition(
            spark.read.parquet(path).select(list(TRANSFERS[0])),
            "upsert_transfers",
            awkward,
        )

    loading.upsert_transfers(spark, awkward, tmp_path)
    initial_location = Store(spark, tmp_path).location("ledger")
    with fail_at_publish():
        loading.compact_ledger(spark, None, tmp_path, maintain_only=True)
    old_files = set(tmp_path.rglob("*.parquet"))
    assert_matches_sql_definition(
        loading.compact_ledger(spark, None, tmp_path, maintain_only=True),
        "compact_ledger",
        awkward,
    )

    store = Store(spark, tmp_path)
    files = set(tmp_path.rglob("*.parquet"))
    assert_parquet_matches_reference(initial_location)
    assert_parquet_matches_reference(store.location("ledger"))
    unused_files = {
        file
        for folder in store.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert unused_files == old_files < files and len(files - old_files) == len(
        store.partitions("ledger")
    )

    loading.compact_ledger(spark, None, tmp_path, maintain_only=True)
    assert set(tmp_path.rglob("*.parquet")) == files
    assert_matches_sql_definition(
        loading.upsert_transfers(spark, awkward, tmp_path, cuts=[]),
        "upsert_transfers",
        awkward,
    )


def test_compacted_location_excludes_superseded_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path / "raw", transfers=TRANSFERS[:5])
    output_dir = tmp_path / "store"
    loading.upsert_transfers(spark, input_dir, output_dir, cuts=[])
    append_file(
        input_dir,
        "transfers",
        [TRANSFERS[0] | {"amount": 9.0, "ingested_at": LATE_ARRIVAL_TIME}],
    )
    loading.upsert_transfers(spark, input_dir, output_dir, since=LATE_ARRIVAL_TIME)
    assert pq.read_table(output_dir / "ledger").num_rows == 10
    assert_matches_sql_definition(
        loading.compact_ledger(spark, None, output_dir, maintain_only=True),
        "compact_ledger",
        input_dir,
    )
    assert pq.read_table(Store(spark, output_dir).location("ledger")).num_rows == 5
