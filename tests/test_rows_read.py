"""Test that batch row counts are computed once, reused for planning, and have no effect on the stored rows."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tallyhour import Inputs, Store
from tallyhour.operators import layout, merges
from tallyhour.sources.store import BUCKET
from tallyhour.streaming import balances
from tallyhour.streaming.runner import TriggerConfig
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_row_tuples,
)
from tests.support.tables import at, append_file, make_transfer, write_tables

N_ROWS = 100_000


def append_bulk_transfers(spark, folder, first_id):
    spark.range(first_id, first_id + N_ROWS, 1, 1).selectExpr(
        "id AS transfer_id",
        "timestamp_seconds(unix_seconds(TIMESTAMP '2026-01-20 00:00:00Z') + id div 4) AS block_time",
        "DATE '2026-01-20' AS block_date",
        "DATE '2026-01-01' AS block_month",
        "'PEGD' AS token_symbol",
        "md5(string(id % 97)) AS from_owner",
        "md5(string(pmod(xxhash64(id), 300))) AS to_owner",
        "pmod(xxhash64(-id), 100000) / 100 AS amount",
        "TIMESTAMP '2026-02-10 00:00:00Z' AS ingested_at",
    ).write.parquet(f"{folder}/transfers.parquet", mode="append")
    return Inputs(spark, folder).transfers.filter(f"transfer_id >= {first_id}")


@contextmanager
def track_rows_read(spark):
    """Count the rows read from files, including scratch tables, by Spark stages run inside the block."""
    context = spark.sparkContext._jsc.sc()

    def iter_stage_input_counts():
        context.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    previous_stages = dict(iter_stage_input_counts())
    metrics = SimpleNamespace()
    yield metrics
    metrics.n_rows = sum(
        n_rows
        for stage_id, n_rows in iter_stage_input_counts()
        if stage_id not in previous_stages
    )


def test_merge_counts_batch_once_and_skips_write_on_replay(spark, tmp_path):
    folder = write_tables(tmp_path / "raw")
    store = Store(spark, tmp_path / "store")
    merges.merge_transfers(store, append_bulk_transfers(spark, folder, 0))
    batch = append_bulk_transfers(spark, folder, N_ROWS)
    with track_rows_read(spark) as initial_metrics:
        merges.merge_transfers(store, batch)
    with track_rows_read(spark) as replay_metrics:
        merges.merge_transfers(store, batch)
    assert_matches_sql_definition(store.read(merges.LEDGER), "upsert_transfers", folder)
    # One scan each to find duplicates, count, compare and write. A replay reads its matches twice instead of writing.
    assert (
        N_ROWS <= initial_metrics.n_rows < 4.1 * N_ROWS
        and N_ROWS <= replay_metrics.n_rows < 6.1 * N_ROWS
    )


@pytest.mark.parametrize(
    "far", [100_000, layout.ID_BUCKETS * layout.IDS_PER_RUN, -(2**40)]
)
def test_id_range_filter_stays_selective_for_sparse_ids(frame, far):
    ids = [3, far + 3, far + 4]
    batch = layout.with_id_bucket(
        frame("id long", [(n,) for n in [*ids, None]]).coalesce(1), "id"
    )
    range_filter = layout.build_id_range_filter(
        batch, "id", layout.compute_id_ranges(batch, "id", BUCKET)
    )
    stored = frame("id long", [(n,) for n in [*ids, 2, 4, far // 2, far + 5]])
    assert sorted(row.id for row in stored.filter(range_filter).collect()) == sorted(
        ids
    )


def test_merge_handles_empty_batches_duplicates_stale_rows_and_nulls(
    spark, frame, tmp_path
):
    def make_record(transfer_id, amount, day):
        return make_transfer(
            "2026-01-20", "a", None, amount, arrived=f"2026-02-0{day}"
        ) | {"transfer_id": transfer_id}

    store = Store(spark, tmp_path)
    first_batch = [make_record(1, 1, 2), make_record(2, 2, 2)]
    for rows in (
        first_batch,
        [],
        [*first_batch, *first_batch],
        [make_record(None, 3, 2)],
        [
            make_record(1, 4, 1),
            make_record(2, None, 3),
            make_record(5, 5, 3) | {"block_month": None},
        ],
    ):
        merges.merge_transfers(store, frame("transfers", rows))
    ledger = store.read(merges.LEDGER).select("transfer_id", "amount")
    assert_same_rows(
        to_row_tuples(ledger), [(1, 1.0), (2, None), (None, 3.0), (5, 5.0)]
    )


def test_flow_backlog_is_counted_and_aggregated_in_one_pass(spark, tmp_path):
    folder = write_tables(tmp_path / "raw")
    append_bulk_transfers(spark, folder, 0)
    with track_rows_read(spark) as metrics:
        result = balances.stream_holder_balances(spark, folder, tmp_path / "store")
    assert_matches_sql_definition(result, "stream_holder_balances", folder)
    # Three scans to find duplicates, count and log the input records, then two to aggregate and log their flows.
    assert N_ROWS <= metrics.n_rows < 5.1 * N_ROWS


def test_balance_stream_handles_empty_batches_duplicates_nulls_and_retractions(
    spark, tmp_path
):
    first_batch = [
        make_transfer("2026-01-10", None, "a", 9, transfer_id=1),
        make_transfer("2026-01-11", "a", "b", None, transfer_id=2),
        make_transfer("2026-01-12", "a", "c", 2, transfer_id=3),
        make_transfer("2026-01-13", None, None, 4, transfer_id=4),
    ]
    retraction = make_transfer(
        "2026-01-12", "a", "c", 2, None, transfer_id=3, arrived="2026-02-01"
    )
    folder = write_tables(tmp_path / "raw", transfers=[*first_batch, *first_batch])
    for rows in ([], first_batch, [retraction]):
        append_file(folder, "transfers", rows)
    result = balances.stream_holder_balances(
        spark, folder, tmp_path / "store", pace=TriggerConfig(max_files_per_batch=1)
    )
    assert sorted(to_row_tuples(result)) == [
        ("a", 9, at("2026-01-11")),
        ("b", 0, at("2026-01-11")),
    ]
