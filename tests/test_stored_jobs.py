"""Test that jobs with persisted tables are resumable, idempotent and independent of input order."""

import pytest

from tallyhour import InputError, Inputs, Period, Store, Terms
from tallyhour.plans import books, hourly, loading
from tallyhour.plans.hourly_table import HourlyBalanceTable
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_row_tuples,
)
from tests.support.failures import fail_at_publish
from tests.support.tables import (
    at,
    append_file,
    as_date,
    make_snapshot,
    make_transfer,
    write_tables,
)

MID_MARCH = at("2026-03-15")


def test_load_transfers_is_idempotent(spark, awkward, awkward_rows, tmp_path):
    with fail_at_publish():
        loading.load_transfers(spark, awkward, tmp_path)
    loading.load_transfers(spark, awkward, tmp_path)
    assert_matches_sql_definition(
        loading.load_transfers(spark, awkward, tmp_path), "load_transfers", awkward
    )

    store = Store(spark, tmp_path)
    stored = store.read("ledger").union(store.read("quarantine").drop("status"))
    assert_same_rows(
        to_row_tuples(stored),
        [tuple(row.values()) for row in awkward_rows["transfers"]],
    )
    assert all("/block_month=" in file for file in store.read("ledger").inputFiles())
    with pytest.raises(InputError, match="ledger: changed"):
        loading.upsert_transfers(spark, awkward, tmp_path)


def test_reports_can_read_stored_ledger(spark, tmp_path):
    rows = [
        make_transfer("2026-01-12", "x", "A", 5),
        make_transfer("2026-01-12", "x", "A", -3),
    ]
    raw = Inputs(
        spark, write_tables(tmp_path / "raw", transfers=rows, registry=[("A", "alpha")])
    )
    loading.load_transfers(spark, raw, tmp_path / "store")
    cleaned = raw.replace(transfers=Store(spark, tmp_path / "store").read("ledger"))
    assert {
        row[2] for row in to_row_tuples(hourly.hourly_balances(spark, cleaned))
    } == {5}


def test_transfer_upserts_are_order_independent_and_resumable(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    recent = loading.upsert_transfers(spark, inputs, tmp_path, since=MID_MARCH)
    assert min(row[-1] for row in to_row_tuples(recent)) >= MID_MARCH
    with fail_at_publish(2):
        loading.upsert_transfers(spark, inputs, tmp_path)
    assert_matches_sql_definition(
        loading.upsert_transfers(spark, inputs, tmp_path), "upsert_transfers", awkward
    )


def test_correction_rewrites_only_old_and_new_month_partitions(spark, frame, tmp_path):
    def upsert(*rows):
        return loading.upsert_transfers(
            spark, Inputs(spark, transfers=frame("transfers", rows)), tmp_path, cuts=[]
        )

    unchanged = make_transfer("2026-01-20", "a", "b", 1)
    corrected = make_transfer("2026-03-20", "a", "b", 2, transfer_id=7)
    original_files = upsert(
        unchanged, make_transfer("2026-02-20", "a", "b", 2, transfer_id=7)
    ).inputFiles()
    result = upsert(corrected)
    assert_same_rows(
        to_row_tuples(result), [tuple(unchanged.values()), tuple(corrected.values())]
    )
    assert set(original_files) & set(result.inputFiles()) == {
        file for file in original_files if "block_month=2026-01-01" in file
    }


def test_snapshot_upserts_are_order_independent_and_resumable(
    spark, awkward_rows, tmp_path
):
    rows = [
        row
        for row in awkward_rows["balances"]
        if as_date("2026-02-24") <= row["day"] <= as_date("2026-03-03")
    ]
    inputs = Inputs(spark, write_tables(tmp_path / "raw", balances=rows))
    loading.upsert_snapshots(spark, inputs, tmp_path / "store", since=MID_MARCH)
    with fail_at_publish(2):
        loading.upsert_snapshots(spark, inputs, tmp_path / "store")
    assert_matches_sql_definition(
        loading.upsert_snapshots(spark, inputs, tmp_path / "store"),
        "upsert_snapshots",
        inputs.folder,
    )


def test_failed_dashboard_refresh_preserves_published_views(spark, sample, tmp_path):
    inputs = Inputs(spark, sample)
    books.dashboard_refresh(spark, inputs, tmp_path)
    with fail_at_publish():
        books.dashboard_refresh(spark, inputs, tmp_path, as_of=MID_MARCH)
    with pytest.raises(InputError):
        books.dashboard_refresh(spark, Inputs(spark, traces=inputs.traces), tmp_path)

    store = Store(spark, tmp_path)
    assert store.progress == {"as_of": "2026-04-08T15:30:00+00:00"}
    for view in (
        "rate_history",
        "weekly_payouts",
        "current_payouts",
        "reconcile_payouts",
        "weekly_totals",
    ):
        assert_matches_sql_definition(store.read(view), view, sample)


def test_weekly_close_resumes_from_open_weeks_and_recloses_only_on_request(
    spark, frame, awkward, tmp_path
):
    inputs = Inputs(spark, awkward)
    with fail_at_publish(after=True):
        books.weekly_close(spark, inputs, tmp_path, weeks_per_step=5)
    partial_store = Store(spark, tmp_path)
    assert len(partial_store.progress["closed_weeks"]) == 5

    book = books.weekly_close(spark, inputs, tmp_path)
    assert_matches_sql_definition(book, "weekly_close", awkward)
    assert set(partial_store.read("payout_book").inputFiles()) < set(book.inputFiles())

    week = as_date("2026-03-02")
    no_bonuses = inputs.replace(bonuses=frame("bonuses", []))
    assert set(books.weekly_close(spark, no_bonuses, tmp_path).inputFiles()) == set(
        book.inputFiles()
    )
    reclosed = to_row_tuples(
        books.weekly_close(
            spark, no_bonuses, tmp_path, first_week=week, last_week=week, reopen=True
        )
    )
    assert len(reclosed) == book.count()
    assert {row[:2] for row in set(reclosed) ^ set(to_row_tuples(book))} == {
        (week, "alpha"),
        (week, "delta"),
    }


def test_weekly_close_rejects_incomplete_week(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="has not ended"):
        books.weekly_close(spark, awkward, tmp_path, last_week=as_date("2026-04-06"))


def test_hourly_refresh_is_resumable_and_idempotent_and_handles_late_data(
    spark, frame, awkward_rows, tmp_path
):
    folder = write_tables(tmp_path / "raw", **awkward_rows)
    output = tmp_path / "store"
    with fail_at_publish(2):
        books.hourly_balance_refresh(spark, folder, output)
    for _ in range(2):
        assert_matches_sql_definition(
            books.hourly_balance_refresh(spark, folder, output),
            "hourly_balance_refresh",
            folder,
        )
    assert Store(spark, output).version == 2

    append_file(
        folder,
        "transfers",
        [make_transfer("2026-02-01 10:30", "w0", "Ee1", 12.5, arrived="2027-01-01")],
    )
    assert_matches_sql_definition(
        books.hourly_balance_refresh(spark, folder, output),
        "hourly_balance_refresh",
        folder,
    )
    assert (
        Store(spark, output).progress["arrived_through"] == "2027-01-01T00:00:00+00:00"
    )

    with pytest.raises(InputError, match="registry: changed"):
        books.hourly_balance_refresh(
            spark,
            Inputs(spark, folder, registry=frame("registry", [("w0", "new")])),
            output,
        )


def test_incremental_hourly_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    start = at("2026-01-12")
    table = HourlyBalanceTable(Store(spark, tmp_path), Terms())
    for now in map(at, ["2026-01-12 01:00", "2026-02-02", "2026-03-01 01:00"]):
        table.refresh(inputs, Period(start, now), arrived_before=now)
    with pytest.raises(ValueError, match="already holds"):
        table.refresh(inputs, Period(start, now), arrived_before=start)
    table.refresh(inputs, Period(start, at("2026-04-06")))
    assert_matches_sql_definition(
        table.read().drop("correction"), "hourly_balances", awkward
    )


def test_hourly_refresh_includes_rows_at_or_before_ingestion_watermark(spark, tmp_path):
    latest = make_transfer("2026-04-01", "x", "A", 5)
    folder = write_tables(
        tmp_path / "raw", transfers=[latest], registry=[("A", "alpha")]
    )
    output = tmp_path / "store"
    books.hourly_balance_refresh(spark, folder, output)
    append_file(
        folder,
        "transfers",
        [
            latest,
            make_transfer("2026-03-31", "x", "A", 1e6, arrived=latest["ingested_at"]),
        ],
    )
    append_file(folder, "balances", [make_snapshot("2026-01-11", "A", 70)])
    for _ in range(2):
        refreshed = books.hourly_balance_refresh(spark, folder, output)
        assert_matches_sql_definition(
            refreshed.drop("correction"), "hourly_balances", folder
        )
    assert Store(spark, output).version == 3
