"""Test that streaming results match batch results regardless of micro-batch boundaries, row order and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tallyhour import InputError, Inputs, Store, Terms, catalog
from tallyhour.operators import layout
from tallyhour.plans import reports
from tallyhour.sources.scans import filter_by_arrival_time
from tallyhour.streaming import aggregates, balances, editions, logs
from tallyhour.streaming.runner import TriggerConfig
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_row_tuples,
)
from tests.support.failures import fail_at_publish
from tests.support.tables import (
    HIGH_RATE,
    LOW_RATE,
    at,
    make_call,
    append_file,
    make_snapshot,
    make_transfer,
    write_tables,
)

SOURCE_TABLE_BY_JOB = dict.fromkeys(
    [*aggregates.__all__, *balances.__all__, *logs.__all__], "transfers"
)
SOURCE_TABLE_BY_JOB |= {
    "stream_rate_history": "traces",
    "stream_daily_supply": "balances",
}
SINGLE_FILE_TRIGGER = TriggerConfig(max_files_per_batch=1)


@pytest.fixture(scope="module")
def interrupted_runs(spark, pool, awkward_rows, tmp_path_factory):
    """Run each stream on three files of shuffled rows, injecting failures before one publish and after another."""
    original_publish = Store.publish
    failure_points = {}

    def publish_or_fail(store, **progress):
        failure_point = failure_points.pop((store.root, progress.get("batch_id")), None)
        if failure_point != "before":
            original_publish(store, **progress)
        if failure_point:
            raise RuntimeError("stopped by the test")

    def run_with_failures(name, base_dir):
        job = catalog.JOBS[name]
        source_table = SOURCE_TABLE_BY_JOB[name]
        output = str(base_dir / "store")
        first_batch, second_batch, third_batch = (
            awkward_rows[source_table][n::3] for n in range(3)
        )
        folder = write_tables(
            base_dir / "raw", **awkward_rows | {source_table: first_batch}
        )
        failure_points.update({(output, 1): "before", (output, 2): "after"})
        for rows in (second_batch, third_batch):
            append_file(folder, source_table, rows)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(spark, folder, output, pace=SINGLE_FILE_TRIGGER)
        return job(spark, folder, output, pace=SINGLE_FILE_TRIGGER).toArrow(), folder

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "publish", publish_or_fail)
        yield {
            name: pool.submit(run_with_failures, name, tmp_path_factory.mktemp(name))
            for name in SOURCE_TABLE_BY_JOB
        }


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_interrupted_stream_matches_batch_result(interrupted_runs, job):
    result, folder = interrupted_runs[job].result()
    assert_matches_sql_definition(result, job, folder)


def test_stream_reads_partitioned_ledger(spark, awkward, tmp_path):
    unpartitioned = Inputs(spark, awkward)
    unpartitioned.transfers.write.partitionBy("block_month").parquet(
        str(tmp_path / "transfers.parquet")
    )
    partitioned = Inputs(spark, tmp_path, balances=unpartitioned.balances)
    assert_matches_sql_definition(
        balances.stream_holder_balances(spark, partitioned),
        "stream_holder_balances",
        awkward,
    )


def test_correction_fully_retracts_original_transfer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "MERGE_WIDTH", 2)
    incorrect_transfer = make_transfer("2026-02-02", "a", "typo", 30, transfer_id=1)
    rows = [make_transfer("2026-01-10", "a", "b", 5), incorrect_transfer]
    folder = write_tables(
        tmp_path / "raw",
        transfers=rows,
        balances=[make_snapshot("2026-01-04", "a", 100)],
    )
    balances.stream_holder_balances(spark, folder, tmp_path / "store")

    append_file(
        folder,
        "transfers",
        [make_transfer("2026-01-08", "a", "c", 3, transfer_id=1, arrived="2026-02-03")],
    )
    append_file(folder, "transfers", [incorrect_transfer])
    result = balances.stream_holder_balances(
        spark, folder, tmp_path / "store", pace=SINGLE_FILE_TRIGGER
    )
    assert sorted(to_row_tuples(result)) == [
        ("a", 92, at("2026-01-10")),
        ("b", 5, at("2026-01-10")),
        ("c", 3, at("2026-01-08")),
    ]


def test_week_to_date_advances_with_as_of_without_new_rows(spark, awkward, tmp_path):
    week_start_rows = to_row_tuples(
        aggregates.stream_week_to_date(
            spark, awkward, tmp_path, as_of=at("2026-03-16 00:30")
        )
    )
    assert [row[1:] for row in week_start_rows] == [(0, None, None, None, None)] * 5
    assert_matches_sql_definition(
        aggregates.stream_week_to_date(spark, awkward, tmp_path),
        "stream_week_to_date",
        awkward,
    )


def test_stream_rejects_restart_with_changed_settings(spark, frame, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path / "raw", registry=[("A", "alpha")]))
    output = tmp_path / "store"
    aggregates.stream_hourly_flows(spark, inputs, output)
    with pytest.raises(InputError, match="stream: changed"):
        logs.stream_unique_transfers(spark, inputs, output)
    with pytest.raises(InputError, match="token: changed"):
        aggregates.stream_hourly_flows(spark, inputs, output, Terms(token="PEGE"))
    with pytest.raises(InputError, match="registry: changed"):
        aggregates.stream_hourly_flows(
            spark, inputs.replace(registry=frame("registry", [("A", "beta")])), output
        )


def test_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    folder = write_tables(
        tmp_path / "raw", transfers=[make_transfer("2026-02-02", "a", "b", 1)]
    )
    output = tmp_path / "store"
    logs.stream_unique_transfers(spark, folder, output)
    append_file(folder, "transfers", [make_transfer("2026-01-06", "b", "c", 2)])
    last_year = time.time() - 365 * 86_400
    os.utime(max(Path(folder, "transfers.parquet").iterdir()), (last_year, last_year))
    assert logs.stream_unique_transfers(spark, folder, output).count() == 2


def test_polling_stream_ingests_new_files(spark, pool, tmp_path):
    session = spark.newSession()
    output = tmp_path / "store"
    folder = write_tables(
        tmp_path / "raw", transfers=[make_transfer("2026-02-02", "a", "b", 1)]
    )
    trigger = TriggerConfig(poll_every=timedelta(seconds=0.5))
    future = pool.submit(logs.stream_unique_transfers, session, folder, output, trigger)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while Store(spark, output).progress.get("batch_id") != batch_id:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    try:
        wait_for_batch(0)
        append_file(folder, "transfers", [make_transfer("2026-02-03", "b", "c", 2)])
        wait_for_batch(1)
    finally:
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result().count() == 2


def test_polling_report_advances_as_of_and_applies_new_rates(
    spark, pool, tmp_path, monkeypatch
):
    session = spark.newSession()
    output = tmp_path / "store"
    elapsed = [0]
    monkeypatch.setattr(
        aggregates, "time", SimpleNamespace(monotonic=lambda: elapsed[0])
    )
    rows = [make_transfer("2026-04-06 02:00", "x", "A", 1e6)]
    folder = write_tables(tmp_path / "raw", transfers=rows, registry=[("A", "alpha")])
    trigger = TriggerConfig(poll_every=timedelta(seconds=0.5))
    future = pool.submit(
        aggregates.stream_week_to_date,
        session,
        folder,
        output,
        at("2026-04-06 01:30"),
        pace=trigger,
    )

    def wait_for_report(hour):
        deadline = time.monotonic() + 300
        while (store := Store(spark, output)).progress.get("as_of") != at(
            hour
        ).isoformat():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)
        return to_row_tuples(store.read("week_to_date"))

    try:
        assert wait_for_report("2026-04-06 01:00") == [("alpha", 1, 0, None, 0, None)]
        append_file(folder, "traces", [make_call("2026-04-06", LOW_RATE)])
        elapsed[0] = 3 * 3600
        assert wait_for_report("2026-04-06 04:00") == [("alpha", 4, 5e5, 9.13, 0, 9.13)]
    finally:
        for query in session.streams.active:
            query.stop()
    assert future.result().count() == 1


def test_live_payouts_match_point_in_time_reports_after_late_data(
    spark, pool, tmp_path
):
    output = tmp_path / "store"
    folder = write_tables(
        tmp_path / "raw",
        traces=[make_call("2026-01-01", LOW_RATE)],
        transfers=[
            make_transfer("2026-03-29 23:30", "x", "A", 1e6),
            make_transfer("2026-04-06 02:00", "A", "x", 5e5),
        ],
        registry=[("A", "alpha")],
        bonuses=[("alpha", 168.0)],
    )
    with fail_at_publish(after=True):
        editions.stream_live_payouts(spark, folder, output)
    append_file(
        folder,
        "traces",
        [make_call("2026-03-31", HIGH_RATE, arrived="2026-04-02 10:00")],
    )
    append_file(
        folder,
        "balances",
        [make_snapshot("2026-03-29", "A", 1e6), make_snapshot("2026-03-29", None, 3e6)],
    )
    with fail_at_publish():
        editions.stream_live_payouts(spark, folder, output)

    def build_expected_report(as_of):
        raw = Inputs(spark, folder)
        ingested = {
            name: filter_by_arrival_time(raw.table(name), end=as_of)
            for name in ("traces", "transfers", "balances")
        }
        return [
            (as_of, *row)
            for row in to_row_tuples(
                reports.current_payouts(spark, raw.replace(**ingested), as_of)
            )
        ]

    as_of_times = map(
        at,
        [
            "2026-03-30 00:00",
            "2026-03-30 02:00",
            "2026-04-02 11:00",
            "2026-04-06 03:00",
        ],
    )
    assert_same_rows(
        to_row_tuples(editions.stream_live_payouts(spark, folder, output)),
        sum(pool.map(build_expected_report, as_of_times), []),
    )
