"""Test that large loads write each wide row once and shuffle only when needed to avoid small files."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tallyhour import Store
from tallyhour.operators import broadcasts, layout
from tallyhour.operators.matching import split_by_keys
from tallyhour.plans import loading
from tallyhour.sources.store import BUCKET
from tallyhour.streaming import balances, logs
from tallyhour.streaming.runner import TriggerConfig
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_row_tuples,
)
from tests.support.plans import get_final_plan
from tests.support.tables import write_tables

N_ROWS = 100_000


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """Write two large files ingested a month apart. Both have duplicates; the second resends and corrects earlier rows."""
    folder = write_tables(tmp_path_factory.mktemp("backlog"))
    for month, first_id in [(2, 0), (3, N_ROWS)]:
        ids = (
            spark.range(first_id, first_id + N_ROWS)
            .union(spark.range(40))
            .union(spark.range(10))
        )
        ids.coalesce(1).selectExpr(
            "id AS transfer_id",
            "timestamp_seconds(unix_seconds(TIMESTAMP '2026-01-20 00:00:00Z') + id div 4) AS block_time",
            "DATE '2026-01-20' AS block_date",
            "DATE '2026-01-01' AS block_month",
            "'PEGD' AS token_symbol",
            f"md5(string(if(id < 20, -id - 100 * {month}, id % 997))) AS from_owner",
            "md5(string(pmod(xxhash64(id), 3000))) AS to_owner",
            "pmod(xxhash64(-id), 100000) / 100 AS amount",
            f"TIMESTAMP '2026-0{month}-10 00:00:00Z' AS ingested_at",
        ).write.parquet(f"{folder}/transfers.parquet", mode="append")
    return folder


@pytest.fixture
def writes(monkeypatch):
    """Record the path and DataFrame of every Parquet write."""
    original_write = DataFrameWriter.parquet
    recorded_writes = []

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        recorded_writes.append((path, writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


def assert_written_without_repartition(writes, table, n_writes):
    plans = [get_final_plan(df) for path, df in writes if f"/{table}/" in path][
        :n_writes
    ]
    assert len(plans) == n_writes and not any(
        "REBALANCE" in plan or "REPARTITION" in plan for plan in plans
    )


@pytest.mark.parametrize("n_listed", [0, 50, 300])
def test_split_by_keys_matches_anti_and_semi_joins_for_any_key_count(
    spark, monkeypatch, n_listed
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 60)
    df = spark.range(20_000).selectExpr("id", "nullif(id div 2, 7) AS key")
    keys_df = spark.range(n_listed).selectExpr("nullif(7 * (id div 2), 14) AS key")
    for split_df, join_type in zip(
        split_by_keys(df, keys_df, ["key"]), ["left_anti", "left_semi"], strict=True
    ):
        assert_same_rows(
            to_row_tuples(split_df),
            to_row_tuples(df.join(keys_df, "key", join_type).select(df.columns)),
        )


@pytest.mark.parametrize(
    ("bucket", "shuffled"), [("id div 50000", False), ("id % 64", True)]
)
def test_shuffles_only_unclustered_rows_and_splits_oversized_partitions(
    spark, monkeypatch, bucket, shuffled
):
    monkeypatch.setattr(layout, "ROWS_PER_SORT", 60_000)
    df = layout.repartition_if_needed(
        spark.range(0, 200_000, 1, 2).selectExpr(
            "id", f"nullif({bucket}, 0) AS {BUCKET}"
        ),
        BUCKET,
    )
    assert ("Exchange" in get_final_plan(df)) == shuffled
    assert to_row_tuples(df.selectExpr("count(*)", "count(DISTINCT id)")) == [
        (200_000, 200_000)
    ]
    assert (
        shuffled
        or to_row_tuples(df.groupBy(spark_partition_id()).count().select("count"))
        == [(50_000,)] * 4
    )


def test_high_cardinality_addresses_are_dictionary_encoded(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.range(0, 600_000, 1, 1)
    store.replace(
        "table", df.selectExpr("sha1(string(pmod(xxhash64(id), 40000))) AS address")
    )
    assert sum(store.write_sizes("table").values()) < 6 * 600_000


def test_balance_backlog_is_logged_without_shuffle(
    spark, backlog, writes, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ADDRESS_BUCKETS", 2)
    result = balances.stream_holder_balances(
        spark, backlog, tmp_path, pace=TriggerConfig(max_files_per_batch=2)
    )
    assert_matches_sql_definition(result, "stream_holder_balances", backlog)
    assert_written_without_repartition(writes, "deliveries", 2)
    assert_written_without_repartition(writes, "activity", 2)


def test_large_ledger_upserts_are_written_without_shuffle(
    spark, backlog, writes, tmp_path
):
    assert_matches_sql_definition(
        loading.upsert_transfers(spark, backlog, tmp_path), "upsert_transfers", backlog
    )
    assert_written_without_repartition(writes, "ledger", 2)


@pytest.mark.parametrize("same_run", [True, False])
def test_compaction_uses_one_task_per_partition_without_shuffle(
    spark, writes, tmp_path, monkeypatch, same_run
):
    monkeypatch.setattr(layout, "PARTITIONS_PER_WRITE", 3)
    store, df = Store(spark, tmp_path), spark.range(0, 500, 1, 4).selectExpr(
        "id", f"int(id % 5) AS {BUCKET}"
    )
    store.replace("table", df, BUCKET)
    store.publish()
    store = store if same_run else Store(spark, tmp_path)
    layout.compact(store, "table", [BUCKET], 2**20)
    assert not any(
        "Exchange" in get_final_plan(compacted_df) for _, compacted_df in writes[1:]
    )
    assert [compacted_df.rdd.getNumPartitions() for _, compacted_df in writes[1:]] == [
        3,
        2,
    ]
    assert [
        len(sizes) for sizes in layout.get_partition_file_sizes(store, "table").values()
    ] == [1] * 5
    assert_same_rows(
        to_row_tuples(store.read("table", with_bucket=True)), to_row_tuples(df)
    )


def test_transfer_version_backlog_is_logged_without_shuffle(
    spark, backlog, writes, tmp_path
):
    result = logs.stream_unique_transfers(
        spark, backlog, tmp_path, TriggerConfig(max_files_per_batch=2)
    )
    assert_matches_sql_definition(result, "stream_unique_transfers", backlog)
    assert_written_without_repartition(writes, "transfer_log", 2)
