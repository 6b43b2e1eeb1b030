"""Test the query plan optimizations for large tables: scan pruning, single-pass reads, and broadcast size limits."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhour import Inputs
from tallyhour.operators import broadcasts, flows, skew
from tallyhour.plans import calls, depositors, holders, partners, quality, reports
from tallyhour.sources.scratch import materialize
from tallyhour.streaming import logs
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_row_tuples,
)
from tests.support.plans import get_final_plan, find_file_scans


def get_executed_plan(df):
    df.collect()
    return get_final_plan(df)


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark session options and unset those options after the test."""
    changed_keys = []
    yield lambda key, value: (changed_keys.append(key), spark.conf.set(key, value))
    for key in changed_keys:
        spark.conf.unset(key)


def test_weekly_report_scans_large_tables_once_with_pushdown_and_column_pruning(
    spark, sample, settings
):
    settings("spark.sql.maxMetadataStringLength", 2000)
    plan = get_executed_plan(reports.weekly_payouts(spark, sample))
    [transfer_scan], [trace_scan], snapshot_scans = (
        find_file_scans(plan, "amount"),
        find_file_scans(plan, "input"),
        find_file_scans(plan, "balance"),
    )
    assert (
        "EqualTo(token_symbol,PEGD)" in transfer_scan
        and "GreaterThanOrEqual(block_date,2026-01-12)" in transfer_scan
    )
    assert "transfer_id" not in transfer_scan and "ingested_at" not in transfer_scan
    assert "EqualTo(to_address" in trace_scan and "EqualTo(success,true)" in trace_scan
    [opening_scan] = [scan for scan in snapshot_scans if "address" in scan]
    assert "EqualTo(day,2026-01-11)" in opening_scan and len(snapshot_scans) == 2


def test_partitioned_sources_are_pruned(spark, sample, tmp_path, settings):
    settings("spark.sql.maxMetadataStringLength", 2000)
    unpartitioned_inputs = Inputs(spark, sample)
    unpartitioned_inputs.transfers.write.partitionBy("block_month").parquet(
        str(tmp_path / "transfers.parquet")
    )
    report_df = reports.current_payouts(
        spark, unpartitioned_inputs.replace(transfers=Inputs(spark, tmp_path).transfers)
    )
    assert_matches_sql_definition(report_df, "current_payouts", sample)
    [transfer_scan] = find_file_scans(get_final_plan(report_df), "amount")
    assert (
        ">= 2026-03-01"
        in transfer_scan.partition("PartitionFilters: [")[2].partition("]")[0]
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (reports.membership_payouts, "amount"),
        (partners.partner_statement, "amount"),
        (partners.balance_swings, "amount"),
        (holders.holder_weekly_boost, "amount"),
        (holders.holder_compounded_yield, "amount"),
        (holders.holder_concentration, "balance"),
        (holders.residual_top_holders, "address"),
    ],
)
def test_reused_dataframe_is_scanned_once(spark, sample, job, column):
    assert len(find_file_scans(get_executed_plan(job(spark, sample)), column)) == 1


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (quality.negative_balance_spells, "amount"),
        (quality.transfer_audit_sample, "from_owner"),
        (calls.decode_parameter_calls, "input"),
        (calls.rate_call_audit, "input"),
    ],
)
def test_source_is_not_rescanned_after_materialization(spark, sample, job, column):
    assert find_file_scans(get_executed_plan(job(spark, sample)), column) == []


@pytest.mark.parametrize(
    "job", [holders.residual_top_holders, depositors.partner_top_counterparties]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, job):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(job(spark, sample)).splitlines()
    )


def test_registry_over_broadcast_limit_uses_shuffle_join(
    spark, sample, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = Inputs(spark, sample)
    assert "Broadcast" in get_executed_plan(
        flows.attribute_transfers(inputs.transfers, inputs.registry)
    )

    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 10)
    report_df = reports.weekly_payouts(spark, inputs)
    assert_matches_sql_definition(report_df, "weekly_payouts", sample)
    assert "Broadcast" not in get_final_plan(report_df)


def test_large_lookup_join_does_not_shuffle_hot_key(spark, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 2_000)
    skewed_df = spark.range(0, 12_000, 1, 12).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key"
    )
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS value")

    joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"])
    assert_same_rows(
        to_row_tuples(joined_df), to_row_tuples(skewed_df.join(lookup_df, "key"))
    )
    assert (
        max(Counter(to_row_tuples(joined_df.select(spark_partition_id()))).values())
        < 1_500
    )


def test_skew_joiner_reuses_hot_keys_and_shuffle_across_lookups(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 1)
    original_counted = broadcasts.counted
    recorded_columns = []
    monkeypatch.setattr(
        broadcasts,
        "counted",
        lambda df: recorded_columns.append(df.columns) or original_counted(df),
    )
    with skew.SkewJoiner(
        spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS key"), ["key"]
    ) as joiner:
        joined_dfs = [joiner.join(spark.range(n).toDF("key"), n) for n in (2, 3, 5)]
        assert [len(joined_df.collect()) for joined_df in joined_dfs] == [
            1_001,
            1_002,
            1_003,
        ]
        assert (
            "Exchange"
            not in get_final_plan(joined_dfs[-1])
            .partition("SortMergeJoin")[2]
            .partition("InMemoryTableScan")[0]
        )
    assert recorded_columns.count(["key", "count"]) == 1


def test_hot_address_pairs_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(logs, "PAIRS_PER_TASK", 500)
    flows_df = spark.range(200).selectExpr(
        "'alpha' AS partner",
        "'bot' AS address",
        "id AS transfer_id",
        "timestamp_seconds(id) AS block_time",
        "if(id < 100, 5D, -5D) AS delta",
        "true AS is_new",
    )
    matches_df = logs._match_quick_withdrawals(materialize(flows_df))
    pairs = to_row_tuples(
        matches_df.select("deposit_id", "withdrawal_id", spark_partition_id())
    )
    assert sorted(row[:2] for row in pairs) == [
        (deposit_id, withdrawal_id)
        for deposit_id in range(100)
        for withdrawal_id in range(100, 200)
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 4
    )
