"""Streaming balances and supply, where a corrected row supersedes its previously delivered version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr, least, lit

from tallyhour.functions.money import (
    as_money,
    exact_decimal_sum,
    coalesce_zero,
    cast_decimals_to_double,
)
from tallyhour.operators import broadcasts, deliveries, flows, layout, merges, supply
from tallyhour.operators.matching import split_by_keys
from tallyhour.periods import DAY
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_balances, scan_transfers
from tallyhour.sources.scratch import materialize, scratch_scope
from tallyhour.sources.store import BUCKET, Store
from tallyhour.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from tallyhour.terms import DEFAULT_TERMS, Terms

__all__ = ["stream_holder_balances", "stream_daily_supply"]

ACTIVITY = "activity"
BALANCE_CHANGES = "balance_changes"
DAILY_SUPPLY = "daily_supply"


def stream_holder_balances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each address's balance and last transfer time from the opening snapshot and the transfer stream.

    Only the latest delivery of a transfer counts, regardless of read order. Applied transfers are logged so that
    a correction can retract them. Each batch upserts addresses by appending deltas, so write volume depends on the
    batch size rather than the table size. ``read_holder_balances`` merges the deltas on read.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    store.pin(
        stream=BALANCE_CHANGES, token=terms.token, ledger_start=terms.ledger_start
    )
    layout.validate_bucket_layout(store)
    if BALANCE_CHANGES not in store:
        with scratch_scope():
            _append_changes(store, _compute_opening_balances(inputs, terms))
        store.publish()

    def process_batch(batch: DataFrame) -> None:
        applied, retracted = (
            _get_signed_flows(df, terms) for df in merges.log_transfers(store, batch)
        )
        net_flows = _compute_net_flows(applied, retracted)
        address_totals, task_loads = _compute_totals_and_task_loads(net_flows)
        activity = layout.with_address_bucket(net_flows.filter("n != 0").drop("delta"))
        layout.append_to_log(
            store,
            ACTIVITY,
            activity,
            BUCKET,
            fold=_aggregate_net_activity,
            sort_by="address",
            loads=task_loads,
        )
        _append_changes(store, _resolve_address_changes(store, address_totals))

    run_stream(
        inputs.stream("transfers", pace.max_files_per_batch), store, process_batch, pace
    )
    return read_holder_balances(store)


def read_holder_balances(store: Store) -> DataFrame:
    """Return ``address, balance, last_transfer`` as last published to ``store`` by ``stream_holder_balances``."""
    balances = _merge_changes(store.read(BALANCE_CHANGES)).filter("n_rows > 0")
    return cast_decimals_to_double(
        balances.select(
            "address", coalesce_zero("balance").alias("balance"), "last_transfer"
        )
    )


def _append_changes(store: Store, changes: DataFrame) -> None:
    """Append deltas for each ``address``'s ``balance`` and ``n_rows``, the number of rows that reference it.

    An address's ``last_transfer`` can only advance, unless the change is flagged as ``restated``.
    """
    deltas = changes.select("address", "balance", "n_rows", "last_transfer", "restated")
    layout.append_to_log(
        store,
        BALANCE_CHANGES,
        deltas.withColumn("version", lit(store.version + 1)),
        fold=_merge_changes,
    )


def _merge_changes(changes: DataFrame) -> DataFrame:
    """Merge the changes from consecutive writes into one row per address.

    Each write has at most one row per address, so the groups are small.
    """
    last_restated = F.max(expr("if(restated, version, 0)")).over(
        Window.partitionBy("address")
    )
    return (
        changes.withColumn("last_restated", last_restated)
        .groupBy("address")
        .agg(
            F.sum("balance").alias("balance"),
            F.sum("n_rows").alias("n_rows"),
            expr(
                "max(last_transfer) FILTER (WHERE version >= last_restated) AS last_transfer"
            ),
            bool_or("restated").alias("restated"),
            F.max("version").alias("version"),
        )
    )


def _aggregate_net_activity(activity: DataFrame) -> DataFrame:
    return (
        activity.groupBy("address", "block_time", BUCKET)
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


def _compute_opening_balances(inputs: Inputs, terms: Terms) -> DataFrame:
    opening_snapshots = scan_balances(
        inputs.balances, None, terms.ledger_start - DAY, terms.ledger_start
    )
    return (
        scan_balances(deliveries.get_latest_snapshots(opening_snapshots), terms.token)
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(exact_decimal_sum("balance").alias("balance"), count("*").alias("n_rows"))
        .withColumns(
            {"last_transfer": lit(None).cast("timestamp"), "restated": lit(False)}
        )
    )


def _get_signed_flows(transfers: DataFrame, terms: Terms) -> DataFrame:
    return flows.signed_flows(
        scan_transfers(transfers, terms.token, terms.ledger_start)
    )


def _compute_net_flows(applied: DataFrame, retracted: DataFrame) -> DataFrame:
    """Net the flows of two stored tables into ``address, block_time, delta, n``.

    ``n`` is the number of applied flows minus retracted ones. Each ``(address, block_time)`` with a retraction is
    aggregated to one row. The remaining flows have nothing to offset, so they pass through without a shuffle.
    """
    keys = ["address", "block_time"]
    unmatched, matched = split_by_keys(
        applied.withColumn("n", expr("1L")), retracted, keys
    )
    with_reversals = matched.union(retracted.selectExpr(*keys, "-delta", "-1L"))
    netted = materialize(
        with_reversals.groupBy(keys).agg(
            exact_decimal_sum("delta").alias("delta"), F.sum("n").alias("n")
        )
    )
    return unmatched.withColumn("delta", as_money("delta")).union(netted)


def _compute_totals_and_task_loads(net_flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate a batch's net flows by ``address`` and estimate the per-task load of logging them, in one pass.

    Each flow counts once for its address and once for its task. Addresses are hashed, so each task is assumed to
    write to as many buckets as possible. See ``layout.compute_task_loads`` for the format of the loads.
    """
    address_fields = "address, NULL, block_time, delta, n"
    task_fields = "NULL, task, NULL, NULL, if(n != 0, 1L, 0L)"
    last_applied, last_retracted = (
        expr(f"max(block_time) FILTER (WHERE {predicate})")
        for predicate in ("n > 0", "n < 0")
    )
    totals = materialize(
        layout.tag_rows_with_task_id(net_flows, *net_flows.columns)
        .selectExpr(
            f"stack(2, {address_fields}, {task_fields}) AS (address, task, block_time, delta, n)"
        )
        .groupBy("address", "task")
        .agg(
            F.sum("delta").alias("balance"),
            F.sum("n").alias("n_rows"),
            last_applied.alias("last_transfer"),
            coalesce(last_retracted > last_applied, last_retracted.isNotNull()).alias(
                "restated"
            ),
        )
    )
    n_files = least("n_rows", lit(layout.ADDRESS_BUCKETS)).alias("n_files")
    return totals.filter("task IS NULL").drop("task"), totals.filter(
        "task IS NOT NULL"
    ).select("task", n_files, "n_rows")


def _resolve_address_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Recompute ``last_transfer`` for a batch's ``restated`` addresses. The batch's activity must be logged first."""
    # Unlike a sum, a max is not invertible, so query the log for addresses whose last transfer may have been retracted.
    restated_addresses = changes.filter("restated").select("address")
    if not (scans := layout.scan_address_buckets(store, ACTIVITY, restated_addresses)):
        return changes
    activity = reduce(DataFrame.union, scans).join(
        broadcasts.broadcast_if_few_rows(
            restated_addresses, restated_addresses.count()
        ),
        "address",
    )
    latest_activity = (
        _aggregate_net_activity(activity)
        .groupBy("address")
        .agg(F.max("block_time").alias("logged"))
    )
    joined = changes.join(latest_activity, "address", "left")
    return joined.withColumn(
        "last_transfer", expr("if(restated, logged, last_transfer)")
    )


def stream_daily_supply(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain daily supply, split into tracked and residual, accounting for late and restated snapshots."""
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    store.pin(
        stream="daily_supply", token=terms.token, registry=inputs.digest("registry")
    )
    registry = inputs.registry

    def aggregate_supply(snapshots: DataFrame) -> DataFrame:
        return (
            flows.with_partner(
                scan_balances(snapshots, terms.token).filter("balance IS NOT NULL"),
                registry,
            )
            .groupBy("day")
            .agg(
                count("*").alias("n_accounts"),
                exact_decimal_sum("balance").alias("total_supply"),
                exact_decimal_sum(expr("nvl2(partner, balance, 0)")).alias(
                    "tracked_supply"
                ),
            )
        )

    def process_batch(batch: DataFrame) -> None:
        totals, days = merges.merge_snapshots(
            store, batch, DAILY_SUPPLY, ["day"], aggregate_supply
        )
        residual = supply.untracked_supply("total_supply", "tracked_supply").alias(
            "residual_supply"
        )
        merges.replace_days(
            store,
            DAILY_SUPPLY,
            totals.filter("n_accounts > 0").select("*", residual),
            days,
        )

    run_stream(
        inputs.stream("balances", pace.max_files_per_batch), store, process_batch, pace
    )
    return cast_decimals_to_double(merges.read_summary(store, DAILY_SUPPLY))
