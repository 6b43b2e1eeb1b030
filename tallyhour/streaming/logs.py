"""Append-only logs built from the transfer stream.

Duplicates can arrive at any time, so each batch is deduplicated against the log itself. Logs are
partitioned by week and ID bucket, and a batch reads only the partitions that its rows belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tallyhour.functions.utc import (
    SECONDS_PER_HOUR,
    hour_ceiling,
    hour_floor,
    shift_timestamp,
    week_start_from_timestamp,
    within,
)
from tallyhour.operators import broadcasts, flows, layout
from tallyhour.operators.deliveries import TRANSFER_KEY, get_distinct_transfers
from tallyhour.operators.matching import split_by_keys
from tallyhour.operators.skew import join_many_to_many
from tallyhour.periods import HOUR
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.sources.store import BUCKET, Store, get_distinct_partitions
from tallyhour.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from tallyhour.terms import DEFAULT_TERMS, Terms

__all__ = ["stream_unique_transfers", "stream_quick_returns"]

TRANSFER_LOG = "transfer_log"
MOVE_LOG = "move_log"
QUICK_RETURNS = "quick_returns"

# Two deliveries are the same version of a transfer when all of these columns match.
VERSION_COLUMNS = [
    "transfer_id",
    "block_time",
    "token_symbol",
    "from_owner",
    "to_owner",
    "amount",
]

# Pairs grow quadratically when an account repeats an amount. Above this many per hour, the skewed key is split.
PAIRS_PER_TASK = 1_000_000

_LOG_PARTS = ("week_start", BUCKET)
_PAIR_KEY = ["partner", "address", "digits", "hr"]


def stream_unique_transfers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate the at-least-once transfer stream into a log, retaining corrections."""
    store = Store.open(spark, output)
    store.pin(stream="unique_transfers")
    transfers = Inputs.of(spark, source).stream("transfers", pace.max_files_per_batch)

    def process_batch(batch: DataFrame) -> None:
        new_transfers = _filter_new_rows(store, TRANSFER_LOG, batch)
        layout.append_to_log(
            store, TRANSFER_LOG, new_transfers, *_LOG_PARTS, sort_by="transfer_id"
        )

    run_stream(transfers.select(VERSION_COLUMNS), store, process_batch, pace)
    return store.read(TRANSFER_LOG).select(VERSION_COLUMNS)


def stream_quick_returns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Log every deposit followed by a withdrawal of the same amount less than an hour later.

    The two may arrive in either order. ``sampled`` is true if the funds were held at the start of an hour
    and therefore accrued for the full hour; otherwise they accrued nothing.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    store.pin(
        stream="quick_returns", token=terms.token, registry=inputs.digest("registry")
    )
    transfers = scan_transfers(
        inputs.stream("transfers", pace.max_files_per_batch), terms.token
    )
    depositor_flows = flows.get_depositor_flows(
        transfers, inputs.registry, ["transfer_id", "block_time"]
    )

    def process_batch(batch: DataFrame) -> None:
        new_flows = materialize(_filter_new_rows(store, MOVE_LOG, batch))
        logged_flows = (
            materialize(_read_adjacent_moves(store, new_flows))
            if MOVE_LOG in store
            else new_flows.limit(0)
        )
        pairs = _match_quick_withdrawals(
            new_flows.withColumn("is_new", lit(True)).unionByName(
                logged_flows, allowMissingColumns=True
            )
        )
        layout.append_to_log(
            store,
            QUICK_RETURNS,
            pairs.withColumn("week", week_start_from_timestamp("deposited_at")),
            "week",
        )
        layout.append_to_log(
            store, MOVE_LOG, new_flows, *_LOG_PARTS, sort_by="transfer_id"
        )

    run_stream(
        depositor_flows.withColumn("hour", unix_seconds(hour_floor("block_time"))),
        store,
        process_batch,
        pace,
    )
    return store.read(QUICK_RETURNS).drop("week")


def _filter_new_rows(store: Store, log_table: str, batch: DataFrame) -> DataFrame:
    """Return the batch's distinct rows that are not already in the log, using null-safe equality."""
    layout.validate_bucket_layout(store)
    deduplicated = get_distinct_transfers(batch).withColumn(
        "week_start", week_start_from_timestamp("block_time")
    )
    incoming = layout.with_id_bucket(deduplicated, "transfer_id")
    if log_table not in store:
        return incoming
    ids = materialize(incoming.select("transfer_id", *_LOG_PARTS))
    pruned_log = store.read(
        log_table, get_distinct_partitions(ids, *_LOG_PARTS), with_bucket=True
    )
    _, existing = split_by_keys(
        pruned_log.filter(layout.build_id_range_filter(ids, "transfer_id")),
        ids,
        TRANSFER_KEY,
    )
    existing = materialize(existing.select(incoming.columns))
    unmatched, matched = split_by_keys(incoming, existing, TRANSFER_KEY)
    return unmatched.union(materialize(matched.subtract(existing)))


def _read_adjacent_moves(store: Store, new_flows: DataFrame) -> DataFrame:
    """Read the logged flows for the addresses in ``new_flows``, in the same or an adjacent clock hour."""
    adjacent_hours = explode(
        array(*(col("hour") + offset * SECONDS_PER_HOUR for offset in (-1, 0, 1)))
    ).alias("hour")
    hours = (
        new_flows.select(adjacent_hours)
        .withColumn("week", week_start_from_timestamp(timestamp_seconds("hour")))
        .distinct()
        .collect()
    )
    logged_flows = store.read(MOVE_LOG, {row.week for row in hours}).filter(
        col("hour").isin([row.hour for row in hours])
    )
    return logged_flows.join(
        broadcasts.counted(new_flows.select("address").distinct()),
        "address",
        "left_semi",
    )


def _match_quick_withdrawals(depositor_flows: DataFrame) -> DataFrame:
    """Join deposits to matching withdrawals, keeping pairs in which at least one side ``is_new``.

    A matching withdrawal falls in the deposit's clock hour or the next, so the hour is part of the join key.
    This avoids a Cartesian product for an account that repeats the same amount for weeks.
    """
    event_hour = hour_floor("block_time")
    deposits = depositor_flows.filter("delta > 0").select(
        "partner",
        "address",
        col("delta").alias("amount"),
        expr("string(delta) AS digits"),
        explode(array(event_hour, shift_timestamp(event_hour, HOUR))).alias("hr"),
        col("transfer_id").alias("deposit_id"),
        col("block_time").alias("deposited_at"),
        col("is_new").alias("new_deposit"),
    )
    withdrawals = depositor_flows.filter("delta < 0").select(
        "partner",
        "address",
        expr("string(-delta) AS digits"),
        event_hour.alias("hr"),
        col("transfer_id").alias("withdrawal_id"),
        col("block_time").alias("withdrawn_at"),
        col("is_new").alias("new_withdrawal"),
    )
    return (
        join_many_to_many(
            deposits, withdrawals, _PAIR_KEY, "deposit_id", PAIRS_PER_TASK
        )
        .filter("new_deposit OR new_withdrawal")
        .filter(
            within(
                "withdrawn_at",
                col("deposited_at"),
                shift_timestamp("deposited_at", HOUR),
            )
        )
        .select(
            "partner",
            "address",
            "deposit_id",
            "withdrawal_id",
            "deposited_at",
            "withdrawn_at",
            "amount",
        )
        .withColumn("sampled", hour_ceiling("deposited_at") < col("withdrawn_at"))
    )
