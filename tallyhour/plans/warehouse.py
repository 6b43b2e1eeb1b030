"""Scheduled job that curates raw feeds into catalog tables and publishes reports to the same namespace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhour.operators import deliveries
from tallyhour.operators.layout import repartition_for_write
from tallyhour.operators.payments import PAYOUT_KEY
from tallyhour.plans.books import dashboard_views
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.namespace import Namespace
from tallyhour.sources.scratch import scratch_scope
from tallyhour.terms import DEFAULT_AS_OF, DEFAULT_TERMS, Terms

__all__ = ["catalog_payout_run"]

_STORED_AS_THEY_ARE = ("traces", "registry", "bonuses", "payments")


@scratch_scope()
def catalog_payout_run(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    terms: Terms = DEFAULT_TERMS,
    reports_only: bool = False,
) -> DataFrame:
    """Curate the feeds into catalog tables, then publish the five dashboard views as tables.

    ``ledger`` holds the latest record per transfer; if that record is invalid, it goes to ``quarantine`` instead.
    ``snapshots`` holds the latest record per day and account. With ``reports_only``, the inputs are assumed to be
    curated already. Returns the published weekly payouts joined to actual payments. A rerun replaces the tables
    in ``namespace``, which defaults to a new namespace in the session's scratch space.
    """
    inputs = Inputs.of(spark, source)
    target_namespace = Namespace(spark, namespace)
    target_namespace.publish(
        dashboard_views(
            (
                inputs
                if reports_only
                else _register_input_tables(inputs, target_namespace)
            ),
            as_of,
            terms,
        )
    )
    reconciled = target_namespace.table("reconcile_payouts").select(
        *PAYOUT_KEY, "paid", "delta"
    )
    return target_namespace.table("weekly_payouts").join(reconciled, PAYOUT_KEY, "left")


def _register_input_tables(raw_inputs: Inputs, tables: Namespace) -> Inputs:
    """Curate and publish the inputs, and return new inputs backed by the catalog tables."""
    passthrough_tables = {name: raw_inputs.table(name) for name in _STORED_AS_THEY_ARE}
    transfers_with_status = deliveries.get_latest_transfers(
        raw_inputs.transfers
    ).withColumn("status", deliveries.transfer_status())
    is_accepted = col("status") == deliveries.ACCEPTED
    curated_tables = {
        "ledger": repartition_for_write(
            transfers_with_status.filter(is_accepted).drop("status"), "block_month"
        ),
        "quarantine": repartition_for_write(transfers_with_status.filter(~is_accepted)),
        "snapshots": repartition_for_write(
            deliveries.get_latest_snapshots(raw_inputs.balances), "day"
        ),
    }
    tables.publish(
        passthrough_tables | curated_tables, ledger="block_month", snapshots="day"
    )
    table_names = {"transfers": "ledger", "balances": "snapshots"} | {
        name: name for name in passthrough_tables
    }
    return Inputs(
        raw_inputs.spark,
        **{name: tables.table(table) for name, table in table_names.items()},
    )
