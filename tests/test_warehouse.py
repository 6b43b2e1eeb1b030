"""Test that the catalog payout job can be rerun, can read from existing tables, and never causes data loss."""

import pytest

from tallyhour import InputError, Inputs
from tallyhour.plans.warehouse import catalog_payout_run
from tallyhour.sources.namespace import Namespace
from tests.support.compare import assert_matches_sql_definition


def test_rerun_from_catalog_tables_replaces_views(spark, awkward):
    catalog_payout_run(spark, awkward, "payouts")
    assert (
        spark.sql("SHOW PARTITIONS payouts.ledger")
        .first()[0]
        .startswith("block_month=")
    )
    assert spark.sql("SHOW PARTITIONS payouts.snapshots").first()[0].startswith("day=")
    n_transfers = (
        Inputs(spark, awkward).transfers.select("transfer_id").distinct().count()
    )
    assert (
        spark.table("payouts.ledger").count()
        + spark.table("payouts.quarantine").count()
        == n_transfers
    )

    table_names = {"transfers": "ledger", "balances": "snapshots"} | {
        n: n for n in ("traces", "registry", "bonuses")
    }
    incomplete_inputs = Inputs(
        spark,
        **{
            name: spark.table(f"payouts.{table}") for name, table in table_names.items()
        },
    )
    published_files = spark.table("payouts.rate_history").inputFiles()
    with pytest.raises(InputError, match="payments"):
        catalog_payout_run(spark, incomplete_inputs, "payouts", reports_only=True)
    assert spark.table("payouts.rate_history").inputFiles() == published_files

    complete_inputs = incomplete_inputs.replace(
        payments=spark.table("payouts.payments")
    )
    assert_matches_sql_definition(
        catalog_payout_run(spark, complete_inputs, "payouts", reports_only=True),
        "catalog_payout_run",
        awkward,
    )


def test_failure_between_drop_and_create_unregisters_only_partitioned_table_until_rerun(
    spark, monkeypatch
):
    namespace = Namespace(spark, "stopped")
    original_sql = spark.sql

    def publish(n_rows):
        df = spark.range(n_rows).selectExpr("id", "id % 2 AS half")
        namespace.publish({"plain": df, "divided": df}, divided="half")

    def fail_on_create_table(statement):
        if statement.startswith("CREATE TABLE"):
            raise RuntimeError("stopped by the test")
        return original_sql(statement)

    publish(2)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(spark, "sql", fail_on_create_table)
        publish(3)
    assert namespace.table("plain").count() == 3 and not spark.catalog.tableExists(
        "stopped.divided"
    )
    publish(4)
    assert namespace.table("plain").count() == namespace.table("divided").count() == 4


def test_managed_table_is_not_replaced(spark):
    namespace = Namespace(spark, "occupied")
    spark.range(3).write.saveAsTable("occupied.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        namespace.publish({"theirs": spark.range(1)})
    assert namespace.table("theirs").count() == 3
