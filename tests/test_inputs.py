from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhour import InputError, Inputs
from tallyhour.plans import reports
from tallyhour.sources import lookups, scratch
from tests.support.compare import to_row_tuples
from tests.support.tables import at, to_arrow, make_transfer, write_tables

ONE_TRANSFER = to_arrow("transfers", [make_transfer("2026-03-08 05:45", "a", "b", 1)])


def make_inputs(spark, folder, transfers):
    pq.write_table(transfers, folder / "transfers.parquet")
    return Inputs(spark, folder)


def test_rejects_missing_column(spark, tmp_path):
    with pytest.raises(InputError, match="transfers: amount is missing"):
        make_inputs(spark, tmp_path, ONE_TRANSFER.drop_columns("amount")).table(
            "transfers"
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="traces.parquet does not exist"):
        reports.rate_history(spark, tmp_path)


def test_stream_rejects_wrong_column_type(spark, tmp_path):
    string_amount_table = ONE_TRANSFER.set_column(7, "amount", pa.array(["1"]))
    with pytest.raises(InputError, match="amount is string, not double"):
        make_inputs(spark, tmp_path, string_amount_table).stream("transfers")


def test_drops_extra_columns_and_reads_naive_timestamps_as_utc(spark, tmp_path):
    naive_table = ONE_TRANSFER.set_column(
        1, "block_time", ONE_TRANSFER["block_time"].cast(pa.timestamp("us"))
    )
    transfers_df = make_inputs(
        spark, tmp_path, naive_table.add_column(0, "memo", pa.array(["x"]))
    ).transfers
    assert to_row_tuples(transfers_df) == to_row_tuples(ONE_TRANSFER)
    assert to_row_tuples(transfers_df)[0][1] == at("2026-03-08 05:45")


@pytest.mark.parametrize("job", [reports.weekly_payouts, reports.current_payouts])
@pytest.mark.parametrize(
    "tables",
    [
        {"registry": [("A", "alpha"), ("A", "beta")]},
        {"bonuses": [("alpha", 1.0), ("alpha", 1.0)]},
    ],
)
def test_rejects_duplicate_lookup_keys(spark, tmp_path, job, tables):
    with pytest.raises(InputError, match="appears 2 times"):
        job(spark, write_tables(tmp_path, **tables))


def test_validates_dataframe_inputs(spark, frame):
    with pytest.raises(InputError, match="not an input table"):
        Inputs(spark, partners=frame("registry", []))
    with pytest.raises(InputError, match="partner is missing"):
        Inputs(spark, registry=frame("lookup_address string", []))
    with pytest.raises(InputError, match="'A' is in a row with a null"):
        Inputs(spark, registry=frame("registry", [("A", None)]))
    with pytest.raises(InputError, match="a stream follows files"):
        Inputs(spark, traces=frame("traces", [])).stream("traces")
    with pytest.raises(InputError, match="no folder"):
        Inputs(spark).table("traces")


def test_inline_lookups(spark):
    inputs = Inputs(
        spark,
        registry=lookups.create_partner_registry(
            spark, [("alpha", "A"), ("alpha", "B")]
        ),
        bonuses=lookups.create_bonus_schedule(spark, [("alpha", 50_000)]),
    )
    assert to_row_tuples(inputs.registry) == [("A", "alpha"), ("B", "alpha")]
    assert to_row_tuples(inputs.bonuses) == [("alpha", 50_000.0)]
    assert to_row_tuples(lookups.create_bonus_schedule(spark, [])) == []
    with pytest.raises(InputError):
        lookups.create_partner_registry(spark, [("alpha", "A"), ("beta", "A")])


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = scratch.new_scratch_path(session, "table")
    second_path = scratch.new_scratch_path(session, "table")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/tallyhour/"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_session(master, {}), "table")


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert scratch.new_scratch_path(
        make_fake_session("local[2]", {}), "table"
    ).startswith(str(tmp_path))


def exists(df):
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        scoped_df = scratch.materialize(outer_df)
        assert exists(scoped_df)
    assert exists(outer_df) and not exists(scoped_df)


def test_materialize_and_clean_up_removes_intermediate_tables(spark):
    intermediate_dfs = []

    @scratch.materialize_and_clean_up
    def double_ids(df):
        intermediate_dfs.append(scratch.materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    with scratch.scratch_scope():
        result_df = double_ids(spark.range(1, 3))
        assert sorted(to_row_tuples(result_df)) == [(2,), (4,)] and not exists(
            intermediate_dfs[0]
        )
    assert not exists(result_df)
