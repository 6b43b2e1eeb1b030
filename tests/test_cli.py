import json
from datetime import UTC, datetime, timedelta

import pytest

from tallyhour import Store, Terms, cli
from tests.support.compare import assert_matches_sql_definition
from tests.support.tables import at, as_date, write_tables
from tests.support.worked_example import build_example_tables


@pytest.fixture
def example(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_tables(tmp_path / "raw", **build_example_tables())


def parse_cli_args(*args):
    return cli.build_parser().parse_args([*args, "--input", "anywhere"])


def test_options_match_job_parameters():
    parsed = parse_cli_args(
        "weekly_close", "--output", "book", "--first-week", "2026-03-02", "--reopen"
    )
    assert (parsed.first_week, parsed.reopen) == (
        as_date("2026-03-02"),
        True,
    ) and "last_week" not in parsed
    assert abs(parsed.as_of - datetime.now(UTC)) < timedelta(minutes=5)
    assert parse_cli_args(
        "weekly_payouts", "--as-of", "2026-04-08T17:30+02:00"
    ).as_of == at("2026-04-08 15:30")
    assert parse_cli_args("rate_change_response", "--reach", "1.5d").reach == timedelta(
        hours=36
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["weekly_close"],
        ["daily_supply", "--as-of", "2026-01-01"],
        ["payout_arrears", "--grace", "7"],
        ["rate_history", "--terms", "no-such-file.toml"],
    ],
)
def test_rejects_invalid_options(arguments):
    with pytest.raises(SystemExit):
        parse_cli_args(*arguments)


def test_loads_terms_from_file(tmp_path):
    path = tmp_path / "terms.toml"
    path.write_text(
        f'token = "PEGE"\nvault = "0x{"11" * 20}"\nstart_date = 2025-01-01\nweeks = 4\n'
    )
    assert cli.load_terms_file(path) == Terms(
        token="PEGE", vault=b"\x11" * 20, start_date=as_date("2025-01-01"), weeks=4
    )


def test_saves_result_without_overwriting_existing_output(example, tmp_path, capsys):
    args = [
        "rate_history",
        "--input",
        example,
        "--start-date",
        "2026-04-02",
        "--format",
        "json",
    ]
    args += ["--save", str(tmp_path / "rates")]
    assert cli.main(args) == 0
    [saved_file] = (tmp_path / "rates").glob("*.json")
    assert json.loads(saved_file.read_text())["effective_date"] == "2026-04-06"
    assert cli.main(args) == 1
    assert "already exists" in capsys.readouterr().err


def test_streaming_job_persists_tables_and_prints_result(
    spark, example, tmp_path, capsys
):
    output = str(tmp_path / "store")
    assert (
        cli.main(
            [
                "stream_rate_history",
                "--input",
                example,
                "--output",
                output,
                "--max-files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "2026-04-01" in capsys.readouterr().out
    assert Store(spark, output).read("rate_history").count() == 3


def test_inputs_can_be_catalog_tables_or_another_jobs_output(
    spark, example, tmp_path, capsys
):
    spark.read.parquet(f"{example}/registry.parquet").createOrReplaceTempView(
        "tracked_addresses"
    )
    assert (
        cli.main(
            ["load_transfers", "--input", example, "--output", f"{tmp_path}/clean"]
        )
        == 0
    )
    job_args = [
        "attribute_transfers",
        "--as-of",
        "2026-04-08",
        "--table",
        "registry=tracked_addresses",
    ]
    assert (
        cli.main(
            [
                *job_args,
                "--stored",
                f"transfers={tmp_path}/clean/ledger",
                "--save",
                f"{tmp_path}/flows",
            ]
        )
        == 0
    )
    assert_matches_sql_definition(
        spark.read.parquet(f"{tmp_path}/flows"), "attribute_transfers", example
    )

    for invalid_args in (
        ["--stored", f"transfers={tmp_path}/none"],
        ["--table", "transfers=tracked_addresses"],
        [],
    ):
        assert cli.main(job_args + invalid_args) == 1
        assert "transfers: " in capsys.readouterr().err
