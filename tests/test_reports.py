"""Test the reports against a worked example, changing one input at a time to check each payout rule."""

import math
from datetime import timedelta

import pytest

from tallyhour import Inputs, Terms
from tallyhour.operators import rates, trends
from tallyhour.plans import hourly, quality, reports, stages
from tallyhour.plans.accrual import Accrual
from tests.support.compare import to_row_tuples
from tests.support.tables import (
    HIGH_RATE,
    LOW_RATE,
    MID_RATE,
    at,
    make_call,
    as_date,
    make_snapshot,
)
from tests.support.worked_example import AS_OF, build_example_tables

ONE_WEEK_TERMS = Terms(weeks=1)
TABLES = build_example_tables()
CURRENT_REPORT = [
    (
        "alpha",
        2683333.33,
        2159.93,
        50000.0,
        52159.93,
        2600000.0,
        382.88,
        8928.57,
        9311.45,
        30,
    ),
    ("residual", 6017857.14, 4832.19, 0.0, 4832.19, 5980000.0, 880.82, 0.0, 880.82, 30),
    ("beta", 1316666.67, 1052.40, 0.0, 1052.40, 1320000.0, 194.18, 0.0, 194.18, 30),
    ("gamma", 89285.71, 68.49, 0.0, 68.49, 250000.0, 36.82, 0.0, 36.82, 30),
]


def rows_excluding(table, column, value):
    return [row for row in TABLES[table] if row[column] != value]


@pytest.fixture(scope="module")
def example(spark, frame):
    return Inputs(spark, **{name: frame(name, rows) for name, rows in TABLES.items()})


@pytest.fixture(scope="module")
def run(spark, frame, example):
    def run_job(job, as_of=AS_OF, **overrides):
        inputs = example.replace(
            **{name: frame(name, rows) for name, rows in overrides.items()}
        )
        return to_row_tuples(job(spark, inputs, as_of, ONE_WEEK_TERMS))

    return run_job


def test_rate_history(spark, example):
    history = to_row_tuples(reports.rate_history(spark, example))
    assert [(str(day), ray, round(apy, 10)) for day, ray, apy in history] == [
        ("2026-03-01", float(MID_RATE), 0.0449999963),
        ("2026-04-01", float(LOW_RATE), 0.0400000019),
        ("2026-04-06", float(MID_RATE), 0.0449999963),
    ]
    assert (
        len(
            to_row_tuples(
                reports.rate_history(spark, example, start_date=as_date("2024-08-31"))
            )
        )
        == 4
    )


def test_simultaneous_calls_use_deterministic_tie_break(frame):
    tied_calls = [
        make_call("2026-04-01 14:30", HIGH_RATE, trace_id=1),
        make_call("2026-04-01 14:30", LOW_RATE, trace_id=2),
    ]
    for rows in (tied_calls, tied_calls[::-1]):
        calls = rates.decode_calls(frame("traces", rows))
        assert rates.last_change_per_day(calls).first().trace_id == 1
        assert (
            rates.last_change_per_day(calls, tie_break=["trace_id"]).first().trace_id
            == 2
        )


def test_current_report(run):
    assert run(reports.current_payouts) == CURRENT_REPORT


def test_weekly_report_matches_current_report(run):
    assert run(reports.weekly_payouts) == [
        (as_date("2026-03-30"), *row[:5]) for row in CURRENT_REPORT
    ]


def test_deposit_withdrawn_before_next_hour_boundary_accrues_nothing(run):
    assert (
        run(
            reports.current_payouts,
            transfers=rows_excluding("transfers", "amount", 900_000),
        )
        == CURRENT_REPORT
    )
    assert ("beta", at("2026-04-01 10:00"), 1_400_000, 2_000_000) in run(
        hourly.time_weighted_balances
    )


def test_transfer_just_after_hour_boundary_counts_from_next_hour(run):
    delayed = [
        row | {"block_time": row["block_time"] + timedelta(microseconds=1)}
        for row in TABLES["transfers"]
    ]
    assert ("alpha", at("2026-03-30"), 3_000_000) in run(hourly.hourly_balances)
    assert ("alpha", at("2026-03-30"), 2_000_000) in run(
        hourly.hourly_balances, transfers=delayed
    )


def test_missing_rate_nulls_only_boost_and_total(run):
    expected = [
        (*row[:2], None, row[3], None, row[5], None, row[7], None, 30)
        for row in CURRENT_REPORT
    ]
    assert run(reports.current_payouts, traces=[]) == sorted(expected)


def test_rate_overflow_reports_infinity_without_failing(run):
    report = run(
        reports.current_payouts,
        traces=[*TABLES["traces"], make_call("2026-04-07 01:00", 2**256 - 1)],
    )
    assert [row[:5] for row in report] == [row[:5] for row in CURRENT_REPORT]
    assert {row[8] for row in report} == {math.inf}


def test_mint_increases_residual_from_midnight(run):
    residual = {hr: balance for _, hr, balance in run(stages.residual_balance)}
    hours = [
        "2026-04-02 23:00",
        "2026-04-03 00:00",
        "2026-04-03 11:00",
        "2026-04-03 12:00",
    ]
    assert [residual[at(hr)] for hr in hours] == [
        6_000_000,
        6_250_000,
        6_250_000,
        6_000_000,
    ]


def test_weekly_and_current_reports_handle_missing_snapshot_day_differently(run):
    balances = rows_excluding("balances", "day", as_date("2026-04-02"))
    assert run(reports.weekly_payouts, balances=balances)[1][1:4] == (
        "residual",
        6020833.33,
        4174.66,
    )
    assert run(reports.current_payouts, balances=balances)[1][:3] == (
        "residual",
        6039285.71,
        4848.63,
    )


def test_residual_is_never_negative(run):
    hourly_rows = run(
        stages.hourly_accrual, balances=rows_excluding("balances", "address", "X")
    )
    residual = {row[1]: row[3] for row in hourly_rows if row[0] == "residual"}
    assert residual[at("2026-04-06 05:00")] == min(residual.values()) == 0


def test_only_weekly_report_includes_residual_without_snapshots(run):
    assert [row[0] for row in run(reports.current_payouts, balances=[])] == [
        "alpha",
        "beta",
        "gamma",
    ]
    assert run(reports.weekly_payouts, balances=[])[-1] == (
        as_date("2026-03-30"),
        "residual",
        None,
        None,
        0.0,
        None,
    )


def test_current_week_metrics_are_null_in_first_hour_of_week(run):
    expected = [(*row[:5], None, None, None, None, 0) for row in CURRENT_REPORT]
    assert run(reports.current_payouts, as_of=at("2026-04-06 00:30")) == expected


def test_replay_ignores_snapshots_after_as_of(run):
    balances = [*TABLES["balances"], make_snapshot("2026-04-08", "X", 1)]
    assert run(stages.latest_supply, balances=balances) == [
        (as_date("2026-04-06"), 10_150_000)
    ]


def test_balances_are_summed_across_partner_addresses(run):
    alpha = run(
        reports.current_payouts,
        registry=[("A", "alpha"), ("B", "alpha"), ("C", "gamma")],
    )[0]
    assert (alpha[1], alpha[-1]) == (4_000_000, 30)


def test_missing_transfer_is_flagged_by_precheck_but_not_corrected_by_snapshots(run):
    transfers = rows_excluding("transfers", "amount", 400_000)
    assert {
        row[2]
        for row in run(hourly.hourly_balances, transfers=transfers)
        if row[0] == "alpha"
    } == {3_000_000}
    discrepancies = {
        row[0]: row[3] for row in run(quality.payout_precheck, transfers=transfers)
    }
    assert discrepancies == {
        "alpha": -400_000,
        "beta": 400_000,
        "gamma": 0,
        "residual": None,
    }


def test_accrual_stage_can_be_overridden(spark, frame, example):
    proposed_rates = frame(
        "effective_time timestamp, ssr_apy double", [(at("2020-01-01"), 0.0876)]
    )
    report = to_row_tuples(
        Accrual.at(
            spark, example, AS_OF, ONE_WEEK_TERMS, boundaries=proposed_rates
        ).report
    )
    assert (as_date("2026-03-30"), "gamma", 89285.71, 150.0, 0.0, 150.0) in report
    with pytest.raises(TypeError, match="not a stage"):
        Accrual.at(spark, example, AS_OF, ONE_WEEK_TERMS, accrue=proposed_rates)


def test_week_over_week_is_null_when_previous_week_is_missing(frame):
    weeks = [
        (as_date("2026-03-02"), "p", -8.0, 1.0),
        (as_date("2026-03-09"), "p", -6.0, 1.1),
        (as_date("2026-03-23"), "p", 5.0, 2.0),
    ]
    changes = trends.week_over_week(
        frame(
            "week_start date, partner string, avg_balance double, boost double", weeks
        )
    )
    assert [row[4:] for row in sorted(to_row_tuples(changes))] == [
        (None,) * 3,
        (2.0, 0.1, 25.0),
        (None,) * 3,
    ]


def test_weekly_report_applies_custom_terms(spark, frame, example):
    terms = Terms(
        token="kPEGD",
        vault=b"\x11" * 20,
        days_per_year=360,
        weeks=1,
        residual_label="others",
    )
    report = to_row_tuples(
        reports.weekly_payouts(
            spark, example.replace(bonuses=frame("bonuses", [])), AS_OF, terms
        )
    )
    # Alpha holds 5 million shares for the last 87 hours of the week, but the vault only has a rate for the last 85.
    boost = round(5e6 * 85 * ((HIGH_RATE / 1e27) ** (360 * 86_400) - 1) / (360 * 24), 2)
    assert report[0][1:] == ("alpha", round(5e6 * 87 / 168, 2), boost, 0.0, boost)
    assert report[-1][1] == "others"


def test_multi_week_reports_use_documented_sort_order(spark, awkward):
    def by_week(row):
        return -row.week_start.toordinal()

    def by_total(row):
        return row.total_boost is None, -(row.total_boost or 0)

    weekly, ranked = (
        job(spark, awkward).collect()
        for job in (reports.weekly_payouts, stages.order_report)
    )
    assert weekly == sorted(
        weekly, key=lambda row: (by_week(row), by_total(row), row.partner)
    )
    assert (
        ranked
        == sorted(weekly, key=lambda row: (by_total(row), by_week(row), row.partner))
        != weekly
    )
