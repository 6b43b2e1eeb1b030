"""Inject each cause of a backtest gap into a separate partner's data and check that it is diagnosed there."""

from datetime import timedelta

import pytest

from tallyhour import Terms, catalog
from tallyhour.plans import diagnosis
from tests.support.compare import assert_same_rows, to_row_tuples, run_sql
from tests.support.tables import (
    LOW_RATE,
    at,
    make_call,
    as_date,
    make_payment,
    make_snapshot,
    make_transfer,
    write_tables,
)

CAUSES = [*diagnosis.FLAWS, "payer_error"]
MILLION = 1_000_000
HOURLY_BOOST_PER_MILLION = MILLION * ((LOW_RATE / 1e27) ** 31_536_000 - 1) / 8760


def test_detects_injected_causes(spark, tmp_path):
    partners = [*CAUSES, "exact", "paid_as_if_member"]
    balances = [
        make_snapshot(
            as_date("2026-03-27") + timedelta(n),
            address,
            MILLION * (100 if address == "X" else 1),
        )
        for n in range(10)
        for address in [*partners, "X"]
        if (address, n)
        not in {("missing_snapshots", 1), ("missing_snapshots", 2), ("X", 5)}
    ]
    transfers = [
        *[make_transfer("2026-04-05", "X", "repeated_rows", MILLION)] * 2,
        make_transfer("2026-03-28 12:00", "X", "missing_snapshots", MILLION),
        make_transfer("2026-04-01 09:45", "X", "sub_hour_swings", 10 * MILLION),
        make_transfer("2026-04-01 10:15", "sub_hour_swings", "X", 10 * MILLION),
        make_transfer(
            "2026-04-04", "X", "late_rows", MILLION, arrived="2026-04-06 06:00"
        ),
    ]
    membership_ends = dict.fromkeys(
        ["membership", "paid_as_if_member"], at("2026-04-03")
    )
    # Per partner: (balance-hours paid for, balance-hours overstated by the report), both in millions.
    cases = {
        "repeated_rows": (192, 24),
        "missing_snapshots": (336, -336),
        "sub_hour_swings": (173, 5),
        "late_rows": (168, 48),
        "membership": (96, 72),
        "payer_error": (178, -10),
        "exact": (168, 0),
        "paid_as_if_member": (168, 0),
    }
    folder = write_tables(
        tmp_path,
        traces=[make_call("2026-01-01", LOW_RATE)],
        transfers=transfers,
        balances=balances,
        registry=[(name, name) for name in partners],
        memberships=[
            (name, at("2026-01-01"), membership_ends.get(name)) for name in partners
        ],
        payments=[
            make_payment("2026-03-30", name, round(paid * HOURLY_BOOST_PER_MILLION, 2))
            for name, (paid, _) in cases.items()
        ],
    )
    diagnoses = {
        row.partner: row
        for row in diagnosis.payout_gap_diagnosis(
            spark, folder, terms=Terms(weeks=1)
        ).collect()
    }
    for name, (_, excess) in cases.items():
        expected = {
            cause: excess * HOURLY_BOOST_PER_MILLION * (cause == name)
            for cause in CAUSES
        }
        assert {cause: diagnoses[name][cause] for cause in CAUSES} == pytest.approx(
            expected, abs=0.011
        )
        assert diagnoses[name].main_cause == (name if excess else None)
    # On the day X's snapshot is missing, the correction raises the residual from 1 million to 101 million,
    # or from 0 to 91 million in the hour of the round-trip transfer.
    # The reconstructed opening balance lowers the residual by 2 million for the whole week.
    residual_adjustment = 23 * 100 + 91 - 2 * 168
    assert diagnoses["residual"].missing_snapshots == pytest.approx(
        -residual_adjustment * HOURLY_BOOST_PER_MILLION, abs=0.011
    )


def test_causes_sum_to_backtest_gap(spark, awkward):
    rows = to_row_tuples(diagnosis.payout_gap_diagnosis(spark, awkward))
    backtest_rows = to_row_tuples(
        run_sql(awkward, catalog.get_reference_sql("reconcile_payouts"))
    )
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in backtest_rows])
    for _, _, computed, paid, gap, *contributions, _ in rows:
        assert (
            gap
            == round((computed or 0) - (paid or 0), 2)
            == round(sum(contributions), 2)
        )


def test_stale_snapshots_late_corrections_and_unreported_weeks_are_not_payer_errors(
    spark, tmp_path
):
    original = make_transfer("2026-04-05", "X", "corrected", MILLION, transfer_id=1)
    resent = make_transfer("2026-04-05", "X", "resent", MILLION, transfer_id=2)
    late_arrival = {"ingested_at": at("2026-04-07")}
    paid = {"corrected": 24, "resent": 24, "dormant": 2 * 168, "stranger": 5}
    folder = write_tables(
        tmp_path,
        traces=[make_call("2026-01-01", LOW_RATE)],
        transfers=[
            *(original, original | late_arrival | {"amount": 3 * MILLION}),
            *(resent, resent | late_arrival),
            make_transfer("2026-03-20", "X", "dormant", MILLION),
        ],
        balances=[
            make_snapshot("2026-02-01", "dormant", 5 * MILLION),
            make_snapshot("2026-03-19", "dormant", MILLION),
        ],
        registry=[(name, name) for name in ("corrected", "resent", "dormant")],
        payments=[
            *(
                make_payment(
                    "2026-03-30", name, round(hours * HOURLY_BOOST_PER_MILLION, 2)
                )
                for name, hours in paid.items()
            ),
            make_payment("2026-01-05", "resent", 150.0),
        ],
    )
    rows = (
        diagnosis.payout_gap_diagnosis(spark, folder, terms=Terms(weeks=1))
        .filter("paid IS NOT NULL")
        .collect()
    )
    assert {(str(row.week_start), row.partner): row.main_cause for row in rows} == {
        ("2026-03-30", "corrected"): "late_rows",
        ("2026-03-30", "resent"): "repeated_rows",
        ("2026-03-30", "dormant"): "missing_snapshots",
        ("2026-03-30", "stranger"): "payer_error",
        ("2026-01-05", "resent"): "not_computed",
    }
    assert [row.partner for row in rows if row.payer_error] == ["stranger"]
    assert [row.late_rows for row in rows if row.late_rows] == [
        pytest.approx(48 * HOURLY_BOOST_PER_MILLION, abs=0.011)
    ]
