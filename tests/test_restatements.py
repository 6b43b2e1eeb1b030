"""Compare single-pass restatements with twelve separate runs, each using only rows ingested before its cutoff."""

from datetime import timedelta

from tallyhour import catalog
from tallyhour.plans import method
from tests.support.compare import assert_same_rows, to_row_tuples, run_sql
from tests.support.tables import at, write_tables


def get_report_totals(folder):
    report = to_row_tuples(run_sql(folder, catalog.get_reference_sql("weekly_payouts")))
    return {(week, partner): total for week, partner, *_, total in report}


def test_restatements_match_separate_weekly_runs(
    spark, awkward, awkward_rows, tmp_path
):
    final_totals = get_report_totals(awkward)
    expected = []
    for week_start in (at("2026-01-12") + timedelta(weeks=n) for n in range(12)):
        cutoff = week_start + timedelta(days=7, hours=6)
        ingested_rows = {
            name: [row for row in awkward_rows[name] if row["ingested_at"] < cutoff]
            for name in ("traces", "transfers", "balances")
        }
        for key, initial_total in get_report_totals(
            write_tables(tmp_path / f"{week_start:%F}", **awkward_rows | ingested_rows)
        ).items():
            if key[0] == week_start.date():
                change = (
                    None
                    if None in (initial_total, final_totals[key])
                    else round(final_totals[key] - initial_total, 2)
                )
                expected.append((*key, initial_total, final_totals[key], change))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        to_row_tuples(method.payout_restatements(spark, awkward)), expected
    )
