import random
from datetime import timedelta

from tallyhour import catalog
from tallyhour.periods import HOUR
from tallyhour.plans import outlook
from tests.support.compare import to_row_tuples, run_sql
from tests.support.tables import (
    LOW_RATE,
    at,
    make_call,
    as_date,
    make_snapshot,
    make_transfer,
    write_tables,
)


def test_constant_balance_forecast_is_exact_and_ignores_late_arrivals(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        traces=[make_call("2026-01-01", LOW_RATE)],
        transfers=[
            make_transfer("2026-04-07", "X", "A", 9e6, arrived="2026-04-08 15:30")
        ],
        balances=[
            make_snapshot(as_date("2026-01-11") + timedelta(n), "A", 1e6)
            for n in range(87)
        ],
        registry=[("A", "alpha")],
        bonuses=[("alpha", 100.0)],
    )
    assert sorted(
        row
        for row in to_row_tuples(outlook.payout_forecast(spark, input_dir))
        if row[1] == "alpha"
    ) == [
        (
            as_date("2026-04-06"),
            "alpha",
            105,
            287.67,
            767.12,
            100.0,
            867.12,
            867.12,
            867.12,
        ),
        (
            as_date("2026-04-13"),
            "alpha",
            168,
            0.0,
            767.12,
            100.0,
            867.12,
            867.12,
            867.12,
        ),
    ]


def test_forecast_opening_balance_uses_latest_ingested_snapshot(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        traces=[make_call("2026-01-01", LOW_RATE)],
        transfers=[make_transfer("2026-04-01", address, "X", 1e6) for address in "AB"],
        balances=[
            make_snapshot("2026-03-28", "A", 1.9e6),
            make_snapshot("2026-04-05", "A", 1e6),
            make_snapshot("2026-03-18", "B", 2e6),
            make_snapshot("2026-04-05", "B", 7e6, arrived="2026-04-09"),
        ],
        registry=[("A", "lacks the older Sunday"), ("B", "lacks both Sundays")],
    )
    forecasts = (
        outlook.payout_forecast(spark, input_dir)
        .filter("partner != 'residual' AND hours_left = 105")
        .collect()
    )
    assert [row.accrued_boost for row in forecasts] == [287.67] * 2
    assert all(
        0 < row.forecast_total and row.low_total <= 767.12 <= row.high_total
        for row in forecasts
    )


def test_backtested_forecast_intervals_cover_actual_payouts(spark, pool, data_root):
    input_dir = str(data_root / "sf0.01")
    actual_payouts = {
        row[:2]: row[-1]
        for row in to_row_tuples(
            run_sql(input_dir, catalog.get_reference_sql("weekly_close"))
        )
    }
    as_of_times = [
        at("2026-03-04 15:30"),
        at("2026-03-16 00:10"),
        at("2026-03-27 09:00"),
    ]
    runs = pool.map(
        lambda as_of: outlook.payout_forecast(spark, input_dir, as_of).collect(),
        as_of_times,
    )
    forecasts = [
        (row, actual_payouts[row.week_start, row.partner])
        for rows in runs
        for row in rows
    ]
    assert len(forecasts) == 3 * 2 * 13

    assert all(
        row.low_total <= row.forecast_total <= row.high_total for row, _ in forecasts
    )
    assert sum(
        row.low_total <= actual <= row.high_total for row, actual in forecasts
    ) >= 0.92 * len(forecasts)
    total_abs_error = sum(abs(row.forecast_total - actual) for row, actual in forecasts)
    assert total_abs_error < 0.1 * sum(actual - row.bonus for row, actual in forecasts)


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(10)

    def make_baseline_transfers(hour, count):
        parties = (rng.sample(["A", "x"], 2) for _ in range(count))
        return [
            make_transfer(
                hour + rng.random() * HOUR, *pair, round(rng.lognormvariate(6, 0.4))
            )
            for pair in parties
        ]

    hours = [at("2026-01-12") + timedelta(hours=n) for n in range(2079)]
    rows = [
        row
        for hour in hours
        for row in make_baseline_transfers(
            hour, rng.randint(*((12, 16) if hour.hour == 9 else (0, 3)))
        )
    ]
    rows += [
        make_transfer("2026-02-03 14:10", "x", "A", 400_000),
        make_transfer("2026-03-05 02:59", "A", None, 300_000),
        make_transfer("2026-03-11 08:30", "Q", "x", 20_000),
        make_transfer("2026-03-12 08:30", "x", "Q", 0.5),
        make_transfer("2026-03-13 08:30", "A", "A", 900_000),
        make_transfer("2026-03-14 08:30", "x", "A", 900_000, "kPEGD"),
        make_transfer("2026-03-15 08:30", "x", "A", None),
        *make_baseline_transfers(at("2026-03-18 03:00"), 15),
    ]
    balances = [make_snapshot("2026-01-11", address, 1e6) for address in "AQ"]
    registry = [("A", "busy"), ("Q", "quiet"), ("Z", "idle")]
    input_dir = write_tables(
        tmp_path, transfers=rows, balances=balances, registry=registry
    )
    anomalies = {
        (row[0], row[1]): row[-1]
        for row in to_row_tuples(outlook.unusual_partner_hours(spark, input_dir))
    }
    assert anomalies == {
        ("busy", at("2026-02-03 14:00")): "large_inflow",
        ("busy", at("2026-03-05 02:00")): "large_outflow",
        ("busy", at("2026-03-18 03:00")): "burst",
        ("quiet", at("2026-03-11 08:00")): "rare_activity",
    }
