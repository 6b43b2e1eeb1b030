"""Test that sliced window operators match a single pass over each key's sorted rows."""

import random
from collections import Counter, defaultdict, deque
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tallyhour import catalog
from tallyhour.operators import ranking, running
from tallyhour.plans import depositors
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_row_tuples,
)
from tests.support.ledger import read_deposits_and_withdrawals
from tests.support.tables import at, as_date, make_transfer, write_tables

SCHEMA = "key string, n long, x long"


@pytest.fixture(scope="module")
def series():
    rng = random.Random(4)
    return [
        (rng.choice("aaaaabc"), n, rng.choice([None, *range(-9, 10)]))
        for n in range(300)
    ]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_values_are_independent_of_slice_width(frame, series, width):
    sliced_df = (
        frame(SCHEMA, series)
        .repartition(3)
        .withColumn("slice", floor(col("n") / width))
    )
    running_df = running.with_running_sums(
        sliced_df, ["key"], ["n"], sums={"upto": "x"}, totals={"total": "x"}
    )
    running_df = running.with_preceding_max(
        running_df, ["key"], ["n"], col("x"), "peak"
    )
    running_df = running_df.select("key", "n", "x", "upto", "total", "peak")
    lagged_df = running.with_previous_value(
        sliced_df, ["key"], ["n"], "x", "previous"
    ).drop("slice")

    expected, expected_lagged = [], []
    for key, n, x in series:
        key_rows = [row for row in series if row[0] == key]
        preceding = [row[2] for row in key_rows if row[1] < n]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                key,
                n,
                x,
                sum(non_null) + (x or 0),
                sum(row[2] or 0 for row in key_rows),
                max(non_null, default=None),
            )
        )
        expected_lagged.append((key, n, x, preceding[-1] if preceding else None))
    assert_same_rows(to_row_tuples(running_df), expected)
    assert_same_rows(to_row_tuples(lagged_df), expected_lagged)


def test_concentration_with_ties(frame):
    balances_by_day = {
        "2026-01-01": [5] * 12,
        "2026-01-02": [1, 1, 2],
        "2026-01-03": [7],
        "2026-01-04": [1] * 20 + [3] * 10,
    }
    holdings = frame(
        "day date, balance decimal(38,6)",
        [(as_date(d), Decimal(x)) for d, xs in balances_by_day.items() for x in xs],
    )
    assert_same_rows(
        to_row_tuples(ranking.compute_concentration_metrics(holdings, top=10)),
        [
            (as_date("2026-01-01"), 12, 60, 0.0, 10 / 12, 7),
            (as_date("2026-01-02"), 3, 4, 1 / 6, 1.0, 2),
            (as_date("2026-01-03"), 1, 7, 0.0, 1.0, 1),
            (as_date("2026-01-04"), 30, 50, 4 / 15, 0.6, 9),
        ],
    )


def reference_fifo_holding_times(folder):
    queues, totals = defaultdict(deque), Counter()
    for partner, address, time, delta in sorted(
        read_deposits_and_withdrawals(folder), key=lambda m: (m.time, m.delta < 0)
    ):
        queue, remaining = queues[partner, address], -delta
        if delta > 0:
            queue.append([time, delta])
        while remaining > 0 and queue:
            matched_amount, holding_time = (
                min(remaining, queue[0][1]),
                time - queue[0][0],
            )
            matching_buckets = [
                name
                for name, limit in depositors.HOLDING_LIMITS.items()
                if holding_time < limit
            ]
            totals[partner, [*matching_buckets, "longer"][0]] += matched_amount
            remaining, queue[0][1] = (
                remaining - matched_amount,
                queue[0][1] - matched_amount,
            )
            if not queue[0][1]:
                queue.popleft()
        totals[partner, "unmatched"] += max(remaining, 0)
    for (partner, _), queue in queues.items():
        totals[partner, "open"] += sum(amount for _, amount in queue)
    return [(*key, float(amount)) for key, amount in totals.items() if amount]


@pytest.fixture(scope="module")
def many_slices(spark):
    """Return a session that splits even small tables into many range partitions, so most keys span a boundary."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_holding_times_match_fifo_reference(many_slices, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(
        to_row_tuples(depositors.deposit_holding_times(many_slices, folder)),
        reference_fifo_holding_times(folder),
    )


@pytest.mark.parametrize(
    "job",
    [
        "negative_balance_spells",
        "decode_parameter_calls",
        "partner_statement",
        "transfer_audit_sample",
    ],
)
def test_balanced_slices_match_sql_definition(many_slices, awkward, monkeypatch, job):
    monkeypatch.setattr(running, "BURST_ROWS", 1)
    assert_matches_sql_definition(catalog.JOBS[job](many_slices, awkward), job, awkward)


def test_skewed_timestamp_is_split_across_slices(many_slices):
    def get_max_slice_size(seconds_expr):
        columns = [
            "'p' AS partner",
            f"timestamp_seconds({seconds_expr}) AS block_time",
            "id AS transfer_id",
        ]
        ledger = many_slices.range(60_000).selectExpr(*columns)
        sizes = (
            running.slice_transfers(ledger, ["partner"], ledger)
            .groupBy("slice")
            .count()
        )
        return sizes.agg(F.max("count")).first()[0]

    assert get_max_slice_size("id * 60") == 10
    assert get_max_slice_size("if(id % 3 = 0, 0, id * 60)") < 3_000


def test_holding_time_limits_are_exclusive_and_shortfalls_are_not_carried_forward(
    spark, tmp_path
):
    start = at("2026-02-02")
    microsecond = timedelta(microseconds=1)
    holding_times = [
        timedelta(0),
        timedelta(hours=1) - microsecond,
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=7),
    ]
    transfers = [
        make_transfer(start - microsecond, "A", "w", 500),
        make_transfer(start, "w", "A", 100),
    ]
    transfers += [
        make_transfer(start + duration, "A", "w", 2**n)
        for n, duration in enumerate(holding_times)
    ]
    folder = write_tables(tmp_path, transfers=transfers, registry=[("A", "alpha")])
    amounts = {
        bucket: amount
        for _, bucket, amount in to_row_tuples(
            depositors.deposit_holding_times(spark, folder)
        )
    }
    assert amounts == {
        "unmatched": 500,
        "under_1h": 3,
        "under_1d": 4,
        "under_7d": 8,
        "longer": 16,
        "open": 69,
    }
