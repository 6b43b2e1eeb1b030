from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhour import Period, Terms
from tallyhour.operators import calendars
from tallyhour.periods import (
    HOUR,
    WEEK,
    completed_weeks,
    to_utc,
    week_range,
    weeks_to_date,
)
from tests.support.compare import to_row_tuples
from tests.support.tables import at, as_date


@given(st.datetimes(datetime(2020, 1, 1), datetime(2040, 1, 1)), st.integers(1, 60))
def test_periods_end_at_last_completed_week_or_hour(as_of, weeks):
    completed = completed_weeks(as_of, weeks)
    to_date = weeks_to_date(as_of, weeks)
    assert completed.hours == 168 * weeks == 168 * len(completed.week_starts)
    assert completed.end <= to_utc(as_of) < completed.end + WEEK
    assert to_date.start == completed.start
    assert to_date.end <= to_utc(as_of) < to_date.end + HOUR


def test_as_of_is_converted_to_utc():
    monday_in_tokyo = datetime(2026, 4, 6, 8, 59, tzinfo=timezone(timedelta(hours=9)))
    assert completed_weeks(monday_in_tokyo, 1).end == at("2026-03-30")


def test_period_boundary_dates():
    period = weeks_to_date(at("2026-04-08 15:30"), 12)
    assert (period.anchor_day, period.first_day) == (
        as_date("2026-01-11"),
        as_date("2026-01-12"),
    )
    assert (period.last_week, period.last_day, period.end_day) == (
        as_date("2026-04-06"),
        as_date("2026-04-08"),
        as_date("2026-04-09"),
    )
    assert period.hours == 2079


@pytest.mark.parametrize(
    "build",
    [
        lambda: Period(at("2026-04-07"), at("2026-04-09")),
        lambda: Period(at("2026-04-06"), at("2026-04-06")),
        lambda: Period(at("2026-04-06"), at("2026-04-06 10:30")),
        lambda: Period(datetime(2026, 4, 6), datetime(2026, 4, 7)),
        lambda: week_range(as_date("2026-03-30"), as_date("2026-04-05")),
        lambda: Terms(weeks=0),
        lambda: Terms(selector=b"abc"),
        lambda: Terms(rate_key="k" * 33),
    ],
)
def test_rejects_invalid_periods_and_terms(build):
    with pytest.raises(ValueError):
        build()


def test_completed_weeks_calendar(spark):
    hours = to_row_tuples(
        calendars.completed_weeks_calendar(spark, at("2026-04-08 15:30"), 12)
    )
    assert hours == [(at("2026-01-12") + n * HOUR,) for n in range(2016)]


@pytest.mark.parametrize(
    ("as_of", "current"),
    [("2026-04-06 00:59", 0), ("2026-04-06 01:00", 1), ("2026-04-12 23:59", 167)],
)
def test_week_to_date_calendar(spark, as_of, current):
    labels = [calendars.PAST_WEEK] * 168 + [calendars.CURRENT_WEEK] * current
    expected = [(at("2026-03-30") + n * HOUR, label) for n, label in enumerate(labels)]
    assert to_row_tuples(calendars.week_to_date_calendar(spark, at(as_of))) == expected


def test_grid_has_each_partner_once_per_hour(frame):
    registry_df = frame("registry", [("A", "alpha"), ("B", "alpha"), ("C", "gamma")])
    grid_df = calendars.partner_hour_grid(
        registry_df, Period(at("2026-03-02"), at("2026-03-10"))
    )
    expected = [
        (partner, at("2026-03-02") + n * HOUR)
        for partner in ("alpha", "gamma")
        for n in range(192)
    ]
    assert sorted(to_row_tuples(grid_df)) == expected
