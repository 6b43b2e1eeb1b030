"""Reporting periods. All times are UTC and weeks start on Monday.

Bounds are plain Python values, so Spark receives them as literals and can prune partitions at planning time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_PER_WEEK = WEEK // HOUR


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def start_of_hour(moment: datetime) -> datetime:
    return to_utc(moment).replace(minute=0, second=0, microsecond=0)


def start_of_week(moment: datetime) -> datetime:
    day = to_utc(moment).date()
    return start_of_day(day - day.weekday() * DAY)


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` of whole hours, starting on a Monday at 00:00 UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.utcoffset() != timedelta(0) or self.end.utcoffset() != timedelta(
            0
        ):
            raise ValueError("the bounds of a period must be given in UTC")
        if self.start != start_of_week(self.start):
            raise ValueError(
                f"a period starts on a Monday at 00:00 UTC, not at {self.start}"
            )
        if self.end != start_of_hour(self.end) or self.end <= self.start:
            raise ValueError(
                f"a period ends on an hour after its start, not at {self.end}"
            )

    @property
    def hours(self) -> int:
        return (self.end - self.start) // HOUR

    @property
    def last_hour(self) -> datetime:
        return self.end - HOUR

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return self.last_hour.date()

    @property
    def end_day(self) -> date:
        """The exclusive end date, i.e. the day after ``last_day``."""
        return self.last_day + DAY

    @property
    def anchor_day(self) -> date:
        """The date of the end-of-day snapshot that provides the period's opening balances."""
        return self.first_day - DAY

    @property
    def last_week(self) -> date:
        """The Monday of the period's last week, which may be incomplete."""
        return start_of_week(self.last_hour).date()

    @property
    def week_starts(self) -> list[date]:
        return [
            self.first_day + n * WEEK
            for n in range((self.last_week - self.first_day) // WEEK + 1)
        ]


def completed_weeks(as_of: datetime, num_weeks: int) -> Period:
    """Return the period covering the last ``num_weeks`` weeks completed by ``as_of``."""
    end = start_of_week(as_of)
    return Period(end - num_weeks * WEEK, end)


def weeks_to_date(as_of: datetime, num_weeks: int) -> Period:
    """Return the period covering the last ``num_weeks`` completed weeks and the current week's completed hours."""
    return Period(start_of_week(as_of) - num_weeks * WEEK, start_of_hour(as_of))


def week_range(first_week: date, last_week: date) -> Period:
    """Return the period from ``first_week`` through ``last_week``, inclusive. Both must be Mondays."""
    if last_week.weekday() != 0:
        raise ValueError(f"a week starts on a Monday, not on {last_week}")
    return Period(start_of_day(first_week), start_of_day(last_week) + WEEK)


def period_covering_days(first_day: date, last_day: date) -> Period:
    """Return the shortest period that contains both days."""
    return Period(start_of_week(start_of_day(first_day)), start_of_day(last_day) + DAY)
