"""Derive the savings rate in effect at any time from raw contract calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, last, lit, struct

from tallyhour.functions.calldata import (
    has_selector,
    has_words,
    encode_name_word,
    word_at,
    word_to_double,
)
from tallyhour.functions.utc import (
    explode_weeks,
    midnight,
    shift_timestamp,
    utc_date,
    week_start_from_timestamp,
    within,
)
from tallyhour.operators.calendars import day_calendar
from tallyhour.periods import DAY, MICROSECOND, WEEK, Period
from tallyhour.sources.scans import scan_traces
from tallyhour.terms import Terms


def filter_calls(
    traces: DataFrame, contract: bytes, selector: bytes, parameter_name: str
) -> DataFrame:
    """Return the successful, complete calls that set ``parameter_name`` on ``contract``. Nulls never match."""
    return traces.filter(
        col("success")
        & (col("to_address") == lit(contract))
        & has_selector("input", selector)
        & has_words("input", 2)
        & (word_at("input", 0) == lit(encode_name_word(parameter_name)))
    )


def decode_calls(calls: DataFrame, word_index: int = 1) -> DataFrame:
    """Decode the calldata argument at ``word_index`` as ``rate_per_second_ray`` and drop the raw call fields."""
    rate_ray = word_to_double(word_at("input", word_index)).alias("rate_per_second_ray")
    return calls.select("trace_id", "block_time", "block_date", "ingested_at", rate_ray)


def decode_rate_calls(traces: DataFrame, terms: Terms) -> DataFrame:
    """Decode every call that set the savings rate."""
    recent_traces = scan_traces(traces, terms.start_date)
    return decode_calls(
        filter_calls(recent_traces, terms.vault, terms.selector, terms.rate_key)
    )


def last_change_per_day(
    changes: DataFrame, tie_break: Sequence[str] = (), keys: Sequence[str] = ()
) -> DataFrame:
    """Return the last call of each day for each value of ``keys``.

    Ties on time are broken by the greatest ``tie_break``, then the highest rate, so the result never
    depends on row order.
    """
    latest_first = [
        desc(name) for name in ("block_time", *tie_break, "rate_per_second_ray")
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "block_date").orderBy(*latest_first)
    )
    return (
        changes.withColumn("position", row_number)
        .filter("position = 1")
        .drop("position")
    )


def annualize_rates(rates: DataFrame, scale: float, seconds_per_year: int) -> DataFrame:
    """Add ``ssr_apy``, the annual yield from compounding the per-second growth factor."""
    annual_growth = F.pow(col("rate_per_second_ray") / scale, float(seconds_per_year))
    return rates.withColumn("ssr_apy", annual_growth - 1)


def build_rate_steps(
    calls: DataFrame, terms: Terms, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert calls to ``effective_time, rate_per_second_ray, ssr_apy`` steps, each in effect until the next."""
    steps = calls.select(
        *keys, col("block_time").alias("effective_time"), "rate_per_second_ray"
    )
    return annualize_rates(steps, terms.ray_scale, terms.seconds_per_year)


def build_rate_boundaries(traces: DataFrame, terms: Terms) -> DataFrame:
    """Build the rate steps used for payouts, at most one per day.

    The last call of each day takes effect at its own timestamp. Earlier calls that day are ignored.
    """
    return build_rate_steps(
        last_change_per_day(decode_rate_calls(traces, terms)), terms
    )


def build_daily_rate_history(boundaries: DataFrame) -> DataFrame:
    """Format the boundaries as an ``effective_date, rate_per_second_ray, ssr_apy`` report, oldest first."""
    effective_date = utc_date("effective_time").alias("effective_date")
    return boundaries.select(effective_date, "rate_per_second_ray", "ssr_apy").orderBy(
        "effective_date"
    )


def asof_rates(
    calendar: DataFrame, boundaries: DataFrame, period: Period, at: str = "hr"
) -> DataFrame:
    """As-of join each calendar row to the latest boundary at or before its timestamp column ``at``.

    There is no lookback limit, and unmatched rows are kept with nulls. Timestamps must lie in ``period``.
    Each boundary is replicated to every week it could apply to, so weeks are forward-filled independently,
    without a range join or a global sort.
    """
    first_week = greatest(
        week_start_from_timestamp("effective_time"), lit(period.first_day)
    )
    weekly_boundaries = boundaries.withColumn(
        "for_week", explode_weeks(first_week, lit(period.last_week))
    )
    return asof_rates_by_week(calendar, weekly_boundaries, at)


def asof_rates_by_week(
    calendar: DataFrame, boundaries: DataFrame, at: str = "hr"
) -> DataFrame:
    """As-of join like ``asof_rates``, matching each boundary only within the week given by its ``for_week``."""
    boundary_columns = [name for name in boundaries.columns if name != "for_week"]
    steps = boundaries.select(
        "for_week",
        col("effective_time").alias(at),
        struct(*boundary_columns).alias("step"),
    )
    calendar_rows = calendar.withColumn("for_week", week_start_from_timestamp(at))
    # The default RANGE frame includes ties, so a step also applies to calendar rows with the same timestamp.
    week_window = Window.partitionBy("for_week").orderBy(at)
    return (
        calendar_rows.unionByName(steps, allowMissingColumns=True)
        .withColumn("in_force", last("step", ignorenulls=True).over(week_window))
        .filter("step IS NULL")
        .select(*calendar.columns, "in_force.*")
    )


def get_closing_rates(boundaries: DataFrame, period: Period) -> DataFrame:
    """Return ``day, rate_date, ssr_apy``: the end-of-day rate for each day of ``period`` and the date it was set."""
    end_of_day = shift_timestamp(midnight("day"), DAY - MICROSECOND)
    days = day_calendar(boundaries.sparkSession, period).withColumn(
        "closes_at", end_of_day
    )
    return asof_rates(days, boundaries, period, at="closes_at").select(
        "day", utc_date("effective_time").alias("rate_date"), "ssr_apy"
    )


def find_rate_changes(boundaries: DataFrame, period: Period) -> DataFrame:
    """Return ``changed_at, old_apy, new_apy`` for each boundary in ``period`` that differs from the previous rate."""
    candidates = boundaries.filter(
        within("effective_time", period.start, period.end)
    ).select(
        col("effective_time").alias("changed_at"),
        shift_timestamp("effective_time", -MICROSECOND).alias("just_before"),
        col("rate_per_second_ray").alias("new_ray"),
        col("ssr_apy").alias("new_apy"),
    )
    return (
        asof_rates(
            candidates,
            boundaries,
            Period(period.start - WEEK, period.end),
            at="just_before",
        )
        .filter("rate_per_second_ray != new_ray")
        .selectExpr("changed_at", "ssr_apy AS old_apy", "new_apy")
    )
