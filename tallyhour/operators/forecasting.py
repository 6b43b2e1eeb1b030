"""Forecasting and outlier detection for hourly partner time series, whose length is bounded by the calendar."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    log,
    percentile,
    sqrt,
    try_divide,
    when,
)

from tallyhour.functions.money import coalesce_zero
from tallyhour.functions.utc import hours_between
from tallyhour.operators.running import cumulative_window
from tallyhour.periods import HOURS_PER_WEEK

# The distance from the median to the 90th percentile of a normal distribution, in standard deviations.
_P90_Z_SCORE = 1.2816

# Volatility clusters over time, so the weight of a past forecast decays with a half-life of eight weeks.
_HALF_LIFE_HOURS = 8 * HOURS_PER_WEEK


def forecast_drift(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    horizons: Mapping[date, range],
    confidence: float,
) -> DataFrame:
    """Forecast the difference between the future mean of ``value_col`` and its latest value.

    ``series`` must have a row for every ``hr`` to date. ``horizons`` maps each week to its remaining hours, as
    offsets from the latest hour. The value may revert to its trailing one-week mean, and the reversion rate is
    fitted by backtesting the same forecast from every earlier hour. An hour with a null value counts as 0, as it
    does in a payout.

    Returns ``*keys, week_start, drift, margin``, where ``drift`` is the expected mean reversion and ``margin``
    is its margin of error at the given ``confidence`` level.
    """
    group_cols = [*keys, "week_start"]
    running_window = cumulative_window(group_cols, "hr")
    hour_window = Window.partitionBy(group_cols).orderBy("hr")

    def apply_to_horizon(func: Callable[[range], Column | int]) -> Column:
        return coalesce(
            *(
                when(col("week_start") == week, func(hours))
                for week, hours in horizons.items()
            )
        )

    def forward_mean(hours: range) -> Column:
        return (
            lead("total", hours.stop).over(hour_window)
            - lead("total", hours.start).over(hour_window)
        ) / len(hours)

    backtest_filter = "FILTER (WHERE surprise IS NOT NULL)"
    moments = (
        series.select(
            *keys,
            "hr",
            col(value_col).cast("double"),
            explode(lit(list(horizons))).alias("week_start"),
        )
        .withColumns(
            {
                "latest": last(value_col, ignorenulls=True).over(running_window),
                "total": F.sum(value_col).over(running_window),
            }
        )
        .withColumns(
            {
                "pull": avg("latest").over(
                    hour_window.rowsBetween(1 - HOURS_PER_WEEK, 0)
                )
                - col("latest"),
                "surprise": apply_to_horizon(forward_mean) - col("latest"),
                "weight": F.pow(
                    0.5,
                    hours_between(
                        "hr", F.max("hr").over(Window.partitionBy(group_cols))
                    )
                    / _HALF_LIFE_HOURS,
                ),
            }
        )
        .groupBy(group_cols)
        .agg(
            expr("max_by(pull, hr) AS pull"),
            expr(
                f"sum(weight * pull * pull) {backtest_filter} / sum(weight) {backtest_filter} AS xx"
            ),
            expr(
                f"sum(weight * pull * surprise) / sum(weight) {backtest_filter} AS xy"
            ),
            expr(
                f"sum(weight * surprise * surprise) / sum(weight) {backtest_filter} AS yy"
            ),
            expr(
                f"pow(sum(weight) {backtest_filter}, 2) / sum(weight * weight) {backtest_filter} AS trials"
            ),
        )
    )
    reversion_rate = least(greatest(try_divide("xy", "xx"), lit(0.0)), lit(1.0))
    mse = F.abs(
        col("yy")
        - 2 * reversion_rate * col("xy")
        + reversion_rate * reversion_rate * col("xx")
    )
    # Adjacent backtest windows overlap, so the effective sample size is small and the in-sample error is optimistic.
    effective_n = greatest(
        col("trials") / apply_to_horizon(lambda hours: hours.stop), lit(1)
    )
    margin = sqrt(mse * (1 + 2 / effective_n)) * _student_t_quantile(
        (1 + confidence) / 2, effective_n
    )
    return moments.select(
        *group_cols,
        (reversion_rate * col("pull")).alias("drift"),
        margin.alias("margin"),
    )


def _student_t_quantile(probability: float, dof: Column) -> Column:
    """Approximate a Student's t quantile with the first terms of its Cornish-Fisher expansion."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def amount_z_score(amount: Column, min_stddev: float = 0.25) -> Column:
    """Return the robust z-score of the logarithm of ``amount`` within each partner.

    Location and scale are estimated from the median and 90th percentile of the hours with a positive amount,
    so that outliers cannot mask themselves. ``min_stddev`` prevents a low-variance partner from being flagged
    for a small deviation.
    """
    log_amount = log(amount)
    quantiles = percentile(log_amount, [0.5, 0.9]).over(Window.partitionBy("partner"))
    return (log_amount - quantiles[0]) / greatest(
        (quantiles[1] - quantiles[0]) / _P90_Z_SCORE, lit(min_stddev)
    )


def count_z_score(count: Column, *season_cols: Column) -> Column:
    """Return the robust z-score of ``count`` within each partner and season, as defined by ``season_cols``.

    Counts are compared after a square-root (Anscombe) transform, where Poisson noise has a standard deviation of 0.5.
    """
    sqrt_count = sqrt(coalesce_zero(count) + 0.375)
    quantiles = percentile(sqrt_count, [0.5, 0.9]).over(
        Window.partitionBy("partner", *season_cols)
    )
    return (sqrt_count - quantiles[0]) / greatest(
        (quantiles[1] - quantiles[0]) / _P90_Z_SCORE, lit(0.5)
    )
