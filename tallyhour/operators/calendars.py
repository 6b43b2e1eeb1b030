"""Dense calendars and partner grids for gap filling, so that inactive partners and hours still get a row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tallyhour.functions.utc import SECONDS_PER_HOUR, explode_weeks, midnight
from tallyhour.periods import Period, completed_weeks, start_of_week, weeks_to_date

PAST_WEEK = "past_week"
CURRENT_WEEK = "current_week_so_far"


def hour_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return ``hr``: the start of every hour in ``period``."""
    epoch_seconds = spark.range(
        int(period.start.timestamp()), int(period.end.timestamp()), SECONDS_PER_HOUR, 1
    )
    return epoch_seconds.select(timestamp_seconds("id").alias("hr"))


def day_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return ``day``: every date in ``period``."""
    return spark.range(0, 1, numPartitions=1).select(_explode_days(period).alias("day"))


def completed_weeks_calendar(
    spark: SparkSession, as_of: datetime, weeks: int
) -> DataFrame:
    """Return ``hr``: the start of every hour in the last ``weeks`` completed weeks."""
    return hour_calendar(spark, completed_weeks(as_of, weeks))


def week_to_date_calendar(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Return ``hr, window_label`` for last week's hours and this week's completed hours, if any."""
    label = when(col("hr") < start_of_week(as_of), PAST_WEEK).otherwise(CURRENT_WEEK)
    return hour_calendar(spark, weeks_to_date(as_of, 1)).withColumn(
        "window_label", label
    )


def distinct_partners(registry: DataFrame) -> DataFrame:
    """Return one row per ``partner``, regardless of how many addresses it has."""
    return registry.select("partner").distinct()


def partner_hour_grid(registry: DataFrame, period: Period) -> DataFrame:
    """Return ``partner, hr`` for every partner and hour, exploding each partner's row to avoid a join."""
    hours = partner_day_grid(registry, period).selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    )
    hour_start = timestamp_seconds(
        unix_seconds(midnight("day")) + col("hour") * SECONDS_PER_HOUR
    )
    return hours.select("partner", hour_start.alias("hr")).filter(
        col("hr") < period.end
    )


def partner_day_grid(registry: DataFrame, period: Period) -> DataFrame:
    """Return ``partner, day`` for every partner and day."""
    return _expand_per_partner(registry, _explode_days(period), "day")


def partner_week_grid(registry: DataFrame, period: Period) -> DataFrame:
    """Return ``partner, week_start`` for every partner and week."""
    weeks = explode_weeks(lit(period.first_day), lit(period.last_week))
    return _expand_per_partner(registry, weeks, "week_start")


def _explode_days(period: Period) -> Column:
    return explode(sequence(lit(period.first_day), lit(period.last_day)))


def _expand_per_partner(
    registry: DataFrame, generator: Column, output_col: str
) -> DataFrame:
    return distinct_partners(registry).select("partner", generator.alias(output_col))
