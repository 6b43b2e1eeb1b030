"""Continuous interest accrual, without hourly sampling.

Interest is linear in the balance, so it equals the sum of the interest each flow accrues from its own
timestamp onward. This avoids computing a running balance, and therefore avoids sorting by holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expm1,
    expr,
    greatest,
    last,
    lead,
    lit,
    log,
    min_by,
    struct,
    when,
)

from tallyhour.functions.money import exact_decimal_sum, coalesce_zero
from tallyhour.functions.utc import (
    explode_weeks,
    hour_ceiling,
    hour_floor,
    midnight,
    seconds_between,
    shift_timestamp,
    utc_date,
    week_start_from_date,
    within,
)
from tallyhour.operators import broadcasts
from tallyhour.operators.calendars import day_calendar, hour_calendar
from tallyhour.operators.rates import asof_rates, build_rate_steps
from tallyhour.operators.running import preceding_rows_window
from tallyhour.periods import DAY, HOUR, Period
from tallyhour.terms import Terms

# Finite substitute for log(0), negative enough that the growth factor is zero after even one microsecond.
_LOG_OF_ZERO = -1e12

# Number of salt buckets per hour, so that a busy hour is spread over several tasks.
_HOUR_SALT_BUCKETS = 32


def compute_continuous_hourly_interest(
    flows: DataFrame,
    grid: DataFrame,
    rate_calls: DataFrame,
    period: Period,
    terms: Terms,
) -> DataFrame:
    """Integrate balance times APY over each hour of ``grid``, returning ``partner, hr, boost_hour``.

    ``flows`` has ``partner, block_time, delta`` and includes opening balances. Each of the ``rate_calls``
    takes effect at its exact timestamp. The result is null if no rate applies at any point in the hour.
    """
    salted_flows = (
        flows.groupBy("partner", col("block_time").alias("t"))
        .agg(exact_decimal_sum("delta").alias("delta"))
        .union(grid.select("partner", "hr", lit(0)))
        .withColumn("salt", expr(f"pmod(xxhash64(partner, t), {_HOUR_SALT_BUCKETS})"))
    )
    # Per-token interest for the rest of an hour depends only on the rates, so replicate them to every salt bucket.
    rates = _build_rate_timeline(rate_calls, period, terms).selectExpr(
        "*", f"explode(sequence(0, {_HOUR_SALT_BUCKETS - 1})) AS salt"
    )
    timeline = salted_flows.unionByName(rates, allowMissingColumns=True)

    asc_window = Window.partitionBy("hr", "salt").orderBy("t", "partner")
    desc_window = Window.partitionBy("hr", "salt").orderBy(desc("t"))
    seconds_to_next = seconds_between(
        "t", coalesce(lead("t").over(asc_window), shift_timestamp("hr", HOUR))
    )
    hourly_totals = (
        timeline.withColumn("hr", hour_floor("t"))
        .withColumn(
            "apy_seconds",
            last("ssr_apy", ignorenulls=True).over(asc_window) * seconds_to_next,
        )
        .withColumn(
            "rest_of_hour",
            F.sum("apy_seconds").over(desc_window) / terms.seconds_per_year,
        )
        .filter("partner IS NOT NULL")
        .groupBy("partner", "hr")
        .agg(
            F.sum("delta").alias("net"),
            expr("sum(delta * rest_of_hour) AS earned_by_flows"),
            min_by("rest_of_hour", "t").alias("whole_hour"),
        )
    )
    opening_balance = coalesce_zero(
        F.sum("net").over(preceding_rows_window(["partner"], "hr"))
    )
    interest = opening_balance * col("whole_hour") + col("earned_by_flows")
    return hourly_totals.select("partner", "hr", interest.alias("boost_hour"))


def _build_rate_timeline(
    rate_calls: DataFrame, period: Period, terms: Terms
) -> DataFrame:
    """Return ``t, ssr_apy`` at each hour start and each rate call. Timestamp ties resolve to the higher rate."""
    latest_per_hour = (
        rate_calls.groupBy(greatest(hour_ceiling("block_time"), lit(period.start)))
        .agg(F.max(struct("block_time", "rate_per_second_ray")).alias("last"))
        .select("last.*")
    )
    hourly_rates = asof_rates(
        hour_calendar(rate_calls.sparkSession, period),
        build_rate_steps(latest_per_hour, terms),
        period,
    )
    deduplicated_calls = (
        rate_calls.filter(within("block_time", period.start, period.end))
        .groupBy("block_time")
        .agg(F.max("rate_per_second_ray").alias("rate_per_second_ray"))
    )
    call_rates = build_rate_steps(deduplicated_calls, terms)
    return hourly_rates.selectExpr("hr AS t", "ssr_apy").union(
        call_rates.select("effective_time", "ssr_apy")
    )


def compute_compounded_yield(
    flows: DataFrame, boundaries: DataFrame, period: Period, terms: Terms
) -> DataFrame:
    """Return ``address, principal, savings_yield`` at the end of the period, compounding every second.

    ``flows`` has ``address, block_time, delta`` within ``period``, which must end at midnight.
    ``boundaries`` has at most one rate change per day, so flows can be joined to a daily lookup without a shuffle.
    """
    daily_growth = broadcasts.broadcast_hourly(
        _compute_daily_log_growth(boundaries, period, terms), period
    )
    new_rate_start = greatest("changed_at", "block_time")
    log_growth = (
        col("log_before") * seconds_between("block_time", new_rate_start)
        + col("log_after") * seconds_between(new_rate_start, "day_end")
        + col("log_later_days")
    )
    return (
        flows.join(daily_growth, utc_date("block_time") == col("day"))
        .groupBy("address")
        .agg(
            coalesce_zero(exact_decimal_sum("delta")).alias("principal"),
            coalesce_zero(F.sum(col("delta") * expm1(log_growth))).alias(
                "savings_yield"
            ),
        )
    )


def _compute_daily_log_growth(
    boundaries: DataFrame, period: Period, terms: Terms
) -> DataFrame:
    """Return each day's per-second log growth before and after its rate change, and the total for all later days."""
    rate_ray = col("rate_per_second_ray")
    log_factor = when(rate_ray > 0, log(rate_ray / terms.ray_scale)).otherwise(
        _LOG_OF_ZERO
    )
    rate_steps = boundaries.select("effective_time", log_factor.alias("log_factor"))
    day_starts = day_calendar(boundaries.sparkSession, period).withColumn(
        "hr", midnight("day")
    )
    opening_rates = asof_rates(day_starts, rate_steps, period).select(
        "day", "hr", coalesce_zero("log_factor").alias("log_before")
    )
    daily_rates = opening_rates.join(
        rate_steps, utc_date("effective_time") == col("day"), "left"
    ).select(
        "day",
        "hr",
        "log_before",
        coalesce("effective_time", "hr").alias("changed_at"),
        coalesce("log_factor", "log_before").alias("log_after"),
        shift_timestamp("hr", DAY).alias("day_end"),
    )
    growth_before_change = col("log_before") * seconds_between("hr", "changed_at")
    full_day_growth = growth_before_change + col("log_after") * seconds_between(
        "changed_at", "day_end"
    )
    # Replicate each day into all earlier weeks, so that each week's window partition can be summed independently.
    later_days_window = preceding_rows_window(["for_week"], desc("day"))
    return (
        daily_rates.withColumn(
            "for_week",
            explode_weeks(lit(period.first_day), week_start_from_date("day")),
        )
        .withColumn(
            "log_later_days",
            coalesce_zero(F.sum(full_day_growth).over(later_days_window)),
        )
        .filter(col("for_week") == week_start_from_date("day"))
    )
