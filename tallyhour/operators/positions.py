"""Balances for large numbers of accounts, represented as intervals between changes instead of hourly rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    when,
)

from tallyhour.functions.money import exact_decimal_sum, coalesce_zero
from tallyhour.functions.utc import (
    explode_weeks,
    hour_ceiling,
    hours_between,
    midnight,
    shift_timestamp,
    utc_date,
    week_start_from_timestamp,
)
from tallyhour.operators import broadcasts
from tallyhour.operators.ledger import hourly_flows
from tallyhour.operators.running import (
    preceding_rows_window,
    cumulative_window,
    slice_by_time,
)
from tallyhour.periods import HOUR, HOURS_PER_WEEK, WEEK, Period


def compute_balance_intervals(
    flows: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Return ``*keys, week_start, first_hr, last_hr, hours, balance`` for each interval of constant balance.

    Balances are sampled at the start of each hour. ``flows`` has ``*keys, block_time, delta``; flows before
    ``period`` make up the opening balance. Intervals are split at week boundaries, and those with a zero
    balance are dropped. An account therefore needs one row per week plus one per hour in which its balance
    changed, instead of the 168 rows per week of a dense hourly grid.
    """
    hourly_deltas = hourly_flows(
        flows.withColumn("block_time", greatest("block_time", lit(period.start))), keys
    )
    changes = hourly_deltas.filter((col("hr") < period.end) & (col("delta") != 0))
    next_change = coalesce(
        lead("hr").over(Window.partitionBy(*keys).orderBy("hr")), lit(period.end)
    )
    intervals = changes.select(
        *keys,
        col("hr").alias("first_hr"),
        shift_timestamp(next_change, -HOUR).alias("last_hr"),
        F.sum("delta").over(cumulative_window(keys, "hr")).alias("balance"),
    )
    week_start_ts = midnight("week_start")
    return (
        intervals.filter("balance != 0")
        .withColumn(
            "week_start",
            explode_weeks(
                week_start_from_timestamp("first_hr"),
                week_start_from_timestamp("last_hr"),
            ),
        )
        .withColumns(
            {
                "first_hr": greatest("first_hr", week_start_ts),
                "last_hr": least(
                    "last_hr", shift_timestamp(week_start_ts, WEEK - HOUR)
                ),
            }
        )
        .withColumn("hours", hours_between("first_hr", "last_hr") + 1)
    )


def compute_weekly_boost(
    intervals: DataFrame,
    keys: Sequence[str],
    hourly_rates: DataFrame,
    period: Period,
    hours_per_year: int,
) -> DataFrame:
    """Compute ``week_start, *keys, avg_balance, boost`` from the output of ``compute_balance_intervals``.

    The sum of rates over an interval is the difference between the week's prefix sums at its endpoints.
    ``boost`` is null only for a week with no rate at all.
    """
    week = week_start_from_timestamp("hr")
    week_has_rate = count("ssr_apy").over(Window.partitionBy(week)) > 0
    apy_total = F.sum("ssr_apy")
    exclusive_sums = hourly_rates.select(
        col("hr").alias("first_hr"),
        coalesce_zero(apy_total.over(preceding_rows_window([week], "hr"))).alias(
            "apy_before"
        ),
    )
    inclusive_sums = hourly_rates.select(
        col("hr").alias("last_hr"),
        when(
            week_has_rate,
            coalesce_zero(apy_total.over(cumulative_window([week], "hr"))),
        ).alias("apy_through"),
    )
    return (
        intervals.join(broadcasts.broadcast_hourly(exclusive_sums, period), "first_hr")
        .join(broadcasts.broadcast_hourly(inclusive_sums, period), "last_hr")
        .groupBy("week_start", *keys)
        .agg(
            (expr("double(sum(balance * hours))") / HOURS_PER_WEEK).alias(
                "avg_balance"
            ),
            (expr("sum(balance * (apy_through - apy_before))") / hours_per_year).alias(
                "boost"
            ),
        )
    )


def compute_weekly_balances(
    flows: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Return ``week_start, *keys, avg_balance, closing_balance`` for every week and every key that has a flow.

    The average samples the balance at the start of each hour. The closing balance includes all of the week's flows.
    """
    grouped_by_hour = flows.groupBy(
        *keys,
        week_start_from_timestamp("block_time").alias("moved_in"),
        hour_ceiling("block_time").alias("hr"),
    )
    remaining_hours = hours_between("hr", midnight(date_add("moved_in", 7)))
    weekly_flows = (
        grouped_by_hour.agg(exact_decimal_sum("delta").alias("delta"))
        .groupBy(*keys, "moved_in")
        .agg(
            F.sum("delta").alias("net"),
            F.sum(col("delta") * remaining_hours).alias("sampled"),
        )
    )
    time_weighted_delta = expr(
        f"CASE WHEN moved_in < week_start THEN net * {HOURS_PER_WEEK} WHEN moved_in = week_start THEN sampled END"
    )
    return (
        weekly_flows.withColumn(
            "week_start", explode_weeks(lit(period.first_day), lit(period.last_week))
        )
        .groupBy("week_start", *keys)
        .agg(
            (
                coalesce_zero(F.sum(time_weighted_delta)).cast("double")
                / HOURS_PER_WEEK
            ).alias("avg_balance"),
            coalesce_zero(expr("sum(net) FILTER (WHERE moved_in <= week_start)")).alias(
                "closing_balance"
            ),
        )
    )


def compute_weekly_ohlc(
    opening_balances: DataFrame, flows: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Compute the partner's open, high, low and close balance and maximum drawdown for each row of ``weeks``.

    Transfer-level running balances are computed only within time slices. Each slice is then aggregated
    to its net change, high, low and maximum drawdown, which is enough to combine the slices into exact
    weekly values.
    """
    net_flows = flows.groupBy("partner", "block_time").agg(
        coalesce_zero(exact_decimal_sum("delta")).alias("delta")
    )
    slice_window = cumulative_window(["slice", "partner"], "block_time")
    slice_stats = (
        slice_by_time(
            net_flows.union(weeks.select("partner", midnight("week_start"), lit(0))),
            "block_time",
        )
        .withColumn("level", F.sum("delta").over(slice_window))
        .withColumn("fall", F.max("level").over(slice_window) - col("level"))
        .groupBy("partner", "slice")
        .agg(
            F.sum("delta").alias("net"),
            greatest(F.max("level"), lit(0)).alias("high"),
            least(F.min("level"), lit(0)).alias("low"),
            F.max("fall").alias("fall"),
        )
    )
    start_balance = col("anchor_balance") + coalesce_zero(
        F.sum("net").over(preceding_rows_window(["partner"], "slice"))
    )
    previous_peak = expr("max(start + high)").over(
        preceding_rows_window(["partner", "week_start"], "slice")
    )
    return (
        slice_stats.join(opening_balances, "partner")
        .withColumns(
            {"start": start_balance, "week_start": week_start_from_timestamp("slice")}
        )
        .withColumn("peak", greatest("start", previous_peak))
        .groupBy("week_start", "partner")
        .agg(
            expr("min_by(start, slice) AS open_balance"),
            expr("max(start + high) AS high_balance"),
            expr("min(start + low) AS low_balance"),
            expr("max_by(start + net, slice) AS close_balance"),
            expr("max(greatest(fall, peak - (start + low))) AS max_drawdown"),
        )
    )


def compute_closing_balances(flows: DataFrame, last_day: date) -> DataFrame:
    """Return ``day, address, balance`` for each non-zero end-of-day balance through ``last_day``.

    ``flows`` has ``address, block_time, delta`` and must not contain rows after ``last_day``.
    """
    daily_flows = flows.groupBy(
        "address", utc_date("block_time").alias("moved_on")
    ).agg(exact_decimal_sum("delta").alias("net"))
    next_flow_date = lead("moved_on").over(
        Window.partitionBy("address").orderBy("moved_on")
    )
    intervals = daily_flows.withColumns(
        {
            "balance": F.sum("net").over(cumulative_window(["address"], "moved_on")),
            "through": coalesce(date_sub(next_flow_date, 1), lit(last_day)),
        }
    )
    return intervals.filter("balance != 0").selectExpr(
        "explode(sequence(moved_on, through)) AS day", "address", "balance"
    )


def balance_intervals(daily_balances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive days with the same balance into ``*keys, valid_from, valid_to, balance``.

    ``daily_balances`` has one row per key and day. ``valid_to`` is exclusive, and a missing day ends an interval.
    """
    # Gaps and islands: among days with the same balance, day minus rank is constant only across consecutive days.
    rank = row_number().over(Window.partitionBy(*keys, "balance").orderBy("day"))
    return (
        daily_balances.withColumn("run", date_sub("day", rank))
        .groupBy(*keys, "balance", "run")
        .agg(
            F.min("day").alias("valid_from"),
            date_add(F.max("day"), 1).alias("valid_to"),
        )
        .select(*keys, "valid_from", "valid_to", "balance")
    )
