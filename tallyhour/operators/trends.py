"""Week-over-week payout trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, expr, lag, struct, when

from tallyhour.functions.money import cents_difference, cents_percent
from tallyhour.functions.utc import week_start_from_timestamp
from tallyhour.periods import HOURS_PER_WEEK


def week_over_week(weekly: DataFrame) -> DataFrame:
    """Compare each week's rounded ``avg_balance`` and ``boost`` with the previous week's.

    Changes are null if the previous calendar week is missing; there is no fallback to an earlier week.
    """
    week_window = Window.partitionBy("partner").orderBy("week_start")
    is_consecutive = lag("week_start").over(week_window) == date_sub("week_start", 7)

    def lag_one_week(column: str) -> Column:
        return when(is_consecutive, lag(column).over(week_window))

    lagged = weekly.withColumns(
        {"old_balance": lag_one_week("avg_balance"), "old_boost": lag_one_week("boost")}
    )
    balance_change = cents_difference("avg_balance", "old_balance")
    return lagged.select(
        "week_start",
        "partner",
        "avg_balance",
        "boost",
        balance_change.alias("balance_change"),
        cents_difference("boost", "old_boost").alias("boost_change"),
        cents_percent(balance_change, F.abs("old_balance")).alias("balance_change_pct"),
    )


def decompose_boost_change(accruals: DataFrame, hours_per_year: int) -> DataFrame:
    """Decompose the week-over-week change in boost into a balance effect and a rate effect.

    Returns ``week_start, partner, hours_compared, balance_effect, rate_effect`` for every week but the first.
    ``accruals`` must have no missing hours, as each is compared with the same hour of the previous week.
    The balance change is valued at the old rate and the rate change at the new balance, so the two
    effects sum to the change in boost. Pairs with a null balance or rate are excluded.
    """
    hour_window = Window.partitionBy("partner").orderBy("hr")
    lagged = accruals.withColumn(
        "old", lag(struct("balance", "ssr_apy"), HOURS_PER_WEEK).over(hour_window)
    )
    balance_change = expr("balance - old.balance")
    rate_change = expr("ssr_apy - old.ssr_apy")
    is_comparable = balance_change.isNotNull() & rate_change.isNotNull()

    def sum_effect(annualized_effect: Column) -> Column:
        return F.sum(when(is_comparable, annualized_effect)) / hours_per_year

    return (
        lagged.filter("old IS NOT NULL")
        .groupBy(week_start_from_timestamp("hr").alias("week_start"), "partner")
        .agg(
            count_if(is_comparable).alias("hours_compared"),
            sum_effect(balance_change * col("old.ssr_apy")).alias("balance_effect"),
            sum_effect(col("balance") * rate_change).alias("rate_effect"),
        )
    )
