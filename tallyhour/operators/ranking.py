"""Rank rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    when,
)

from tallyhour.functions import ColumnOrName
from tallyhour.operators.running import with_running_sums

# Holders are ranked within log-scale balance bands about 0.1% wide, giving fewer than 60,000 bands in total.
_BANDS_PER_LOG_UNIT = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    If ``limit`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies it to each
    input partition first, so only the candidate rows are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def compute_concentration_metrics(holdings: DataFrame, top: int) -> DataFrame:
    """Compute ``day, n_holders, total_held, gini, top_share, majority_holders`` from positive ``day, balance`` rows.

    All three metrics need each holder's rank. To avoid sorting a whole day in a single task, equal
    balances are aggregated first and then ranked within balance bands.
    """
    balance_groups = (
        holdings.groupBy("day", "balance")
        .agg(count("*").alias("holders"))
        .withColumns(
            {
                "held": expr("balance * holders"),
                "slice": -floor(log("balance") * _BANDS_PER_LOG_UNIT),
            }
        )
    )
    ranked = with_running_sums(
        balance_groups,
        ["day"],
        [desc("balance")],
        sums={"holders_through": "holders", "held_through": "held"},
        totals={"n_holders": "holders", "total_held": "held"},
    ).selectExpr(
        "*",
        "holders_through - holders AS richer",
        "n_holders - holders_through AS poorer",
        "total_held - 2 * (held_through - held) AS twice_short_of_half",
    )
    n_top_holders = greatest(least("holders", top - col("richer")), lit(0))
    crosses_majority = expr(
        "twice_short_of_half >= 0 AND 2 * held_through > total_held"
    )
    n_majority_holders = when(
        crosses_majority, expr("richer + twice_short_of_half div (2 * balance) + 1")
    )
    return ranked.groupBy("day", "n_holders", "total_held").agg(
        expr(
            "double(sum(held * (poorer - richer))) / double(n_holders * total_held)"
        ).alias("gini"),
        (
            F.sum(col("balance") * n_top_holders).cast("double") / col("total_held")
        ).alias("top_share"),
        F.max(n_majority_holders).alias("majority_holders"),
    )
