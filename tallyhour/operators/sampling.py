"""Audit sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhour.functions.money import as_money
from tallyhour.operators.running import (
    TRANSFER_ORDER,
    with_running_sums,
    slice_transfers,
)
from tallyhour.sources.scratch import materialize_and_clean_up, materialize


@materialize_and_clean_up
def monetary_unit_sample(
    transfers: DataFrame, keys: Sequence[str], points: int
) -> DataFrame:
    """Return a systematic monetary unit sample of each group's transfers.

    Positive amounts are accumulated by time and id, and the group total is split into ``points`` equal
    intervals, each sampled at its midpoint. ``hits`` counts the sample points that fall within a transfer.
    Selection is proportional to transfer size and deterministic for the same input.
    """
    population = materialize(transfers.filter("amount > 0"))
    sliced = slice_transfers(population, keys, ledger=population).withColumn(
        "size", as_money("amount")
    )
    cumulative = with_running_sums(
        sliced, keys, TRANSFER_ORDER, {"upto": "size"}, {"total": "size"}
    )

    def count_points_up_to(position: str) -> Column:
        return expr(f"({2 * points} * ({position}) + total) div (2 * total)")

    hits = (count_points_up_to("upto") - count_points_up_to("upto - size")).cast("int")
    return cumulative.select(*transfers.columns, hits.alias("hits")).filter("hits > 0")
