"""Deduplication and validation for sources with at-least-once delivery and late-arriving corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, max_by, struct, when

from tallyhour.operators.matching import split_by_keys
from tallyhour.sources.scratch import materialize

TRANSFER_KEY = ("transfer_id",)
SNAPSHOT_KEY = ("day", "account_id")
ACCEPTED = "accepted"


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "ingested_at",
    **aggregates: Column,
) -> DataFrame:
    """Return the latest whole record for each key, ordered by ``order_by`` and preserving its null values.

    Columns named in ``aggregates`` are instead aggregated over all of the key's records. Partial
    aggregation reduces each input partition before the shuffle, however often a record was redelivered.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(value_cols), order_by).alias("latest")
    latest_df = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return latest_df.select(
        [f"latest.{name}" if name in value_cols else name for name in df.columns]
    )


def _split_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique keys and rows with duplicate keys, shuffling only the key columns."""
    return split_by_keys(
        df,
        materialize(df.groupBy(*keys).count().filter("count > 1").select(*keys)),
        keys,
    )


def _materialize_range_partitioned(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.repartitionByRange(*keys))


def _deduplicate_latest(
    df: DataFrame, keys: Sequence[str], to_write: bool = False
) -> DataFrame:
    """Deduplicate like ``get_latest_records``, but avoid sorting the vast majority of rows, whose keys are unique."""
    unique_df, duplicates_df = _split_duplicates(df, keys)
    latest_df = get_latest_records(duplicates_df, keys)
    return unique_df.union(
        _materialize_range_partitioned(latest_df, keys) if to_write else latest_df
    )


def get_latest_transfers(transfers: DataFrame, to_write: bool = False) -> DataFrame:
    """Return the latest record for each transfer.

    Apply filters afterwards, since a correction may change the token, the owners or the time.

    With ``to_write``, the records chosen among duplicates are range-partitioned by id and materialized eagerly. The
    result is then cheap to reread and preserves any clustering by id in ``transfers``.
    """
    return _deduplicate_latest(transfers, TRANSFER_KEY, to_write)


def get_latest_snapshots(balances: DataFrame) -> DataFrame:
    """Return the latest snapshot per day and account. Only filters on those two columns may be applied first."""
    return _deduplicate_latest(balances, SNAPSHOT_KEY)


def get_distinct_transfers(transfers: DataFrame) -> DataFrame:
    """Drop exact duplicates like ``distinct``, but without shuffling rows that have a unique ``transfer_id``."""
    unique_df, duplicates_df = _split_duplicates(
        transfers.filter("transfer_id IS NOT NULL"), TRANSFER_KEY
    )
    candidates_df = duplicates_df.union(transfers.filter("transfer_id IS NULL"))
    return unique_df.union(
        _materialize_range_partitioned(candidates_df.distinct(), TRANSFER_KEY)
    )


def to_changelog(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Return each distinct record, plus a retraction with ``amount_col`` negated when the next version arrives.

    Summing the entries ingested up to any point in time gives the total of the latest records as of that time.
    """
    unique_df, duplicates_df = _split_duplicates(df, keys)
    next_ingested_at = lead("ingested_at").over(
        Window.partitionBy(*keys).orderBy("ingested_at")
    )
    changelog_df = (
        duplicates_df.distinct()
        .withColumn("replaced_at", next_ingested_at)
        .selectExpr(
            "*", "stack(2, 1, ingested_at, -1, replaced_at) AS (sign, entered_at)"
        )
        .filter("entered_at IS NOT NULL")
        .withColumns(
            {
                amount_col: col(amount_col) * col("sign"),
                "ingested_at": col("entered_at"),
            }
        )
    )
    return unique_df.union(changelog_df.select(df.columns))


def transfer_status() -> Column:
    """Return a transfer's rejection reason, or ``accepted``. Mints, burns, zeros and self-transfers are valid."""
    return (
        when(F.expr("from_owner IS NULL AND to_owner IS NULL"), "no_owner")
        .when(F.expr("token_symbol IS NULL OR token_symbol = ''"), "no_token")
        .when(F.expr("amount IS NULL"), "no_amount")
        .when(F.expr("amount < 0"), "negative_amount")
        .otherwise(ACCEPTED)
    )
