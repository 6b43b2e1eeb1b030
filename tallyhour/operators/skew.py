"""Skew-aware joins for cases where both sides can be large and the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhour.operators import broadcasts

# A key is hot if it accounts for more than 1/N of the rows, so there are always fewer than N hot keys.
HOT_KEY_SHARE_DIVISOR = 1_000


class SkewJoiner:
    """Join a materialized DataFrame to multiple lookup tables, detecting its hot keys only once.

    When used as a context manager, it also shuffles the non-hot rows once and persists them for reuse.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._rows, self._key = rows, list(key)
        self._keeps_rows = False
        self._kept: DataFrame | None = None

    def __enter__(self) -> SkewJoiner:
        self._keeps_rows = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._kept is not None:
            self._kept.unpersist()

    @cached_property
    def _hot_keys(self) -> DataFrame:
        counts = self._rows.groupBy(self._key).count()
        return broadcasts.counted(
            counts.filter(col("count") * HOT_KEY_SHARE_DIVISOR > self._rows.count())
        )

    def join(
        self,
        lookup: DataFrame,
        lookup_count: int,
        how: str = "inner",
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Inner or left join as in ``join_lookup``. Pass ``rows`` to reuse the hot keys for another DataFrame."""
        rows, key = self._rows if rows is None else rows, self._key
        if lookup_count <= broadcasts.MAX_BROADCAST_ROWS:
            return rows.join(
                broadcasts.broadcast_if_few_rows(lookup, lookup_count), key, how
            )
        hot_rows, cold_rows = (
            rows.join(self._hot_keys, key, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        if self._keeps_rows and rows is self._rows:
            if self._kept is None:
                self._kept = (
                    cold_rows.repartition(*key)
                    .sortWithinPartitions(*key)
                    .persist(StorageLevel.DISK_ONLY)
                )
            cold_rows = self._kept
        hot_lookup = broadcasts.counted(lookup.join(self._hot_keys, key, "left_semi"))
        return hot_rows.join(hot_lookup, key, how).union(
            cold_rows.join(lookup, key, how)
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Inner join ``rows`` to a ``lookup`` table that has one or a few rows per ``key``.

    A small lookup is broadcast in full. For a large one, only the hot keys are broadcast, which avoids
    shuffling their rows; the remaining keys use a shuffle join. Both sides are scanned several times and
    should be materialized. Pass ``lookup_count`` to skip counting the lookup.
    """
    return SkewJoiner(rows, key).join(
        lookup, lookup.count() if lookup_count is None else lookup_count
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_id: str,
    pairs_per_task: int,
) -> DataFrame:
    """Inner join two materialized tables that may both have many rows per ``key``, salting the hot keys.

    A hot key's input is small relative to its output, so adaptive query execution neither splits nor isolates it.
    Instead, its left rows are salted by ``left_id``, its right rows are replicated for every salt, and the partition
    count is fixed. The key must not be floating-point, since Spark would normalise it and add another shuffle.
    """
    key = list(key)
    key_counts = (
        left.groupBy(key)
        .count()
        .join(right.groupBy(key).count().withColumnRenamed("count", "others"), key)
    )
    salt_counts = key_counts.select(
        *key, expr(f"least(count, ceil(count * others / {pairs_per_task})) AS n_salts")
    )
    hot_keys = broadcasts.counted(salt_counts.filter("n_salts > 1"))
    if (total_salts := hot_keys.agg(F.sum("n_salts")).first()[0]) is None:
        return left.join(right, key)

    num_partitions = total_salts + int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def salt_and_repartition(rows: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            rows.join(hot_keys, key, "left")
            .fillna(1, ["n_salts"])
            .selectExpr(*rows.columns, f"{salt_expr} AS salt")
        )
        return salted.repartition(num_partitions, *key, "salt")

    replicated_right = salt_and_repartition(
        right, "explode(sequence(0, n_salts - 1))"
    ).hint("merge")
    return (
        salt_and_repartition(left, f"pmod(xxhash64({left_id}), n_salts)")
        .join(replicated_right, [*key, "salt"])
        .drop("salt")
    )
