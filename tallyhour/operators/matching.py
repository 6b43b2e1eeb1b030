"""Split a large, wide table by key membership in another table, without a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhour.operators import broadcasts


def split_by_keys(
    df: DataFrame, listed: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the anti join and the semi join of ``df`` with the stored table ``listed`` on ``join_keys``.

    A small key set is broadcast. For a large one, a fixed-size Bloom filter is broadcast instead, and only the
    rows that pass it are shuffled for an exact join.
    """
    join_keys, columns = list(join_keys), df.columns
    listed = listed.select(join_keys)
    if not (n_keys := listed.count()):
        return df, df.limit(0)

    def join_exact(candidates: DataFrame, how: str) -> DataFrame:
        return candidates.join(
            broadcasts.broadcast_if_few_rows(listed, n_keys), join_keys, how
        ).select(columns)

    if n_keys <= broadcasts.MAX_BROADCAST_ROWS:
        return join_exact(df, "left_anti"), join_exact(df, "left_semi")
    unmatched, candidates = _split_by_bloom_filter(df, listed, join_keys)
    return unmatched.union(join_exact(candidates, "left_anti")), join_exact(
        candidates, "left_semi"
    )


def _split_by_bloom_filter(
    df: DataFrame, listed: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches. Each key sets three bits in one 64-bit word."""
    n_words = max(broadcasts.MAX_BROADCAST_ROWS, 1)
    key_hash = xxhash64(*join_keys)
    word_index = pmod(key_hash, lit(n_words))
    # shiftleft uses only the lowest six bits of the shift amount, so no masking is needed.
    bit_positions = (shiftright(key_hash, n).cast("int") for n in (40, 46, 52))
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = broadcasts.counted(
        listed.groupBy(word_index.alias("filter_word")).agg(
            bit_or(mask).alias("filter_bits")
        )
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return df.join(bloom_filter, might_contain, "left_anti"), df.join(
        bloom_filter, might_contain, "left_semi"
    )
