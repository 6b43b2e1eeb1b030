"""A Bloom filter stored as a broadcast table, used to prefilter rows before a shuffle without leaving the JVM.

Each hash sets a few bits of a single 64-bit word (Putze, Sanders and Singler, 2007), so a probe is one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, get

from tallyhour.operators.broadcasts import MAX_BROADCAST_BYTES
from tallyhour.sources.scratch import materialize

_WORDS_PER_ROW = 64
_BITS_PER_HASH = 4


class BloomFilter:
    """A blocked Bloom filter over the 64-bit hashes in ``column`` of a materialized DataFrame.

    Uses about one word per hash, capped at ``max_bytes``. Exceeding that capacity only raises the false positive rate.
    """

    def __init__(
        self, hashes: DataFrame, column: str, max_bytes: int = MAX_BROADCAST_BYTES
    ):
        n_words = max(1, min(hashes.count(), max_bytes // 8))
        word_index = f"({column} & {2**40 - 1}) % {n_words}"
        self._row = expr(f"{word_index} div {_WORDS_PER_ROW}")
        self._slot = expr(f"int({word_index} % {_WORDS_PER_ROW})")
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({column}, {40 + 6 * n}) & 63))"
            for n in range(_BITS_PER_HASH)
        )
        self._mask = expr(" | ".join(bit_exprs))
        self._table = materialize(
            hashes.groupBy(self._row.alias("sieve_row"), self._slot.alias("slot"))
            .agg(bit_or(self._mask).alias("word"))
            .groupBy("sieve_row")
            .agg(expr("map_from_entries(collect_list(struct(slot, word))) AS words"))
            .selectExpr(
                "sieve_row",
                f"transform(sequence(0, {_WORDS_PER_ROW - 1}), n -> nvl(words[n], 0)) AS sieve",
            )
        )

    def _passes(self) -> Column:
        return get("sieve", self._slot).bitwiseAND(self._mask) == self._mask

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``column`` may be in the filter and rows where it definitely is not."""
        join_condition = (self._row == col("sieve_row")) & self._passes()
        filter_table = broadcast(self._table)
        return df.join(filter_table, join_condition, "left_semi"), df.join(
            filter_table, join_condition, "left_anti"
        )
