"""Mixes sources to target weights by apportioning fixed-size token blocks among them.

Each source's documents are concatenated in a seeded order. The resulting token stream, repeated once per allowed
epoch, is split into blocks. The Sainte-Laguë method allocates each source a whole number of blocks, overall
and per shard, and a seeded permutation then selects which ones. A source is exhausted before any of it repeats.

The mix plan has one row per source. Each document derives its selected pieces from its offset in the stream.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhour.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallyhour.llm.frames import evaluate_once, pack_row, unpack_row
from tallyhour.operators.running import with_running_sums

# The plan is broadcast, so limit the number of sources and the total number of (source, shard) quotas.
MAX_SOURCES, MAX_QUOTAS = 100_000, 2_000_000

# The block size shrinks until the smallest apportioned target spans this many blocks, for an error of about 0.25%.
_MIN_BLOCKS = 200

_PLAN = pa.schema(
    {"source": pa.string(), "target": pa.float64(), "shard_ends": pa.list_(pa.int64())}
    | dict.fromkeys(
        ["source_size", "n_slices", "sure", "pool", "stride", "shift"], pa.int64()
    )
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, using at most ``max_epochs`` passes over any source.

    The mix has ``n_shards`` shards, each with the same proportions, in blocks of up to ``block_size`` tokens.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_size: int = 2048
    n_shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.block_size, self.n_shards) < 1:
            raise ValueError(
                "the budget cannot be negative, and epochs, block size and shards are at least 1"
            )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")


def _non_negative_size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def collect_source_totals(docs: DataFrame, max_sources: int = MAX_SOURCES) -> list[Row]:
    """Collect ``source, n_docs, size`` for each source, sorted by code point with nulls last.

    Raises ``ValueError`` if there are more than ``max_sources`` sources.
    """
    totals = docs.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum(_non_negative_size()).alias("size")
    )
    rows = totals.orderBy(asc_nulls_last("source")).take(max_sources + 1)
    if len(rows) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them, or use fewer shards"
        )
    return rows


def _build_mix_plan(
    totals: list[Row], weights: Mapping[str | None, float], config: MixConfig
) -> tuple[pa.Table, int]:
    """Return the mix plan, with one row per source, and the effective block size."""
    caps = [config.max_epochs * row.size for row in totals]
    budget = Fraction(config.budget) * sum(row.size for row in totals)
    targets = allocate_capped_shares(
        budget, [Fraction(weights.get(row.source, 0)) for row in totals], caps
    )

    # Sources at their cap are included in full. The remaining blocks are apportioned among the others.
    uncapped_targets = [
        target if target < cap else 0 for target, cap in zip(targets, caps)
    ]
    block_size = max(
        1,
        min(
            [
                config.block_size,
                *(target // _MIN_BLOCKS for target in uncapped_targets if target),
            ]
        ),
    )
    allocations = allocate_sainte_lague(
        uncapped_targets, round(Fraction(sum(uncapped_targets), block_size))
    )
    available = [-(-cap // block_size) for cap in caps]
    quotas = [
        limit if target == cap else min(allocated, limit)
        for allocated, limit, target, cap in zip(allocations, available, targets, caps)
    ]
    shard_ends = [
        allocate_sainte_lague(quotas, sum(quotas) * (n + 1) // config.n_shards)
        for n in range(config.n_shards)
    ]

    plan = []
    for row, target, quota, ends in zip(totals, targets, quotas, zip(*shard_ends)):
        # Blocks from full epochs are always selected. The rest are sampled from the next epoch.
        full_epochs = min(quota * block_size // max(row.size, 1), config.max_epochs)
        n_guaranteed = -(-full_epochs * row.size // block_size)
        pool_size = (
            (full_epochs + 1) * row.size // block_size - n_guaranteed
            if quota > n_guaranteed
            else 0
        )
        rng = random.Random(repr((config.seed, row.source)))
        stride = rng.randrange(2**22, 2**23)
        while math.gcd(stride, max(n_guaranteed, 1) * max(pool_size, 1)) > 1:
            stride += 1
        plan.append(
            {
                "source": row.source,
                "target": float(target),
                "shard_ends": ends,
                "source_size": row.size,
                "n_slices": math.isqrt(row.n_docs),
                "sure": n_guaranteed,
                "pool": pool_size,
                "stride": stride,
                "shift": rng.randrange(2**40),
            }
        )
    return pa.Table.from_pylist(plan, _PLAN), block_size


def _block_sampling_rank(block: Column) -> Column:
    """Return a block's rank in its source's seeded permutation, guaranteed blocks first, or null if ineligible."""
    n_guaranteed = col("sure")
    pool_size = col("pool")
    permuted = block * col("stride") + col("shift")
    return when(block < n_guaranteed, permuted % n_guaranteed).when(
        block < n_guaranteed + pool_size, n_guaranteed + permuted % pool_size
    )


def _assign_shard(rank: Column, n_shards: int) -> Column:
    """Find the shard for a block's sampling rank by binary search over ``shard_ends``."""
    steps = lit([2**power for power in reversed(range(n_shards.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda shard, step: when(
            get("shard_ends", shard + step - 1) <= rank, shard + step
        ).otherwise(shard),
    )


def _pieces(block_size: int, config: MixConfig) -> Column:
    """Return the token spans of a document that fall within selected blocks."""

    def spans_for_epoch(epoch: Column) -> Column:
        stop = epoch * col("source_size") + col("line_end")
        start = stop - col("size")
        first_block, last_block = (
            call_function("div", offset, lit(block_size)) for offset in (start, stop)
        )
        return transform(
            sequence(first_block, last_block),
            lambda block: struct(
                _block_sampling_rank(block).alias("block"),
                (greatest(block * block_size, start) - start).alias("start"),
                (least((block + 1) * block_size, stop) - start).alias("stop"),
            ),
        )

    spans = flatten(
        transform(sequence(lit(0), lit(config.max_epochs - 1)), spans_for_epoch)
    )
    quota = element_at("shard_ends", -1)
    selected = F.filter(
        spans, lambda span: (span["block"] < quota) & (span["start"] < span["stop"])
    )
    return transform(
        selected,
        lambda span: span.withField(
            "shard", _assign_shard(span["block"], config.n_shards)
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Add ``source_size, target, taken, pieces`` to documents with a ``doc_id``, a ``source`` and a ``size``.

    ``size`` may count words or any tokenizer's tokens. ``target`` is the source's share of the budget according
    to ``weights``, up to its cap; any excess is redistributed to the other sources. ``pieces`` are the document's
    token spans in the mix, from ``start`` to ``stop`` (exclusive), each with its source's ``block`` and its
    ``shard``. ``taken`` is their total length. ``docs`` is scanned three times, so it should be materialized.

    A null source is treated like any other, and a source without a weight contributes nothing. Null and negative
    sizes count as 0. Duplicate rows are separate documents. The result is independent of row order, except that
    rows with the same id, source and size may swap pieces. Empty input produces empty output.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    plan_table, block_size = _build_mix_plan(
        collect_source_totals(docs, min(MAX_SOURCES, MAX_QUOTAS // config.n_shards)),
        weights,
        config,
    )
    plan_df = broadcast(
        docs.sparkSession.createDataFrame(plan_table).withColumnRenamed(
            "source", "planned"
        )
    )
    join_condition = expr("source <=> planned")

    # Using sqrt(n_docs) slices per source keeps both levels of the running sum small.
    sort_key = xxhash64(lit(config.seed), "doc_id")
    sliced = (
        docs.select(
            pack_row(),
            "doc_id",
            "source",
            _non_negative_size().alias("size"),
            sort_key.alias("ticket"),
        )
        .join(plan_df, join_condition)
        .selectExpr(
            "row",
            "doc_id",
            "source",
            "size",
            "ticket",
            "pmod(xxhash64(ticket, size), n_slices) AS slice",
        )
    )
    mixed = (
        with_running_sums(
            sliced, ["source"], ["ticket", "doc_id", "size"], {"line_end": "size"}
        )
        .join(plan_df, join_condition)
        .withColumn("pieces", evaluate_once(_pieces(block_size, config)))
        .withColumn(
            "taken",
            expr(
                "aggregate(pieces, 0L, (taken, piece) -> taken + piece.stop - piece.start)"
            ),
        )
    )
    return unpack_row(mixed, "source_size", "target", "taken", "pieces")


def explode_text_pieces(mixed: DataFrame) -> DataFrame:
    """Explode mixed documents into one row per piece. Each document's ``size`` must be its ``word_count``.

    ``text`` is sliced to the piece's words and their trailing whitespace, and ``shard, block, start, stop``
    give its position in the mix and in the original document. Documents with no selected pieces are dropped.
    """
    words = regexp_extract_all("text", lit(r"\S+\s*"), 0)
    pieces = (
        mixed.filter("taken > 0")
        .select(pack_row(), "pieces", evaluate_once(words).alias("words"))
        .select("row", "words", inline("pieces"))
        .withColumn(
            "text",
            expr("array_join(slice(words, int(start) + 1, int(stop - start)), '')"),
        )
    )
    return unpack_row(pieces, "text", "shard", "block", "start", "stop").drop("pieces")
