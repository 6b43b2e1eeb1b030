"""Exact near-duplicate detection by cosine similarity, with nearly all of the work done on 8-bit quantised vectors.

Identical vectors are deduplicated first. The rest are sorted by nearest centroid, split into tiles of bounded size,
quantised, and written to shared storage in *blocks* of many tiles. For each pair of blocks, a task first reads only
the tiles' bounding balls. If any two are close enough, it reads the blocks and compares those tiles (see ``tiles``).

Each vector is therefore shuffled a fixed number of times, regardless of input size. Pairs are never materialized: a
pair of blocks emits at most one row per vector. The number of dot products is still quadratic in the vectors that
the bounding balls cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    expr,
    first,
    forall,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhour.llm import tiles
from tallyhour.llm.batches import resolve_filesystem, broadcast_with_cloudpickle
from tallyhour.llm.examples import bounded_sample
from tallyhour.llm.groups import skew_join_groups, with_component_ids
from tallyhour.operators.skew import join_lookup
from tallyhour.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    new_scoped_path,
)

TILE_ROWS = 2048
BLOCK_BYTES = 64 * 1024 * 1024

# Directions (centroids) only determine which vectors share a tile, and so what is pruned. They never affect the result.
MAX_DIRECTIONS, SAMPLES_PER_DIRECTION = 256, 16

_TASKS_PER_CORE = 64


class _TileBlockStore(NamedTuple):
    """Tiles stored as Parquet, partitioned by ``piece`` (one per task). A block is ``pieces_each`` consecutive pieces."""

    folder: str
    n_pieces: int
    pieces_each: int

    def read(self, block: int, columns: list[str] | None = None) -> pa.Table:
        filesystem, root = resolve_filesystem(self.folder)
        piece_ids = range(self.n_pieces)[block * self.pieces_each :][: self.pieces_each]
        return pa.concat_tables(
            pq.read_table(
                f"{root}/piece={piece_id}", columns=columns, filesystem=filesystem
            )
            for piece_id in piece_ids
        )


def _assign_centroid(nodes: DataFrame, n_centroids: int) -> Column:
    """Fit centroids on a bounded sample and return a column with the index of each vector's nearest centroid."""
    sample = bounded_sample(
        nodes.select("digest", "vector"), "digest", SAMPLES_PER_DIRECTION * n_centroids
    )
    vectors = sample.toArrow()["vector"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    centroids_by_dim = {}
    for dim, n_vectors in zip(*np.unique(dims, return_counts=True)):
        matrix = tiles.to_scaled_matrix(
            vectors.filter(dims == dim).flatten(), n_vectors
        )
        centroids_by_dim[int(dim)] = tiles.fit_centroids(
            matrix, math.ceil(n_vectors / SAMPLES_PER_DIRECTION)
        )
    broadcast_centroids = broadcast_with_cloudpickle(
        nodes.sparkSession, centroids_by_dim
    )

    @arrow_udf("long")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        return tiles.find_nearest_centroids(vectors, broadcast_centroids.value)

    return find_nearest_centroid("vector")


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tile_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into tiles, each with a single ``space`` and ``direction``."""
    if not (non_empty_batches := list(filter(len, batches))):
        return
    table = pa.Table.from_batches(non_empty_batches)
    space_ids = table["space"].combine_chunks().dictionary_encode().indices.to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(space_ids) | np.diff(table["direction"].to_numpy())) + 1
    )
    for group_start, group_end in pairwise([0, *boundaries, len(table)]):
        for start in range(group_start, group_end, tile_rows):
            yield tiles.pack_tile(table[start : min(start + tile_rows, group_end)])


def _store_blocks(
    nodes: DataFrame, tile_rows: int, block_bytes: int
) -> tuple[_TileBlockStore, DataFrame]:
    """Write the tiles and return the store and the tiles with a ``block`` column. Each space's blocks are consecutive."""
    spark = nodes.sparkSession
    path = new_scoped_path(spark, "tiles")
    n_cores = spark.sparkContext.defaultParallelism
    size_aggs = ceil(count("*") / tile_rows).alias("n_tiles"), expr(
        "sum(8L * size(vector) + 64) AS n_bytes"
    )
    space_sizes = materialize(nodes.groupBy("space").agg(*size_aggs))
    totals = space_sizes.agg(
        count("*"), F.sum("n_tiles"), F.max("n_tiles"), F.sum("n_bytes")
    ).first()
    n_spaces, n_tiles, max_tiles_per_space, n_bytes = (total or 1 for total in totals)
    # Create enough block pairs to keep all cores busy, even for small inputs.
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), min(n_tiles, math.isqrt(4 * n_cores))
    )

    direction = _assign_centroid(nodes, min(max_tiles_per_space, MAX_DIRECTIONS)) % col(
        "n_tiles"
    )
    schema = f"{tiles.BOUNDING_BALL_SCHEMA}, {tiles.TILE_CONTENT_SCHEMA}, vectors {nodes.schema['vector'].dataType.simpleString()}"
    packed = (
        join_lookup(nodes, space_sizes, ["space"], n_spaces)
        .select("space", direction.alias("direction"), "node", "copies", "vector")
        .repartitionByRange(
            n_blocks * math.ceil(n_cores / n_blocks), "space", "direction", "node"
        )
        .sortWithinPartitions("space", "direction")
        .mapInArrow(partial(_pack_partition, tile_rows=tile_rows), schema)
        .withColumn("piece", spark_partition_id())
    )
    packed.write.parquet(path, partitionBy="piece")
    stored = spark.read.schema(packed.schema).parquet(path)
    n_pieces = (stored.agg(F.max("piece")).first()[0] or 0) + 1
    blocks = _TileBlockStore(path, n_pieces, math.ceil(n_pieces / n_blocks))
    return blocks, stored.withColumn("block", expr(f"piece div {blocks.pieces_each}"))


def _schedule_block_pairs(stored: DataFrame) -> DataFrame:
    """Return the block pairs ``low, high`` that share a space, repartitioned for compute cost rather than data size."""
    block_ranges = stored.groupBy("space").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    low_blocks = block_ranges.selectExpr(
        "explode(sequence(first, last)) AS low", "last"
    )
    low_blocks = materialize(low_blocks.groupBy("low").agg(F.max("last").alias("last")))
    n_pairs = low_blocks.selectExpr("sum(last - low + 1)").first()[0] or 1
    n_tasks = min(
        n_pairs, _TASKS_PER_CORE * stored.sparkSession.sparkContext.defaultParallelism
    )
    return low_blocks.selectExpr(
        "low", "explode(sequence(low, last)) AS high"
    ).repartition(n_tasks)


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], blocks: _TileBlockStore, threshold: float
) -> Iterator[pa.RecordBatch]:
    def read_pair(
        low: int, high: int, columns: list[str] | None = None
    ) -> tuple[pa.Table, pa.Table]:
        left = blocks.read(low, columns)
        return left, left if high == low else blocks.read(high, columns)

    for pair in (row for batch in batches for row in batch.to_pylist()):
        if candidate_pairs := tiles.find_candidate_tile_pairs(
            *read_pair(**pair, columns=["space", "centre", "radius"]), threshold
        ):
            yield tiles.find_linked_nodes(
                *read_pair(**pair), candidate_pairs, threshold
            )


@materialize_and_clean_up
def _find_similarity_edges(
    nodes: DataFrame, threshold: float, tile_rows: int, block_bytes: int
) -> DataFrame:
    """Return ``node, neighbour, n_links``, with one row for each node and block pair in which that node has links."""
    blocks, stored = _store_blocks(nodes, tile_rows, block_bytes)
    compare = partial(_compare_blocks, blocks=blocks, threshold=threshold)
    return _schedule_block_pairs(stored).mapInArrow(
        compare, "node long, neighbour long, n_links long"
    )


@materialize_and_clean_up
def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    within: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return only ``vec_id, n_links, component_id, kept`` for every input row, including duplicates.

    Two rows are linked if their ``embedding`` values have the same dimension and a cosine similarity of at least
    ``threshold``, and the rows match on the ``within`` columns. ``n_links`` counts a row's direct links,
    ``component_id`` is the smallest ``vec_id`` in its connected component, and ``kept`` is true if that is the
    row's own id (never for a null id). A vector that is null, empty or zero, or has a null or non-finite element,
    has no links. Empty input gives an empty result. Executors read the blocks from ``spark.checkpoint.dir``
    through Arrow's file systems.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    space = to_json(struct(size(vector), *within))
    digest = struct(
        xxhash64(space, vector).alias("first"), xxhash64(vector, space).alias("second")
    )
    keyed = vectors.select(
        "vec_id", vector, space.alias("space"), when(is_valid, digest).alias("digest")
    )
    row_digests = materialize(keyed.select("vec_id", "digest"))
    nodes = materialize(
        keyed.groupBy("digest", "space")
        .agg(
            first(vector).alias("vector"),
            F.min("vec_id").alias("first_id"),
            count("digest").alias("copies"),
        )
        .filter("copies > 0")
        .withColumn("node", monotonically_increasing_id())
    )

    edges = _find_similarity_edges(nodes, threshold, tile_rows, block_bytes)
    node_degrees = nodes.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    ).selectExpr(
        "node",
        "first_id",
        "digest",
        "copies",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    components = with_component_ids(
        node_degrees,
        edges.filter("node != neighbour").select("node", "neighbour").distinct(),
    )
    valid_df = skew_join_groups(row_digests, components, "digest", "copies").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = row_digests.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.unionByName(invalid_df).selectExpr(
        "*", "coalesce(vec_id = component_id, false) AS kept"
    )
