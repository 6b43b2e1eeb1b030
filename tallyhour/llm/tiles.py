"""Cosine similarity kernels for tiles of vectors, ordered from the cheapest pruning step to the exact comparison.

1. A tile's unit vectors lie in a bounding ball around their mean. Tile pairs with distant balls are pruned.
2. For unit vectors with 8-bit quantisation errors of norm ``e`` and ``f``, the quantised dot product is within
   ``e + f + e * f`` of the cosine. Multiplying two tiles' codes thus prunes almost all pairs, with no false negatives.
3. The remaining candidate pairs are verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhour.llm.batches import lengths_to_offsets

# The columns used to prune tile pairs, and the columns needed to compare two tiles (except ``vectors``).
BOUNDING_BALL_SCHEMA = "space string, centre array<double>, radius double"
TILE_CONTENT_SCHEMA = "nodes array<long>, copies array<long>, codes binary, scales array<double>, errors array<double>"

# Number of elements in a task's largest temporary array.
_WORKING_SET_SIZE = 2**20
# Exceeds the rounding error of the single-precision steps in the candidate filter.
_ROUNDING_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 5


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``codes`` times ``scales``, with the L2 norm of each one's quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = _l2_normalize(vectors)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None])
    return QuantisedVectors(
        codes.astype(np.int8),
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs whose cosine may reach ``threshold``, once per pair if ``left`` is ``right``."""
    # Integer products run fastest in floating point, and are exact as long as they fit in the mantissa.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes_t = right.codes.astype(dtype).T
    right_scales = right.scales.astype(dtype)
    max_error = left.errors + (1 + left.errors) * right.errors.max()
    min_products = ((threshold - _ROUNDING_TOLERANCE - max_error) / left.scales).astype(
        dtype
    )
    batch_size = max(1, _WORKING_SET_SIZE // len(right.codes))
    for start in range(0, len(left.codes), batch_size):
        products = left.codes[start : start + batch_size].astype(dtype) @ right_codes_t
        products *= right_scales
        rows, j = np.divmod(
            np.flatnonzero(products >= min_products[start : start + batch_size, None]),
            len(right.codes),
        )
        i = rows + start
        upper_bounds = (
            products[rows, j] * left.scales[i]
            + left.errors[i]
            + (1 + left.errors[i]) * right.errors[j]
        )
        is_candidate = (upper_bounds >= threshold - _ROUNDING_TOLERANCE) & (
            (i < j) | (left is not right)
        )
        yield i[is_candidate], j[is_candidate]


def to_scaled_matrix(values: pa.Array, n_vectors: int) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = values.to_numpy().astype(np.float64).reshape(n_vectors, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means with farthest-first seeding. Centroids are scaled to integers so dot products are exact."""
    sample = _l2_normalize(sample)
    seed_indices = [0]
    max_similarity = sample @ sample[0]
    while len(seed_indices) < n_clusters:
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
    centroids = sample[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(centroids.shape)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        is_nonzero = np.linalg.norm(sums, axis=1) > _ROUNDING_TOLERANCE
        centroids[is_nonzero] = _l2_normalize(sums[is_nonzero])
    return np.rint(centroids * 2**15)


def find_nearest_centroids(
    vectors: pa.Array, centroids_by_dim: dict[int, np.ndarray]
) -> pa.Array:
    """Return the index of each vector's nearest centroid, or 0 if there are no centroids of its dimension."""
    dims = vectors.value_lengths().to_numpy()
    nearest = np.zeros(len(vectors), np.int64)
    for dim in centroids_by_dim.keys() & set(np.unique(dims).tolist()):
        rows = np.flatnonzero(dims == dim)
        codes = quantise(
            to_scaled_matrix(vectors.take(rows).flatten(), len(rows))
        ).codes
        nearest[rows] = (codes @ centroids_by_dim[dim].T).argmax(axis=1)
    return pa.array(nearest)


def pack_tile(rows: pa.Table) -> pa.RecordBatch:
    """Pack ``node, copies, vector`` rows from the same ``space`` into a single tile row."""
    values = rows["vector"].combine_chunks().flatten()
    unit_vectors = _l2_normalize(to_scaled_matrix(values, len(rows)))
    centre, (codes, scales, errors) = unit_vectors.mean(axis=0), quantise(unit_vectors)
    ball = {
        "space": rows["space"][0].as_py(),
        "centre": centre,
        "radius": np.linalg.norm(unit_vectors - centre, axis=1).max(),
    }
    members = {"nodes": rows["node"].to_numpy(), "copies": rows["copies"].to_numpy()}
    content = {
        "codes": codes.tobytes(),
        "scales": scales,
        "errors": errors,
        "vectors": values.to_numpy(),
    }
    return pa.record_batch(
        {name: [value] for name, value in (ball | members | content).items()}
    )


def find_candidate_tile_pairs(
    left: pa.Table, right: pa.Table, threshold: float
) -> list[tuple[int, int]]:
    """Return tile pairs whose bounding balls are close enough for a match, once per pair if ``left`` is ``right``."""
    max_distance = math.sqrt(2 - 2 * (threshold - _ROUNDING_TOLERANCE))
    left_balls, right_balls = (
        list(
            zip(
                side["space"].to_pylist(),
                side["centre"].to_numpy(),
                side["radius"].to_pylist(),
            )
        )
        for side in (left, right)
    )
    return [
        (left_index, right_index)
        for left_index, (left_space, left_centre, left_radius) in enumerate(left_balls)
        for right_index, (right_space, right_centre, right_radius) in enumerate(
            right_balls
        )
        if (left_index <= right_index or left is not right)
        and left_space == right_space
        and np.linalg.norm(left_centre - right_centre)
        <= left_radius + right_radius + max_distance
    ]


class _Tile:
    """One row of a tile table, with vector indices starting at ``offset``."""

    def __init__(self, tiles: pa.Table, row: int, offset: int):
        self._numbers = tiles["vectors"][row].values
        self.first = offset
        scales, errors = (
            tiles[name][row].values.to_numpy() for name in ("scales", "errors")
        )
        codes = np.frombuffer(tiles["codes"][row].as_buffer(), np.int8)
        self.coded = QuantisedVectors(codes.reshape(len(scales), -1), scales, errors)

    @cached_property
    def vectors(self) -> np.ndarray:
        return to_scaled_matrix(self._numbers, len(self.coded.scales))

    def links(
        self, other: _Tile, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(1, _WORKING_SET_SIZE // self.coded.codes.shape[1])
        for left_indices, right_indices in find_candidate_pairs(
            self.coded, other.coded, threshold
        ):
            for start in range(0, len(left_indices), batch_size):
                i = left_indices[start : start + batch_size]
                j = right_indices[start : start + batch_size]
                left, right = self.vectors[i], other.vectors[j]
                norms = np.sqrt(np.einsum("ij,ij->i", left, left)) * np.sqrt(
                    np.einsum("ij,ij->i", right, right)
                )
                is_match = np.einsum("ij,ij->i", left, right) / norms >= threshold
                yield self.first + i[is_match], other.first + j[is_match]


def find_linked_nodes(
    left: pa.Table, right: pa.Table, tile_pairs: list[tuple[int, int]], threshold: float
) -> pa.RecordBatch:
    """Return ``node, neighbour, n_links`` for each node with a match in ``tile_pairs``; ``n_links`` counts matching rows.

    All nodes in a connected component share the same ``neighbour``, so individual vector pairs need not be emitted.
    """
    combined = left if left is right else pa.concat_tables([left, right])
    nodes, copies = (combined[name].combine_chunks() for name in ("nodes", "copies"))
    tiles = [
        _Tile(combined, row, offset)
        for row, offset in enumerate(
            lengths_to_offsets(nodes.value_lengths().to_numpy())[:-1]
        )
    ]
    nodes, copies = nodes.flatten().to_numpy(), copies.flatten().to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_index, right_index in tile_pairs:
        for i, j in tiles[left_index].links(
            tiles[len(combined) - len(right) + right_index], threshold
        ):
            np.add.at(n_links, i, copies[j])
            np.add.at(n_links, j, copies[i])
            roots = _union_components(roots, i, j)
    return pa.record_batch(
        {"node": nodes, "neighbour": nodes[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _union_components(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the components of each ``i, j`` pair and return each row's root, the lowest index in its component."""
    while (roots[i] != roots[j]).any():
        np.minimum.at(
            roots, np.maximum(roots[i], roots[j]), np.minimum(roots[i], roots[j])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
