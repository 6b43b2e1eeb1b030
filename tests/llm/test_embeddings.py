import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhour.llm import embeddings, tiles
from tests.llm.support import (
    reference_connected_components,
    min_id_in_group,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_with_similarity(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidate_pairs_include_all_matches_and_exclude_dissimilar_vectors(dimensions):
    rng = np.random.default_rng(dimensions)
    left = rng.normal(size=(300, dimensions))
    # One large component reduces the quantisation precision of all the others.
    left[:100, 0] *= 30
    right = np.array(
        [make_vector_with_similarity(rng, vector, 0.9 + 1e-12) for vector in left]
    )
    cosines = (left / np.linalg.norm(left, axis=1, keepdims=True)) @ right.T
    is_candidate = np.zeros(cosines.shape, bool)
    for i, j in tiles.find_candidate_pairs(
        tiles.quantise(left), tiles.quantise(right), 0.9
    ):
        is_candidate[i, j] = True
    assert is_candidate[cosines >= 0.9].all() and not is_candidate[cosines < 0.7].any()


def test_bounding_ball_pruning_keeps_all_matching_tile_pairs():
    rng = np.random.default_rng(2)
    angles = np.sort(rng.uniform(0, 2 * math.pi, (40, 3)), axis=None).reshape(40, 3)
    points = np.stack([np.cos(angles), np.sin(angles)], axis=2)
    tables = [
        pa.table(
            {"space": ["s"] * 3, "node": [0] * 3, "copies": [1] * 3, "vector": list(p)}
        )
        for p in points
    ]
    packed_tiles = pa.Table.from_batches(map(tiles.pack_tile, tables))
    matching_pairs = {
        (a, b)
        for a in range(40)
        for b in range(a, 40)
        if (points[a] @ points[b].T).max() >= 0.9
    }
    candidate_pairs = set(
        tiles.find_candidate_tile_pairs(packed_tiles, packed_tiles, 0.9)
    )
    assert matching_pairs <= candidate_pairs and len(candidate_pairs) < 1.2 * len(
        matching_pairs
    )


def test_prunes_most_tile_pairs_for_clustered_vectors_without_missing_matches(
    frame, monkeypatch
):
    rng = np.random.default_rng(3)
    original_store_blocks = embeddings._store_blocks
    captured_tiles = []
    vectors = (
        rng.normal(size=(8, 32))[rng.integers(0, 8, 2_000)]
        + rng.normal(0, 0.33, (2_000, 32))
    ).astype("f4")

    def capture_tiles(*args):
        blocks, tiles_df = original_store_blocks(*args)
        captured_tiles.append(tiles_df.toArrow())
        return blocks, tiles_df

    monkeypatch.setattr(embeddings, "_store_blocks", capture_tiles)
    vectors_df = frame(
        "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    actual = embeddings.find_embedding_duplicates(
        vectors_df, threshold=0.95, tile_rows=100, block_bytes=80_000
    ).collect()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    assert [row.n_links for row in sorted(actual)] == (
        (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    ).tolist()
    [packed_tiles] = captured_tiles
    assert (
        any(row.n_links for row in actual) and len(packed_tiles["block"].unique()) >= 8
    )
    assert len(
        tiles.find_candidate_tile_pairs(packed_tiles, packed_tiles, 0.95)
    ) < 0.5 * math.comb(len(packed_tiles) + 1, 2)


def test_connected_components_match_brute_force_across_tiles(frame):
    rng, vectors = np.random.default_rng(1), []
    for start in rng.normal(size=(12, 16)):
        chain = [start]
        for cosine in [0.9 + 1e-9, 0.9 + 1e-9, 0.9 - 1e-9, 0.95]:
            chain.append(
                make_vector_with_similarity(rng, chain[-1], cosine)
                * rng.choice([1e-200, 1, 1e200]) ** (cosine == 0.95)
            )
        vectors += chain
    vectors += (
        [make_vector_with_similarity(rng, vectors[0], 0.95) for _ in range(40)]
        + [vectors[7]] * 30
        + [2 * vectors[11]]
    )
    valid = [vector.tolist() for vector in vectors] + [
        [1.0, 0.0],
        [1.0, -0.0],
        [1.0, 0.1],
        [1.0, 0.0, 0.0],
    ]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    ids = [int(n) for n in rng.permutation(len(valid) + len(invalid))]
    ids[3], ids[20], ids[-1], ids[110] = None, ids[40], None, ids[111]

    def has_edge(left, right):
        if (
            max(left, right) >= len(valid)
            or left == right
            or len(valid[left]) != len(valid[right])
        ):
            return False
        a, b = (np.array(valid[row]) / math.hypot(*valid[row]) for row in (left, right))
        return a @ b >= 0.9

    component_ids = [
        min_id_in_group(ids, component)
        for component in reference_connected_components(len(ids), has_edge)
    ]
    expected = [
        (
            vec_id,
            sum(has_edge(i, j) for j in range(len(ids))),
            component_id,
            vec_id is not None and vec_id == component_id,
        )
        for i, (vec_id, component_id) in enumerate(zip(ids, component_ids))
    ]
    vectors_df = with_conflicting_columns(
        frame(SCHEMA, zip(ids, valid + invalid)), "node", "tile", "space", "kept"
    )
    assert Counter(
        map(
            tuple,
            embeddings.find_embedding_duplicates(vectors_df, tile_rows=25).collect(),
        )
    ) == Counter(expected)


def test_within_restricts_comparisons_to_same_cluster(frame):
    rows = [
        (1, [1.0, 0.0], "a"),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.1], "a"),
        (4, [1.0, 0.1], None),
    ]
    result_df = embeddings.find_embedding_duplicates(
        frame(f"{SCHEMA}, cluster string", rows), within=["cluster"]
    )
    assert {row.vec_id: row.component_id for row in result_df.collect()} == {
        1: 1,
        2: 2,
        3: 1,
        4: 2,
    }
