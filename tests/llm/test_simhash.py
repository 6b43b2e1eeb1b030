import random
import re
from collections import Counter

import pytest
from xxhash import xxh64

from tallyhour.llm import simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    reference_connected_components,
    prose,
    min_id_in_group,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string"


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "Two\x0bWORDS", "two words", "a tie of two", "É", "é"]
    for _ in range(6):
        words = prose(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    texts.append(prose(rng, 70_000))
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "an id that comes twice"),
        (None, texts[5]),
        (None, "without an id"),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = reference_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for group in groups
        for a in group
        for b in group
    )
    return fingerprints, groups


def test_fingerprints_and_groups_match_brute_force(frame, rows, expected):
    ids = [doc_id for doc_id, _ in rows]
    result_df = simhash.find_simhash_duplicates(
        with_conflicting_columns(
            frame(SCHEMA, rows), "node", "fingerprint"
        ).repartition(3)
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in result_df.collect()
    ) == Counter(
        (doc_id, fingerprint, min_id_in_group(ids, group))
        for doc_id, fingerprint, group in zip(ids, *expected)
    )


def test_deduplication_keeps_one_row_per_group(frame, rows, expected):
    docs_df = with_conflicting_columns(frame(SCHEMA, rows), "node", "component_id")
    deduped_df = simhash.drop_near_duplicates(docs_df)
    ids = [doc_id for doc_id, _ in rows]
    groups = expected[1]
    kept_indices = [rows.index((row.doc_id, row.text)) for row in deduped_df.collect()]
    assert sorted(min(groups[i]) for i in kept_indices) == sorted(
        {min(group) for group in groups}
    )
    assert (
        all(ids[i] == min_id_in_group(ids, groups[i]) for i in kept_indices)
        and deduped_df.columns == docs_df.columns
    )
    assert_columns_preserved(deduped_df, "node", "component_id")


@pytest.mark.parametrize("max_distance", range(5))
def test_hamming_ball_hashing_matches_all_pairs_components(frame, max_distance):
    rng = random.Random(max_distance)
    bits = [0, 1, 2, 31, 32, 61, 62, 63]
    centres = [0, *(rng.getrandbits(64) for _ in range(15))]
    values = list(
        {
            centre ^ sum(1 << bit for bit in rng.sample(bits, n % 5))
            for centre in centres
            for n in range(6)
        }
    )
    nodes_df = frame("node long", [(value - (value >> 63 << 64),) for value in values])
    edges = {
        frozenset(node % 2**64 for node in row)
        for row in simhash.link_similar_fingerprints(nodes_df, max_distance).collect()
    }
    assert reference_connected_components(
        len(values), lambda a, b: {values[a], values[b]} in edges
    ) == reference_connected_components(
        len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= max_distance
    )


def test_empty_input_returns_empty_result(frame):
    assert simhash.drop_near_duplicates(frame(SCHEMA, [])).collect() == []
