import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhour.llm import mixing
from tallyhour.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, size long"
WEIGHTS = {"hot": 1, "mid": 3, "tiny": 2, None: 1, "empty": 1}
RECIPE = mixing.MixConfig(block_size=16, n_shards=5)


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, n_seats):
    seats = [0] * len(votes)
    for _ in range(n_seats):
        seats[
            max(range(len(votes)), key=lambda i: Fraction(votes[i], 2 * seats[i] + 1))
        ] += 1
    assert allocate_sainte_lague(votes, n_seats) == seats


def test_capped_shares_redistribute_excess():
    weights = [Fraction(1)] * 3 + [Fraction(0)]
    assert allocate_capped_shares(Fraction(90), weights, [10, 35, 100, 100]) == [
        10,
        35,
        45,
        0,
    ]
    assert allocate_capped_shares(Fraction(900), weights, [10, 35, 100, 100]) == [
        10,
        35,
        100,
        0,
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    doc_counts = {"hot": 400, "mid": 120, "tiny": 3, None: 50, "unweighted": 10}
    docs = [
        (source, rng.randint(0, 120))
        for source, n_docs in doc_counts.items()
        for _ in range(n_docs)
    ]
    edge_cases = [("hot", 20_000), ("hot", None), ("hot", -5), ("empty", 0)]
    return [(i, *row) for i, row in enumerate(docs + edge_cases)] + [
        (None, "mid", 9),
        (7, "mid", 33),
        (7, "mid", 33),
    ]


@pytest.fixture(scope="module")
def mixed(frame, rows):
    return mixing.mix_sources(frame(SCHEMA, rows), WEIGHTS, RECIPE).collect()


def test_each_source_is_sampled_within_half_a_block_of_target(rows, mixed):
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += max(row.size or 0, 0)
        sampled_sizes[row.source] += row.taken
    assert Counter(row[:3] for row in mixed) == Counter(rows)

    capped_targets = {
        source: 3 * sizes[source] for source in ("tiny", "mid", None, "empty")
    }
    targets = capped_targets | {
        "hot": sizes.total() - sum(capped_targets.values()),
        "unweighted": 0,
    }
    assert {(row.source, row.source_size, row.target) for row in mixed} == {
        (s, sizes[s], targets[s]) for s in sizes
    }
    assert all(
        abs(sampled_sizes[source] - target) <= 16 / 2
        for source, target in targets.items()
    )
    assert all(row.taken <= 3 * max(row.size or 0, 0) for row in mixed)


def test_blocks_have_equal_size_and_shards_meet_quotas(frame, rows):
    mixed = mixing.mix_sources(
        frame(SCHEMA, rows), {"hot": 7, "mid": 3}, RECIPE
    ).collect()
    block_sizes = Counter()
    for row in mixed:
        full_epochs = row.target // max(row.source_size, 1)
        assert (
            full_epochs * max(row.size or 0, 0)
            <= row.taken
            <= (full_epochs + 1) * max(row.size or 0, 0)
        )
        for piece in row.pieces:
            assert 0 <= piece.start < piece.stop <= row.size
            block_sizes[row.source, piece.shard, piece.block] += (
                piece.stop - piece.start
            )
    assert set(block_sizes.values()) == {16}

    quotas = Counter(key[:2] for key in block_sizes)
    totals = [
        sum(quotas[source, shard] for shard in range(5)) for source in ("hot", "mid")
    ]
    for shard in range(5):
        cumulative_quotas = [
            sum(quotas[source, i] for i in range(shard + 1))
            for source in ("hot", "mid")
        ]
        assert cumulative_quotas == allocate_sainte_lague(
            totals, len(block_sizes) * (shard + 1) // 5
        )


def test_pieces_match_brute_force_block_assignment(frame):
    rng = random.Random(2)
    sizes = {"hot": (120, 90), "mid": (40, 90), "tiny": (3, 20), None: (40, 60)}
    rows = [
        (source, rng.randrange(size_limit))
        for source, (n_docs, size_limit) in sizes.items()
        for _ in range(n_docs)
    ]
    docs_df = frame(SCHEMA, [(i, *row) for i, row in enumerate(rows)])
    plans, block_size = mixing._build_mix_plan(
        mixing.collect_source_totals(docs_df), WEIGHTS, RECIPE
    )
    hashed_docs = docs_df.selectExpr(
        "*", "xxhash64(0, doc_id) AS ticket", "xxhash64(ticket, size) AS lot"
    ).collect()

    expected = Counter()
    for plan in plans.to_pylist():
        source_docs = [doc for doc in hashed_docs if doc.source == plan["source"]]
        source_docs.sort(key=lambda doc: (doc.lot % plan["n_slices"], doc.ticket))
        tokens = [
            (doc.doc_id, token) for doc in source_docs for token in range(doc.size)
        ] * RECIPE.max_epochs
        block_order = [
            block
            for blocks in (
                range(plan["sure"]),
                range(plan["sure"], plan["sure"] + plan["pool"]),
            )
            for block in sorted(
                blocks, key=lambda i: (i * plan["stride"] + plan["shift"]) % len(blocks)
            )
        ]
        for rank, block in enumerate(block_order[: plan["shard_ends"][-1]]):
            shard = sum(end <= rank for end in plan["shard_ends"])
            expected.update(
                (*token, rank, shard)
                for token in tokens[block * block_size : (block + 1) * block_size]
            )
    assert block_size > 1 and expected == Counter(
        (row.doc_id, token, piece.block, piece.shard)
        for row in mixing.mix_sources(docs_df, WEIGHTS, RECIPE).collect()
        for piece in row.pieces
        for token in range(piece.start, piece.stop)
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(frame, rows, mixed):
    def count_selections(result):
        return Counter((row.doc_id, row.source, *row.pieces) for row in result)

    shuffled_df = frame(SCHEMA, rows[::-1]).repartition(7)
    assert count_selections(
        mixing.mix_sources(shuffled_df, WEIGHTS, RECIPE).collect()
    ) == count_selections(mixed)
    reseeded = mixing.MixConfig(block_size=16, n_shards=5, seed=1)
    assert count_selections(
        mixing.mix_sources(shuffled_df, WEIGHTS, reseeded).collect()
    ) != count_selections(mixed)


def test_concatenated_pieces_reconstruct_original_texts(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "two\n\nlines\x0bof words ",
        prose(random.Random(2), 30_000),
    ]
    docs_df = frame(
        "doc_id long, text string, source string",
        [(i, text, "only") for i, text in enumerate(texts)],
    )
    docs_df = with_conflicting_columns(
        docs_df, "slice", "is_row", "ticket", "words", "planned", "taken", "start"
    )
    sized_df = docs_df.withColumn("size", mixing.word_count())
    pieces_df = mixing.explode_text_pieces(
        mixing.mix_sources(sized_df, {"only": 1}, mixing.MixConfig(max_epochs=1))
    )
    assert_columns_preserved(pieces_df, "slice", "is_row", "ticket", "words", "planned")
    reconstructed = defaultdict(str)
    for piece in pieces_df.orderBy("start").collect():
        reconstructed[piece.doc_id] += piece.text
        assert len(piece.text.encode().split()) == piece.stop - piece.start
    assert reconstructed == {
        i: text for i, text in enumerate(texts) if text and text.strip()
    }


def test_empty_input_returns_empty_mix_and_too_many_sources_raises(
    frame, rows, monkeypatch
):
    assert mixing.mix_sources(frame(SCHEMA, []), WEIGHTS).collect() == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mixing.mix_sources(frame(SCHEMA, rows), WEIGHTS)
