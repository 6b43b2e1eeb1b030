import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhour.llm import nra, search
from tallyhour.llm.batches import lengths_to_offsets
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def rank_documents(n_docs, posting_lists, weights, k, min_score=1):
    entries = [
        entry
        for impacts in posting_lists
        for entry in sorted(impacts.items(), key=lambda entry: -entry[1])
    ]
    postings = nra.Postings(n_docs, *np.array(entries, int).reshape(-1, 2).T)
    offsets = lengths_to_offsets(list(map(len, posting_lists)))
    return nra.top_k_documents(
        postings, offsets[:-1], offsets[1:], np.array(weights, int), k, min_score
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 24), st.integers(0, 3)), st.integers(1, 9)
        ),
        max_size=5,
    ),
    st.integers(1, 6),
    st.integers(1, 12),
)
def test_nra_returns_exact_top_k_with_ties_ordered_by_doc_id(
    weighted_lists, k, min_score
):
    totals = [
        sum(weight * impacts.get(doc, 0) for impacts, weight in weighted_lists)
        for doc in range(25)
    ]
    expected = sorted(
        (-total, doc) for doc, total in enumerate(totals) if total >= min_score
    )[:k]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nra, "_FIRST_READ", 1)
        patch.setattr(nra, "_GROWTH", 1)
        actual = rank_documents(
            25,
            [pair[0] for pair in weighted_lists],
            [pair[1] for pair in weighted_lists],
            k,
            min_score,
        )
    assert list(zip(-actual.scores, actual.docs)) == expected


def test_nra_terminates_early_only_when_result_is_final():
    low_impacts = dict.fromkeys(range(1, 10_000), 2)
    assert (
        rank_documents(
            10_000, [low_impacts | {0: 50}, low_impacts | {0: 60}], [1, 1], k=1
        ).n_read
        < 100
    )
    assert (
        rank_documents(
            10_000, [low_impacts, low_impacts], [1, 1], k=1, min_score=5
        ).n_read
        < 100
    )
    # The top document is known immediately, but the last entry of a posting list still adds to its score.
    assert rank_documents(
        10_000, [low_impacts | {0: 50}, low_impacts | {0: 1}], [1, 1], k=1
    ).scores.tolist() == [51]


def tokenize_terms(text):
    return [
        term.lower()
        for term in re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode()
        )
    ]


def reference_bm25_ranking(docs, queries, top, k1=8, b=75):
    term_freqs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score_term(term, tf):
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return (
            idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            if term in tf
            else 0
        )

    for item_id, text in set(queries):
        scores = [
            (
                -sum(score_term(term, tf) for term in tokenize_terms(text)),
                doc_id is None,
                doc_id,
            )
            for doc_id, tf in term_freqs
        ]
        for rank, (score, _, doc_id) in enumerate(
            sorted(hit for hit in scores if hit[0])[:top], start=1
        ):
            yield item_id, rank, doc_id, -score


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    texts = [prose(rng, rng.choice([3, 40, 300])) + " every" for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["Ka_lo[mi] tied"] * 150,
        "filler " * 300_000 + "needle",
        "ÉCOLE 42",
    ]
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    queries = [
        *enumerate(prose(rng, 12) for _ in range(8)),
        *enumerate(EDGE_CASE_TEXTS, start=10),
        (0, "the same id"),
    ]
    queries += [
        (20, "tied TIED ka"),
        (21, "NEEDLE"),
        (22, "école, École"),
        (23, "every"),
        (23, "every"),
        (None, "lo mi"),
    ]
    return [*docs, docs[-1], (None, "ÉCOLE 42"), (None, None)], queries


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"),
    [(search.SHARD_BYTES, search.BLOCK_TERMS), (3_000, 40)],
)
def test_rankings_match_brute_force_across_shard_and_block_sizes(
    frame, tables, shard_bytes, block_terms
):
    docs, queries = tables
    conflicting = ["term", "shard", "query", "score", "rank"]
    index_df = search.build_index(
        with_conflicting_columns(frame(DOCS, docs), *conflicting),
        shard_bytes=shard_bytes,
    )
    hits_df = search.search(
        index_df,
        with_conflicting_columns(frame(ITEMS, queries), *conflicting),
        block_terms=block_terms,
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        reference_bm25_ranking(docs, queries, 10)
    )


def test_saved_index_with_custom_bm25_parameters_can_be_queried(
    spark, frame, tables, tmp_path
):
    docs, queries = tables
    search.build_index(frame(DOCS, docs), k1_tenths=0, b_percent=100).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    hits_df = search.search(index_df, frame(ITEMS, queries), top=3)
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        reference_bm25_ranking(docs, queries, 3, k1=0, b=100)
    )
    assert search.search(index_df, frame(ITEMS, [])).collect() == []


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " -- ")]])
def test_corpus_without_terms_returns_no_hits(frame, docs):
    assert (
        search.search(
            search.build_index(frame(DOCS, docs)), frame(ITEMS, [(1, "word")])
        ).collect()
        == []
    )
