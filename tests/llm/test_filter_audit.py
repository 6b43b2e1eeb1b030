import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhour.llm import filter_audit, transducer
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns

TRANSDUCER = transducer.Transducer("#$%&*|")
DOCS_SCHEMA = "doc_id long, text string, source string, good boolean"

# Whitespace, whitespace-like bytes, and boundary values for well-formed UTF-8.
EDGE_CASE_BYTES = b" \t\r\x00\x1c\x85\xa0aAZ[#|\x80\x8f\x90\x9f\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"


def reference_counts(raw):
    words = raw.split()
    text = raw.decode(errors="replace")
    n_uppercase, n_symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return len(words), len(set(words)), n_uppercase, n_symbols, len(text)


def assert_counts_match_reference(texts):
    actual = TRANSDUCER.counts(
        pa.array([b"sliced off", *texts], pa.binary())[1:]
    ).to_pylist()
    assert [tuple(counts.values()) for counts in actual] == list(
        map(reference_counts, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_BYTES), max_size=60).map(bytes)
        | st.text().map(str.encode)
    )
)
def test_transducer_counts_match_reference_for_arbitrary_bytes(texts):
    assert_counts_match_reference(texts)


def test_distinct_word_count_handles_hash_collisions(monkeypatch):
    original_hashes = transducer._ByteSpans.hashes
    monkeypatch.setattr(
        transducer._ByteSpans,
        "hashes",
        lambda spans: original_hashes(spans) | np.uint64(2**32 - 1),
    )
    words = [
        b"x" * n + suffix
        for n in (0, 7, 8, 15, 16, 300)
        for suffix in (b"a", b"b", b"a\x00")
    ]
    assert_counts_match_reference([b" ".join(words * 2), b"", b" ".join(words[:5])])


def reference_filter_failures(doc_id, text, rows):
    n_words, n_distinct, n_uppercase, n_symbols, n_code_points = reference_counts(
        (text or "").encode()
    )
    is_duplicate = any(
        None not in (doc_id, row[0])
        and row[0] < doc_id
        and (row[1] or "") == (text or "")
        for row in rows
    )
    failures = [
        n_words < 200,
        100 * n_distinct < 50 * n_words,
        100 * n_uppercase > 2 * n_code_points,
        n_symbols,
        is_duplicate,
    ]
    return {filter_id for filter_id, failed in zip("ABCDE", failures) if failed}


def reference_audit(rows):
    for source in {row[2] for row in rows}:
        docs = [
            (reference_filter_failures(*row[:2], rows), row[3])
            for row in rows
            if row[2] == source
        ]
        steps, total_removed = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, start=1):
                removed, remaining = [
                    doc for doc in remaining if filter_id in doc[0]
                ], [doc for doc in remaining if filter_id not in doc[0]]
                n_failing = sum(filter_id in doc[0] for doc in docs)
                n_exclusive = sum(doc[0] == {filter_id} for doc in docs)
                n_good = sum(bool(is_good) for _, is_good in removed)
                steps.append(
                    (
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_failing - len(removed),
                        n_exclusive,
                        n_good,
                    )
                )
                total_removed[filter_id] += len(removed)
        yield from (
            (source, order, step, *counts, total_removed[order[step - 1]])
            for order, step, *counts in steps
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    numbers = [f"{n:04d}" for n in range(200)]
    boundary_cases = [
        numbers,
        numbers[1:],
        numbers[:100] * 2,
        numbers[:100] * 2 + ["0000"],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "AB" + "é" * 98,
        "AB" + "é" * 97,
        "word " * 500_000 + "|",
    ]
    for _ in range(40):
        text = prose(rng, rng.choice([30, 220])) + rng.choice(["", " &"])
        texts.append(" ".join([rng.choice([text, text.upper()])] * rng.choice([1, 3])))
    texts += rng.choices(texts[14:], k=30)
    ids = rng.sample(range(1_000), len(texts))
    rows = [
        (n, text, rng.choice(["a", "b", None]), rng.choice([True, False, None]))
        for n, text in zip(ids, texts)
    ]
    return [*rows, rows[7], rows[-1], (None, texts[7], "alone", True)]


def test_audit_matches_sequential_filtering_for_every_permutation(frame, rows):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "failed", "digest", "n_words", "copies"
    ).repartition(3)
    evaluated_df = filter_audit.evaluate_filters(
        docs_df, ["source", "good", "digest", "copies", "n_words"]
    )
    assert {row[:] for row in evaluated_df.select("digest", "copies").collect()} == {
        ("mine", "mine")
    }
    conflicting_df = with_conflicting_columns(
        evaluated_df, "part", "fails", "n", "step"
    )
    audit_df = filter_audit.audit_filter_orders(
        conflicting_df, col("source"), {"good_lost": col("good")}
    )
    assert Counter(map(tuple, audit_df.collect())) == Counter(reference_audit(rows))


def test_thresholds_and_filters_are_configurable(frame):
    docs_df = frame(
        "doc_id long, text string", [(1, "a b #"), (2, "a @"), (3, "a b @")]
    )
    evaluated_df = filter_audit.evaluate_filters(
        docs_df, limits=filter_audit.FilterThresholds(min_words=3, banned_symbols="@")
    )
    audit_df = filter_audit.audit_filter_orders(
        evaluated_df, lit("all"), {}, filters="AD"
    )
    actual = {
        (row.filter_order, row.step): (row.removed, row.shapley)
        for row in audit_df.collect()
    }
    assert actual == {
        ("AD", 1): (1, 1),
        ("AD", 2): (1, 3),
        ("DA", 1): (2, 3),
        ("DA", 2): (0, 1),
    }
    assert (
        filter_audit.audit_filter_orders(
            evaluated_df.limit(0), lit("all"), {}
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="letter of its own"):
        filter_audit.audit_filter_orders(evaluated_df, lit("all"), {}, filters="AA")
