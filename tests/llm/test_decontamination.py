import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallyhour.llm import decontamination
from tallyhour.llm.sieve import BloomFilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(text, items, containment):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        for window in (item[n : n + 10] for n in range(max(len(item) - 9, bool(item)))):
            width = min(len(window), 3)
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[start + n : start + n + width] == window[n : n + width]
                    for n in offsets
                )
                if n_matches and n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions |= set(range(start, start + len(window)))
                    matched_ids |= {item_id} - {None}
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids)),
    )


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    passage = prose(rng, 25)
    short_passage = prose(rng, 12)
    words = passage.split()
    items = [
        (10, passage),
        (9, " ".join(words[5:18])),
        (2, short_passage),
        (2, short_passage),
        (3, "Solo"),
        (4, "ÉCOLE two"),
    ]
    items += [
        (5, "one two three four"),
        (6, None),
        (7, " -- "),
        (None, "no id here"),
        (8, "la " * 12),
        (11, "k"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"{prose(rng, 30)} {'_'.join(words[:10]).upper()} {prose(rng, 5)}, {short_passage}",
        " ".join(words[:9]),
        " ".join(words[-10:]) + " solo",
        " ".join([*words[:9], "changed", *words[10:19]]),
        " ".join(reversed(words)),
        "école two, École TWO; two three four one two three",
        "No id here",
        "la " * 30,
    ]
    return [
        *enumerate(texts),
        (7, passage),
        (7, "the same id, but clean"),
        (None, short_passage),
        (None, None),
    ], items


@pytest.mark.parametrize(
    ("containment", "sieve_bytes"), [(1, 2**20), (1, 8), (Fraction(5, 8), 2**20)]
)
def test_contamination_matches_brute_force(frame, tables, containment, sieve_bytes):
    docs, items = tables
    result_df = decontamination.find_contamination(
        frame(DOCS, docs),
        frame(ITEMS, items),
        min_containment=float(containment),
        sieve_bytes=sieve_bytes,
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(n for span in row.spans for n in range(*span)),
            tuple(row["items"]),
        )
        for row in result_df.collect()
    ) == Counter(
        (doc_id, *reference_contamination(text, items, containment))
        for doc_id, text in docs
    )


def test_preserves_clean_rows_and_detects_contamination_at_end_of_long_document(
    frame, tables
):
    docs, items = tables
    long_doc = (99, "filler " * 300_000 + items[2][1])
    docs_df = with_conflicting_columns(
        frame(DOCS, [*docs, long_doc]), "words", "start", "items", "shingle"
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, with_conflicting_columns(frame(ITEMS, items), "window")
    )
    expected = [doc for doc in docs if not reference_contamination(doc[1], items, 1)[1]]
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)
    assert_columns_preserved(clean_df, "words", "start", "items", "shingle")


def test_window_prefix_uses_rarest_shingle(frame):
    docs_df = frame(DOCS, [(1, "a b c d x c d e x a b c"), (2, "c d e")])
    windows = decontamination._build_benchmark_windows(
        frame(ITEMS, [(1, "a b c d e")]), 10, 1.0
    )
    prefixes = decontamination._build_window_prefixes(
        windows, decontamination._build_document_shingles(docs_df, [3]), 2**20
    )
    assert [row.offset for row in prefixes.collect()] == [1]


def test_undersized_bloom_filter_and_salted_hot_item_match_reference_in_three_scans(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(decontamination, "_FEW_CANDIDATES", 1)
    rng = random.Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(n, prose(rng, 30)) for n in range(300)]
    docs = [
        (n, f"{prose(rng, 3)} {items[n * (n % 3 == 0)][1][: 20 * (n % 7)]}")
        for n in range(30)
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = frame(DOCS, docs).mapInArrow(count_rows, DOCS)
    actual = decontamination.find_contamination(
        docs_df, frame(ITEMS, items), sieve_bytes=4_096
    ).collect()
    assert (
        rows_read.value == 3 * len(docs) and sum(row.n_hit > 0 for row in actual) > 10
    )
    for row in actual:
        n_words, n_hit, _, item_ids = reference_contamination(row.text, items, 1)
        assert (row.n_words, row.n_hit, tuple(row["items"])) == (
            n_words,
            n_hit,
            item_ids,
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(100_000).select("id", xxhash64("id").alias("hash"))
    candidates_df, rejected_df = BloomFilter(
        hashes_df.filter("id < 5000"), "hash", max_bytes=10_000
    ).split(hashes_df)
    assert rejected_df.agg(F.min("id")).first()[0] >= 5_000
    assert 100_000 - rejected_df.count() == candidates_df.count() < 6_000


def test_empty_benchmark_yields_no_matches(frame):
    result_df = decontamination.find_contamination(
        frame(DOCS, [(1, "two words")]), frame(ITEMS, [])
    )
    assert tuple(result_df.first()) == (1, "two words", 2, 0, [], [])
