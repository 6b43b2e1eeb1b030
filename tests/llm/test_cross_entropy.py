import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tallyhour.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, wanted boolean"


def reference_losses(rows, prior):
    tokenized_docs = [
        re.findall(r"[^\W_]+", (text or "").lower()) for _, text, _ in rows
    ]
    target_word_counts = Counter(
        word for words, row in zip(tokenized_docs, rows) if row[2] for word in words
    )
    vocabulary = {word for word, n in target_word_counts.items() if n > 1}
    tokens = [
        (row[0], bool(row[2]), bigram)
        for row, words in zip(rows, tokenized_docs)
        for bigram in pairwise(
            ["|", *(word if word in vocabulary else "?" for word in words), "|"]
        )
    ]
    n_target = sum(is_target for _, is_target, _ in tokens)
    losses = defaultdict(lambda: ([], []))
    for is_background in (False, True):
        bigrams = Counter(
            bigram for _, is_target, bigram in tokens if is_target or is_background
        )
        contexts, unigrams = (
            Counter(bigram[position] for bigram in bigrams.elements())
            for position in (0, 1)
        )
        scale = n_target / bigrams.total()
        for doc_id, is_target, bigram in tokens:
            self_count = is_target or is_background
            unigram_prob = (unigrams[bigram[1]] * scale + 1) / (
                n_target + len(vocabulary) + 2
            )
            prob = ((bigrams[bigram] - self_count) * scale + prior * unigram_prob) / (
                (contexts[bigram[0]] - self_count) * scale + prior
            )
            losses[doc_id][is_background].append(-math.log2(prob))
    return losses


@pytest.mark.parametrize(
    ("listed_words", "common_words"), [(30, 0), (30, 6), (0, 700), (200_000, 700)]
)
def test_losses_match_brute_force_across_broadcast_limits(
    frame, listed_words, common_words
):
    rng = random.Random(1)
    rows = [
        (n, prose(rng, rng.randint(1, 80)), rng.choice([True, False, None]))
        for n in range(40)
    ]
    rows += [
        (40, None, True),
        (41, "", False),
        (42, "?!", True),
        (43, "ka lo " * 20_000, False),
    ]
    rows += [
        rows[0],
        (1, "the same id", True),
        (None, "ka lo", False),
        (None, "mi", True),
    ]
    docs_df = with_conflicting_columns(
        frame(SCHEMA, rows), "word", "pair", "in_target", "score"
    ).repartition(3)
    actual = cross_entropy_difference(
        docs_df, col("wanted"), 5.0, listed_words, common_words
    ).collect()
    expected = reference_losses(rows, 5.0)
    assert len(actual) == len(expected)
    for doc_id, *metrics in actual:
        n_tokens, (target_loss, background_loss) = len(expected[doc_id][0]), map(
            sum, expected[doc_id]
        )
        means = [
            total / n_tokens
            for total in (target_loss, background_loss, target_loss - background_loss)
        ]
        assert metrics == pytest.approx([n_tokens, *means], abs=2e-6)


def test_ranks_unlabelled_documents_by_word_order_alone(frame):
    rng = random.Random(2)
    days = "mon tue wed thu fri sat sun".split() * 5
    rows = [
        (n, " ".join(days if n % 2 else rng.sample(days, len(days))), n % 4 == 1)
        for n in range(80)
    ]
    scores = {
        row.doc_id: row.score
        for row in cross_entropy_difference(
            frame(SCHEMA, rows), col("wanted")
        ).collect()
    }
    assert (
        max(scores[n] for n in range(3, 80, 4))
        < 0
        < min(scores[n] for n in range(0, 80, 2))
    )


def test_scores_are_zero_without_target_documents(frame):
    docs_df = frame(SCHEMA, [(1, "ka lo ka", False), (2, None, None)])
    assert [
        row.score for row in cross_entropy_difference(docs_df, col("wanted")).collect()
    ] == [0, 0]
