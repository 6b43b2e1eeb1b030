import math
import random
import unicodedata

import pytest

from tallyhour.llm import quality, rules
from tallyhour.llm.examples import sample_labelled_texts
from tallyhour.llm.rules import Condition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support.plans import get_final_plan

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: "buy " * text.count(" "),
]


def generate_documents(seed, n_docs):
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(n_docs)]
    return [
        (i, text if i % 3 else rng.choice(TEXT_CORRUPTIONS)(text), int(i % 3 > 0))
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def ensemble(frame):
    docs_df = frame("doc_id long, text string, label int", generate_documents(1, 400))
    return quality.train_quality_rules(docs_df, docs_df)


def test_statistics_are_computed_over_full_text(frame):
    actual = (
        quality.with_text_statistics(frame("text string", [("Éa b.\nÉa b.\n\n12 #",)]))
        .first()
        .statistics
    )
    assert actual.asDict() == pytest.approx(
        {
            "words": 6,
            "characters_per_word": 17 / 6,
            "words_per_line": 2,
            "word_variety": math.log(5, 7),
            "repeated_line_share": 1 / 3,
            "capital_share": 2 / 17,
            "digit_share": 2 / 17,
            "stops_per_word": 2 / 6,
            "symbols_per_word": 1 / 6,
        }
    )


def reference_statistics(text):
    words = text.encode().split()
    lines = list(filter(None, text.split("\n")))
    categories = [
        unicodedata.category(character)
        for character in text
        if character not in " \t\n\v\f\r.,"
    ]
    ratios = {
        "characters_per_word": (len(text), len(words)),
        "words_per_line": (len(words), len(lines)),
        "word_variety": (math.log2(len(set(words)) + 1), math.log2(len(words) + 1)),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
        "capital_share": (categories.count("Lu"), len(text)),
        "digit_share": (sum(category[0] == "N" for category in categories), len(text)),
        "stops_per_word": (text.count(".") + text.count(","), len(words)),
        "symbols_per_word": (
            sum(category[0] not in "LMN" for category in categories),
            len(words),
        ),
    }
    return {"words": len(words)} | {
        name: numer / max(denom, 1) for name, (numer, denom) in ratios.items()
    }


def test_scores_match_reference_computed_from_raw_text(frame, ensemble):
    texts = [
        *EDGE_CASE_TEXTS,
        "Same line\nSame line\n\n½ 42",
        *(text for _, text, _ in generate_documents(3, 100)),
    ]
    for row in quality.score_quality(
        frame("text string", [(text,) for text in texts]), ensemble
    ).collect():
        statistics = reference_statistics(row.text or "")
        log_odds = ensemble.intercept + sum(
            weight
            * all(
                (statistics[feature] > threshold) == (op == ">")
                for feature, op, threshold in rule
            )
            for rule, weight in ensemble.weights.items()
        )
        assert row.score == pytest.approx(
            bool(statistics["words"]) / (1 + math.exp(-log_odds))
        )


def test_each_tree_path_is_parsed_as_a_rule():
    debug_string = """  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 5.0)
     If (feature 1 <= 2.5)
      Predict: 1.0"""
    assert list(rules.parse_tree_paths(debug_string, ["x", "y"])) == [
        (Condition("x", "<=", 5),),
        (Condition("x", "<=", 1e-4),),
        (Condition("x", "<=", 5), Condition("x", ">", 1e-4)),
        (Condition("x", ">", 5),),
        (Condition("x", ">", 5), Condition("y", "<=", 2.5)),
    ]


def test_sparse_ensemble_generalizes_and_scores_match_its_rules(frame, ensemble):
    assert 0 < len(ensemble.weights) < 30 and str(ensemble).count(" if ") == len(
        ensemble.weights
    )
    docs_df = quality.with_text_statistics(
        frame("doc_id long, text string, label int", generate_documents(2, 200))
    )
    rows = quality.score_quality(docs_df, ensemble).collect()
    assert sum(row.predicted == row.label for row in rows) >= 196
    for row in rows:
        log_odds = ensemble.intercept + sum(
            weight
            * all(
                (row.statistics[feature] > threshold) == (op == ">")
                for feature, op, threshold in rule
            )
            for rule, weight in ensemble.weights.items()
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        ) and row.predicted == (row.score >= 0.7)


def test_filter_parses_text_once_without_python_udf_or_shuffle(spark, sample, ensemble):
    df = quality.score_quality(
        spark.read.parquet(f"{sample}/documents.parquet"), ensemble
    ).filter("predicted = 1")
    df.collect()
    plan = get_final_plan(df)
    assert (
        plan.count(r"\P{Lu}") == 1 and "Python" not in plan and "Exchange" not in plan
    )


def test_handles_edge_cases_and_duplicates_and_preserves_columns(frame, ensemble):
    text_with_spam_suffix = prose(random.Random(3), 20_000) + " buy###" * 200_000
    docs_df = frame(
        "text string",
        [(text,) for text in [*EDGE_CASE_TEXTS, text_with_spam_suffix] * 2],
    )
    result_df = quality.score_quality(
        with_conflicting_columns(docs_df, "statistics", "score", "words"), ensemble
    )
    scores = [row.score for row in result_df.collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[:8] == scores[8:]
        and all(0 <= score <= 1 for score in scores)
    )
    assert scores[-1] < 0.5
    assert_columns_preserved(result_df, "statistics", "words")
    assert quality.score_quality(docs_df.limit(0), ensemble).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 1, 1, 1], 4 / 6)]
)
def test_score_falls_back_to_smoothed_prior_without_informative_features(
    frame, labels, score
):
    docs_df = frame(
        "doc_id long, text string, label int",
        [(i, "same text", label) for i, label in enumerate(labels)],
    )
    scored_df = quality.score_quality(
        frame("text string", [("any",)]), quality.train_quality_rules(docs_df, docs_df)
    )
    assert scored_df.first().score == pytest.approx(score)


def test_labelled_sample_is_bounded_deterministic_and_excludes_conflicting_labels(
    frame,
):
    docs_df = frame(
        "doc_id long, text string",
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")],
    )
    labels_df = frame(
        "doc_id long, label int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 1), (4, None), (None, 1), (9, 1)],
    )
    assert [
        tuple(row) for row in sample_labelled_texts(docs_df, labels_df, 10).collect()
    ] == [(1, "a", 1)]

    large_df = frame(
        "doc_id long, text string, label int", [(i, "text", 1) for i in range(1000)]
    )
    first, second = (
        sorted(sample_labelled_texts(df, df, 50).collect())
        for df in (large_df, large_df.repartition(5))
    )
    assert len(first) == 50 and first == second
