"""A quality classifier that uses interpretable rules over text statistics and scores entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhour.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from tallyhour.llm.frames import evaluate_once, unique_column_name, with_derived_columns
from tallyhour.llm.rules import RuleEnsemble, fit_rule_ensemble
from tallyhour.sources.scratch import scratch_scope

MIN_SCORE = 0.7


def _compute_text_counts(text: Column) -> Column:
    """Return a struct of raw counts and non-letter characters for the full text. Each field takes one pass."""

    def count_total_and_distinct(separator: str) -> Column:
        wrapped_tokens = array(array_remove(split(text, separator), ""))
        return transform(
            wrapped_tokens,
            lambda tokens: array(size(tokens), size(array_distinct(tokens))),
        )[0]

    return struct(
        length(text).alias("characters"),
        count_total_and_distinct(r"\s+").alias("words"),
        count_total_and_distinct("\n").alias("lines"),
        length(regexp_replace(text, r"\P{Lu}+", "")).alias("capitals"),
        regexp_replace(text, r"[\p{L}\s\p{M}]+", "").alias("non_letters"),
    )


def _compute_statistics(counts: Column) -> Column:
    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_non_letters(pattern: str) -> Column:
        return regexp_count(counts["non_letters"], lit(pattern))

    characters = counts["characters"]
    words = counts["words"][0]
    distinct_words = counts["words"][1]
    lines = counts["lines"][0]
    distinct_lines = counts["lines"][1]
    return struct(
        words.alias("words"),
        ratio(characters, words).alias("characters_per_word"),
        ratio(words, lines).alias("words_per_line"),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        ratio(log2(distinct_words + 1), log2(words + 1)).alias("word_variety"),
        ratio(lines - distinct_lines, lines).alias("repeated_line_share"),
        ratio(counts["capitals"], characters).alias("capital_share"),
        ratio(count_non_letters(r"\p{N}"), characters).alias("digit_share"),
        ratio(count_non_letters(r"[.,]"), words).alias("stops_per_word"),
        ratio(count_non_letters(r"[^.,\p{N}]"), words).alias("symbols_per_word"),
    )


def with_text_statistics(docs: DataFrame, output_col: str = "statistics") -> DataFrame:
    """Add a struct column of statistics computed over the full ``text``. All are 0 for null or empty text."""
    counts_df = docs.withColumn(
        output_col, evaluate_once(_compute_text_counts(coalesce("text", lit(""))))
    )
    return counts_df.withColumn(
        output_col, evaluate_once(_compute_statistics(col(output_col)))
    )


@scratch_scope()
def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Train on at most ``max_examples`` documents that ``labels`` (``doc_id, label``) marks good (1) or bad (0).

    With no training examples, the model predicts 0.5 for every text.
    """
    return fit_rule_ensemble(
        with_text_statistics(
            sample_labelled_texts(docs, labels, max_examples), "features"
        )
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and ``predicted``, 1 if ``score >= min_score``.

    Text that is null or has no words scores 0, and empty input produces empty output. No shuffle is required.
    """
    temp_col = unique_column_name(docs, "statistics")
    statistics = col(temp_col)
    return with_derived_columns(
        with_text_statistics(docs, temp_col),
        when(statistics["words"] > 0, model.probability(statistics)).otherwise(0.0),
        lambda score: {"score": score, "predicted": (score >= min_score).cast("int")},
    ).drop(temp_col)
