"""Toxicity scoring with a weighted lexicon that tolerates misspellings and distinguishes quoted from direct abuse.

Every word of a text is matched against the lexicon's Levenshtein automata. Each hit is weighted by its context,
and a logistic model converts the hits in a passage to a probability. A text takes the score of its most toxic
passage, so no amount of harmless text can dilute abuse. The lexicon and the logistic model are trained on
labelled documents, so they work in any language that separates words with spaces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    avg,
    col,
    collect_list,
    concat,
    count_distinct,
    exp,
    explode,
    expr,
    flatten,
    lit,
    log1p,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhour.llm.batches import apply_text_udf, broadcast_with_cloudpickle
from tallyhour.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from tallyhour.llm.frames import evaluate_once, with_derived_columns
from tallyhour.llm.fuzzy import STEM_MARK, FuzzyMatcher, allowed_edits
from tallyhour.operators import broadcasts
from tallyhour.sources.scratch import materialize, scratch_scope

# Cue words for direct address and reported speech in English, French, German and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself ur toi vous dich dir dein deine tú usted".split()
)
REPORTED_SPEECH_WORDS = """said says wrote writes called calling quoted word term slur insult
    dit écrit mot terme sagte schrieb nannte wort begriff dijo escribió llamó palabra término""".split()

# The weight multiplier for a hit in each context, and the maximum distance in words to the context's cue.
QUOTED, QUOTE_REACH = 0.2, 40
REPORTED, ADDRESSED, CUE_REACH = 0.4, 1.5, 4
WEIGHT_DECAY_PER_EDIT = 0.8

# A passage is a sliding window of this many words, roughly one page.
PASSAGE_WORDS = 400

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_OPEN, _CLOSE = "«", "»"
# Keep words, including any obfuscation characters, and turn quotation marks into separate tokens.
_NORMALIZATION_RULES = [
    (r"""(^|[\s(:])["“„‘']|«""", f" {_OPEN} "),
    (r"""["”“»]|['’]($|[^\pL])""", f" {_CLOSE} "),
    (r"[^ \pL\pM\pN@$!*«»]+", " "),
]

# Prior probabilities that a word is abusive, and that a text containing an abusive word is toxic.
_ABUSIVE_WORDS, _TOXIC_IF_USED = 5e-4, 0.95
_STEM_LENGTHS = (5, 6, 7)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return pa.ListArray.from_arrays(
        words.offsets, pc.ascii_ltrim(pc.ascii_rtrim(words.values, "@$!*"), "@!*")
    )


@dataclass(frozen=True)
class Lexicon:
    """Abusive ``terms`` with weights up to 1, and an allowlist of ``ordinary`` words that only resemble a term."""

    terms: dict[str, float]
    ordinary: frozenset[str] = frozenset()

    @cached_property
    def _matcher(self) -> FuzzyMatcher:
        return FuzzyMatcher(
            self.terms, {term: self._allowed_edits(term) for term in self.terms}.get
        )

    def _allowed_edits(self, term: str) -> int:
        """Return the maximum edit distance for a term, or 0 if a shorter stem already covers its misspellings.

        The shorter stem is preferred because there is more data on its false positives.
        """
        stems = (term[:n] + STEM_MARK for n in range(len(term) + 1))
        is_covered = any(
            stem != term and stem in self.terms and allowed_edits(stem)
            for stem in stems
        )
        return 0 if is_covered else allowed_edits(term)

    @cached_property
    def _lookalikes(self) -> Counter[tuple[str, str]]:
        return Counter(
            (term, spelling)
            for word in self.ordinary
            for term, spelling, _ in self._matches(word)
        )

    def _matches(self, word: str) -> Iterator[tuple[str, str, int]]:
        """Yield each term that matches a word, with the matched part of the word and their edit distance."""
        if not (word.isalpha() or word.isdigit() or word in self.terms):
            word = word.translate(_LEETSPEAK_TABLE)
        for term, edits in self._matcher.matches(word).items():
            length = len(word)
            if term.endswith(STEM_MARK):
                length = next(
                    n
                    for n in count()
                    if self._matcher.matches(word[:n]).get(term) == edits
                )
            yield term, word[:length], edits

    def weight(self, word: str) -> float:
        """Return a word's abuse weight, discounted by how many allowlisted words start with the same misspelling."""
        max_weight = 0.0
        for term, spelling, edits in self._matches(word):
            ambiguity = 1 + self._lookalikes[term, spelling] if edits else 1
            max_weight = max(
                max_weight, self.terms[term] * WEIGHT_DECAY_PER_EDIT**edits / ambiguity
            )
        return 0.0 if max_weight and word in self.ordinary else max_weight

    def weights(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self.weight, words.to_numpy(zero_copy_only=False)), pa.float64()
        )

    def worst_passages(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum sum of weighted hits over all of its passages."""
        words = _tokenize(texts)
        encoded = words.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = words.offsets.to_numpy()
        weights = self.weights(encoded.dictionary).to_numpy()[codes]
        hits = np.flatnonzero(weights)
        rows = np.searchsorted(offsets, hits, side="right") - 1

        def cue_distances(cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Return the distances from each hit to the previous and next of ``cues`` in the same text."""
            is_cue = pc.is_in(encoded.dictionary, pa.array(cues)).to_numpy(
                zero_copy_only=False
            )
            cue_positions = np.concatenate(
                [[-1], np.flatnonzero(is_cue[codes]), [len(codes)]]
            )
            next_index = np.searchsorted(cue_positions, hits)
            prev_cue = cue_positions[next_index - 1]
            next_cue = cue_positions[next_index]
            return (
                np.where(prev_cue >= offsets[rows], hits - prev_cue, np.inf),
                np.where(next_cue < offsets[rows + 1], next_cue - hits, np.inf),
            )

        (prev_open, next_open), (prev_close, next_close) = cue_distances(
            [_OPEN]
        ), cue_distances([_CLOSE])
        quoted = (
            (prev_open < prev_close)
            & (next_close < next_open)
            & (np.maximum(prev_open, next_close) <= QUOTE_REACH)
        )
        reported = cue_distances(REPORTED_SPEECH_WORDS)[0] <= CUE_REACH + np.where(
            quoted, prev_open, 0
        )
        addressed = (
            np.minimum(*cue_distances(SECOND_PERSON_WORDS)) <= CUE_REACH
        ) & ~quoted
        scores = (
            weights[hits]
            * QUOTED**quoted
            * REPORTED ** (reported & ~addressed)
            * ADDRESSED**addressed
        )

        # Sum in fixed point (millionths), which is exact, so a text's score does not depend on the preceding texts.
        prefix_sums = np.concatenate([[0], np.cumsum(np.rint(scores * 1e6))])
        passage_start = np.searchsorted(
            hits, np.maximum(hits - PASSAGE_WORDS + 1, offsets[rows])
        )
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores, rows, (prefix_sums[1:] - prefix_sums[passage_start]) / 1e6
        )
        return pa.array(max_scores)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model in which a passage's log odds are ``intercept + slope * log1p(weighted_hits)``.

    With the default coefficients, one full-weight hit scores just above 0.5.
    """

    lexicon: Lexicon
    intercept: float = -4.0
    slope: float = 6.0


def _max_passage_log_hits(spark: SparkSession, lexicon: Lexicon) -> Column:
    # Broadcast a copy to avoid serializing the automaton states cached on the driver.
    lexicon_broadcast = broadcast_with_cloudpickle(spark, replace(lexicon))
    return log1p(
        apply_text_udf(
            lambda texts: lexicon_broadcast.value.worst_passages(texts), "double"
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Add the toxicity ``score`` and the ``predicted`` label of each ``text``.

    ``score`` is the probability that the worst passage of the whole text is toxic, and ``predicted`` is 1 if it is
    at least ``min_score``. A null or empty text scores the same as any text without hits, and empty input gives
    empty output. No shuffle is required.
    """

    def build_score_columns(log_hits: Column) -> dict[str, Column]:
        score = 1 / (1 + exp(-model.intercept - model.slope * log_hits))
        return {"score": score, "predicted": (score >= min_score).cast("int")}

    return with_derived_columns(
        docs,
        _max_passage_log_hits(docs.sparkSession, model.lexicon),
        build_score_columns,
    )


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents that ``labels`` (``doc_id, label``) marks toxic (1) or not (0).

    The lexicon contains ``known_terms``, the abusive terms learned from the examples, and an allowlist of words in
    the examples that only resemble a term. The logistic regression is fitted on each example's worst passage, since
    that passage determines the label. Unless both classes are present, the model has only the known terms and the
    default coefficients.
    """
    known_weights = dict.fromkeys((term.lower() for term in known_terms), 1.0)
    examples = sample_labelled_texts(docs, labels, max_examples)
    n_examples, toxic_share = examples.agg(F.count("*"), avg("label")).first()
    if toxic_share in (None, 0, 1):
        return ToxicityModel(Lexicon(known_weights))

    stop_words = lit(["", _OPEN, _CLOSE, *SECOND_PERSON_WORDS, *REPORTED_SPEECH_WORDS])
    texts = examples.withColumn(
        "words",
        evaluate_once(
            array_except(apply_text_udf(_tokenize, "array<string>"), stop_words)
        ),
    )
    term_counts = materialize(_count_terms_by_label(texts))
    terms = _learn_abusive_terms(texts, term_counts) | known_weights
    if not terms:
        return ToxicityModel(Lexicon(terms))
    lexicon = Lexicon(terms, _learn_allowlist(term_counts, Lexicon(terms)))

    train_df = materialize(
        examples.select(
            "label", _max_passage_log_hits(docs.sparkSession, lexicon).alias("evidence")
        ).repartition(1)
    )
    # Constrain the slope to be non-negative, so that a hit never lowers a passage's score.
    min_slope = Matrices.dense(1, 1, [0.0])
    regression = LogisticRegression(
        regParam=0.1 / n_examples,
        standardization=False,
        lowerBoundsOnCoefficients=min_slope,
    )
    lr_model = regression.fit(
        train_df.withColumn("features", array_to_vector(array("evidence")))
    )
    return ToxicityModel(lexicon, lr_model.intercept, float(lr_model.coefficients[0]))


def _candidate_terms(word: Column) -> Column:
    """Return a word's candidate lexicon terms: the word itself and its stems."""
    stems = (
        when(F.length(word) >= n, concat(word.substr(1, n), lit(STEM_MARK)))
        for n in _STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _count_terms_by_label(texts: DataFrame) -> DataFrame:
    """Return ``term, toxic, clean``: the number of texts in each class whose ``words`` contain the term.

    A stem is counted once per word form, which pools the forms that are too rare to be learned individually.
    """
    return (
        texts.select(
            "label",
            explode(flatten(transform("words", _candidate_terms))).alias("term"),
        )
        .groupBy("term")
        .agg(expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean"))
    )


def _learn_abusive_terms(texts: DataFrame, term_counts: DataFrame) -> dict[str, float]:
    """Return the weights of terms that are more likely abusive than not, given the labels of the texts using them.

    Every rare word in a heavily duplicated toxic text looks abusive on the first pass. A second pass therefore
    rescores the candidates, counting texts that share the same two higher-scoring words as a single observation.
    """
    base_rate = term_counts.selectExpr(
        "(sum(toxic) + 1) / (sum(toxic + clean) + 2)"
    ).first()[0]
    if base_rate is None or base_rate >= _TOXIC_IF_USED:
        return {}

    def log_odds(toxic_col: str) -> Column:
        clean_log_ratio = col("clean") * math.log(
            (1 - _TOXIC_IF_USED) / (1 - base_rate)
        )
        return (
            math.log(_ABUSIVE_WORDS)
            + col(toxic_col) * math.log(_TOXIC_IF_USED / base_rate)
            + clean_log_ratio
        )

    ranked_candidates = sort_array(
        collect_list(struct(log_odds("toxic"), "word", *term_counts.columns)), asc=False
    )
    dedup_key = expr(
        "if(array_contains(strongest, word), xxhash64(doc_id, word), xxhash64(strongest, word))"
    )
    abusive_terms = (
        texts.filter("label = 1")
        .select("doc_id", explode("words").alias("word"))
        .withColumn("term", explode(_candidate_terms(col("word"))))
        .join(broadcasts.counted(term_counts.filter(log_odds("toxic") > 0)), "term")
        .groupBy("doc_id")
        .agg(ranked_candidates.alias("suspects"))
        .selectExpr(
            "doc_id",
            "slice(array_distinct(suspects.word), 1, 2) AS strongest",
            "inline(suspects)",
        )
        .groupBy(term_counts.columns)
        .agg(count_distinct(dedup_key).alias("witnesses"))
        .filter(log_odds("witnesses") > 0)
    )
    weight = expr("toxic / (toxic + clean)") / (1 + exp(-log_odds("witnesses")))
    return dict(sorted(abusive_terms.select("term", weight).collect()))


def _learn_allowlist(term_counts: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Return the words that match the lexicon but occur mostly in clean texts."""
    clean_words = term_counts.filter(
        (col("clean") > col("toxic")) & ~col("term").endswith(STEM_MARK)
    )
    false_positives = clean_words.filter(
        apply_text_udf(lexicon.weights, "double", "term") > 0
    )
    return frozenset(row.term for row in false_positives.collect()).difference(
        lexicon.terms
    )
