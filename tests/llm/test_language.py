import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhour.llm import language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES = {
    "north": "ka kö ti tä su lla".split(),
    "south": "el ña ra do ci ón".split(),
}
ORDER = 3
PROBE_TEXTS = [
    "Kati sulla, ñara!",
    "k",
    "never seen: 漢字 xyz",
    prose(random.Random(2), 50, SYLLABLES["south"]),
]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (name, prose(rng, 60, syllables))
        for name, syllables in SYLLABLES.items()
        for _ in range(10)
    ]


@pytest.fixture(scope="module")
def model(frame, examples):
    invalid_rows = [(None, "kati kati"), ("north", None), ("digits", "12 34")]
    return language.train_language_model(
        frame("lang string, text string", examples + invalid_rows).repartition(3)
    )


def normalize_and_encode(text):
    return (
        " " * ORDER + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    ).encode()


def count_context_successors(training_texts):
    successors = defaultdict(Counter)
    for data in map(normalize_and_encode, training_texts):
        for ngram, count in Counter(
            data[pos - ORDER : pos + 1] for pos in range(ORDER, len(data))
        ).items():
            for length in range(ORDER + 1):
                successors[ngram[ORDER - length : ORDER]][ngram[ORDER]] += count
    return successors


def reference_ppm_bits(successors, text):
    """Compute the code length in bits, one byte at a time, using PPM method C with exclusion."""
    data, bits = normalize_and_encode(text), 0.0
    for pos in range(ORDER, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (successors[data[pos - length : pos]] for length in range(ORDER, -1, -1)),
        ):
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            bits -= math.log2((counts[data[pos]] or len(counts)) / total)
            if counts[data[pos]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def reference_bits_matrix(examples, texts):
    trees = [
        count_context_successors(text for lang, text in examples if lang == name)
        for name in SYLLABLES
    ]
    return pytest.approx(
        np.array(
            [[reference_ppm_bits(tree, text or "") for tree in trees] for text in texts]
        ),
        rel=1e-9,
    )


def code_lengths(frame, model, texts, **options):
    result_df = language.with_code_lengths(
        frame("n long, text string", enumerate(texts)), model, **options
    )
    return np.array([row.bits for row in sorted(result_df.collect())])


def test_code_lengths_match_reference_across_chunk_boundaries(
    model, examples, monkeypatch
):
    monkeypatch.setattr(language, "CHUNK_BYTES", 14)
    [single_part] = model.parts(language.PART_NODES)
    actual = language._ModelPartScorer(model, single_part).code_lengths(
        pa.array(PROBE_TEXTS)
    )
    assert model.languages == ["north", "south"]
    assert np.array(actual.to_pylist()) == reference_bits_matrix(examples, PROBE_TEXTS)


def test_singleton_ngrams_are_not_pruned_with_over_1mb_per_language(frame):
    rng = random.Random(3)
    examples = [
        (name, prose(rng, 25_000, syllables))
        for name, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    assert all(
        sum(len(text) for lang, text in examples if lang == name) > 2**20
        for name in SYLLABLES
    )
    examples += [("north", "quixotic 漢字"), ("south", "never xyz")]
    model = language.train_language_model(frame("lang string, text string", examples))
    texts = [*PROBE_TEXTS, "quixotic"]
    assert code_lengths(frame, model, texts) == reference_bits_matrix(examples, texts)


def test_partitioned_model_matches_reference_code_lengths(frame, model, examples):
    part_nodes = model.nodes.count() // 3
    texts = [*PROBE_TEXTS, *PROBE_TEXTS, None, ""]
    parts = model.parts(part_nodes)
    assert len(parts) > len(model.languages) and any(len(part) > 1 for part in parts)
    assert code_lengths(
        frame, model, texts, part_nodes=part_nodes
    ) == reference_bits_matrix(examples, texts)


def test_long_text_is_scored_without_truncation(frame, model):
    text = "kati sulla " * 100_000 + "ñara doción " * 300_000
    assert (
        language.identify_languages(frame("text string", [(text,)]), model)
        .first()
        .lang_pred
        == "south"
    )


def test_handles_edge_cases_and_duplicates_and_preserves_columns(frame, model):
    docs_df = with_conflicting_columns(
        frame("text string", [(text,) for text in EDGE_CASE_TEXTS * 2]), "lang", "score"
    )
    result_df = language.identify_languages(docs_df, model)
    rows = result_df.collect()
    assert [row.lang_pred == "und" for row in rows] == ([True] * 4 + [False] * 3) * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in rows
    )
    assert_columns_preserved(result_df, "lang")
    assert language.identify_languages(docs_df.limit(0), model).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(frame):
    tied_df = frame(
        "lang string, text string", [("b", "same words"), ("a", "same words")]
    )
    for examples, expected in [(tied_df, ("a", 0.5)), (tied_df.limit(0), ("und", 0))]:
        row = language.identify_languages(
            tied_df, language.train_language_model(examples)
        ).first()
        assert (row.lang_pred, row.score) == expected


def test_invalid_utf8_bytes_are_treated_as_word_separators(frame):
    # The text intentionally contains invalid UTF-8.
    docs_df = frame("raw binary", [(b"kati \xff sulla",)]).selectExpr(
        "string(raw) AS text", "'north' AS lang"
    )
    assert (
        language.identify_languages(docs_df, language.train_language_model(docs_df))
        .first()
        .lang_pred
        == "north"
    )
