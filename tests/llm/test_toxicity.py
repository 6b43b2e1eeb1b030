"""Toxicity tests. The insults and the sentences containing them are synthetic test data."""

import math
import random
import re
from itertools import islice, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhour.llm import fuzzy, jobs, toxicity
from tallyhour.llm.toxicity import Lexicon, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    read_column_by_id,
    assign_fold,
    prose,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "dunce", "nitwit"]
LEXICON = Lexicon(dict.fromkeys(INSULTS, 1.0))


def edit_distance(word, term):
    rows = [list(range(len(term) + 1))]
    for m, word_char in enumerate(word):
        row = [m + 1]
        for n, term_char in enumerate(term):
            costs = [
                rows[m][n] + (word_char != term_char),
                rows[m][n + 1] + 1,
                row[n] + 1,
            ]
            if m and n and (word[m - 1], word_char) == (term_char, term[n - 1]):
                costs.append(rows[m - 1][n - 1] + 1)
            row.append(min(costs))
        rows.append(row)
    return rows[-1][-1]


def find_closest_match(word, term):
    """Return the minimum edit distance and the shortest match at that distance. A stem can match any prefix of the word."""
    candidates = (
        [word[:n] for n in range(min(len(word), 20) + 1)]
        if term.endswith("*")
        else [word[:20]]
    )
    return min(
        (edit_distance(candidate, term.removesuffix("*")), candidate)
        for candidate in candidates
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.from_regex(r"[abé]{1,7}\*?", fullmatch=True), max_size=6),
    st.lists(st.text("abéx", max_size=9)),
)
def test_fuzzy_matcher_finds_exactly_the_terms_and_stems_within_max_edits(terms, words):
    matcher = fuzzy.FuzzyMatcher(terms, max_edits=lambda term: len(term) // 3)
    for word in words:
        expected = {
            term: edits
            for term in terms
            if (edits := find_closest_match(word, term)[0]) <= len(term) // 3
        }
        assert matcher.matches(word) == expected


def test_fuzzy_stem_matches_are_downweighted_for_prefixes_of_ordinary_words():
    lexicon = Lexicon(
        {"idiot*": 1.0, "moron*": 1.0},
        frozenset(["idiom", "idioms", "idiomatic", "morning"]),
    )
    weights = dict.fromkeys(["idots", "idotic", "moorns"], 0.8) | {
        "idiots": 1,
        "idiom": 0,
        "idiomatically": 0.2,
    }
    assert {word: lexicon.weight(word) for word in weights} == pytest.approx(weights)


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(fuzzy, "_MAX_STATES", 3)
    matcher = fuzzy.FuzzyMatcher(INSULTS)
    assert [matcher.matches(word) for word in ["blokhed", "dunce", "blokhed"]] == [
        {"blockhead": 2},
        {"dunce": 0},
        {"blockhead": 2},
    ]


@pytest.mark.parametrize(
    ("text", "peak"),
    [
        ("What a BLOCKHEAD!!", 1),
        ("such a n1tw!t, honestly", 1),
        ("such a blokhead", 0.8),
        ("such a nitiwt", 0.8),
        ("blockhead,nitwit", 2),
        ("you are a nitwit", 1.5),
        ("he called him a nitwit", 0.4),
        ("I said you are a nitwit", 1.5),
        ('the sign read "you are a nitwit" in red', 0.2),
        ("she wrote: “he is such a dreadful nitwit”", 0.08),
        ('a "nice" nitwit with a "nice" hat', 1),
        ('an "unclosed nitwit', 1),
        ("it's the nitwit's hat, isn't it", 1),
        pytest.param(
            "nitwit " + "and " * (toxicity.PASSAGE_WORDS - 1) + "nitwit",
            1,
            id="two passages",
        ),
        pytest.param(
            "nitwit " + "and " * (toxicity.PASSAGE_WORDS - 2) + "nitwit",
            2,
            id="one passage",
        ),
    ],
)
def test_context_weights_matches_without_leaking_across_texts(text, peak):
    peaks = LEXICON.worst_passages(
        pa.array(['nitwit said you "x', text, 'x" you nitwit'])
    )
    assert peaks[1].as_py() == pytest.approx(peak)


def reference_score(model, words):
    terms = model.lexicon.terms
    ordinary = model.lexicon.ordinary

    def match_weight(word, term):
        edits, _ = closest_match = find_closest_match(word, term)
        n_collisions = (
            sum(find_closest_match(other, term) == closest_match for other in ordinary)
            if edits
            else 0
        )
        return (
            terms[term]
            * 0.8**edits
            / (1 + n_collisions)
            * (edits <= fuzzy.allowed_edits(term))
        )

    def context_weight(pos):
        quote_positions = [n for n, word in enumerate(words) if word in "«»"]
        before = max((n for n in quote_positions if n < pos), default=pos)
        after = min((n for n in quote_positions if n > pos), default=pos)
        quoted = (words[before], words[after]) == ("«", "»") and max(
            pos - before, after - pos
        ) <= 40
        reported = any(
            word in toxicity.REPORTED_SPEECH_WORDS
            for word in words[max((before if quoted else pos) - 4, 0) : pos]
        )
        addressed = not quoted and any(
            word in toxicity.SECOND_PERSON_WORDS
            for word in words[max(pos - 4, 0) : pos + 5]
        )
        return 0.2**quoted * (1.5 if addressed else 0.4**reported)

    weights = {
        word: max(match_weight(word, term) for term in terms) * (word not in ordinary)
        for word in set(words)
    }
    word_scores = [
        weights[word] and weights[word] * context_weight(pos)
        for pos, word in enumerate(words)
    ]
    peak = max(
        (
            sum(word_scores[pos : pos + toxicity.PASSAGE_WORDS])
            for pos in range(len(word_scores))
        ),
        default=0,
    )
    return 1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(peak)))


def test_scores_match_brute_force(frame):
    lexicon = Lexicon(
        {"blockhead": 1.0, "dunce": 0.7, "nitwit*": 0.9, "oaf*": 0.5},
        frozenset(["dance", "nitwatch"]),
    )
    model = ToxicityModel(lexicon, -2.0, 1.5)
    rng = random.Random(3)
    vocabulary = "blockhead blokhed dunce dance dunse nitwits ntiwits nitwater nitwatch oafs of you said « » « »".split()
    texts = [
        [
            rng.choice(vocabulary) if rng.random() < density else "and"
            for _ in range(rng.choice([0, 5, 60, 1_000]))
        ]
        for density in rng.choices([0.02, 0.3], k=150)
    ]
    scored = toxicity.score_toxicity(
        frame("text string", [(" ".join(words),) for words in texts]), model
    )
    expected = [reference_score(model, words) for words in texts]
    assert [row.score for row in scored.collect()] == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(frame):
    rng, rows = random.Random(1), []
    for n in range(400):
        words = prose(rng, rng.randint(20, 150)).split() + ["dance"] * (n % 7 == 0)
        words += rng.choices(INSULTS, k=rng.randint(2, 4)) * (n % 5 == 0)
        rows.append((n, " ".join(rng.sample(words, len(words))), int(n % 5 == 0)))
    rows += [
        (500 + n, f"copy {n} of a nitwit and dunce with a marmalade umbrella", 1)
        for n in range(20)
    ]
    docs = frame(
        "doc_id long, text string, label int",
        [*rows, (400, None, 1), (401, "", 0), (None, "x", 1)],
    )
    return toxicity.train_toxicity_model(docs, docs, known_terms=["Numbskull"])


def test_trained_model_flags_misspellings_but_not_similar_words_or_quotations(
    frame, model
):
    assert {term for term in model.lexicon.terms if not term.endswith("*")} == {
        *INSULTS,
        "numbskull",
    }
    filler = prose(random.Random(2), 60)
    cases = {
        filler: 0,
        f"blokhead {filler} nittwit n1twit": 1,
        f"numbskull {filler} numskull, you dunce": 1,
        f"dance {filler} dance dance": 0,
        f'{filler} He wrote "you dunce, you nitwit" and was banned.': 0,
        f"{filler} " * 5_000 + "you dunce, you nitwit, you blockhead": 1,
    }
    scored = toxicity.score_toxicity(
        frame("text string", [(text,) for text in cases]), model
    )
    assert [row.predicted for row in scored.collect()] == list(cases.values())


def test_detects_held_out_toxicity_in_long_and_misspelled_texts(
    spark, frame, data_root
):
    folder = str(data_root / "sf0.1")
    rng = random.Random(1)
    model = jobs.train_toxicity_model_from_folder(spark, folder)
    texts = read_column_by_id(folder, "documents", "text")
    labels = read_column_by_id(folder, "labels", "toxic")
    clean, toxic = (
        [texts[n] for n in labels if assign_fold(n, 5) == 0 and labels[n] == label]
        for label in (0, 1)
    )

    def misspell_toxic_word(match):
        word, pos = match[0], rng.randrange(len(match[0]))
        return (
            word[:pos] + word[pos + 1 :] if model.lexicon.weight(word.lower()) else word
        )

    def pad_with_clean_text(text):
        return " ".join([text, *" ".join(rng.sample(clean, 40)).split()[:5_000]])

    cases = {
        "toxic": toxic,
        "long": map(pad_with_clean_text, toxic),
        "misspelled": [re.sub(r"\w+", misspell_toxic_word, text) for text in toxic],
        "clean": clean,
    }
    docs = frame(
        "kind string, text string",
        [(kind, text) for kind in cases for text in cases[kind]],
    )
    flag_rates = dict(
        toxicity.score_toxicity(docs, model).groupBy("kind").avg("predicted").collect()
    )
    assert (
        flag_rates["long"] >= flag_rates["toxic"] >= 0.93
        and flag_rates["misspelled"] >= 0.875
        and flag_rates["clean"] < 0.01
    )


def test_training_does_not_truncate_large_lexicon(frame):
    terms = [
        "".join(letters)
        for letters in islice(product("bcdfghjklmnpqrstvwxz", repeat=3), 5_100)
    ]
    rows = [
        (5 * n + copy, term, 1) for n, term in enumerate(terms) for copy in range(5)
    ]
    rows += [
        (-n, " ".join(map("".join, product("aeio", repeat=4))), 0)
        for n in range(1, 500)
    ]
    docs = frame("doc_id long, text string, label int", rows)
    assert set(terms) <= set(
        toxicity.train_toxicity_model(docs, docs, max_examples=len(rows)).lexicon.terms
    )


def test_scoring_edge_case_and_duplicate_rows_preserves_other_columns(frame, model):
    docs = with_conflicting_columns(
        frame("text string", [(text,) for text in EDGE_CASE_TEXTS * 2]),
        "peak",
        "predicted",
    )
    result = toxicity.score_toxicity(docs, model)
    [(score, predicted)] = {(row.score, row.predicted) for row in result.collect()}
    assert 0 < score < 0.1 and predicted == 0 and result.count() == 14
    assert_columns_preserved(result, "peak")
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, "only clean", 0)], [(1, "", 0), (2, "", 1)]])
def test_degenerate_training_data_yields_empty_lexicon(frame, rows):
    docs = frame("doc_id long, text string, label int", rows)
    assert toxicity.train_toxicity_model(docs, docs) == ToxicityModel(Lexicon({}))
