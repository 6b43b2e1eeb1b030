import random
from itertools import product

import numpy as np
import pytest

from tallyhour.llm import crf, extraction
from tallyhour.llm.html_blocks import Page
from tallyhour.llm.page_features import extract_block_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    chains = crf.ChainBatch(np.array([4, 0, 1, 6]), rng.integers(0, 2, 11))
    scores = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 2, (2, 2, 2))
    transition_positions = [i for i in range(11) if i not in (0, 4, 5)]
    labellings = np.array(list(product([0, 1], repeat=11)))
    transition_counts = np.zeros((len(labellings), 2, 2, 2))
    for i in transition_positions:
        transition_counts[
            np.arange(len(labellings)),
            chains.kinds[i],
            labellings[:, i - 1],
            labellings[:, i],
        ] += 1
    weights = np.exp(
        labellings @ scores + (transition_counts * transitions).sum(axis=(1, 2, 3))
    )

    marginals, transition_expectations = crf.forward_backward(
        scores, transitions, chains
    )
    assert list(crf.viterbi_decode(scores, transitions, chains)) == list(
        labellings[weights.argmax()]
    )
    assert marginals == pytest.approx(np.average(labellings, axis=0, weights=weights))
    assert transition_expectations == pytest.approx(
        np.average(transition_counts, axis=0, weights=weights)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt;\n\t b&#233;&nbsp;<b>c</b>d </p>", ["a &lt; bé cd"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<div>before<p>inside</p>after<br>next</div></div></span>",
            ["before", "inside", "after", "next"],
        ),
        (
            "<p>a<span hidden>b</span>c<div style='display: none'><p>d</div>e",
            ["ac", "e"],
        ),
        ("<p>a<div>b</div>c</p>d", ["a", "b", "c", "d"]),
        ("<p>a <noscript><div>b</div></noscript>c", ["a c"]),
        ("1 < 2 <![odd]><a href='x>y'>z</a><unfinished", ["1 < 2 z"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "references",
        "not text",
        "mixed content",
        "hidden",
        "stray end",
        "hidden block",
        "broken",
        "deep",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    page = Page(html)
    assert [block.text.removesuffix("<unfinished") for block in page.blocks] == blocks
    assert len(list(extract_block_features(page))) == len(blocks)


def test_implicitly_closes_elements_using_browser_rules():
    page = Page(
        "<nav><ul><li><a>one<li>two</ul></nav><article><p><b>three<p>four</article>five"
    )
    assert [sorted(block.element.within) for block in page.blocks] == [
        *[["li", "nav", "ul"]] * 2,
        *[["article", "p"]] * 2,
        [],
    ]


@pytest.mark.parametrize(
    ("names", "mark"),
    [
        *(
            (name, None)
            for name in ["football", "commentary", "shareholder", "naval adder"]
        ),
        *(
            (name, "plain")
            for name in ["ads", "x cookieBar", "mainnav", "left-sidebar"]
        ),
        ("userComments", "mixed"),
        ("post category-social", "contrary"),
    ],
)
def test_boilerplate_markers_match_only_whole_class_name_tokens(names, mark):
    assert Page(f'<div class="{names}">text').blocks[0].element.mark == mark


def test_inline_block_can_be_rendered_in_place_or_omitted():
    page = Page(
        "<p><i class=ad>First</i> one <span class=ad>Buy <b>now</b></span> two</p>"
    )
    assert [block.text for block in page.blocks] == ["one two", "First", "Buy now"]
    assert [page.lines[0].text(block_indices) for block_indices in ({0}, {0, 2})] == [
        "one two",
        "one Buy now two",
    ]


def generate_page(rng):
    lines = [prose(rng, rng.choice([1, 8, 50])) for _ in range(rng.randint(2, 8))]
    tag, attrs = rng.choice([("article", ""), ("div", ' class="story"'), ("main", "")])
    parts = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}</p>" for line in lines[1:])]
    parts.insert(
        rng.randint(1, len(parts)), f'<div class="ad"><p>{prose(rng, 20)}</p></div>'
    )
    comments = "".join(
        f'<div class="comment"><p>{prose(rng, 60)}</p></div>'
        for _ in range(rng.randint(0, 5))
    )
    menu = "".join(f'<li><a href="/">{prose(rng, 1)}</a>' for _ in range(4))
    html = f"<ul>{menu}</ul><aside>{lines[1]}</aside><{tag}{attrs}>{''.join(parts)}</{tag}>{comments}<footer>© x"
    return html, "\n".join(lines)


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(2)
    pages = [generate_page(rng) for _ in range(120)] + [
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    return extraction.train_extractor(
        frame("html string, main_text string", pages), max_pages=100
    )


def test_extracts_unseen_pages(frame, model):
    rng = random.Random(3)
    pages_df = frame(
        "html string, main_text string", [generate_page(rng) for _ in range(100)]
    )
    rows = extraction.extract_main_text(pages_df, model).collect()
    assert sum(row.text == row.main_text for row in rows) >= 97


def test_extracts_long_article_in_full_and_counts_code_points(frame, model):
    lines = [f"Paragraph {n} of a long story \U0001f600." for n in range(20_000)]
    html = "<article><h1>Title</h1><p>" + "<p>".join(lines)
    row = extraction.extract_main_text(frame("html string", [(html,)]), model).first()
    assert row.text.split("\n") == ["Title", *lines] and row.n_chars == len(row.text)


def test_handles_edge_cases_and_duplicate_rows_and_preserves_columns(frame, model):
    pages_df = with_conflicting_columns(
        frame("html string", [(html,) for html in EDGE_CASE_TEXTS * 2]),
        "text",
        "n_chars",
    )
    result_df = extraction.extract_main_text(pages_df, model)
    rows = result_df.collect()
    assert (
        rows[:7] == rows[7:]
        and [(row.text, row.n_chars) for row in rows[:3]] == [("", 0)] * 3
    )
    assert_columns_preserved(result_df)
    assert extraction.extract_main_text(pages_df.limit(0), model).count() == 0


@pytest.mark.parametrize("pages", [[], [("<p>beyond the bound", "beyond the bound")]])
def test_model_without_training_data_returns_empty_text(frame, pages):
    untrained_model = extraction.train_extractor(
        frame("html string, main_text string", pages), max_bytes=10
    )
    assert (
        extraction.extract_main_text(
            frame("html string", [("<p>a<p>b",)]), untrained_model
        )
        .first()
        .text
        == ""
    )
