"""Tests for the built-in extractor on pages that differ from its training data."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyhour.llm import extraction
from tallyhour.llm.page_maker import SyntheticPageGenerator
from tests.support.tables import read_rows

# Handwritten synthetic pages, in layouts that SyntheticPageGenerator does not produce in this form.
ARTICLE_BLOCKS = [
    "The river rose overnight",
    "Water reached the old bridge before dawn, and the market was moved uphill.",
]
ARTICLE_BLOCKS += [
    "Nobody was hurt.",
    "What comes next",
    "The council meets on Friday to talk about a higher wall, again.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(
    *ARTICLE_BLOCKS
)
COMMENT_TEXT = (
    "I have lived here for forty years and never seen anything like it, although my neighbour has. "
    * 3
)
NAV_HTML = "<a href='/'>Home</a> <a href='/n'>News</a> <a href='/s'>Sport</a>"
LAYOUTS = [
    f"""<header><h1>Daily Post</h1><nav>{NAV_HTML}</nav></header><main><article>{ARTICLE_HTML}</article><section id=comments>
    <article><p>{COMMENT_TEXT}</article><article><p>{COMMENT_TEXT}</article></section></main><aside><p>{COMMENT_TEXT}</aside>""",
    f"""<div class=cookieBar>This site uses cookies.</div><div id=topMenu>{NAV_HTML}</div><div class='entry clearfix'>
    {ARTICLE_HTML}<div class=ad-inline>Buy boots today.</div></div><div class=userComments><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>""",
    f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<td><a href=/x>Older floods</a></table><center>&copy; Daily Post</center>",
    f"<div class=x1>{NAV_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div><div class=x4><p>About us.</div></div>",
    f"<form id=page><div class=nav>{NAV_HTML}</div><article>{ARTICLE_HTML}</article><footer><p>{COMMENT_TEXT}</footer></form>",
]
MISLEADING_LAYOUTS = [
    f"<div class='sidebar-right'><nav>{NAV_HTML}</nav><div class=recipe-cookies>{ARTICLE_HTML}</div><aside>{COMMENT_TEXT}</aside></div>",
    f"<div id=modal-root><div class=menu-closed><main class='share-price'>{ARTICLE_HTML}</main><div class=comments>{COMMENT_TEXT}",
    f"<app-nav-shell><section class='opinion comment'>{ARTICLE_HTML}</section><div class=related><p>{COMMENT_TEXT}</div>",
    f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><div class=subscriber-only-text_with_ads>')}</div></article><nav>{NAV_HTML}",
    f"<div class=promotion><article class='section-advertising sponsored'>{ARTICLE_HTML}</article></div><footer>{COMMENT_TEXT}",
]

AD_TEXT = (
    "Boots for every kind of weather are half price at the harbour shop until Sunday."
)
INLINE_BOILERPLATE = [
    f"<form><p>{AD_TEXT}</p></form>",
    f"<aside><p>{AD_TEXT}</p></aside>",
    f'<ins class="advert">{AD_TEXT}</ins>',
    f'<span class="cookie-notice">{AD_TEXT}</span>',
    f'<reader-voices class="comments"><p>{AD_TEXT}</p></reader-voices>',
    f'<reader-voices class="comments">{AD_TEXT}</reader-voices>',
]


@pytest.fixture(scope="module")
def extract(spark):
    model = extraction.train_default_extractor(spark)
    return lambda pages: extraction._extract_texts(pa.array(pages), model).to_pylist()


@pytest.fixture(scope="module")
def pages(data_root):
    return [row["html"] for row in read_rows(data_root / "sf0.1", "pages")]


def expected_article_text(page):
    blocks = re.split(
        r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def count_extraction_errors(extracted_texts, pages):
    return sum(
        text != expected_article_text(page)
        for text, page in zip(extracted_texts, pages, strict=True)
    )


def test_extracts_unseen_synthetic_pages(extract):
    generated = [SyntheticPageGenerator(seed).page() for seed in range(10_000, 10_400)]
    text_pairs = zip(
        extract([page["html"] for page in generated]),
        (page["main_text"] for page in generated),
    )
    line_counts = [[Counter(text.splitlines()) for text in pair] for pair in text_pairs]
    n_correct = sum((actual & expected).total() for actual, expected in line_counts)
    assert all(
        n_correct >= 0.95 * sum(counts.total() for counts in page_counts)
        for page_counts in zip(*line_counts)
    )


@pytest.mark.parametrize(
    "page", LAYOUTS + MISLEADING_LAYOUTS, ids=range(len(LAYOUTS + MISLEADING_LAYOUTS))
)
def test_extracts_handwritten_layouts(extract, page):
    assert extract([page])[0].split("\n") == ARTICLE_BLOCKS


def test_extracts_article_from_every_sample_page(extract, pages):
    assert count_extraction_errors(extract(pages), pages) == 0


@pytest.mark.parametrize(
    ("opening", "closing"),
    [
        ('<article class="football">', "</article>"),
        ('<article class="commentary">', "</article>"),
        ('<article class="post category-social">', "</article>"),
        ('<div class="content-sidebar-wrap"><article>', "</article></div>"),
    ],
)
def test_ignores_misleading_class_names_on_article_or_wrapper(
    extract, pages, opening, closing
):
    modified_pages = [
        page.replace("<article>", opening).replace("</article>", closing)
        for page in pages[:500]
    ]
    assert count_extraction_errors(extract(modified_pages), pages[:500]) == 0


@pytest.mark.parametrize(
    "clutter", INLINE_BOILERPLATE, ids=range(len(INLINE_BOILERPLATE))
)
def test_removes_boilerplate_between_paragraphs(extract, pages, clutter):
    noisy_pages = [
        page.replace("</p><p>", f"</p>{clutter}<p>", 1) for page in pages[:500]
    ]
    assert count_extraction_errors(extract(noisy_pages), pages[:500]) == 0


def test_removes_ad_inside_paragraph(extract, pages):
    noisy_pages = [
        page.replace("</p><p>", f'</p><p><span class="ad">{AD_TEXT}</span> ', 1)
        for page in pages[:500]
    ]
    assert count_extraction_errors(extract(noisy_pages), pages[:500]) == 0


@pytest.mark.parametrize(
    "markup",
    [
        "<p><a href=/x>{} {}</a></p>",
        "<pre><code>{} <span class='token comment'>{}</span></code></pre>",
    ],
)
def test_preserves_link_only_paragraphs_and_code_comments(extract, markup):
    body = ARTICLE_HTML.replace(
        "<p>Nobody was hurt.</p>", markup.format("Nobody", "was hurt.")
    )
    assert (
        extract([f"<nav>{NAV_HTML}</nav><article>{body}</article>"])[0].split("\n")
        == ARTICLE_BLOCKS
    )
