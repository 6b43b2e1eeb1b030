"""Generates synthetic labelled web pages for training the built-in content extractor.

The pages vary as real sites do: semantic tags, descriptive class names or no hints at all, the order and nesting
of sections, and articles that are shorter than their comments. Some have misleading class names, and some have
boilerplate in the middle of the article or of a sentence. All text is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhour.llm.html_blocks import BOILERPLATE_WORDS, LAYOUT_WORDS

# Maps each page section to the semantic tags and the class or id names that sites commonly use for it.
PAGE_SECTIONS = {
    "header": (
        "header",
        "header site-header masthead top topbar banner branding page-header head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-nav breadcrumb breadcrumbs crumbs links pagination pager",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related popular recommended teaser complementary more",
    ),
    "advert": (
        "aside div div",
        "ad ads advert advertisement ad-slot adbox sponsor sponsored promo banner",
    ),
    "notice": (
        "dialog div div",
        "cookie cookies cookie-banner consent notice alert popup modal gdpr disclaimer",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "share": ("div", "share social share-bar tags tools"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread reader-comments feedback",
    ),
    "comment": (
        "article div li",
        "comment reply comment-body comment-content response",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
    "article": (
        "article article main",
        "article post content entry story main main-content post-content text",
    ),
    "body": (
        "div section",
        "article-body entry-content post-body body text story-body prose",
    ),
    "wrapper": (
        "div",
        "page wrapper container layout row wrap site grid with-sidebar col",
    ),
}
# Class name templates that put a boilerplate keyword on an article, or on an element around or inside one.
MISLEADING_NAMES = [
    "has-{word}",
    "no-{word}",
    "post tag-{word}",
    "entry topic-{word}",
    "layout-{word}-{place}",
    "{place}-and-{word}",
    "page-{word}-{place}",
    "{word}-enabled",
    "story {word}-free",
]
INLINE_TAGS = "span span span ins small a label em x-slot site-part".split()
NOTICES = [
    "We use cookies to improve your visit.",
    "Read our privacy policy.",
    "Subscribe to our newsletter.",
    "Sign in to continue.",
]
SYLLABLES = "ka lo mi ner tas vu ol ri pen da su gé fo ät bri".split()


class SyntheticPageGenerator:
    """Generates one synthetic page from a seed.

    ``hints`` is the probability that a section's markup identifies its role, and ``semantic`` is the probability
    that such a section uses a semantic tag.
    """

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.hints = self.draw.choice([1, 1, 1, 0.8, 0.5, 0])
        self.semantic = self.draw.choice([1, 0.6, 0])
        self.clutter = self.draw.choice([0.25, 0.5, 0.8])
        self.paragraph_tag = self.draw.choice(["p"] * 8 + ["div", "br"])
        self.misleading = self.draw.choice([0, 0, 0.5])
        self.lines: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.draw.choices(
            [1, 2, 3], k=self.draw.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.draw.choices(SYLLABLES, k=n)) for n in lengths
        ).capitalize()

    def prose(self, max_words: int = 140) -> str:
        ending = (
            "."
            if self.chance(0.7)
            else self.draw.choice(["", "", "", ",", ":", ")", " 42", "?"])
        )
        return (
            self.words(1, min(max_words, self.draw.choice([4, 25, 60, 140]))) + ending
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/{self.draw.randrange(99)}">{self.words(1, max_words)}</a>'

    def several(
        self, factory: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def maybe(self, *factories: Callable[[], str]) -> str:
        return "".join(
            factory()
            for factory in self.draw.sample(factories, len(factories))
            if self.chance(self.clutter)
        )

    def misleading_name(self, *extra_templates: str) -> str:
        boilerplate_word = self.draw.choice(BOILERPLATE_WORDS)
        layout_word = self.draw.choice(LAYOUT_WORDS)
        return self.draw.choice([*MISLEADING_NAMES, *extra_templates]).format(
            word=boilerplate_word, place=layout_word
        )

    def part(self, section: str, inner_html: str, hints: float | None = None) -> str:
        tag, name = (
            self.draw.choice(options.split()) for options in PAGE_SECTIONS[section]
        )
        if section in ("article", "body", "wrapper"):
            if self.chance(self.misleading):
                extra_templates = (
                    [] if section == "body" else ["{word}-{place}", f"{name} {{word}}"]
                )
                return f'<{tag} class="{self.misleading_name(*extra_templates)}">{inner_html}</{tag}>'
        elif self.chance(0.2):
            name = self.draw.choice(
                ["post-{}", "article-{}", "user-{}", "{}-content", "{}-section"]
            ).format(name)
        if not self.chance(self.hints if hints is None else hints):
            opaque_class = (
                f' class="c{self.draw.randrange(9)}"' if self.chance(0.7) else ""
            )
            return f"<div{opaque_class}>{inner_html}</div>"
        tag = tag if self.chance(self.semantic) else "div"
        has_name = tag in ("div", "section", "li") or self.chance(0.3)
        attribute = (
            f' {self.draw.choice(["class", "class", "id"])}="{name}"'
            if has_name
            else ""
        )
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def inset(self, inner_html: str) -> str:
        """Wrap ``inner_html`` in an inline element with a boilerplate class name."""
        tag = self.draw.choice(INLINE_TAGS)
        word = self.draw.choice(BOILERPLATE_WORDS)
        name = self.draw.choice(
            [word, word, f"{word}-{self.draw.choice(LAYOUT_WORDS + BOILERPLATE_WORDS)}"]
        )
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def interruption(self) -> str:
        """Generate boilerplate that differs from article text only by its enclosing element."""
        paragraphs = self.several(
            lambda: f"<p>{self.prose()}</p>", 1, self.draw.choice([1, 3])
        )
        tag = self.draw.choice(["aside", "form", "nav", "footer", "dialog"])
        return self.draw.choice(
            [
                f"<{tag}>{paragraphs}</{tag}>",
                self.inset(paragraphs),
                self.inset(self.prose(40)),
            ]
        )

    def loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.several(lambda: self.link(max_words) + " | ", 2, 6)
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 1, 7)}</ul>"
        )

    def menu(self) -> str:
        return self.part(
            "menu",
            (self.loose(self.prose(12)) if self.chance(0.15) else "") + self.links(),
        )

    def header(self) -> str:
        tag = self.draw.choice(["h1", "h2", "div", "div"])
        site_name = self.link() if self.chance(0.5) else self.words(1, 3)
        return self.part(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self.maybe(self.menu, lambda: self.loose(self.prose(12))),
        )

    def advert(self, hints: float | None = None) -> str:
        return self.part(
            "advert",
            self.loose(self.prose(40)) + (self.link(4) if self.chance(0.3) else ""),
            hints,
        )

    def notice(self, hints: float | None = None) -> str:
        text = self.draw.choice(NOTICES) if self.chance(0.5) else self.prose(40)
        button = self.maybe(lambda: f"<button>{self.words(1, 2)}</button>")
        return self.part("notice", self.loose(text) + button, hints)

    def form(self) -> str:
        fields = f'<label>{self.words(1, 3)}</label><input name="q"><button>{self.words(1, 2)}</button>'
        form = f"<form>{self.maybe(lambda: f'<p>{self.prose(30)}</p>')}{fields}</form>"
        return self.part("form", form) if self.chance(0.4) else form

    def share(self) -> str:
        return self.part("share", self.links())

    def sidebar(self, hints: float | None = None) -> str:
        factories = [
            lambda: self.links(8),
            lambda: f"<p>{self.prose()}</p>",
            lambda: f"<div>{self.link(8)}<p>{self.prose(30)}</p></div>",
        ]
        heading = f"<h3>{self.words(1, 3)}</h3>" if self.chance(0.7) else ""
        return self.part(
            "sidebar", heading + self.several(self.draw.choice(factories), 1, 3), hints
        )

    def comments(self, hints: float | None = None) -> str:
        author_template = self.draw.choice(
            ["<b>{}</b> wrote:", "<div>{}</div>", '<a href="/u">{}</a>', "<h4>{}</h4>"]
        )
        author_template, has_hints = author_template * self.chance(0.6), self.chance(
            self.hints * 0.6
        )
        tag = self.draw.choice(["div", "article", "li", "blockquote"])
        reply_link = self.draw.choice(['<a href="#r">Reply</a>', ""])

        def generate_comment() -> str:
            body = (
                author_template.format(self.words(1, 2))
                + self.several(lambda: f"<p>{self.prose()}</p>", 1, 2)
                + reply_link
            )
            return (
                self.part("comment", body, hints=1)
                if has_hints
                else f"<{tag}>{body}</{tag}>"
            )

        heading = self.draw.choice(
            [
                "<h2>Comments</h2>",
                "<h3>3 comments</h3>",
                f"<h3>{self.words(1, 2)}</h3>",
                "",
            ]
        )
        return self.part(
            "comments",
            heading + self.several(generate_comment, 1, 6) + self.maybe(self.form),
            hints,
        )

    def footer(self, hints: float | None = None) -> str:
        text = self.draw.choice(["&copy; ", "Copyright ", ""]) + self.prose(40)
        return self.part("footer", self.maybe(self.links) + self.loose(text), hints)

    def main(self, tag: str, text: str) -> str:
        """Render an article block and record its text for the ``main_text`` label."""
        self.lines.append(text)
        words = escape(text).split(" ")
        if tag == "p" and self.chance(0.04):
            words = [f'<a href="/">{escape(text)}</a>']
        elif tag == "pre" and len(words) > 1 and self.chance(0.5):
            words[-1] = self.inset(words[-1])
        elif len(words) > 3 and self.chance(0.08 * self.misleading):
            words[1] = f'<span class="{self.misleading_name()}">{words[1]}</span>'
        elif tag != "pre" and self.chance(0.06 * self.clutter):
            words.insert(self.draw.randint(0, len(words)), self.inset(self.prose(20)))
        elif len(words) > 3 and self.chance(0.3):
            inline_tag = self.draw.choice(["a", "a", "b", "em"])
            first = self.draw.randrange(1, len(words) - 1)
            last = min(first + self.draw.choice([1, 1, 3, 12]), len(words) - 1)
            words[first], words[last] = (
                f"<{inline_tag}>{words[first]}",
                f"{words[last]}</{inline_tag}>",
            )
        return (
            " ".join(words) + "<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def paragraph(self) -> str:
        """Generate an article paragraph, occasionally with notice text, since articles can mention cookies too."""
        return self.main(
            self.paragraph_tag,
            self.draw.choice(NOTICES) if self.chance(0.03) else self.prose(),
        )

    def table_row(self) -> str:
        return (
            f"<tr>{self.several(lambda: self.main('td', self.words(1, 4)), 2, 3)}</tr>"
        )

    def passage(self) -> str:
        if self.chance(1 - 0.4 * self.clutter):
            return self.paragraph()
        return self.draw.choice(
            [
                lambda: self.main("h2", self.words(1, 8)) + self.paragraph(),
                lambda: self.main("h3", self.words(1, 8)) + self.paragraph(),
                lambda: f"<section>{self.main('h2', self.words(1, 8))}{self.several(self.paragraph, 1, 4)}</section>",
                lambda: f"<ul>{self.several(lambda: self.main('li', self.prose(30)), 1, 5)}</ul>",
                lambda: f"<ol>{self.several(lambda: self.main('li', self.prose(30)), 2, 5)}</ol>",
                lambda: f"<blockquote>{self.main('p', self.prose())}</blockquote>",
                lambda: self.main(
                    self.draw.choice(["blockquote", "pre"]), self.prose()
                ),
                lambda: f"<p>{self.several(lambda: self.main('br', self.prose()), 2, 3)}</p>",
                lambda: f"<table>{self.several(self.table_row, 1, 3)}</table>",
                lambda: f'<figure><img src="x.png">{self.main("figcaption", self.prose(15))}</figure>',
                lambda: f"<div>{self.several(self.paragraph, 1, 4)}</div>",
                lambda: f"<dl>{self.main('dt', self.words(1, 3))}{self.main('dd', self.prose(30))}</dl>",
                lambda: self.advert(hints=1),
                lambda: self.advert(hints=1),
                lambda: self.notice(hints=1),
                lambda: self.links(8),
                lambda: self.sidebar(hints=1),
                self.form,
                *[self.interruption] * 5,
            ]
        )()

    def article(self, headline: str) -> str:
        heading = (
            self.main("h1" if self.chance(0.9) else "h2", headline)
            if self.chance(0.9)
            else ""
        )
        if heading and self.chance(0.2 * self.semantic * self.hints):
            heading = f"<header>{heading}</header>"
        body = self.paragraph() + self.several(
            self.passage, 0, self.draw.choice([1, 5, 16])
        )
        if self.chance(0.3):
            body = self.part("body", body)
        elif self.chance(0.15):
            tag = self.draw.choice(["div", "section"])
            extra_sections = self.several(
                lambda: f"</{tag}><{tag}>{self.several(self.paragraph, 1, 4)}", 1, 4
            )
            body = f"<{tag}>{body}{extra_sections}</{tag}>"
        boilerplate = (
            self.maybe(self.share, lambda: self.comments(1), lambda: self.footer(1))
            if self.chance(0.3)
            else ""
        )
        omit_wrapper = self.paragraph_tag == "p" and self.chance(0.08)
        return (
            heading + body + boilerplate
            if omit_wrapper
            else self.part("article", heading + body + boilerplate)
        )

    def page(self) -> dict[str, str]:
        headline = self.prose(12)
        title = self.draw.choice(
            [headline, headline, f"{headline} | {self.words(1, 2)}", self.words(1, 4)]
        )
        main_column = self.maybe(self.menu, self.advert) + self.article(headline)
        main_column += self.maybe(self.comments, self.share, self.advert, self.form)
        if self.chance(0.4):
            main_column = (
                f"<main>{main_column}</main>"
                if self.chance(0.5 * self.semantic)
                else self.part("wrapper", main_column)
            )
        columns = [
            main_column,
            self.maybe(self.sidebar),
            self.maybe(self.sidebar) if self.chance(0.3) else "",
        ]
        self.draw.shuffle(columns)
        middle = "".join(columns)
        if self.chance(0.08):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        elif self.chance(0.3):
            middle = self.part("wrapper", middle)
        top = self.maybe(self.notice, self.header, self.advert) + (
            self.menu() if self.chance(0.7) else ""
        )
        body = (
            top
            + middle
            + (self.footer() if self.chance(0.9) else "")
            + self.maybe(self.notice)
        )
        if self.chance(0.3):
            body = (
                self.part("wrapper", body)
                if self.chance(0.9)
                else f"<form>{body}</form>"
            )
        html = f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"
        return {"html": html, "main_text": "\n".join(self.lines)}


def generate_labelled_pages(spark: SparkSession, seeds: range) -> DataFrame:
    """Return a DataFrame of ``html, main_text`` with one synthetic page per seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [
                    SyntheticPageGenerator(seed).page()
                    for seed in batch["id"].to_pylist()
                ]
            )

    return spark.range(seeds.start, seeds.stop, seeds.step).mapInArrow(
        generate_batches, "html string, main_text string"
    )
