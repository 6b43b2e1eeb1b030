"""Segment an HTML page into the text blocks at the leaves of its block structure.

Any element can be *marked* as likely boilerplate based on its tag or class names. A mark is only a signal, since
``category-social`` may be an article, and ``page_features`` describes its context. The text of a marked inline
element is an *inset*: a separate block that can be dropped from the middle of its line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: tags that start a new block, void tags, and tags whose content is not page text.
_BLOCK_TAGS = set(
    """address article aside blockquote body br button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "iframe noscript script select style svg template textarea title".split()
)

# Maps a start tag to the open elements it implicitly closes. Any other block tag closes an open paragraph.
_CELL_TAGS = {"p", "td", "th"}
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "br": set(),
    "button": set(),
}
_IMPLICITLY_CLOSED_TAGS |= {
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

# Tags and name tokens that sites commonly use for boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = """ad advert advertisement advertising sponsor sponsored promo promotion banner
    cookie consent gdpr notice disclaimer alert popup modal newsletter subscribe subscription signup login search
    share sharing social comment reply replies discussion respond response feedback
    sidebar aside widget related recommended popular teaser complementary
    nav navigation menu breadcrumb crumb pagination pager masthead foot footer colophon contentinfo copyright""".split()
# Name tokens that describe position or layout, and tokens that indicate or describe article content.
LAYOUT_WORDS = "area bar block bottom box container inline left list main right side site slot top unit wrap".split()
_ARTICLE_WORDS = set(
    "article body content entry page post story text has no with".split()
)

_NAME_PART_PATTERN = re.compile(r"[A-Za-z][a-z]+|[A-Z]{2,}")
_BOILERPLATE_PART_PATTERN = re.compile(
    "({0})?({1})s?({0})?".format("|".join(LAYOUT_WORDS), "|".join(BOILERPLATE_WORDS))
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(4096)
def _parse_element_names(called: str) -> tuple[tuple[str, ...], str | None]:
    """Return the tokens of an element's space-separated names, and a mark if a whole token is a boilerplate word.

    The mark is ``plain`` if some name has a boilerplate token and otherwise only layout tokens. If no name does,
    it is ``contrary`` when an article token is present and ``mixed`` when none is. Results are cached because a
    site reuses the same few names across its pages.
    """
    tokenized_names = [
        [token.lower() for token in _NAME_PART_PATTERN.findall(name)]
        for name in called.split()
    ]
    tokens = tuple(dict.fromkeys(token for name in tokenized_names for token in name))
    if not (
        boilerplate_tokens := set(filter(_BOILERPLATE_PART_PATTERN.fullmatch, tokens))
    ):
        return tokens, None
    if any(
        boilerplate_tokens.intersection(name)
        and boilerplate_tokens.union(LAYOUT_WORDS).issuperset(name)
        for name in tokenized_names
    ):
        return tokens, "plain"
    return tokens, "mixed" if _ARTICLE_WORDS.isdisjoint(tokens) else "contrary"


class Element:
    """An HTML element spanning blocks ``first`` to ``end`` and lines ``first_line`` to ``end_line`` (end-exclusive).

    ``within`` holds the tracked tags of the element and its ancestors. ``block``, ``marked`` and ``named`` point to
    the nearest of those elements that is block-level, has a ``mark``, or has ``names``, respectively.
    """

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        page: Page,
    ):
        self.tag, self.parent, self.look = (
            tag,
            parent or self,
            (tag, attributes.get("class")),
        )
        self.first = self.end = len(page.blocks)
        self.first_line = self.end_line = len(page.lines)
        self.names, self.mark = (), None
        if parent is None:
            self.depth = 0
            self.within = frozenset()
            self.unseen = False
            self.block = self
            self.marked = None
            self.named = None
            return

        self.depth = parent.depth + 1
        self.within = parent.within
        self.unseen = parent.unseen or tag in _NON_TEXT_TAGS
        # Page-level names and initial visibility carry no signal about individual elements.
        if tag not in ("html", "body"):
            if tag not in self.within and (
                tag in _BLOCK_TAGS or tag in ("a", "code", "title")
            ):
                self.within |= {tag}
            if attributes:
                self.unseen |= "hidden" in attributes or bool(
                    _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
                )
                if raw_names := " ".join(
                    filter(None, map(attributes.get, ("class", "id", "role")))
                ):
                    self.names, self.mark = _parse_element_names(raw_names)
            if "-" in tag:
                self.mark = self.mark or _parse_element_names(tag)[1]
            self.mark = tag if tag in _BOILERPLATE_TAGS else self.mark
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.marked, self.named = self if self.mark else parent.marked, (
            self if self.names else parent.named
        )

    def holds(self, other: Element) -> bool:
        return (
            self.depth <= other.depth
            and self.first <= other.first
            and other.end <= self.end
        )


class Block(NamedTuple):
    """A text run directly inside the block-level ``element``. ``owner`` is that element, or an inset's marked one."""

    text: str
    link_share: float
    element: Element
    owner: Element
    shares_line: bool

    @property
    def container(self) -> Element:
        """The nearest enclosing element that contains more than one line."""
        element = self.element
        while (
            element.end_line - element.first_line < 2 and element.parent is not element
        ):
            element = element.parent
        return element


class Line(NamedTuple):
    """A line's block indices (``blocks``) and ordered text ``pieces``. Every block after the first is an inset."""

    blocks: range
    pieces: list[tuple[int, str]]

    def text(self, kept_blocks: Container[int]) -> str:
        return " ".join(
            "".join(
                piece for block_idx, piece in self.pieces if block_idx in kept_blocks
            ).split()
        )


class Page(HTMLParser):
    """Parses HTML into ``title``, ``blocks`` and ``lines``, tolerating unclosed and unmatched tags like a browser."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.blocks: list[Block] = []
        self.lines: list[Line] = []
        self.looks: Counter[tuple] = Counter()
        self._current = Element("", {}, None, self)
        self._open: Counter[str] = Counter()
        self._run: list[tuple[Element | None, str, int]] = []
        # Some versions of HTMLParser fail on unknown marked sections ("<![...").
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        while self._leave().tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_hidden_inline = self._current.unseen and not self._current.block.unseen
        if tag in _BLOCK_TAGS and not in_hidden_inline:
            self._end_block()
            while self._current.block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, {"p"}):
                self.handle_endtag(self._current.block.tag)
        if tag not in _VOID_TAGS:
            self._current = Element(tag, dict(attrs), self._current, self)
            self._open[tag] += 1
            self.looks[self._current.parent, self._current.look] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open[tag]:
            self._end_block()
        while self._open[tag] and self._leave().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.unseen:
            inset = (
                element.marked
                if element.marked and element.marked.depth > element.block.depth
                else None
            )
            self._run.append(
                (inset, data, len(data.strip()) if "a" in element.within else 0)
            )
        elif "title" in element.within and not self.title:
            self.title = " ".join(data.split())

    def _leave(self) -> Element:
        element = self._current
        if element.tag in _BLOCK_TAGS and not element.unseen:
            self._end_block()
        element.end, element.end_line, self._current = (
            len(self.blocks),
            len(self.lines),
            element.parent,
        )
        self._open[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if not self._run:
            return
        run, self._run = self._run, []
        insets, pieces, link_lengths = zip(*run)
        if not any(map(str.strip, pieces)):
            return
        first_idx = len(self.blocks)
        if any(insets):
            indexed_pieces = self._add_with_insets(run)
        else:
            self._add_block(pieces, link_lengths)
            indexed_pieces = [(first_idx, piece) for piece in pieces]
        self.lines.append(Line(range(first_idx, len(self.blocks)), indexed_pieces))

    def _add_block(
        self,
        pieces: Iterable[str],
        link_lengths: Iterable[int],
        inset: Element | None = None,
        shares_line: bool = False,
    ) -> None:
        text = " ".join("".join(pieces).split())
        element = self._current.block
        self.blocks.append(
            Block(
                text,
                min(sum(link_lengths) / len(text), 1),
                element,
                inset or element,
                shares_line,
            )
        )

    def _add_with_insets(
        self, run: list[tuple[Element | None, str, int]]
    ) -> list[tuple[int, str]]:
        """Add one block for the line's own text and one per inset, and return each piece with its block index."""
        pieces_by_inset = {inset: [] for inset, data, _ in run if data.strip()}
        first_idx = len(self.blocks)
        block_indices = {
            inset: i
            for i, inset in enumerate(
                sorted(pieces_by_inset, key=bool), start=first_idx
            )
        }
        for inset, *piece in run:
            # A whitespace-only inset gets no block of its own and is merged into the line's first block.
            pieces_by_inset[
                inset if inset in block_indices else next(iter(block_indices))
            ].append(piece)
        for inset in block_indices:
            self._add_block(
                *zip(*pieces_by_inset[inset]),
                inset,
                bool(inset) and None in block_indices,
            )
        return [(block_indices.get(inset, first_idx), data) for inset, data, _ in run]
