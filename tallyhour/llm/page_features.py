"""Extracts features for each block of a page from its text, its ancestors and its position relative to the story.

The *story* is the smallest element that contains both the headline and some prose. An ancestor's mark or name is
never used as a feature on its own, only in combination with that ancestor's distance, its relation to the story
and its share of the prose. This lets ``sidebar`` penalize a box next to the story without penalizing a wrapper
around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice

from tallyhour.llm.html_blocks import Block, Element, Page

# Wording that is typical of notices, adverts, forms and comment threads.
_BOILERPLATE_TEXT_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|newsletter|subscribe|sign (in|up)|log ?in|advert|sponsor"
    r"|share (on|this)|read more|related|comments?\b|reply|posted|wrote:|says:"
)

# Number of nearest marked ancestors, and of nearest named ancestors, used for a block's features.
_MAX_ANCESTORS = 4
_MIN_PROSE_LENGTH = 60


def _iter_ancestors(element: Element, link_attr: str) -> Iterator[Element]:
    while element := getattr(element, link_attr):
        yield element
        element = element.parent


class _PageLayout:
    """Locates a page's headline, its story and the container with the most prose (the *bulk*)."""

    def __init__(self, page: Page):
        self._page = page
        self._containers = [block.container for block in page.blocks]
        prose_lengths = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._prose_before = [0, *accumulate(prose_lengths)]
        self._text_before = [0, *accumulate(len(block.text) for block in page.blocks)]
        prose_by_container: Counter[Element] = Counter()
        for container, length in zip(self._containers, prose_lengths):
            prose_by_container[container] += length
        self._bulk = max(prose_by_container, key=prose_by_container.get, default=None)
        self._headline = self._find_headline()
        self._story = None if self._headline is None else self._find_story()
        # Siblings share their ancestors and their container, so cache those features.
        self._by_ancestry: dict[tuple, tuple[str, ...]] = {}
        self._by_container = {
            container: self._of_container(container) for container in prose_by_container
        }

    def _find_headline(self) -> int | None:
        """Return the index of the most likely headline block: an ``h1``, or an ``h2`` that appears in the title."""
        blocks = self._page.blocks
        title = self._page.title

        def score_heading(index: int) -> tuple:
            text, link_share, element, *_ = blocks[index]
            return (
                link_share < 1,
                len(text) * (text in title),
                "article" in element.within,
                len(text),
            )

        heading_indices = (
            index
            for index, block in enumerate(blocks)
            if block.element.tag == "h1"
            or (block.element.tag == "h2" and block.text in title)
        )
        return max(heading_indices, key=score_heading, default=None)

    def _find_story(self) -> Element:
        story = self._page.blocks[self._headline].element
        # Walk up past wrappers that contain only the heading and byline.
        while story.parent is not story and story.tag != "article":
            prose_after_headline = (
                self._prose_before[story.end] - self._prose_before[self._headline + 1]
            )
            if story.tag != "header" and prose_after_headline > _MIN_PROSE_LENGTH:
                break
            story = story.parent
        return story

    def _prose_in(self, element: Element) -> float:
        return self._prose_before[element.end] - self._prose_before[element.first]

    def _relation(self, ancestor: Element) -> str:
        if self._story is None:
            return "bulk" if ancestor.holds(self._bulk) else "apart"
        if ancestor.holds(self._story):
            return "around"
        if ancestor.first <= self._headline < ancestor.end:
            return "heading"
        if not self._story.holds(ancestor):
            return "apart"
        return "leading" if ancestor.first == self._headline + 1 else "inside"

    def _of_container(self, container: Element) -> list[str]:
        prose_length = self._prose_in(container)
        text_length = (
            self._text_before[container.end] - self._text_before[container.first]
        )
        return [
            f"directly_in:{container is self._story}:{container is self._bulk}",
            f"container_share:{round(5 * prose_length / max(self._prose_before[-1], 1))}",
            f"container_prose:{round(4 * prose_length / text_length)}",
            f"container_repeats:{min(self._page.looks[container.parent, container.look], 3)}",
        ]

    def _of_ancestors(self, block: Block) -> tuple[str, ...]:
        owner = block.owner
        cache_key = (
            owner.within,
            owner.marked,
            owner.named,
            owner.depth,
            block.shares_line,
        )
        if cache_key not in self._by_ancestry:
            self._by_ancestry[cache_key] = tuple(
                dict.fromkeys(self._describe_ancestors(block))
            )
        return self._by_ancestry[cache_key]

    def _describe_ancestors(self, block: Block) -> Iterator[str]:
        yield from (
            f"in:{tag}"
            for tag in sorted(block.owner.within)
            if tag not in ("form", "header")
        )
        for ancestor in islice(_iter_ancestors(block.owner, "marked"), _MAX_ANCESTORS):
            relation = self._relation(ancestor)
            if ancestor is block.owner and block.shares_line:
                relation = "in_code" if {"code", "pre"} & ancestor.within else "in_line"
            total_prose = (
                self._prose_in(self._story)
                if relation in ("leading", "inside")
                else self._prose_before[-1]
            )
            share_bucket = round(4 * self._prose_in(ancestor) / max(total_prose, 1))
            yield f"mark:{relation}"
            yield f"mark:{relation}:{ancestor.mark}"
            yield f"mark:{relation}:{ancestor.mark}:share:{share_bucket}"
            yield f"mark:{relation}:distance:{min(block.owner.depth - ancestor.depth, 4)}"
            yield f"mark:{relation}:on_article:{ancestor.tag in ('article', 'main')}"
        for rank, ancestor in enumerate(
            islice(_iter_ancestors(block.owner, "named"), _MAX_ANCESTORS)
        ):
            if not ancestor.mark and self._relation(ancestor) != "around":
                yield from (f"name:{min(rank, 1)}:{name}" for name in ancestor.names)

    def features(self, index: int) -> list[str]:
        block = self._page.blocks[index]
        container = self._containers[index]
        story = self._story
        bulk = self._bulk
        element = block.element
        text = block.text
        headline = self._headline
        length_bucket = min(text.count(" ") + 1, 128).bit_length()
        link_bucket = round(4 * block.link_share)
        side = (
            "none"
            if headline is None
            else (
                "before" if index < headline else "at" if index == headline else "after"
            )
        )
        position = f"{side}:{story is not None and story.first <= index < story.end}:{bulk.first <= index < bulk.end}"
        return [
            *self._of_ancestors(block),
            f"tag:{element.tag}",
            f"tags:{container.tag}:{element.tag}",
            f"words:{length_bucket}",
            f"links:{link_bucket}",
            f"links:{link_bucket}:{element.tag}:{container is story or container is bulk}",
            f"ending:{'word' if text[-1].isalpha() else 'stop' if text[-1] in '.!?' else 'other'}",
            f"stock:{length_bucket <= 5 and bool(_BOILERPLATE_TEXT_PATTERN.search(text.lower()))}",
            f"place:{position}",
            f"place:{position}:{element.tag}",
            *self._by_container[container],
        ]


def extract_block_features(page: Page) -> Iterator[list[str]]:
    """Return an iterator over each block's features, in document order."""
    return map(_PageLayout(page).features, range(len(page.blocks)))
