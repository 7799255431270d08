"""Article heading extraction from HTML pages.

The end of an unclosed element depends on its enclosing elements. Resolving it needs a stack, so this uses a Python UDF.
"""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.markup import ATTRIBUTES, COMMENT

# HTML elements that never have an end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAGS = re.compile(
    rf"{COMMENT}"
    rf"|<(?P<raw>script|style)(?=[\s/>]){ATTRIBUTES}>(?P<code>(?:[^<]+|<(?!/(?P=raw)[\s/>]))*+)"
    rf"|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+){ATTRIBUTES}(?P<empty>/?)(?P<finished>>?)",
    re.IGNORECASE | re.ASCII,
)


def extract_article_headings(page: Column, heading_tags: Collection[str]) -> Column:
    """Return the inner HTML of the first heading in each ``article`` (null if missing), in document order."""

    @F.arrow_udf("array<string>")
    def find_headings(pages: pa.Array) -> pa.Array:
        headings = [
            None if text is None else _parse_headings(text, heading_tags)
            for text in pages.to_pylist()
        ]
        return pa.array(headings, pa.list_(pa.string()))

    return find_headings(page)


def _parse_headings(page: str, heading_tags: Collection[str]) -> list[str | None]:
    tracker = _HeadingTracker(heading_tags)
    for tag in _TAGS.finditer(page):
        name = (tag["name"] or "").lower()
        if not tag["finished"] or name in _VOID_ELEMENTS:
            continue
        if not tag["closing"]:
            tracker.open(name, tag.end())
        if tag["closing"] or tag["empty"]:
            tracker.close(name, tag.start())
    return [
        heading and _TAGS.sub(_escape_raw_text, page[heading.start : heading.end])
        for heading in tracker.headings
    ]


def _escape_raw_text(tag: re.Match) -> str:
    """Escape ``script`` and ``style`` content so it is not parsed as markup."""
    return html.escape(tag["code"]) if tag["raw"] else tag[0]


@dataclass
class _Element:
    """An HTML element and its content offsets. An element that is never closed extends to the end of the page."""

    name: str
    start: int
    end: int | None = None


class _HeadingTracker:
    """Tracks the stack of open elements and assigns each heading to the open articles that don't have one yet."""

    def __init__(self, heading_tags: Collection[str]):
        self.heading_tags = heading_tags
        self.headings: list[_Element | None] = []
        self._waiting_articles: list[int] = []
        self._open: list[_Element] = []
        self._open_count: Counter[str] = Counter()

    def open(self, name: str, position: int) -> None:
        """Handle a start tag by pushing its element onto the stack."""
        element = _Element(name, position)
        self._open.append(element)
        self._open_count[name] += 1
        if name == "article":
            self._waiting_articles.append(len(self.headings))
            self.headings.append(None)
        elif name in self.heading_tags:
            while self._waiting_articles:
                self.headings[self._waiting_articles.pop()] = element

    def close(self, name: str, position: int) -> None:
        """Close the innermost open element with this name, if any, along with its unclosed descendants."""
        while self._open_count[name]:
            element = self._open.pop()
            element.end = position
            self._open_count[element.name] -= 1
            if element.name == "article" and self._waiting_articles:
                self._waiting_articles.pop()
            if element.name == name:
                return
