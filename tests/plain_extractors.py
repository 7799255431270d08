"""Reference extractors that process one response body at a time using standard library parsers, without Spark."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from email.utils import parsedate_to_datetime
from html.parser import HTMLParser
from xml.parsers import expat

import pyarrow.parquet as pq

_VOID_TAGS = {"br", "hr", "img", "meta", "link", "input"}


@dataclass
class Node:
    name: str
    children: list = field(default_factory=list)
    closed: bool = False

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find(self, *names: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if child.name in names:
                    yield child
                yield from child.find(*names)

    def first_text(self, *names: str) -> str | None:
        return next((node.text() for node in self.find(*names)), None)


class TreeBuilder:
    def __init__(self):
        self.root = Node("")
        self.path = [self.root]

    def open(self, name: str, attributes: object = None) -> None:
        self.path[-1].children.append(node := Node(name))
        self.path.append(node)

    def close(self, name: str) -> None:
        depths = [depth for depth, node in enumerate(self.path) if node.name == name]
        if depths:
            self.path[depths[-1]].closed = True
            del self.path[depths[-1] :]

    def add(self, text: str) -> None:
        self.path[-1].children.append(text)


def parse_html(text: str) -> Node:
    builder, parser = TreeBuilder(), HTMLParser()
    parser.handle_starttag = (
        lambda name, attributes: name in _VOID_TAGS or builder.open(name)
    )
    parser.handle_endtag, parser.handle_data = builder.close, builder.add
    # Skip parser.close() so a truncated tag stays unparsed. The appended partial tag flushes any trailing text.
    parser.feed(text + "<unfinished")
    return builder.root


def parse_xml(text: str) -> Node:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.open, builder.close, builder.add)
    bare_ampersand = (
        r"(?s)(<!\[CDATA\[.*?\]\]>)|&(?!(?:amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);)"
    )
    try:
        parser.Parse(
            re.sub(bare_ampersand, lambda match: match[1] or "&amp;", text), True
        )
    except expat.ExpatError:
        pass
    return builder.root


def decode(body: bytes | None) -> tuple[str, str]:
    body = body or b""
    charset_match = re.search(
        rb'(?:encoding|charset)="(iso-8859-1|windows-1252)"', body[:1024].lower()
    )
    charset = charset_match[1].decode() if charset_match else "utf-8"
    return charset, body.removeprefix(b"\xef\xbb\xbf").decode(charset, "replace")


def parse_feed_date(text: str | None) -> str | None:
    try:
        return parsedate_to_datetime(text).isoformat()
    except ValueError:
        return None


def parse_rss_items(text: str, limit: int) -> list[Node]:
    return [item for item in parse_xml(text).find("item") if item.closed][:limit]


def rss_articles(text: str, limit: int, source: str, now: str) -> Iterator[tuple]:
    for item in parse_rss_items(text, limit):
        description = item.first_text("description")
        summary = "" if description is None else f"{description:.200}..."
        yield item.first_text("title") or "", summary, parse_feed_date(
            item.first_text("pubDate")
        ) or now


def wp_articles(text: str, limit: int, source: str, now: str) -> list[tuple]:
    def get_rendered_text(post: object, field_name: str) -> str:
        match post:
            case dict() if isinstance(field_value := post.get(field_name, {}), dict):
                return parse_html("" + field_value.get("rendered", "")).text()
        raise TypeError(field_name)

    try:
        match json.loads(text):
            case [*posts]:
                return [
                    (
                        get_rendered_text(post, "title"),
                        f"{get_rendered_text(post, 'excerpt'):.200}...",
                        post.get("date", now),
                    )
                    for post in posts[:limit]
                ]
    except (ValueError, TypeError):
        pass
    return []


def page_articles(text: str, limit: int, source: str, now: str) -> Iterator[tuple]:
    for node in list(parse_html(text).find("article"))[:limit]:
        heading = node.first_text("h3", "h4")
        title = "Titre indisponible" if heading is None else heading.strip()
        yield title, f"Vérification de faits par {source}...", now


@dataclass
class Fetch:
    payload_id: int
    feed_id: int
    fetched_at: datetime
    http_status: int | None
    body: bytes | None
    source: str
    kind: str
    url: str
    item_limit: int

    def __post_init__(self):
        self.charset, self.text = decode(self.body)
        self.now = self.fetched_at.replace(tzinfo=None).isoformat()
        extractor = {"rss": rss_articles, "wp": wp_articles, "html": page_articles}[
            self.kind
        ]
        extracted = extractor(self.text, self.item_limit, self.source, self.now)
        self.articles = [
            (self.source, title, summary, date, date)
            for title, summary, date in extracted
        ]


def read_fetches(data_dir: str) -> list[Fetch]:
    feeds = {
        feed["feed_id"]: feed
        for feed in pq.read_table(f"{data_dir}/feeds.parquet").to_pylist()
    }
    payloads = pq.read_table(f"{data_dir}/feed_payloads.parquet").to_pylist()
    return [
        Fetch(**payload | feeds[payload["feed_id"]])
        for payload in payloads
        if payload["feed_id"] in feeds
    ]
