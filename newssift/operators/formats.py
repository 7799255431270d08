"""Feed format parsers, which split a payload body into items and map each item to article fields.

The expressions read the columns of a decoded payload. An item is a struct of three raw strings: ``title``, ``excerpt``
and ``date``. Invalid items are represented as null.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.dates import format_iso_timestamp
from newssift.functions.headings import extract_article_headings
from newssift.functions.markup import (
    extract_first_xml_content,
    html_to_text,
    extract_xml_elements,
    xml_to_text,
)
from newssift.functions.strict_json import parse_json
from newssift.functions.text import strip_whitespace, summarize
from newssift.functions.written_dates import feed_date_to_iso


class FeedFormat(Protocol):
    """Interface that the extractor uses to parse a feed format."""

    kind: str

    def entries(self, text: Column, limit: Column) -> Column:
        """Return an array of the first ``limit`` entries in document order; null or empty for an unparseable body."""

    def item(self, entry: Column) -> Column:
        """Extract an entry's raw fields into an item struct."""

    def title(self, item: Column) -> Column:
        """Return the article's title."""

    def summary(self, item: Column) -> Column:
        """Return the article's summary."""

    def date(self, item: Column) -> Column:
        """Return the article's date as a string, falling back to the fetch time so that replays are deterministic."""


@dataclass(frozen=True)
class RssFormat:
    """Parser for RSS and RDF feeds. Text is not trimmed, and embedded HTML is preserved."""

    kind: str = "rss"

    def entries(self, text: Column, limit: Column) -> Column:
        return extract_xml_elements(text, "item", limit)

    def item(self, entry: Column) -> Column:
        return _build_item_struct(
            *(
                extract_first_xml_content(entry, tag)
                for tag in ("title", "description", "pubDate")
            )
        )

    def title(self, item: Column) -> Column:
        return F.coalesce(xml_to_text(item["title"]), F.lit(""))

    def summary(self, item: Column) -> Column:
        return F.coalesce(summarize(xml_to_text(item["excerpt"])), F.lit(""))

    def date(self, item: Column) -> Column:
        return F.coalesce(
            feed_date_to_iso(xml_to_text(item["date"])),
            format_iso_timestamp("fetched_at"),
        )


@dataclass(frozen=True)
class WordPressFormat:
    """Parser for a JSON array of WordPress posts. Fields are optional, but a wrong type invalidates the post."""

    kind: str = "wp"

    def entries(self, text: Column, limit: Column) -> Column:
        return F.slice(parse_json(text, "array<variant>")["value"], 1, limit)

    def item(self, entry: Column) -> Column:
        def get_field(path: str, as_type: str = "variant") -> Column:
            return F.try_variant_get(entry, path, as_type)

        def is_missing_or_starts_with(path: str, prefix: str) -> Column:
            return F.coalesce(
                F.to_json(get_field(path)).startswith(prefix), F.lit(True)
            )

        is_valid = is_missing_or_starts_with("$", "{")
        for name in ("title", "excerpt"):
            is_valid &= is_missing_or_starts_with(
                f"$.{name}", "{"
            ) & is_missing_or_starts_with(f"$.{name}.rendered", '"')
        date = F.when(
            get_field("$.date").isNull(), format_iso_timestamp("fetched_at")
        ).otherwise(get_field("$.date", "string"))
        title = get_field("$.title.rendered", "string")
        excerpt = get_field("$.excerpt.rendered", "string")
        return F.when(
            is_valid,
            _build_item_struct(
                F.coalesce(title, F.lit("")), F.coalesce(excerpt, F.lit("")), date
            ),
        )

    def title(self, item: Column) -> Column:
        return html_to_text(item["title"], lenient=True)

    def summary(self, item: Column) -> Column:
        return summarize(html_to_text(item["excerpt"], lenient=True))

    def date(self, item: Column) -> Column:
        return item["date"]


@dataclass(frozen=True)
class FrontPageFormat:
    """Parser for a fact-checker's HTML front page, which has headlines but no summaries or dates."""

    kind: str = "html"
    heading_tags: tuple[str, ...] = ("h3", "h4")
    # Placeholders for a missing heading and for the summary.
    missing_title: str = "Titre indisponible"
    summary_format: str = "Vérification de faits par %s..."

    def entries(self, text: Column, limit: Column) -> Column:
        return F.slice(extract_article_headings(text, self.heading_tags), 1, limit)

    def item(self, entry: Column) -> Column:
        null_string = F.lit(None).cast("string")
        return _build_item_struct(entry, null_string, null_string)

    def title(self, item: Column) -> Column:
        return F.coalesce(
            strip_whitespace(html_to_text(item["title"], lenient=True)),
            F.lit(self.missing_title),
        )

    def summary(self, item: Column) -> Column:
        return F.format_string(self.summary_format, "source")

    def date(self, item: Column) -> Column:
        return format_iso_timestamp("fetched_at")


FORMATS: tuple[FeedFormat, ...] = (RssFormat(), WordPressFormat(), FrontPageFormat())


def _build_item_struct(title: Column, excerpt: Column, date: Column) -> Column:
    return F.struct(title.alias("title"), excerpt.alias("excerpt"), date.alias("date"))
