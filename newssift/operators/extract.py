"""Extract articles from raw feed payloads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import bind, built_once, with_columns_no_pushdown
from newssift.functions.charsets import declared_charset, decode_body
from newssift.functions.dates import format_iso_timestamp
from newssift.functions.markup import xml_to_text
from newssift.functions.written_dates import feed_date_to_iso
from newssift.operators.formats import FORMATS, FeedFormat, RssFormat
from newssift.operators.skew import skew_aware_join

_NO_ITEM_LIMIT = 2**31 - 1


def decode_payloads(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``charset`` and decoded ``text``, and add its feed's source, kind and item limit.

    Payloads from unlisted feeds are dropped. The HTTP status is ignored because error responses can have valid bodies.
    """
    enriched = skew_aware_join(
        payloads, feeds.select("feed_id", "source", "kind", "item_limit"), ["feed_id"]
    )
    charset, text = _charset_and_text()
    return enriched.withColumn("charset", charset).withColumn("text", text).drop("body")


def explode_feed_items(
    decoded: DataFrame,
    formats: Sequence[FeedFormat] = FORMATS,
    keep_barren: bool = False,
) -> DataFrame:
    """Explode each payload's first ``item_limit`` items into rows with a zero-based ``item_pos`` and the raw ``item``.

    All formats are parsed in a single pass. A payload yields no items if any item within the limit is invalid. With
    ``keep_barren``, a payload without items is kept as one row with a null position.
    """
    items = _validated_items(tuple(formats))
    if keep_barren:
        return decoded.select(
            "*", F.posexplode_outer(items).alias("item_pos", "item")
        ).drop("text")
    supported = decoded.filter(
        F.col("kind").isin([feed_format.kind for feed_format in formats])
    )
    return supported.select("*", F.posexplode(items).alias("item_pos", "item")).drop(
        "text"
    )


def extract_articles(
    decoded: DataFrame,
    formats: Sequence[FeedFormat] = FORMATS,
    keep_barren: bool = False,
) -> DataFrame:
    """Parse each raw item from :func:`explode_feed_items` into the five article fields. Duplicates are kept.

    Feeds provide no event date, so both date columns hold the publish date.
    """
    articles = explode_feed_items(decoded, formats, keep_barren).withColumns(
        _article_fields(tuple(formats))
    )
    return articles.withColumn("publish_date", F.col("event_date")).drop("item")


def offered_articles(
    decoded: DataFrame, formats: Sequence[FeedFormat] = FORMATS
) -> DataFrame:
    """Return the articles from :func:`extract_articles`, plus those beyond the item limit if all of them are valid."""

    def select_valid_items(items: Column) -> Column:
        return F.coalesce(
            _null_if_any_invalid(items),
            _null_if_any_invalid(F.slice(items, 1, _item_limit())),
        )

    exploded_items = F.posexplode(
        bind(_parse_items(formats, F.lit(_NO_ITEM_LIMIT)), select_valid_items)
    ).alias("item_pos", "item")
    return (
        decoded.select("*", exploded_items)
        .withColumns(_article_fields(tuple(formats)))
        .drop("text", "item")
    )


def extract_feed_dates(decoded: DataFrame) -> DataFrame:
    """Return each RSS item's raw and ISO 8601 dates, and whether the fetch time was used as a fallback."""
    raw_dates = explode_feed_items(decoded, [RssFormat()]).withColumn(
        "pub_date", xml_to_text(F.col("item.date"))
    )
    return with_columns_no_pushdown(
        raw_dates, parsed=feed_date_to_iso(F.col("pub_date"))
    ).select(
        "payload_id",
        "item_pos",
        "pub_date",
        F.coalesce("parsed", format_iso_timestamp("fetched_at")).alias("iso_date"),
        F.col("parsed").isNull().alias("used_fallback"),
    )


@built_once
def _charset_and_text() -> tuple[Column, Column]:
    return declared_charset(F.col("body")), decode_body(F.col("body"), F.col("charset"))


@built_once
def _validated_items(formats: tuple[FeedFormat, ...]) -> Column:
    return bind(_parse_items(formats, _item_limit()), _null_if_any_invalid)


def _parse_items(formats: Sequence[FeedFormat], limit: Column) -> Column:
    def parse_with_format(feed_format: FeedFormat) -> Column:
        # Repeat the kind check because Spark evaluates Python UDFs on every row, even inside a conditional branch.
        text = F.when(F.col("kind") == feed_format.kind, F.col("text"))
        return F.transform(feed_format.entries(text, limit), feed_format.item)

    return _dispatch_by_kind(formats, parse_with_format)


def _item_limit() -> Column:
    return F.greatest("item_limit", F.lit(0))


def _null_if_any_invalid(items: Column) -> Column:
    return F.when(F.forall(items, F.isnotnull), items)


@built_once
def _article_fields(formats: tuple[FeedFormat, ...]) -> dict[str, Column]:
    item = F.col("item")
    fields = {
        "title": _dispatch_by_kind(
            formats, lambda feed_format: feed_format.title(item)
        ),
        "summary": _dispatch_by_kind(
            formats, lambda feed_format: feed_format.summary(item)
        ),
        "event_date": _dispatch_by_kind(
            formats, lambda feed_format: feed_format.date(item)
        ),
    }
    return {name: F.when(item.isNotNull(), field) for name, field in fields.items()}


def _dispatch_by_kind(
    formats: Sequence[FeedFormat], build_expr: Callable[[FeedFormat], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == feed_format.kind, build_expr(feed_format))
            for feed_format in formats
        )
    )
