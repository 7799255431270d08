"""Serialize and deserialize articles as topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import built_once, with_columns_no_pushdown
from newssift.functions.charsets import decode_utf8
from newssift.functions.strict_json import extract_json_fields
from newssift.schemas import ARTICLE_FIELDS


def encode_messages(articles: DataFrame) -> DataFrame:
    """Serialize each article to ``value``, a UTF-8 JSON object with exactly the five fields, including nulls."""
    article_json = F.to_json(F.struct(*ARTICLE_FIELDS), {"ignoreNullFields": "false"})
    return articles.select(article_json.cast("binary").alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deserialize ``value``, adding the five article fields and a ``malformed`` flag.

    Unknown fields are ignored, and non-string fields are returned as JSON text. A value that is not a JSON object is
    malformed and yields five nulls; the row is kept so that the audit can count it.
    """
    parsed = with_columns_no_pushdown(messages, _article=_parse_article())
    return parsed.select(
        *messages.columns, "_article.*", F.col("_article").isNull().alias("malformed")
    )


@built_once
def _parse_article() -> Column:
    return extract_json_fields(decode_utf8(F.col("value")), ARTICLE_FIELDS)
