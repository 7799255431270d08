"""Test data builders. All texts, URLs and malformed bytes in these tests are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "a\0b",
    "Éa  ÉA\x0b\x0céa  z",
    "𝒳 😀 中文",
    "one two\n\none two\r\n",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that clash with operators' internal names, a dotted name and a map column."""
    extra_columns = {
        name: F.lit("mine") for name in (*names, "row", "size", "count", "_salt", "a.b")
    }
    return docs.withColumns(
        {**extra_columns, "settings": F.create_map(F.lit("k"), F.lit(1))}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect the rows into a dict keyed by ``doc_id``, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
