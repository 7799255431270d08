"""Tests for exact deduplication against SQL and Python reference implementations."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newssift.llm import exact_dedup, plans, plans_sql
from newssift.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    create_docs_df,
)
from tests.support import collect_multiset, physical_plan, rows

LONG_TEXT = "long text " * 300_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a b",
    "a\tb",
    "a \n b",
    " a b",
    "a b ",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT + "\n",
    LONG_TEXT + "x",
]


def expected_groups(texts):
    contents = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return Counter(
        (
            doc_id,
            keep_id,
            contents.count(content),
            keep_id == doc_id,
            hashlib.sha256(content.encode()).digest(),
        )
        for doc_id, (content, keep_id) in enumerate(
            zip(contents, map(contents.index, contents))
        )
    )


def test_full_table_matches_sql_without_python_udfs(
    spark, data_dir, duck_with_documents
):
    result = plans.exact_duplicate_groups(spark, data_dir)
    assert collect_multiset(result) == Counter(
        duck_with_documents.sql(plans_sql.EXACT_DUPLICATE_GROUPS).fetchall()
    )
    assert not re.search("Python|Arrow", physical_plan(result))


def test_normalization_only_collapses_whitespace(spark, no_broadcasts):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "content", "keep_id", "kept"
    )
    assert collect_multiset(exact_duplicates(docs)) == expected_groups(TEXTS)


def test_truncated_hash_produces_same_groups(spark):
    texts = [f"text {i % 400}" for i in range(600)]
    assert collect_multiset(
        exact_duplicates(documents(spark, texts), hash_bytes=1)
    ) == expected_groups(texts)


def test_hash_collisions_are_resolved_by_comparing_content(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.lit("00" * 32))
    docs = documents(spark, ["a", "b", "a", "c"])
    assert dict(rows(exact_duplicates(docs).select("doc_id", "keep_id"))) == {
        0: 0,
        1: 1,
        2: 0,
        3: 3,
    }
    assert sorted(rows(drop_exact_duplicates(docs))) == [(0, "a"), (1, "b"), (3, "c")]


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = create_docs_df(
        spark, [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (7, "c"), (7, "d")]
    )
    expected = {
        (None, 5, 3, False): 1,
        (5, 5, 3, True): 2,
        (None, None, 1, True): 1,
        (7, 7, 1, True): 2,
    }
    assert collect_multiset(exact_duplicates(docs).drop("content_sha256")) == expected
    assert collect_multiset(drop_exact_duplicates(docs)) == Counter(
        [(5, "a"), (None, "b"), (7, "c"), (7, "d")]
    )


def test_drop_duplicates_preserves_schema_and_values(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a  b", "a b", None, "", "c"]), "content", "content_sha256"
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(0, "a  b", "mine"), (2, None, "mine"), (4, "c", "mine")]
    assert sorted(rows(deduplicated_df.select("doc_id", "text", "content"))) == expected


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
