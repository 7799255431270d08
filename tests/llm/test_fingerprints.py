"""Tests that differences decoded from sketches match Python set differences."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from newssift.llm.fingerprints import (
    compare_versions,
    fingerprint,
    sketch_text,
    diff_fingerprints,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    create_docs_df,
)
from tests.support import create_df, physical_plan, rows

PAIR_SCHEMA = "old string, new string"


def digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)
        for line in lines
    }


def make_version_pair(seed, num_common, num_removed, num_added):
    rng = random.Random(seed)
    common = random_words(rng, num_common)
    return "\n".join(common + random_words(rng, num_removed)), "\n".join(
        random_words(rng, num_added) + common
    )


def assert_exact(spark, pairs):
    diff_df = compare_versions(
        with_conflicting_columns(
            create_df(spark, PAIR_SCHEMA, pairs), "changes", "cells"
        ).coalesce(1),
        "old",
        "new",
    )
    actual = [row[0] for row in rows(diff_df.select("changes"))]
    for (old, new), changes in zip(
        (map(digests, pair) for pair in pairs), actual, strict=True
    ):
        assert (changes["removed"], changes["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert not re.search("Python|Arrow|Exchange", physical_plan(diff_df))
    return actual


def test_diff_is_exact_for_adjacent_documents_in_full_table(spark, corpus):
    texts = [row["text"] for row in corpus.values()]
    assert_exact(spark, list(zip(texts, texts[1:])))


def test_diff_is_exact_for_edge_cases(spark):
    assert_exact(
        spark, [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    )


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    sizes = [
        (30_000, 3, 4),
        (0, 0, 0),
        (10, 60, 60),
        (100, 5000, 0),
        (5, 10_000, 10_000),
    ]
    near_capacity_pairs = [
        make_version_pair(seed, 20, seed % 45, seed // 4) for seed in range(180)
    ]
    actual = assert_exact(
        spark, [make_version_pair(0, *size) for size in sizes] + near_capacity_pairs
    )
    assert [changes["cells"] for changes in actual[:3]] == [96, 96, 384] and actual[4][
        "cells"
    ] > 20_000


def test_small_diffs_are_recovered_from_stored_fingerprints(spark):
    pairs = [
        make_version_pair(0, 500, 2, 3),
        ("a", "a"),
        (None, "a"),
        make_version_pair(0, 0, 200, 200),
    ]
    fingerprints = rows(
        create_df(spark, PAIR_SCHEMA, pairs).select(
            *(fingerprint(sketch_text(F.col(side))) for side in ("old", "new"))
        )
    )
    stored_df = create_df(
        spark, PAIR_SCHEMA, [*fingerprints, (None, fingerprints[1][0])]
    ).coalesce(1)
    digest_sets = [(digests(old), digests(new)) for old, new in pairs]
    expected = [
        {"removed": sorted(old - new), "added": sorted(new - old)}
        for old, new in digest_sets
    ]
    actual = [
        row[0]
        for row in rows(
            stored_df.select(
                diff_fingerprints(F.col("old"), F.col("new")).alias("changes")
            )
        )
    ]
    assert actual == [*expected[:3], None, None]


def test_same_paragraphs_produce_equal_fingerprints_of_bounded_size(spark):
    texts = [
        "a\nb",
        "a\nb",
        "b\r\n\n a\na",
        "a\nc",
        None,
        " \n",
        make_version_pair(0, 20_000, 0, 0)[0],
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in texts]), "fingerprint"
    )
    actual = [row[0] for row in rows(with_fingerprints(docs).select("fingerprint"))]
    assert [actual.index(value) for value in actual] == [0, 0, 0, 3, 4, 4, 6] and len(
        actual[6]
    ) < 3500


def test_empty_input_returns_no_rows(spark):
    assert not rows(with_fingerprints(documents(spark, [])))
