"""Tests for the shared tokenization, chunking and ID filter helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newssift.llm.id_filter import IdFilter
from newssift.llm.words import TokenizedTexts, chunk_ranges
from tests.llm.support import words_of
from tests.support import rows


@settings(max_examples=300)
@given(st.lists(st.text("aZ \t\x0b\x1cÉ😀\0", max_size=8), max_size=6))
def test_tokenization_matches_regex_reference(texts):
    words = TokenizedTexts.split(pa.array(["sliced away", *texts], pa.string())[1:])
    values = [word.decode() for word in words.values.to_pylist()]
    assert [
        values[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_chunks_cover_all_items_without_splitting_them():
    assert list(chunk_ranges(np.array([4, 4, 4, 100, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert not list(chunk_ranges(np.array([], int), 10))


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-20_000, 20_000).toDF("doc_id")
    candidates_df, excluded_df = IdFilter(ids_df.filter("doc_id % 10 = 0")).split(
        ids_df
    )
    assert {(doc_id,) for doc_id in range(-20_000, 20_000, 10)} <= set(
        rows(candidates_df)
    )
    assert (
        candidates_df.count() < 4020
        and candidates_df.count() + excluded_df.count() == 40_000
    )
