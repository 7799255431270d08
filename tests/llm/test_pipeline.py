"""Tests for each stage of the corpus pipeline, on the full corpus and on edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from newssift.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import create_df, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_full_corpus_is_deduplicated_and_tokenized(spark, data_dir, corpus):
    actual = rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "n_tokens"))
    doc_counts = Counter(doc_id for doc_id, _ in actual)
    assert (
        len({tuple(words_of(corpus[doc_id]["text"])) for doc_id in doc_counts})
        == len(doc_counts)
        > len(corpus) / 2
    )
    assert max(doc_counts.values()) in (2, 3)
    assert all(
        n_tokens >= len(words_of(corpus[doc_id]["text"])) for doc_id, n_tokens in actual
    )


def test_each_stage_drops_expected_rows(spark):
    rng = random.Random(0)

    def make_text(syllables, n_words=80):
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))

    english = ["th", "ing", "er", "ou", "wh"]
    french = ["eau", "é", "oi", "que", "aux"]
    clean = [(doc_id, make_text(english), "en", "a", None) for doc_id in range(10)]
    clean += [(doc_id, make_text(french), "fr", "b", 1) for doc_id in range(10, 20)]
    clean += [
        (20, make_text(french, 100_000), None, "a", None),
        (None, make_text(english), "en", None, None),
    ]
    non_alphabetic = [
        (30, None, None, None, None),
        (31, "", "en", "a", 0),
        (32, "1 2 3", "en", "a", 5),
    ]
    duplicates = [clean[0], (40, clean[1][1].replace(" ", "\n"), "en", "b", None)]
    near_duplicates = [(50, clean[2][1] + " thing", "en", "a", None)]
    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            clean + non_alphabetic + duplicates + near_duplicates,
        ),
        "score",
        "kept",
        "token_ids",
    )

    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage[name] = Counter(doc_id for doc_id, in rows(docs.select("doc_id")))

    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in clean + duplicates + near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in clean + near_duplicates
    )
    assert ids_by_stage["near_dedup"] == Counter(row[0] for row in clean)
    assert (
        ids_by_stage["source_mixing"][20],
        ids_by_stage["source_mixing"][10],
        ids_by_stage["source_mixing"][None],
    ) == (1, 3, 3)
    assert ids_by_stage["bpe_encoding"] == ids_by_stage["source_mixing"]


def test_tokenization_round_trips_except_for_invalid_utf8(spark):
    # The last text is synthetic and deliberately invalid UTF-8.
    texts = [
        *(text if text is None else text.encode() for text in EDGE_CASE_TEXTS),
        b"a\xff",
    ]
    binary_df = create_df(spark, "doc_id bigint, text binary", enumerate(texts))
    docs = binary_df.selectExpr(
        "doc_id", "string(text) AS text", "'en' AS lang", "'a' AS source"
    )
    actual = sorted(
        rows(corpus_pipeline.tokenize(spark, docs, "").select("doc_id", "lossless"))
    )
    assert [lossless for _, lossless in actual] == [True] * len(EDGE_CASE_TEXTS) + [
        False
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, name, stage):
    assert not rows(stage(spark, create_df(spark, DOCUMENT_SCHEMA, []), ""))
