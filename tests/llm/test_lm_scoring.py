"""Tests for language model scoring: exact counts, normalized probabilities and gains on held-out text."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from newssift.llm import plans, plans_sql
from newssift.llm.lm_scoring import LanguageModel
from newssift.llm.log_bilinear import UNITS, LogBilinear, initial_parameters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    create_docs_df,
    words_of,
)
from tests.support import rows


def test_full_corpus_matches_sql_and_beats_unigram_baseline(
    spark, data_dir, corpus, duck_with_documents
):
    held_out = [
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    duck_with_documents.register("held_out_ids", pa.table({"doc_id": held_out}))
    actual = collect_by_doc_id(plans.language_model_scores(spark, data_dir))
    assert actual.keys() == corpus.keys() and {
        key for key, row in actual.items() if row["held_out"]
    } == set(held_out)
    for doc_id, *counts, base_score in duck_with_documents.sql(
        plans_sql.WORD_COUNT_SCORES
    ).fetchall():
        assert [
            actual[doc_id][name] for name in ("n_tokens", "n_known", "train_tokens")
        ] == counts
        assert (
            actual[doc_id]["base_score"] == pytest.approx(base_score, rel=1e-9)
            and actual[doc_id]["score"] < 0
        )
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out
        )
        > 0
    )


def test_unit_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    masses = np.concatenate([1 / np.arange(1, 20_001), np.zeros(UNITS - 20_000)])
    model = LogBilinear(
        rng.normal(0, 0.4, initial_parameters().shape).astype(np.float32), masses
    )
    for context in ([3, 900], [UNITS, UNITS]):
        log_lift = model.log_lift(np.arange(UNITS), np.tile(context, (UNITS, 1)))
        assert log_lift.std() > 0.5 and (
            np.exp(log_lift) * masses
        ).sum() / masses.sum() == pytest.approx(1, abs=1e-4)


def test_learns_word_order(spark):
    rng = random.Random(0)
    sentences = [
        " ".join(f"w{(start + i) % 30}" for i in range(60))
        for start in rng.choices(range(30), k=4000)
    ]
    shuffled_text = " ".join(rng.sample(sentences[0].split(), 60))
    model = LanguageModel.train(documents(spark, sentences).coalesce(2))
    ordered, shuffled = map(
        collect_by_doc_id(
            model.score(documents(spark, [sentences[0], shuffled_text]))
        ).get,
        (0, 1),
    )
    assert ordered["unigram_score"] == pytest.approx(shuffled["unigram_score"])
    assert (
        ordered["score"] > ordered["unigram_score"] / 2
        and shuffled["score"] < shuffled["unigram_score"]
    )


@pytest.mark.parametrize("head_words", [0, 3, 1000])
def test_edge_case_counts_are_exact_for_any_broadcast_vocabulary_size(
    spark, no_broadcasts, head_words
):
    train_texts = [*EDGE_CASE_TEXTS, "a b A c", "a b A c", "b " * 50]
    texts = [*train_texts, "unseen a", "a b zz " * 200_000, "y" * 10**6]
    tokens = [token for text in train_texts for token in [*words_of(text), None]]
    counts = {token: tokens.count(token) for token in tokens}
    total_mass = len(tokens) + 0.1 * (len(set(tokens)) + 1)

    model = LanguageModel.train(
        with_conflicting_columns(documents(spark, train_texts), "word"),
        head_words=head_words,
    )
    actual = collect_by_doc_id(
        model.score(
            with_conflicting_columns(
                documents(spark, texts), "word", "score", "n_tokens"
            )
        )
    )
    for doc_id, text in enumerate(texts):
        freqs = [counts.get(token, 0) for token in [*words_of(text), None]]
        assert (actual[doc_id]["n_tokens"], actual[doc_id]["n_known"]) == (
            len(freqs),
            np.count_nonzero(freqs),
        )
        assert actual[doc_id]["unigram_score"] == pytest.approx(
            sum(math.log10((freq + 0.1) / total_mass) for freq in freqs)
        )
        assert -math.inf < actual[doc_id]["score"] < 0


def test_empty_model_handles_null_ids_duplicate_ids_and_empty_input(spark):
    model = LanguageModel.train(documents(spark, []))
    scored_df = (
        model.score(create_docs_df(spark, [(None, "a"), (1, "a"), (1, "a")]))
        .drop("score")
        .orderBy("doc_id")
    )
    assert model.train_tokens == 0 and rows(scored_df) == [
        (None, 2, 0, 0),
        (1, 2, 0, 0),
        (1, 2, 0, 0),
    ]
    assert not rows(model.score(documents(spark, [])))
