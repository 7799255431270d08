"""Tests for language identification: held-out accuracy, calibration and rejection."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from newssift.llm import plans
from newssift.llm.columns import assign_fold
from newssift.llm.language_id import LanguageIdentifier
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    create_docs_df,
)
from tests.support import create_df, physical_plan, rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark, data_dir):
    return LanguageIdentifier.train(
        plans.read_table(spark, data_dir).filter(assign_fold(4) != 2)
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def held_out_documents(corpus):
    return [
        row
        for doc_id, row in corpus.items()
        if is_held_out(doc_id) and row["lang"] and row["text"]
    ]


def test_high_held_out_accuracy_and_low_rejection_rate(spark, data_dir, corpus):
    actual = collect_by_doc_id(plans.language_predictions(spark, data_dir))
    assert actual.keys() == corpus.keys() and all(
        actual[doc_id]["held_out"] == is_held_out(doc_id) for doc_id in corpus
    )
    assert (
        np.mean(
            [
                actual[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_documents(corpus)
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [row["rejected"] for row in actual.values() if row["lang_pred"] != "und"]
        )
        < 0.01
    )
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_scores_are_calibrated_on_short_passages(identifier, corpus):
    rng = random.Random(0)
    samples = [
        (row, rng.randrange(len(row["text"])))
        for row in held_out_documents(corpus) * 20
    ]
    probs = identifier.classifier.probabilities(
        pa.array([row["text"][pos : pos + 12].lower() for row, pos in samples])
    )
    is_correct = np.array(identifier.languages)[probs.argmax(axis=1)] == [
        row["lang"] for row, _ in samples
    ]
    low_confidence = probs.max(axis=1) < 0.6
    assert probs.max(axis=1).mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[low_confidence].mean() < 0.7
        and is_correct[~low_confidence].mean() > 0.9
    )


def test_rejects_non_alphabetic_texts_and_unknown_languages(spark, identifier):
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "Это предложение написано на языке, которого модель никогда не видела. " * 5,
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in texts]),
        "lang_pred",
        "score",
        "rejected",
    )
    *non_alphabetic, unknown_language = rows(
        identifier.predict(docs).select("lang_pred", "score", "rejected")
    )
    assert non_alphabetic == [("und", 0.0, True)] * 3
    assert unknown_language[0] in identifier.languages and unknown_language[2]


def test_classifies_long_text_in_full_with_single_udf_evaluation(
    spark, identifier, corpus
):
    held_out = held_out_documents(corpus)
    french, german = (
        " ".join(row["text"] for row in held_out if row["lang"] == lang)
        for lang in ("fr", "de")
    )
    predictions_df = identifier.predict(
        documents(spark, [french[:20_000] + german * (3_000_000 // len(german))] * 2)
    )
    assert rows(predictions_df.select("lang_pred", "rejected")) == [("de", False)] * 2
    assert physical_plan(predictions_df).count("guess(") == 1


def test_trains_on_small_table_with_nulls_and_duplicates(spark):
    input_rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 2
    input_rows += [(None, "de"), ("42", "es"), ("le chien", None)]
    docs = with_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, input_rows), "draw", "place", "rejected"
    )
    identifier = LanguageIdentifier.train(docs)
    assert identifier.languages == ["en", "fr"]
    assert rows(identifier.predict(docs).select("lang_pred")) == list(
        zip(["en", "fr", "en", "fr", "und", "und", "fr"])
    )
    accepted_df = identifier.drop_rejected(docs)
    assert (
        accepted_df.dtypes == docs.dtypes
        and rows(accepted_df.select("rejected")) == [("mine",)] * 5
    )


def test_model_without_labels_rejects_only_non_alphabetic_texts(spark):
    identifier = LanguageIdentifier.train(create_df(spark, LABELLED_SCHEMA, []))
    predictions_df = identifier.predict(documents(spark, ["word", None])).select(
        "lang_pred", "score", "rejected"
    )
    assert rows(predictions_df) == [("und", 0.0, False), ("und", 0.0, True)]


def test_empty_input_returns_no_rows(spark, identifier):
    assert not rows(identifier.drop_rejected(documents(spark, [])))
