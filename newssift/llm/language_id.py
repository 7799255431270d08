"""Language identification with calibrated rejection.

The classifier is trained on a bounded sample of labelled documents, then scores each full text in a single pass without
a shuffle. Its probabilities are calibrated on a holdout set of sampled documents, so a threshold of 0.5 rejects
predictions that are more likely to be wrong than right.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.llm.columns import text_or_empty, row_struct
from newssift.llm.subword_classifier import SubwordClassifier
from newssift.llm.words import CHUNK_BYTES, chunk_ranges
from newssift.operators.skew import skew_aware_join, top_n_per_group
from newssift.sources.workspace import materialize

UNDETERMINED = "und"

# Train and calibrate on passages of these lengths to cover titles, sentences and paragraphs.
_PASSAGE_LENGTHS = (16, 48, 128, 320)
_MAX_PASSAGES_PER_DOCUMENT = 32
_CALIBRATION_STRIDE = 5
_MIN_CALIBRATION_PASSAGES = 50


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language identification model: the ``languages`` seen in training and their classifier."""

    languages: Sequence[str]
    classifier: SubwordClassifier | None

    @classmethod
    def train(
        cls, labelled_df: DataFrame, max_passages: int = 16_000
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``. Rows with a null language or no letters are ignored; duplicates count once.

        ``max_passages`` caps the sample size. Passages of up to 320 characters are taken from anywhere in the
        documents, which are sampled by hash with an equal quota per language. The sample doesn't depend on ids or row
        order.
        """
        valid_df = labelled_df.select(
            F.col("lang").cast("string"), _text().alias("text")
        )
        valid_df = valid_df.filter(F.isnotnull("lang") & _has_letter()).withColumn(
            "draw", F.xxhash64("lang", "text")
        )
        passages = _sample_passages(valid_df, max_passages).sort_by(
            [("draw", "ascending"), ("nth", "ascending")]
        )
        if not len(passages):
            return cls([], None)

        languages, labels = np.unique(passages["lang"].to_numpy(), return_inverse=True)
        texts = pc.utf8_lower(passages["passage"].combine_chunks())
        is_holdout = passages["place"].to_numpy() % _CALIBRATION_STRIDE == 0
        if is_holdout.sum() < _MIN_CALIBRATION_PASSAGES:
            return cls(
                languages.tolist(), SubwordClassifier.fit(texts, labels, len(languages))
            )
        classifier = SubwordClassifier.fit(
            texts.filter(~is_holdout), labels[~is_holdout], len(languages)
        )
        return cls(
            languages.tolist(),
            classifier.calibrated(texts.filter(is_holdout), labels[is_holdout]),
        )

    def predict(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add or replace the columns ``lang_pred``, ``score`` (its calibrated probability) and ``rejected``.

        Only ``text`` is read, without truncation. Text that is null or has no letters is labelled ``und``, scores 0 and
        is rejected. Other texts get the most likely language (the first on ties) and are rejected below ``min_score``.
        If the model has no languages, all texts are labelled ``und``, but those with letters aren't rejected.
        """
        prediction = self._guess(docs)
        score = F.when(_has_letter(), prediction["score"]).otherwise(0.0)
        return docs.withColumns(
            {
                "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                    UNDETERMINED
                ),
                "score": score,
                "rejected": ~_has_letter()
                | (prediction["score"] < (min_score if self.languages else 0.0)),
            }
        )

    def drop_rejected(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter out rows rejected by :meth:`predict`, leaving all input columns unchanged."""
        predictions_df = self.predict(docs.select("text", row_struct()), min_score)
        return predictions_df.filter(~F.col("rejected")).select("row.*")

    def _guess(self, docs: DataFrame) -> Column:
        if self.classifier is None:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        languages = pa.array(self.languages)
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            vars(self.classifier)
        )

        @F.arrow_udf("lang string, score double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = SubwordClassifier(**broadcast_params.value)
            for texts in batches:
                for start, end in chunk_ranges(
                    pc.binary_length(texts).to_numpy(), CHUNK_BYTES
                ):
                    probs = classifier.probabilities(pc.utf8_lower(texts[start:end]))
                    yield pc.make_struct(
                        languages.take(probs.argmax(1)),
                        probs.max(1),
                        field_names=["lang", "score"],
                    )

        return predict_batches(_text())


def _text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_documents_by_language(valid_df: DataFrame, max_documents: int) -> DataFrame:
    """Return ``draw`` and ``place`` for up to ``max_documents``, with an equal quota per language, lowest hash first."""
    hashes_df = materialize(valid_df.select("lang", "draw").distinct(), "draws")
    lang_counts_df = materialize(hashes_df.groupBy("lang").count(), "languages")
    quota = math.ceil(max_documents / max(lang_counts_df.count(), 1))
    # Hashes are uniform, so pre-filter by expected rank to avoid ranking an entire language in one task.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates_df = skew_aware_join(
        hashes_df, lang_counts_df, ["lang"], key_rows="count"
    ).filter(expected_rank <= 1.25 * quota + 50)
    sampled_df = (
        top_n_per_group(candidates_df, ["lang"], [F.col("draw")], quota)
        .orderBy("place", "draw")
        .limit(max_documents)
    )
    return materialize(sampled_df.select("draw", "place"), "picked")


def _sample_passages(valid_df: DataFrame, max_passages: int) -> pa.Table:
    """Sample passages from each language's first documents in hash order, with the document's rank as ``place``."""
    sampled_df = _sample_documents_by_language(
        valid_df, max(max_passages // len(_PASSAGE_LENGTHS), 1)
    )
    passages_per_doc = min(
        max_passages // max(sampled_df.count(), 1), _MAX_PASSAGES_PER_DOCUMENT
    )

    def extract_passage(index: Column) -> Column:
        length = F.lit(list(_PASSAGE_LENGTHS))[index % len(_PASSAGE_LENGTHS)]
        start = F.pmod(
            F.hash("draw", index), F.greatest(F.length("text") - length + 1, F.lit(1))
        )
        return F.substring("text", start + 1, length)

    passages = F.transform(
        F.sequence(F.lit(0), F.lit(passages_per_doc - 1)), extract_passage
    )
    passages_df = (
        with_columns_no_pushdown(
            valid_df.join(F.broadcast(sampled_df), "draw"), passages=passages
        )
        .drop("text")
        .distinct()
    )
    return passages_df.select(
        "draw", "lang", "place", F.posexplode("passages").alias("nth", "passage")
    ).toArrow()
