"""A fake-news classifier that is trained on the data lake and runs on the Spark cluster."""

from __future__ import annotations

import hashlib
import json
import math
import sys
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.functions.text import words
from newssift.operators.skew import compute_value_ranks
from newssift.operators.terms import count_examples_by_term
from newssift.sources.paths import SharedPath

FAKE_THRESHOLD = 0.5

# Feature hashing bounds the model size regardless of vocabulary size.
NUM_FEATURES = 1 << 20
# Chi-squared critical value for a word's association with the label at the 1% significance level.
_CHI_SQUARE_THRESHOLD = 6.63
_LOG_ODDS_BUCKET_WIDTH = 0.01


@dataclass(frozen=True)
class TextScorer:
    """Bernoulli naive Bayes: a text's log odds of being fake are the bias plus the weights of its hashed words.

    Training takes a single aggregation over the examples, whereas a regression would need dozens of passes.
    """

    bias: float
    features: list[int]
    weights: list[float]

    @classmethod
    def train(cls, examples: DataFrame) -> TextScorer:
        """Train on ``text`` and a boolean ``label``.

        Unless both classes are present, no features are selected and all scores are equal.
        """
        counts, n_fake, n_real = count_examples_by_term(
            examples, _hashed_features().cast("array<string>")
        )
        fake_freq = F.col("fake_examples").cast("double")
        real_freq = F.col("real_examples").cast("double")
        doc_freq = fake_freq + real_freq
        total = n_fake + n_real
        chi_squared = F.try_divide(
            F.pow(fake_freq * n_real - real_freq * n_fake, 2) * total,
            doc_freq * (total - doc_freq) * n_fake * n_real,
        )
        fake_rate = (fake_freq + 1) / (n_fake + 2)
        real_rate = (real_freq + 1) / (n_real + 2)
        absent_log_ratio = F.log((1 - fake_rate) / (1 - real_rate))
        selected_features = counts.filter(chi_squared >= _CHI_SQUARE_THRESHOLD).select(
            F.col("term").cast("int"),
            (F.log(fake_rate / real_rate) - absent_log_ratio).alias("weight"),
            absent_log_ratio.alias("absent"),
        )
        params = selected_features.toArrow().sort_by("term").to_pydict()
        return cls(
            math.log((n_fake + 1) / (n_real + 1)) + math.fsum(params["absent"]),
            params["term"],
            params["weight"],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextScorer:
        """Load a saved scorer from a JSON file."""
        return cls(**json.loads(SharedPath.of(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a new JSON file. An existing model is never overwritten, since a stream may depend on it."""
        file = SharedPath.of(spark, path)
        if file.exists():
            raise FileExistsError(path)
        file.create_text(self._document())

    @property
    def version(self) -> str:
        """SHA-256 hash of the serialized model. Scorers with identical parameters share a version."""
        return hashlib.sha256(self._document().encode()).hexdigest()

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 (real) to 1 (fake) for each ``text``. Requires no shuffle and supports streaming."""
        dense_weights = np.zeros(NUM_FEATURES)
        dense_weights[self.features] = self.weights
        broadcast_weights = df.sparkSession.sparkContext.broadcast(dense_weights)

        @F.arrow_udf("double")
        def sum_weights(batch: pa.Array) -> pa.Array:
            feature_weights = broadcast_weights.value[batch.flatten().to_numpy()]
            return pa.array(
                np.bincount(pc.list_parent_indices(batch), feature_weights, len(batch)),
                pa.float64(),
            )

        return df.withColumn(
            "score", 1 / (1 + F.exp(-self.bias - sum_weights(_hashed_features())))
        )

    def _document(self) -> str:
        return json.dumps(asdict(self))


def _hashed_features() -> Column:
    return F.array_distinct(
        F.transform(
            words("text"), lambda word: F.pmod(F.hash(word), F.lit(NUM_FEATURES))
        )
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating ``score`` against the boolean ``label``. Undefined metrics are null."""
    # Scores cluster near 0 and 1. Log odds preserve their order and spread evenly across buckets.
    log_odds = F.log(F.col("score") + sys.float_info.min) - F.log(
        1 - F.col("score") + sys.float_info.min
    )
    scored = scored.select("label", "score", log_odds.alias("log_odds"))
    score_stats = scored.groupBy("log_odds").agg(
        F.count_if("label").alias("fakes"), F.max("score").alias("score")
    )
    ranked = compute_value_ranks(scored, [], "log_odds", _LOG_ODDS_BUCKET_WIDTH).join(
        score_stats, "log_odds"
    )

    is_flagged = F.col("score") >= FAKE_THRESHOLD
    n_examples = F.sum("equal")
    n_fake = F.sum("fakes")
    predicted_positives = F.sum(F.when(is_flagged, F.col("equal")).otherwise(0))
    true_positives = F.sum(F.when(is_flagged, F.col("fakes")).otherwise(0))
    # Compute ROC AUC from the Mann-Whitney U (rank-sum) statistic, counting ties as half.
    u_statistic = (
        F.sum(F.col("fakes") * (F.col("below") + F.col("equal") / 2))
        - n_fake / 2 * n_fake
    )
    return ranked.agg(
        F.coalesce(n_examples, F.lit(0)).alias("examples"),
        F.coalesce(n_fake, F.lit(0)).alias("fake_examples"),
        F.try_divide(u_statistic, n_fake.cast("double") * (n_examples - n_fake)).alias(
            "area_under_roc"
        ),
        F.try_divide(
            n_examples - predicted_positives - n_fake + 2 * true_positives, n_examples
        ).alias("accuracy"),
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, n_fake).alias("recall"),
    )
