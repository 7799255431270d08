"""Jobs that train the in-cluster classifier on the data lake."""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssift.functions.dates import in_utc, format_utc_datetime
from newssift.operators.scoring import FAKE_THRESHOLD, TextScorer, evaluate_scores
from newssift.operators.terms import build_labelled_examples
from newssift.sources.paths import SharedPath
from newssift.sources.workspace import materialize


def train_classifier(articles: DataFrame, model_path: str) -> None:
    """Train on every scored text and save the model."""
    TextScorer.train(build_labelled_examples(articles)).save(
        articles.sparkSession, model_path
    )


def train_and_evaluate(
    articles: DataFrame, holdout_start: datetime, model_path: str, metrics_path: str
) -> DataFrame:
    """Train on texts that are undated or first seen before ``holdout_start``, and evaluate on the rest.

    Saves the model, writes the evaluation metrics as JSON, and returns each holdout ``text``, ``label``, ``score`` and
    whether it is ``predicted`` to be fake. Duplicates of a text stay in the same split to prevent train/test leakage.
    """
    examples_df = materialize(build_labelled_examples(articles), "examples")
    is_holdout = F.coalesce(F.col("event_time") >= in_utc(holdout_start), F.lit(False))
    scorer = TextScorer.train(examples_df.filter(~is_holdout))
    scorer.save(articles.sparkSession, model_path)

    scored_df = materialize(
        scorer.score(examples_df.filter(is_holdout).drop("event_time")), "held-out"
    )
    metrics = {
        "held_out_from": format_utc_datetime(holdout_start),
        **evaluate_scores(scored_df).first().asDict(),
    }
    SharedPath.of(articles.sparkSession, metrics_path).write_text(
        json.dumps(metrics, indent=2) + "\n"
    )
    return scored_df.withColumn("predicted", F.col("score") >= FAKE_THRESHOLD)
