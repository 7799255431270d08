"""Gradient-boosted trees for binary classification, trained and applied using only DataFrame functions.

Features are small integers. Rows with identical features are pre-aggregated. Each tree level then takes one
aggregation, producing a gradient histogram by node, feature and value whose size is independent of the row count (Chen
and Guestrin, "XGBoost: a scalable tree boosting system", 2016). The trained model is a SQL expression.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newssift.sources.workspace import materialize

# Sum in fixed point so that the trees are deterministic regardless of task completion order.
_FIXED_POINT_SCALE = 1 << 20
_ROOT = 1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. The L2 ``penalty`` shrinks leaves with few rows; ``least_gain`` prevents splitting on noise."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    least_gain: float = 2.0


@dataclass(frozen=True)
class Tree:
    """A decision tree where node ``n`` has left child ``2n`` (value <= split threshold) and right child ``2n + 1``."""

    splits: Mapping[int, tuple[str, int]]
    values: Mapping[int, float]

    def sql(self, leaf_sql: Callable[[int], str], node: int = _ROOT) -> str:
        """Build a SQL expression that routes each row to a leaf and evaluates ``leaf_sql`` for that leaf."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {self.sql(leaf_sql, 2 * node)}, {self.sql(leaf_sql, 2 * node + 1)})"

    def value_sql(self) -> str:
        """Build a SQL expression for the tree's contribution to a row's log-odds."""
        return self.sql(lambda node: f"{self.values[node]:.17e}")


@dataclass(frozen=True)
class BoostedTreesModel:
    """A trained model: the base log-odds of the label and the trees that adjust them."""

    base: float
    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        params: BoostingParams = BoostingParams(),
    ) -> BoostedTreesModel:
        """Minimise the logistic loss over all labelled rows. If there are none, the model always predicts 0.5."""
        grouped = df.filter(F.isnotnull(label_col)).groupBy(*feature_cols)
        examples_df = materialize(
            grouped.agg(
                F.count("*").alias("_rows"), F.count_if(label_col).alias("_yes")
            ),
            "examples",
        )
        total, positives = (
            count or 0
            for count in examples_df.agg(F.sum("_rows"), F.sum("_yes")).first()
        )
        model = cls(math.log((positives + 1) / (total - positives + 1)), [])
        for _ in range(params.trees):
            tree = _grow_tree(examples_df, feature_cols, model.probability(), params)
            if not tree.splits:
                break
            model = cls(model.base, [*model.trees, tree])
        return model

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        log_odds = " + ".join(
            [f"{self.base:.17e}", *(tree.value_sql() for tree in self.trees)]
        )
        return 1 / (1 + F.exp(-F.expr(log_odds)))


def _grow_tree(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    probability: Column,
    params: BoostingParams,
) -> Tree:
    scored_df = examples_df.withColumn("_p", probability)
    expected = F.col("_rows") * F.col("_p")
    derivatives = {
        "gradient": F.col("_yes") - expected,
        "hessian": expected * (1 - F.col("_p")),
    }
    sum_exprs = [
        (F.sum(F.floor(value * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE).alias(name)
        for name, value in derivatives.items()
    ]
    exploded_features = F.posexplode(F.array(*feature_cols)).alias("_feature", "_value")

    splits, values = {}, {}
    for level in range(params.depth):
        level_df = scored_df.withColumn(
            "_node", F.expr(Tree(splits, values).sql(str))
        ).filter(F.col("_node") >= 2**level)
        histogram = (
            level_df.select("*", exploded_features)
            .groupBy("_node", "_feature", "_value")
            .agg(*sum_exprs)
            .collect()
        )
        found_split = False
        for node, bins in itertools.groupby(
            sorted(histogram), lambda row: row["_node"]
        ):
            gain, feature, threshold, child_sums = _find_best_split(
                list(bins), params.penalty
            )
            if gain >= params.least_gain:
                splits[node], found_split = (feature_cols[feature], threshold), True
                for child, (gradient, hessian) in enumerate(child_sums, 2 * node):
                    values[child] = (
                        params.learning_rate * gradient / (hessian + params.penalty)
                    )
        if not found_split:
            break
    return Tree(splits, values)


def _find_best_split(
    bins: list[Row], penalty: float
) -> tuple[float, int, int, list[tuple[float, float]]]:
    """Return the gain, feature, threshold and per-child sums of a node's best split. Ties go to the first candidate."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + penalty) / 2

    best = (-math.inf, 0, 0, [])
    for feature, feature_bins in itertools.groupby(bins, lambda row: row["_feature"]):
        _, _, thresholds, gradients, hessians = zip(*feature_bins)
        *prefix_sums, total = zip(
            itertools.accumulate(gradients), itertools.accumulate(hessians)
        )
        for threshold, left in zip(thresholds, prefix_sums):
            right = (total[0] - left[0], total[1] - left[1])
            if (
                gain := leaf_score(*left) + leaf_score(*right) - leaf_score(*total)
            ) > best[0]:
                best = (gain, feature, threshold, [left, right])
    return best
