"""Gradient-boosted trees for binary classification, trained with DataFrame aggregations and compiled to one expression.

Each tree level runs one aggregation, which sums gradients by node, feature and quantile bin. Only these histograms
are collected to the driver, and their size is bounded regardless of the row count.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.operators.staging import stage


class BoostingOptions(NamedTuple):
    """Hyperparameters. ``l2`` regularises leaves with few samples; a split must reduce log loss by ``min_gain``."""

    trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 0.5


@dataclass
class _Tree:
    """A decision tree rooted at node 1. Node ``n`` has children ``2n`` (values <= its threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaves: Mapping[int, str], node: int = 1) -> str:
        if node not in self.splits:
            return leaves[node]
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(leaves, 2 * node)}, {self.sql(leaves, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A trained model, stored as one SQL expression per tree over the feature columns."""

    trees: tuple[str, ...] = ()

    def probability(self) -> Column:
        """Return the probability of the positive class, or 0.5 for an empty model."""
        return F.expr(f"1 / (1 + exp(-({' + '.join(('0D', *self.trees))})))")


def _bin_features(
    df: DataFrame, features: Sequence[str], label_col: str, num_bins: int
) -> DataFrame:
    """Round each feature up to its quantile bin's upper bound, then count rows by binned features and label."""
    probabilities = [i / num_bins for i in range(1, num_bins + 1)]
    quantiles = df.select(
        *(
            F.percentile_approx(F.col(name).cast("double"), probabilities)
            for name in features
        )
    ).first()
    binned_cols = []
    for name, edges in zip(features, quantiles):
        when_clauses = " ".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        )
        binned_cols.append(
            F.expr(f"CASE {when_clauses} ELSE double('inf') END").alias(name)
        )
    return df.groupBy(*binned_cols, F.col(label_col).cast("int").alias("_label")).agg(
        F.count("*").alias("_rows")
    )


def _compute_histograms(
    bin_counts: DataFrame, features: Sequence[str], model: BoostedTrees, tree: _Tree
) -> dict[int, dict]:
    """Return sorted ``(upper bound, gradient, hessian)`` bins for each leaf and feature."""
    predictions = bin_counts.select(
        "*",
        F.expr(tree.sql({node: str(node) for node in (1, *tree.values)})).alias(
            "_node"
        ),
        model.probability().alias("_p"),
    )
    exploded = predictions.select(
        "_node", "_p", "_label", "_rows", F.posexplode(F.array(*features))
    )
    sums = exploded.groupBy("_node", "pos", "col").agg(
        F.expr("sum(_rows * (_p - _label))"), F.expr("sum(_rows * _p * (1 - _p))")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_index, *histogram_bin in sorted(sums.collect()):
        histograms[node][features[feature_index]].append(histogram_bin)
    return histograms


def _split_node(
    tree: _Tree, node: int, histograms: Mapping[str, list], options: BoostingOptions
) -> None:
    """Set a leaf's value and apply its best split if the gain exceeds ``min_gain``."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + options.l2) / 2

    def leaf_value(gradient: float, hessian: float) -> float:
        return round(-options.learning_rate * gradient / (hessian + options.l2), 9)

    _, *parent = map(sum, zip(*next(iter(histograms.values()))))
    tree.values[node], best_gain = leaf_value(*parent), options.min_gain
    for feature, bins in histograms.items():
        left = (0.0, 0.0)
        for threshold, gradient, hessian in bins[:-1]:
            left = (left[0] + gradient, left[1] + hessian)
            right = (parent[0] - left[0], parent[1] - left[1])
            # Round so that ties resolve to the first feature regardless of floating-point summation order.
            if (
                gain := round(
                    leaf_score(*left) + leaf_score(*right) - leaf_score(*parent), 6
                )
            ) > best_gain:
                best_gain, tree.splits[node] = gain, (feature, threshold)
                tree.values |= {
                    2 * node: leaf_value(*left),
                    2 * node + 1: leaf_value(*right),
                }


def fit(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Train on a boolean label and finite numeric features, minimising log loss. Null features count as +inf."""
    staged = stage(
        _bin_features(df, features, label_col, options.bins), "feature-cells"
    )
    bin_counts = staged.frame.coalesce(staged.rows // 100_000 + 1)
    model = BoostedTrees()
    for _ in range(options.trees if staged.rows else 0):
        tree = _Tree()
        for level in range(options.depth):
            for node, histograms in _compute_histograms(
                bin_counts, features, model, tree
            ).items():
                _split_node(tree, node, histograms, options)
            if max(tree.splits, default=0) < 1 << level:
                break
        model = BoostedTrees(
            (
                *model.trees,
                tree.sql({node: f"{value!r}D" for node, value in tree.values.items()}),
            )
        )
    staged.drop()
    return model
