"""Gradient-boosted trees with isotonic calibration, trained with Spark ML and scored as a SQL expression.

An expression can score the elements of an array within a row, which Spark ML's ``transform`` cannot.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.columns import bind, nested_literal, count_below
from changeledger.sources.scratch import staged

_TREES_TYPE = "array<array<struct<feature:int, threshold:double, left:int, right:int, value:double>>>"
_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_CALIBRATION_FOLDS = 4
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class BoostedTrees:
    """A calibrated tree ensemble. Each of ``trees`` is a list of nodes, root first.

    Calibration interpolates linearly between the knots given by ``margins`` and ``probabilities``.
    """

    trees: list[list[dict]]
    depth: int
    margins: list[float]
    probabilities: list[float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability of label 1. ``features`` should be a plain ``array<double>`` column."""
        margins, probabilities = (
            nested_literal(knots, "array<double>")
            for knots in (self.margins, self.probabilities)
        )

        def interpolate(margin: Column, upper_idx: Column) -> Column:
            x0 = F.get(margins, upper_idx - 1)
            x1 = F.get(margins, upper_idx)
            y0 = F.get(probabilities, upper_idx - 1)
            y1 = F.get(probabilities, upper_idx)
            return F.coalesce(y0 + (y1 - y0) * ((margin - x0) / (x1 - x0)), y0, y1)

        return bind(
            _predict_margin(self.trees, self.depth, features),
            lambda margin: bind(
                count_below(margins, margin),
                lambda upper_idx: interpolate(margin, upper_idx),
            ),
        )


def fit_boosted_trees(
    examples: DataFrame, n_trees: int = 20, depth: int = 4
) -> BoostedTrees:
    """Fit a model on ``features`` (an array of doubles) and ``label`` (0 or 1). The caller must limit the input size.

    A quarter of the examples, selected by a hash of ``group``, is held out for calibration. Unless the training split
    contains both labels, the model predicts a constant: the only label present, or 0 if the split is empty.
    """
    is_calibration = F.pmod(F.xxhash64("group"), F.lit(_CALIBRATION_FOLDS)) == 0
    with staged(examples.select("features", "label", "group"), "examples") as df:
        count, mean_label = df.agg(
            F.count("*"), F.avg(F.when(~is_calibration, F.col("label")))
        ).first()
        if mean_label in (None, 0.0, 1.0):
            return BoostedTrees([], depth, [0.0], [mean_label or 0.0])
        training = df.filter(~is_calibration).select(
            array_to_vector("features").alias("features"), "label"
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, maxBins=160, stepSize=0.3, seed=0
        )
        model = classifier.fit(training.coalesce(count // _EXAMPLES_PER_TASK + 1))
        trees = [
            _parse_tree_nodes(tree, weight)
            for tree, weight in zip(model.trees, model.treeWeights)
        ]

        held_out = df.filter(is_calibration).select(
            _predict_margin(trees, depth, F.col("features")).alias("margin"), "label"
        )
        # Add one example per label at its target margin (-1 or 1) so that even a small calibration set has both labels.
        pseudo_examples = df.sparkSession.range(2, numPartitions=1).select(
            2.0 * F.col("id") - 1, F.col("id").cast("int")
        )
        calibrator = IsotonicRegression(featuresCol="margin").fit(
            held_out.union(pseudo_examples).coalesce(1)
        )
    return BoostedTrees(
        trees,
        depth,
        calibrator.boundaries.toArray().tolist(),
        calibrator.predictions.toArray().tolist(),
    )


def _predict_margin(trees: list[list[dict]], depth: int, features: Column) -> Column:
    def add_tree_prediction(margin: Column, tree: Column) -> Column:
        def select_child(node: Column, _: Column) -> Column:
            goes_left = F.get(features, node["feature"]) <= node["threshold"]
            return F.get(tree, F.when(goes_left, node["left"]).otherwise(node["right"]))

        return (
            margin
            + F.aggregate(F.sequence(F.lit(1), F.lit(depth)), tree[0], select_child)[
                "value"
            ]
        )

    return F.aggregate(
        nested_literal(trees, _TREES_TYPE), F.lit(0.0), add_tree_prediction
    )


def _parse_tree_nodes(tree: DecisionTreeRegressionModel, weight: float) -> list[dict]:
    """Parse a fitted tree into a list of nodes. Both child indices of a leaf point to the leaf itself.

    PySpark exposes the tree structure only through the debug string, which lists nodes in pre-order.
    """
    matches = _NODE_LINE.finditer(tree.toDebugString)
    nodes: list[dict] = []

    def parse_subtree() -> int:
        feature, threshold, prediction = next(matches).groups()
        idx = len(nodes)
        nodes.append(
            {"feature": 0, "threshold": 0.0, "left": idx, "right": idx, "value": 0.0}
        )
        if prediction is None:
            nodes[idx].update(
                feature=int(feature), threshold=float(threshold), left=parse_subtree()
            )
            nodes[idx].update(right=parse_subtree())
        else:
            nodes[idx].update(value=weight * float(prediction))
        return idx

    parse_subtree()
    return nodes
