"""A random forest trained with MLlib and evaluated as a native column expression.

The expression can score array elements in place, whereas an MLlib model needs one row per element.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

# Matches split and leaf lines in MLlib's ``toDebugString`` output.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """A tree node that branches to ``low`` if feature <= threshold, otherwise to ``high``. Leaves are 0 or 1."""

    feature: str
    threshold: float
    low: "Split | int"
    high: "Split | int"


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees over named features."""

    trees: tuple[Split | int, ...]

    @classmethod
    def from_model(
        cls, model: RandomForestClassificationModel, feature_names: Sequence[str]
    ) -> "Forest":
        """Parse the trees of an MLlib model using the given feature names. All features must be continuous."""
        nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
        return cls(
            tuple(_parse_tree(nodes, feature_names) for _ in range(model.getNumTrees))
        )

    def share_of_votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict 1 for a struct of features."""
        feature_cols = {}

        def predict(node: Split | int) -> Column:
            if isinstance(node, int):
                return lit(node)
            if node.feature not in feature_cols:
                feature_cols[node.feature] = features[node.feature]
            return when(
                feature_cols[node.feature] <= node.threshold, predict(node.low)
            ).otherwise(predict(node.high))

        return sum(map(predict, self.trees)) / len(self.trees)


def fit_forest(train_df: DataFrame, n_trees: int, max_depth: int, seed: int) -> Forest:
    """Fit a random forest on a non-empty DataFrame with a ``label`` column (0 or 1) and numeric feature columns."""
    input_cols = [name for name in train_df.columns if name != "label"]
    df = (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(train_df)
        .select("features", "label")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    return Forest.from_model(classifier.fit(df), input_cols)


def _parse_tree(
    nodes: Iterator[tuple[str, str, str]], names: Sequence[str]
) -> Split | int:
    feature_index, threshold, prediction = next(nodes)
    if prediction:
        return int(float(prediction))
    return Split(
        names[int(feature_index)],
        float(threshold),
        _parse_tree(nodes, names),
        _parse_tree(nodes, names),
    )
