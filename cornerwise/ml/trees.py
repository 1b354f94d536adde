"""Extract the tree structure of a fitted classifier and compute leaf indices for input rows."""

import re
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame

from cornerwise.ml.stages import LEAVES


class Split(NamedTuple):
    """An internal node: the index in `features` of its split feature, and the leaf ranges of its two subtrees.

    Values less than or equal to `bound` go left. For a categorical feature, `bound` lists the left categories.
    """

    feature: int
    left: slice
    right: slice
    bound: float | list[float]


class Tree(NamedTuple):
    """A decision tree: each leaf's contribution to red's log odds, from left to right, and the tree's splits."""

    leaf_values: np.ndarray
    splits: list[Split]


def _parse_tree(
    tree: DecisionTreeRegressionModel, weight: float, feature_indices: list[int]
) -> Tree:
    """Parse a tree's debug string, which lists nodes in pre-order and is the only way MLlib exposes them to Python."""
    nodes = iter(
        re.findall(
            r"If \(feature (\d+) (?:<= (\S+)|in \{(\S*)\})\)|Predict: (\S+)",
            tree.toDebugString,
        )
    )
    leaf_values, splits = [], []

    def parse_subtree() -> slice:
        (feature, threshold, categories, prediction), start = next(nodes), len(
            leaf_values
        )
        if feature:
            bound = (
                float(threshold)
                if threshold
                else [float(category) for category in categories.split(",")]
            )
            splits.append(
                Split(
                    feature_indices[int(feature)],
                    parse_subtree(),
                    parse_subtree(),
                    bound,
                )
            )
        else:
            leaf_values.append(float(prediction))
        return slice(start, len(leaf_values))

    if 2 * parse_subtree().stop - 1 != tree.numNodes:
        raise RuntimeError(
            f"the description of a tree with {tree.numNodes} nodes shows {len(leaf_values)} leaves"
        )
    # MLlib's margin is half the log odds.
    return Tree(2 * weight * np.array(leaf_values), splits)


def extract_trees(classifier: PipelineModel) -> list[Tree]:
    """Return the trees of a classifier fitted with `Boosting`, in boosting order."""
    slicer, gbt = classifier.stages[-2:]
    return [
        _parse_tree(tree, weight, slicer.getIndices())
        for tree, weight in zip(gbt.trees, gbt.treeWeights)
    ]


def with_leaf_indices(classifier: PipelineModel, df: DataFrame) -> DataFrame:
    """Score the rows and add the `LEAVES` array, which holds each row's leaf index in each tree."""
    *feature_stages, gbt = classifier.stages
    scored_df = gbt.transform(
        PipelineModel(feature_stages).transform(df), {gbt.leafCol: LEAVES}
    )
    return scored_df.withColumn(LEAVES, vector_to_array(LEAVES).cast("array<int>"))
