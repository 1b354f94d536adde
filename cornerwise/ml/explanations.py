"""Per-row feature attribution: decompose the predicted log odds into feature contributions (Saabas, 2014).

A node's value is its tree's mean log-odds output over the training rows that reach it. Along a row's decision
path, each change in that value is attributed to the split feature, so contributions depend only on the leaf.
A single aggregation counts the training rows per leaf, and explaining predictions requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    transform,
    zeroifnull,
)

from cornerwise.functions.text import string_array_literal
from cornerwise.ml.stages import CHANCES, LEAVES, FeatureAssemblerModel
from cornerwise.ml.trees import Tree, extract_trees, with_leaf_indices


class _TreeAttributions(NamedTuple):
    """A tree's mean output, its split features, and each feature's contribution per leaf."""

    mean: float
    features: list[int]
    by_leaf: np.ndarray


def _credits(tree: Tree, rows: np.ndarray) -> _TreeAttributions:
    def node_value(leaves: slice) -> float:
        return np.average(
            tree.leaf_values[leaves],
            weights=rows[leaves] if rows[leaves].any() else None,
        )

    features = sorted({split.feature for split in tree.splits})
    by_leaf = np.zeros((len(rows), len(features)))
    for feature, left, right, _ in tree.splits:
        for child in (left, right):
            by_leaf[child, features.index(feature)] += node_value(child) - node_value(
                slice(left.start, right.stop)
            )
    return _TreeAttributions(float(node_value(slice(None))), features, by_leaf)


class Explainer:
    """Explains predictions relative to the assembled rows in `train_df`. `baseline` is their mean log odds."""

    def __init__(
        self,
        assembler: FeatureAssemblerModel,
        classifier: PipelineModel,
        train_df: DataFrame,
    ):
        self._assembler = assembler
        self._classifier = classifier
        trees = extract_trees(classifier)
        leaf_counts = [np.zeros(len(tree.leaf_values)) for tree in trees]
        leaves_df = with_leaf_indices(classifier, train_df).select(
            posexplode(LEAVES).alias("tree", "leaf")
        )
        # Safe to collect: there is at most one count per leaf, regardless of data size.
        for tree, leaf, count in leaves_df.groupBy("tree", "leaf").count().collect():
            leaf_counts[tree][leaf] = count
        self._credits = list(map(_credits, trees, leaf_counts))
        self.baseline = sum(attributions.mean for attributions in self._credits)

    def explain(self, assembled_df: DataFrame, *columns: str) -> DataFrame:
        """Return the given columns with `red_probability, log_odds, baseline, contributions, top_feature`.

        `contributions` has one element per feature, 0 for features not on the row's decision paths, and sums to
        `log_odds` minus `baseline`. `top_feature` has the largest absolute contribution; ties go to the lowest index.
        """
        # The UDF sums only the split features, plus feature 0, which is the top feature if all contributions are 0.
        used_indices = sorted(
            {0}.union(*(attributions.features for attributions in self._credits))
        )
        names = dict(
            self._assembler.feature_names(assembled_df.sparkSession)
            .filter(col("pos").isin(used_indices))
            .collect()
        )
        slots = np.full(self._assembler.width(), -1)
        slots[used_indices] = range(len(used_indices))
        slot_by_feature = from_json(lit(str(slots.tolist())), "array<int>")

        scored_df = with_leaf_indices(self._classifier, assembled_df).select(
            struct(*columns).alias("row"),
            vector_to_array(CHANCES)[1].alias("red_probability"),
            self._summed_credits(used_indices).alias("sums"),
        )
        return scored_df.select(
            "row.*",
            "red_probability",
            "sums.log_odds",
            lit(self.baseline).alias("baseline"),
            transform(
                slot_by_feature, lambda slot: zeroifnull(get("sums.credits", slot))
            ).alias("contributions"),
            get(
                string_array_literal([names[index] for index in used_indices]),
                "sums.top",
            ).alias("top_feature"),
        )

    def _summed_credits(self, used_indices: list[int]) -> Column:
        """Build a struct of the used features' contributions (`credits`), `log_odds` and the `top` feature's slot."""
        lookup_tables = [
            (
                np.searchsorted(used_indices, attributions.features),
                attributions.by_leaf.T.copy(),
            )
            for attributions in self._credits
        ]
        baseline = self.baseline

        @arrow_udf("struct<credits array<double>, log_odds double, top int>")
        def sum_contributions(leaves: pa.Array) -> pa.Array:
            leaf_indices = (
                leaves.flatten().to_numpy().reshape(len(leaves), len(lookup_tables))
            )
            # Store each feature's sums contiguously so that every addition accesses memory sequentially.
            sums = np.zeros((len(used_indices), len(leaves)))
            for (slots, by_feature), tree_leaves in zip(
                lookup_tables, leaf_indices.T.astype(np.intp, order="C")
            ):
                for slot, by_leaf in zip(slots, by_feature):
                    sums[slot] += by_leaf.take(tree_leaves)
            contributions = pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, len(used_indices), np.int32), sums.T.ravel()
            )
            top_slots = np.abs(sums).argmax(axis=0).astype(np.int32)
            return pa.StructArray.from_arrays(
                [contributions, sum(sums, baseline), top_slots],
                ["credits", "log_odds", "top"],
            )

        return sum_contributions(LEAVES)
