"""Histogram-based boosting for large tables, with one Spark aggregation per tree level over cached binned rows.

MLlib scans every feature of every row at every level. This implementation aggregates only the smaller child of
each split, one packed word of several features at a time, and derives the larger child by histogram subtraction.
Bins, gains and leaf values follow MLlib's rules, so the trees match MLlib's, except that the first split always
wins a tie.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched
from posixpath import join

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession

from cornerwise.ml.binning import (
    PackedField,
    Partitioner,
    find_candidate_splits,
    bin_examples,
    assign_packed_fields,
)
from cornerwise.ml.histograms import (
    BoostingStep,
    Tests,
    bin_sums,
    blocks,
    leaf_squares,
    renewed,
)
from cornerwise.sources.folders import (
    checkpoint_frame,
    create_scratch_dir,
    scratch_scope,
)
from cornerwise.sources.tables import create_small_table

# Maximum cells per cached partition, at about one byte each.
MOST_CELLS_PER_PARTITION = 100_000_000
# Cached margins are refreshed after this many trees. In between, tasks apply the newest trees on the fly.
TREES_PER_CACHE = 4
# Each cache derives from the previous one. After this many, rebuild from the checkpoint to keep the lineage short.
CACHES_PER_LINEAGE = 10
# Limits on the bins per task result (always at least one node's) and on the fan-in of the tree reduction.
MOST_BINS_PER_RESULT = 100_000
MOST_RESULTS_AT_ONCE = 64

_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass
class _Node:
    """A tree node with `sums` encoded like a histogram bin. If it splits, bins through `last_bin` go to node `left`."""

    sums: complex
    gain: float = -1.0
    feature: int = -1
    last_bin: int = -1
    left: int | None = None

    @property
    def rows(self) -> float:
        return self.sums.imag

    @property
    def mean(self) -> float:
        return self.sums.real / self.rows


def fit_by_histograms(
    estimator: GBTClassifier,
    examples_df: DataFrame,
    slicer: VectorSlicer,
    partitioner: Partitioner,
    size: int,
) -> GBTClassificationModel:
    """Fit on all `size` materialized examples, using the estimator's tree count, depth, rate, leaf size and seed."""
    spark = examples_df.sparkSession
    num_features = len(slicer.getIndices())
    thresholds = find_candidate_splits(
        examples_df, slicer, partitioner, size, estimator.getSeed()
    )
    fields = assign_packed_fields(thresholds)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        size * num_features / (parallelism * MOST_CELLS_PER_PARTITION)
    )
    batches_rdd = checkpoint_frame(
        bin_examples(slicer.transform(examples_df), thresholds).repartition(
            num_partitions
        )
    ).rdd
    # Residuals never exceed 4, so sums of multiples of this unit are exact in a double, in any order on any cluster.
    unit = 2.0 ** (size.bit_length() - 51)

    trees = []
    steps = []
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    persisted_rdds, pending_steps = [], []
    try:
        for cache_index, weight_batch in enumerate(batched(weights, TREES_PER_CACHE)):
            if cache_index % CACHES_PER_LINEAGE:
                cached = persisted_rdds[-1].map(partial(renewed, pending_steps))
            else:
                cached = batches_rdd.mapPartitions(partial(blocks, steps))
            persisted_rdds.append(cached.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            pending_steps = []
            for weight in weight_batch:
                sum_bins = partial(bin_sums, fields, unit, not trees, pending_steps)
                nodes = _grow_tree(
                    partial(_compute_histograms, cached, fields, sum_bins), estimator
                )
                trees.append(nodes)
                pending_steps.append(_build_boosting_step(nodes, fields, weight))
                # The first tree has materialized the new cache, so the previous one can be released.
                if len(persisted_rdds) > 1:
                    persisted_rdds.pop(0).unpersist()
            steps = steps + pending_steps
    finally:
        for cached in persisted_rdds:
            cached.unpersist()

    squared_sums = _sum_arrays(
        batches_rdd.mapPartitions(partial(blocks, [])).map(partial(leaf_squares, steps))
    )
    sums_by_tree = np.split(squared_sums, np.cumsum([len(nodes) for nodes in trees]))
    records = [
        _to_node_records(nodes, tree_sums.tolist(), thresholds)
        for nodes, tree_sums in zip(trees, sums_by_tree)
    ]
    return _to_mllib_model(spark, estimator, records, weights, num_features)


def _sum_arrays(arrays_rdd: RDD) -> np.ndarray:
    return arrays_rdd.treeReduce(
        np.add,
        max(
            1, math.ceil(math.log(arrays_rdd.getNumPartitions(), MOST_RESULTS_AT_ONCE))
        ),
    )


def _build_split_conditions(nodes: list[_Node], fields: list[PackedField]) -> Tests:
    def build_condition(node: _Node) -> tuple[int, int, int, int]:
        word, stride, num_bins = fields[node.feature]
        return word, num_bins * stride, (node.last_bin + 1) * stride, node.left

    return {
        node_id: build_condition(node)
        for node_id, node in enumerate(nodes)
        if node.left
    }


def _build_boosting_step(
    nodes: list[_Node], fields: list[PackedField], weight: float
) -> BoostingStep:
    return _build_split_conditions(nodes, fields), weight * np.array(
        [node.mean for node in nodes]
    )


def _compute_histograms(
    cached: RDD,
    fields: list[PackedField],
    summing: Callable,
    nodes: list[_Node],
    wanted: list[int],
) -> dict:
    """Return a histogram, indexed by feature and bin, for each node ID in `wanted`."""
    bins_per_feature = np.array([[num_bins] for *_, num_bins in fields])
    bin_mask = np.arange(bins_per_feature.max()) < bins_per_feature
    histograms = {}
    for node_ids in batched(
        wanted, max(1, MOST_BINS_PER_RESULT // int(bin_mask.sum()))
    ):
        sums = np.zeros((len(node_ids), *bin_mask.shape), complex)
        sums[:, bin_mask] = _sum_arrays(
            cached.mapPartitions(
                partial(summing, _build_split_conditions(nodes, fields), list(node_ids))
            )
        )
        histograms.update(zip(node_ids, sums))
    return histograms


def _grow_tree(
    compute_histograms: Callable[[list[_Node], list[int]], dict],
    estimator: GBTClassifier,
) -> list[_Node]:
    """Grow one tree level by level and return its nodes."""
    histograms, min_leaf_rows = (
        compute_histograms([], [0]),
        estimator.getMinInstancesPerNode(),
    )
    nodes = [_Node(complex(histograms[0][0].sum()))]
    for remaining_levels in reversed(range(estimator.getMaxDepth())):
        sibling_pairs = {}
        for node_id, histogram in histograms.items():
            if children := _split_node(
                nodes[node_id], histogram, min_leaf_rows, len(nodes)
            ):
                nodes += children
                smaller, larger = sorted(
                    range(len(nodes) - 2, len(nodes)),
                    key=lambda child: nodes[child].rows,
                )
                if remaining_levels and nodes[larger].rows >= 2 * min_leaf_rows:
                    sibling_pairs[smaller] = larger, histogram
        histograms = compute_histograms(nodes, list(sibling_pairs))
        histograms |= {
            larger: parent - histograms[smaller]
            for smaller, (larger, parent) in sibling_pairs.items()
        }
    return nodes


def _split_node(
    node: _Node, histogram: np.ndarray, min_leaf_rows: int, next_node_id: int
) -> list[_Node]:
    """Apply the split with the largest variance reduction in place. Return the children, or [] if there is no gain."""
    left = histogram.cumsum(axis=1).ravel()
    valid_splits = np.flatnonzero(
        (left.imag >= min_leaf_rows) & (node.rows - left.imag >= min_leaf_rows)
    )
    left, right = left[valid_splits], node.sums - left[valid_splits]
    gains = (
        left.imag
        * right.imag
        * ((left.real / left.imag - right.real / right.imag) / node.rows) ** 2
    )
    if gains.max(initial=0) < np.finfo(float).eps:
        return []
    best = gains.argmax()
    node.gain, node.left = float(gains[best]), next_node_id
    node.feature, node.last_bin = divmod(int(valid_splits[best]), histogram.shape[1])
    return [_Node(complex(left[best])), _Node(complex(right[best]))]


def _to_node_records(
    nodes: list[_Node], squared_sums: list[float], thresholds: list[np.ndarray]
) -> list[tuple]:
    """Convert a tree to MLlib `nodeData` records, bottom-up."""
    records = []
    for node_id, node in reversed(list(enumerate(nodes))):
        children, threshold = (-1, -1), []
        if node.left:
            children, threshold = (node.left, node.left + 1), [
                float(thresholds[node.feature][node.last_bin])
            ]
            squared_sums[node_id] = sum(squared_sums[child] for child in children)
        variance = max(0.0, squared_sums[node_id] / node.rows - node.mean**2)
        impurity_stats = [node.rows, node.sums.real, squared_sums[node_id]]
        split = (node.feature, threshold, -1)
        records.append(
            (
                node_id,
                node.mean,
                variance,
                impurity_stats,
                int(node.rows),
                node.gain,
                *children,
                split,
            )
        )
    return records


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: list[list[tuple]],
    weights: list[float],
    num_features: int,
) -> GBTClassificationModel:
    """Write the trees as a saved model and load it. MLlib accepts prebuilt trees only in this backward-compatible format."""

    def build_metadata(class_name: str, params: dict, **extra_metadata: int) -> str:
        base_metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            base_metadata
            | {"timestamp": 0, "paramMap": params, "defaultParamMap": {}}
            | extra_metadata
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    trees_df = create_small_table(
        spark, tree_rows, {"treeID": "int", "metadata": "string", "weights": "double"}
    )
    node_rows = [
        (tree_id, record) for tree_id, records in enumerate(trees) for record in records
    ]
    with scratch_scope():
        model_dir = create_scratch_dir(spark)
        create_small_table(spark, [[model_metadata]], {"value": "string"}).write.text(
            join(model_dir, "metadata")
        )
        trees_df.write.parquet(join(model_dir, "treesMetadata"))
        spark.createDataFrame(node_rows, _NODE_SCHEMA).write.parquet(
            join(model_dir, "data")
        )
        return GBTClassificationModel.read().session(spark).load(model_dir)
