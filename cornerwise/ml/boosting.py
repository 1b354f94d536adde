"""Gradient-boosted tree classifier: configuration, training, prediction and staged evaluation."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cornerwise.ml.growing import fit_by_histograms
from cornerwise.ml.stages import CHANCES, USABLE_FEATURES, explode_nonzero_indices
from cornerwise.ml.trees import extract_trees
from cornerwise.operators.metrics import LOG_LOSS_EPSILON
from cornerwise.operators.splits import SEED
from cornerwise.schemas import LABEL
from cornerwise.session import WIDE_ROW_SETTINGS, configured
from cornerwise.sources.folders import (
    checkpoint_frame,
    materialize_with_count,
    scratch_scope,
)

# Every tree level is a Spark job in which each task sends a full set of histograms. That overhead costs about
# as much as processing this many rows.
MIN_ROWS_PER_TASK = 1_000
# MLlib bins every row into a dense array at four bytes per feature, even if the vector is sparse.
MAX_CELLS_PER_TASK = 25_000_000
# A level waits for its last task, so large fits use a multiple of this task count, which many core counts divide.
TASKS_PER_WAVE = 12
# Concurrent fits keep all their binned rows cached. This many cells take about 350 MB.
MOST_CELLS_PER_CORE = 75_000_000
# Up to this many cells, job startup dominates training time, so cheaper passes over the data do not help.
MOST_CELLS_FOR_MLLIB = 5_000_000


def num_training_tasks(num_rows: int, num_features: int) -> int:
    """Return the task count for the fewest full waves in which each task's binned rows fit in memory.

    Datasets too small to justify a full wave use fewer tasks.
    """
    min_tasks = math.ceil(num_rows * num_features / MAX_CELLS_PER_TASK)
    if min_tasks > TASKS_PER_WAVE:
        return TASKS_PER_WAVE * math.ceil(min_tasks / TASKS_PER_WAVE)
    return max(
        min_tasks,
        min(math.ceil(math.sqrt(num_rows / MIN_ROWS_PER_TASK)), TASKS_PER_WAVE),
    )


def max_concurrent_fits(num_rows: int, num_features: int, num_cores: int) -> int:
    """Return how many fits can run concurrently before cached rows spill to disk and are reread at every level."""
    return max(1, num_cores * MOST_CELLS_PER_CORE // max(1, num_rows * num_features))


@dataclass(frozen=True)
class Boosting:
    """Classifier hyperparameters. MLlib does not regularize leaf values, so a minimum leaf size is used instead."""

    trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.2
    least_leaf_rows: int = 10
    seed: int = SEED

    def fit(self, assembled_df: DataFrame, keys: Sequence[str]) -> PipelineModel:
        """Fit a classifier on assembled rows, materializing them for the duration of training."""
        with scratch_scope():
            with configured(assembled_df.sparkSession, WIDE_ROW_SETTINGS):
                examples_df, size = materialize_with_count(
                    assembled_df.select(*keys, "feature_vector", LABEL)
                )
            return self.fit_stored(examples_df, keys, size)

    def usable_features(self, examples_df: DataFrame) -> list[int]:
        """Return the indices of the features that a tree could split on.

        One side of any split contains only rows where the feature is nonzero. A feature with fewer nonzero rows
        than the minimum leaf size, such as a rare category's indicator, can be dropped without changing any tree.
        """
        counts_df = (
            explode_nonzero_indices(examples_df, "feature_vector")
            .groupBy("pos")
            .count()
        )
        return sorted(
            row.pos
            for row in counts_df.filter(col("count") >= self.least_leaf_rows).collect()
        )

    def fit_stored(
        self, examples_df: DataFrame, keys: Sequence[str], size: int
    ) -> PipelineModel:
        """Fit a classifier with log loss on `size` assembled rows that are cheap to reread.

        The result has two stages: a slicer that selects the `usable_features`, and the tree ensemble.
        Candidate splits are sampled by partition and row position, so partitioning depends only on the
        row count, feature count and keys. This makes the model reproducible on any cluster.
        """
        if size == 0:
            raise ValueError("there are no labelled rows to fit a classifier on")
        usable_indices = self.usable_features(examples_df) or [0]
        slicer = VectorSlicer(
            inputCol="feature_vector", outputCol=USABLE_FEATURES, indices=usable_indices
        )

        def partition_and_sort(df: DataFrame) -> DataFrame:
            return df.repartition(
                num_training_tasks(size, len(usable_indices)), *keys
            ).sortWithinPartitions(*keys)

        gbt = GBTClassifier(
            featuresCol=USABLE_FEATURES,
            labelCol=LABEL,
            predictionCol="",
            lossType="logistic",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.least_leaf_rows,
            seed=self.seed,
        )
        gbt.setRawPredictionCol("").setProbabilityCol(CHANCES)
        if size * len(usable_indices) > MOST_CELLS_FOR_MLLIB:
            return PipelineModel(
                [
                    slicer,
                    fit_by_histograms(
                        gbt, examples_df, slicer, partition_and_sort, size
                    ),
                ]
            )
        # Checkpoint to truncate the lineage, or each of MLlib's many jobs would ship the full plan to its tasks.
        partitioned_df = checkpoint_frame(
            partition_and_sort(slicer.transform(examples_df)).select(
                USABLE_FEATURES, LABEL
            )
        )
        return PipelineModel([slicer, gbt.fit(partitioned_df)])


def with_predictions(
    model: PipelineModel, df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the given columns with the `predicted` class and red's win probability, `red_probability`."""
    probability = vector_to_array(model.stages[-1].getProbabilityCol())[1]
    return model.transform(df).select(
        *columns,
        (probability > 0.5).cast("int").alias("predicted"),
        probability.alias("red_probability"),
    )


def staged_metrics(classifier: PipelineModel, assembled_df: DataFrame) -> DataFrame:
    """Return `trees, scores, log_loss, accuracy` for the classifier after each boosting iteration.

    All iterations are evaluated in one pass. Each batch is scored with vectorized column operations, which is
    far cheaper than asking MLlib for each row's leaves, and emits only partial aggregates.
    """
    fitted_trees = extract_trees(classifier)
    used_indices = sorted(
        {split.feature for tree in fitted_trees for split in tree.splits}
    ) or [0]
    trees = [
        (tree.leaf_values, [tuple(split) for split in tree.splits])
        for tree in fitted_trees
    ]
    max_loss = -math.log(LOG_LOSS_EPSILON)

    def predict_leaves(
        features: dict[int, np.ndarray], splits: list[tuple]
    ) -> np.ndarray:
        # Splits are listed after their descendants, and each subtree is keyed by its first leaf index.
        subtree_leaves = dict(
            enumerate(np.arange(len(splits) + 1, dtype=np.min_scalar_type(len(splits))))
        )
        for feature, left, right, bound in splits:
            goes_left = (
                np.isin(features[feature], bound)
                if isinstance(bound, list)
                else features[feature] <= bound
            )
            right_leaves = subtree_leaves.pop(right.start)
            subtree_leaves[left.start] = right_leaves - goes_left.view(np.uint8) * (
                right_leaves - subtree_leaves[left.start]
            )
        return subtree_leaves[0]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = dict(
                zip(
                    used_indices,
                    batch[1]
                    .flatten()
                    .to_numpy()
                    .reshape(len(batch), len(used_indices))
                    .T.copy(),
                )
            )
            red_won = batch[0].to_numpy(zero_copy_only=False) == 1
            log_odds = np.zeros(len(batch))
            sums = []
            for num_trees, (leaf_values, splits) in enumerate(trees, 1):
                log_odds += leaf_values.take(predict_leaves(features, splits))
                total_loss = np.minimum(
                    np.logaddexp(0, np.where(red_won, -log_odds, log_odds)), max_loss
                ).sum()
                num_correct = np.count_nonzero((log_odds > 0) == red_won)
                sums.append(
                    {
                        "trees": np.int32(num_trees),
                        "scores": len(batch),
                        "losses": total_loss,
                        "correct": num_correct,
                    }
                )
            yield pa.RecordBatch.from_pylist(sums)

    *preprocessing, slicer, _ = classifier.stages
    used_slicer = VectorSlicer(
        inputCol=slicer.getInputCol(), outputCol=USABLE_FEATURES, indices=used_indices
    )
    features_df = (
        PipelineModel([*preprocessing, used_slicer])
        .transform(assembled_df)
        .select(LABEL, vector_to_array(USABLE_FEATURES))
    )
    sums_df = features_df.mapInArrow(
        aggregate_batches, "trees int, scores bigint, losses double, correct bigint"
    )
    return sums_df.groupBy("trees").agg(
        expr("sum(scores) AS scores"),
        expr("sum(losses) / sum(scores) AS log_loss"),
        expr("sum(correct) / sum(scores) AS accuracy"),
    )
