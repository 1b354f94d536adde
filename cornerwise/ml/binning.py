"""Bin and pack training examples into the compact format that boosting scans at every tree level.

A numeric feature has about 32 bins and an indicator has two, so several bin indices are packed into one 16-bit word
as mixed-radix digits. A histogram of a word's values then gives the bin counts of all its features at once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id, posexplode

from cornerwise.ml.stages import USABLE_FEATURES
from cornerwise.schemas import LABEL, make_unique_name
from cornerwise.sources.folders import checkpoint_frame

# MLlib's bin count and the sample size used to find split thresholds. All rows are then binned.
# A larger sample than expected can add one or two bins.
MAX_BINS = 32
SPLIT_SAMPLE_ROWS = 10_000
# A word fits two numeric features, and its histogram stays in the L1 cache.
MAX_WORD_VALUES = (MAX_BINS + 2) ** 2

# The location of a feature's packed bin index: (word index, stride, number of bins).
PackedField = tuple[int, int, int]
# Partitions rows and sorts them within partitions, deterministically on any cluster.
Partitioner = Callable[[DataFrame], DataFrame]


def _sample_like_mllib(
    examples: DataFrame, partitioner: Partitioner, fraction: float, seed: int
) -> DataFrame:
    """Return the rows MLlib would sample from materialized examples under this partitioning, shuffling only their keys.

    Uses the JVM RDD sampler because the Python and SQL samplers select different rows for the same seed.
    """
    if fraction == 1:
        return examples
    spark = examples.sparkSession
    row_id_col = make_unique_name("number", examples.columns)
    with_row_id = examples.withColumn(row_id_col, monotonically_increasing_id())
    row_ids_jdf = checkpoint_frame(partitioner(with_row_id).select(row_id_col))._jdf
    sampled_rdd = row_ids_jdf.rdd().sample(
        False,
        fraction,
        spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt(),
    )
    sampled_ids = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, row_ids_jdf.schema()), spark
    )
    return with_row_id.join(broadcast(sampled_ids), row_id_col, "left_semi")


def find_candidate_splits(
    examples: DataFrame,
    slicer: VectorSlicer,
    partitioner: Partitioner,
    size: int,
    seed: int,
) -> list[np.ndarray]:
    """Return each sliced feature's candidate splits in ascending order, matching MLlib's for these `size` examples."""
    fraction = min(1.0, SPLIT_SAMPLE_ROWS / size)
    expected_rows = fraction * size

    def find_feature_splits(group: pd.DataFrame) -> pd.DataFrame:
        counts = group["col"].value_counts().astype(float)
        if expected_rows - len(group) > 100 * np.finfo(float).eps * len(group):
            counts.loc[0.0] = expected_rows - len(group)
        values = np.sort(counts.index)
        cumulative_counts = counts.sort_index().cumsum().tolist()
        thresholds, target = [], expected_rows / MAX_BINS
        for i in range(len(values) - 1):
            if len(values) <= MAX_BINS or abs(cumulative_counts[i] - target) < abs(
                cumulative_counts[i + 1] - target
            ):
                thresholds.append((values[i] + values[i + 1]) / 2)
                target += expected_rows / MAX_BINS
        return pd.DataFrame({"pos": [group["pos"].iloc[0]], "borders": [thresholds]})

    sample = slicer.transform(_sample_like_mllib(examples, partitioner, fraction, seed))
    nonzero_values = sample.select(posexplode(vector_to_array(USABLE_FEATURES))).where(
        "col <> 0"
    )
    splits_by_feature = dict(
        nonzero_values.groupBy("pos")
        .applyInPandas(find_feature_splits, "pos int, borders array<double>")
        .collect()
    )
    return [
        np.array(splits_by_feature.get(feature_index, []))
        for feature_index in range(len(slicer.getIndices()))
    ]


def assign_packed_fields(splits: list[np.ndarray]) -> list[PackedField]:
    """Assign each feature a field in the first word with enough capacity (first-fit packing)."""
    fields = []
    word_cardinalities = np.ones(len(splits), int)
    for thresholds in splits:
        n_bins = len(thresholds) + 1
        word_index = int(np.argmax(word_cardinalities * n_bins <= MAX_WORD_VALUES))
        fields.append((word_index, int(word_cardinalities[word_index]), n_bins))
        word_cardinalities[word_index] *= n_bins
    return fields


def bin_examples(examples: DataFrame, splits: list[np.ndarray]) -> DataFrame:
    """Return `labels, words` for each batch of examples: one label byte per row, and a uint16 matrix of shape (words, rows)."""
    fields = assign_packed_fields(splits)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch[0].to_numpy(zero_copy_only=False)
            values = batch[1].flatten().to_numpy().reshape(len(batch), len(fields))
            if not (np.isin(labels, (0, 1)).all() and np.isfinite(values).all()):
                raise ValueError("every label must be 0 or 1, and every feature finite")
            words = np.zeros((max(fields)[0] + 1, len(batch)), np.uint16)
            for (word_index, stride, _), thresholds, feature_values in zip(
                fields, splits, values.T
            ):
                words[word_index] += (
                    np.searchsorted(thresholds, feature_values).astype(np.uint16)
                    * stride
                )
            yield pa.record_batch(
                {
                    "labels": [labels.astype(np.int8).tobytes()],
                    "words": [words.tobytes()],
                }
            )

    return examples.select(LABEL, vector_to_array(USABLE_FEATURES)).mapInArrow(
        pack_batches, "labels binary, words binary"
    )
