"""Tests for histogram-based boosting, with MLlib as the reference. The training data is synthetic."""

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from cornerwise.ml import histograms
from cornerwise.ml.boosting import Boosting, with_predictions
from cornerwise.ml.models import load_model, save_model
from cornerwise.schemas import LABEL
from tests.support.compare import assert_rows

MLLIB_LIMIT = "cornerwise.ml.boosting.MOST_CELLS_FOR_MLLIB"


def examples(spark, size: int, numbers: int = 4) -> DataFrame:
    """Generate labelled rows with `numbers` continuous features, then a sparse, a count, a binary and a constant one."""
    continuous_exprs = [f"hash(id, {i}) / 2e9D" for i in range(numbers)]
    other_exprs = [
        "IF(id % 3 = 0, hash(id, -1) / 2e9D, 0)",
        "pmod(hash(id, -2), 6)",
        "pmod(hash(id, -3), 2)",
        "1",
    ]
    df = spark.range(size).selectExpr(
        "id", f"array({', '.join(continuous_exprs + other_exprs)}) AS x"
    )
    signal_expr = (
        f"x[0] + x[1] * x[2] + x[{numbers}] + x[{numbers + 1}] / 5 - x[{numbers + 2}]"
    )
    labelled_df = df.selectExpr("*", f"int({signal_expr} > hash(id) / 5e8D) AS {LABEL}")
    return labelled_df.withColumn("feature_vector", array_to_vector("x"))


def read_saved_nodes(spark, model: PipelineModel, path) -> np.ndarray:
    model.stages[-1].save(str(path))
    nodes_df = (
        spark.read.parquet(str(path / "data"))
        .select("treeID", "nodeData.*")
        .orderBy("treeID", "id")
    )
    split_exprs = (
        "split.featureIndex",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
    )
    moments = [f"impurityStats[{i}] / rawCount" for i in range(3)]
    # MLlib saves -1 in place of the variance of a leaf for which it found no split.
    variance = f"IF(impurity = -1, {moments[2]} - pow({moments[1]}, 2), impurity)"
    flattened_df = nodes_df.selectExpr("*", *split_exprs, *moments, variance)
    return np.array(flattened_df.drop("split", "impurity", "impurityStats").collect())


def test_large_fit_uses_all_rows_bypasses_mllib_and_releases_caches(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        GBTClassifier,
        "_fit",
        lambda *_: pytest.fail("MLlib reads every cell at every level"),
    )
    df = examples(spark, 120_000, numbers=40)
    cached_before = set(spark._jsc.getPersistentRDDs())
    model = Boosting(trees=2).fit(df, ["id"])
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    model.stages[-1].save(str(tmp_path / "trees"))
    roots_df = spark.read.parquet(str(tmp_path / "trees/data")).filter(
        "nodeData.id = 0"
    )
    assert_rows(
        roots_df.select("treeID", "nodeData.rawCount"), [(0, 120_000), (1, 120_000)]
    )

    save_model(spark, model, tmp_path / "model")
    sample_df = df.filter("id < 500")
    loaded_model = load_model(spark, tmp_path / "model")
    assert (
        with_predictions(loaded_model, sample_df, "id").collect()
        == with_predictions(model, sample_df, "id").collect()
    )


@pytest.mark.parametrize("size", [6_000, 30_000])
def test_tree_nodes_match_mllib(spark, monkeypatch, tmp_path, size):
    df = examples(spark, size)
    config = Boosting(trees=5, max_depth=4, least_leaf_rows=50)
    expected = read_saved_nodes(spark, config.fit(df, ["id"]), tmp_path / "expected")
    monkeypatch.setattr(MLLIB_LIMIT, 0)
    monkeypatch.setattr("cornerwise.ml.growing.TREES_PER_CACHE", 2)
    actual = read_saved_nodes(spark, config.fit(df, ["id"]), tmp_path / "found")
    assert len(expected) > 100
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_model_is_independent_of_partitioning_block_size_and_pass_count(
    spark, monkeypatch
):
    def fit_and_describe() -> list[str]:
        model = Boosting(trees=3, max_depth=3).fit(examples(spark, 30_000), ["id"])
        return re.findall(r"If .*|Predict.*", model.stages[-1].toDebugString)

    monkeypatch.setattr(MLLIB_LIMIT, 0)
    expected = fit_and_describe()
    monkeypatch.setattr("cornerwise.ml.histograms.BLOCK_BYTES", 1)
    monkeypatch.setattr("cornerwise.ml.growing.MOST_CELLS_PER_PARTITION", 20_000)
    monkeypatch.setattr("cornerwise.ml.growing.MOST_BINS_PER_RESULT", 1)
    monkeypatch.setattr("cornerwise.ml.growing.MOST_RESULTS_AT_ONCE", 8)
    assert fit_and_describe() == expected and len(expected) == 45


@pytest.mark.parametrize(
    ("size", "labels", "nodes"), [(1, 1, 1), (60, 1, 1), (60, 2, 3)]
)
def test_sparse_rows_with_null_keys_split_only_on_positive_gain(
    spark, monkeypatch, size, labels, nodes
):
    monkeypatch.setattr(MLLIB_LIMIT, 0)
    rows = [(Vectors.sparse(3, {1: i % 2}), i % labels) for i in range(size)]
    df = spark.createDataFrame(rows, ["feature_vector", LABEL]).selectExpr(
        "*", "int(NULL) AS id"
    )
    model = Boosting(trees=2).fit(df, ["id"])
    assert [tree.numNodes for tree in model.stages[-1].trees] == [nodes, nodes]
    assert (
        with_predictions(model, df, LABEL).filter(f"predicted = {LABEL}").count()
        == size
    )


def test_evaluations_of_completed_trees_are_bounded(spark, monkeypatch):
    original_advanced = histograms._advanced
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(margins, words, steps):
        evaluation_count.add(len(margins) * len(steps))
        return original_advanced(margins, words, steps)

    monkeypatch.setattr(MLLIB_LIMIT, 0)
    monkeypatch.setattr(histograms, "_advanced", count_evaluations)
    Boosting(trees=20, max_depth=1).fit(examples(spark, 1_000), ["id"])
    assert 0 < evaluation_count.value <= 3 * 20 * 1_000


def test_chained_caches_do_not_change_nodes_and_are_released(
    spark, monkeypatch, tmp_path
):
    df = examples(spark, 2_000)
    config = Boosting(trees=7, max_depth=2)
    cached_before = set(spark._jsc.getPersistentRDDs())
    monkeypatch.setattr(MLLIB_LIMIT, 0)
    monkeypatch.setattr("cornerwise.ml.growing.TREES_PER_CACHE", 7)
    expected = read_saved_nodes(spark, config.fit(df, ["id"]), tmp_path / "expected")
    monkeypatch.setattr("cornerwise.ml.growing.TREES_PER_CACHE", 2)
    monkeypatch.setattr("cornerwise.ml.growing.CACHES_PER_LINEAGE", 2)
    np.testing.assert_array_equal(
        read_saved_nodes(spark, config.fit(df, ["id"]), tmp_path / "found"), expected
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_large_fit_does_not_checkpoint_feature_vectors(spark, monkeypatch):
    df = examples(spark, 30_000)
    checkpointed_dtypes = set()
    original_checkpoint = type(df).checkpoint

    def spy_checkpoint(input_df: DataFrame) -> DataFrame:
        checkpointed_dtypes.update(dtype for _, dtype in input_df.dtypes)
        return original_checkpoint(input_df)

    monkeypatch.setattr(MLLIB_LIMIT, 0)
    monkeypatch.setattr(type(df), "checkpoint", spy_checkpoint)
    Boosting(trees=1, max_depth=1).fit(df, ["id"])
    assert checkpointed_dtypes == {"bigint", "binary"}


def test_split_thresholds_match_mllib_with_null_and_duplicate_keys(
    spark, monkeypatch, tmp_path
):
    df = (
        examples(spark, 30_000)
        .selectExpr("*", "nullif(id % 3, 0) AS number")
        .coalesce(1)
    )
    config = Boosting(trees=1, max_depth=3, least_leaf_rows=50)
    expected = read_saved_nodes(
        spark, config.fit(df, ["number"]), tmp_path / "expected"
    )
    monkeypatch.setattr(MLLIB_LIMIT, 0)
    actual = read_saved_nodes(spark, config.fit(df, ["number"]), tmp_path / "found")
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_bin_sums_aggregates_all_blocks_of_a_partition():
    fields = [(0, 1, 2), (0, 2, 3)]
    block = (
        np.array([[0, 1, 5]], np.uint16),
        np.array([1, -1, -1], np.int8),
        np.zeros(3),
    )
    (sums,) = histograms.bin_sums(fields, 1.0, True, [], {}, [0], iter([block, block]))
    assert sums.tolist() == [[2 + 2j, -4 + 4j, 4j, 0, -2 + 2j]]
    (empty_sums,) = histograms.bin_sums(fields, 1.0, True, [], {}, [0], iter([]))
    assert empty_sums.tolist() == [[0] * 5]
