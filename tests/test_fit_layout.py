"""Tests for task parallelism and cluster memory limits during model training. All rows are synthetic."""

from threading import Lock

import pytest
from pyspark.ml.linalg import Vectors

from cornerwise.ml.boosting import Boosting, max_concurrent_fits, num_training_tasks
from cornerwise.ml.stages import FeatureAssembler, explode_nonzero_indices
from cornerwise.plans import selection
from cornerwise.schemas import LABEL
from tests.support.compare import assert_rows


@pytest.fixture
def training(spark):
    return spark.range(200).selectExpr(
        "id AS row_id", "double(id % 2) AS number", f"int(id % 2) AS {LABEL}"
    )


@pytest.fixture
def room_for_one_fit(monkeypatch):
    original_fit_stored = Boosting.fit_stored
    fit_lock = Lock()

    def fit_exclusively(*args):
        assert fit_lock.acquire(blocking=False), "two fits hold their rows at once"
        try:
            return original_fit_stored(*args)
        finally:
            fit_lock.release()

    monkeypatch.setattr("cornerwise.ml.boosting.MOST_CELLS_PER_CORE", 0)
    monkeypatch.setattr(Boosting, "fit_stored", fit_exclusively)


@pytest.mark.parametrize(
    ("rows", "tasks"), [(1, 1), (10**4, 4), (10**5, 10), (10**6, 12), (6 * 10**6, 36)]
)
def test_large_fit_uses_fewest_full_task_waves(rows, tasks):
    assert num_training_tasks(rows, 137) == tasks


def test_max_concurrent_fits_decreases_with_row_count():
    assert [
        max_concurrent_fits(num_rows, 137, 12) for num_rows in (10**6, 3 * 10**6, 10**9)
    ] == [6, 2, 1]


def test_cross_validation_fits_folds_sequentially_when_memory_is_limited(
    training, tmp_path, room_for_one_fit
):
    scores_df = selection.cross_validate(training, tmp_path, 2, Boosting(trees=1))
    assert_rows(
        scores_df.select("row_id", "predicted"),
        [(row_id, row_id % 2) for row_id in range(200)],
    )


def test_tuning_runs_trials_sequentially_when_memory_is_limited(
    training, tmp_path, room_for_one_fit
):
    trials_df = selection.tune(training, tmp_path, depths=[1], tree_counts=[1])
    assert_rows(trials_df.select("learning_rate", "accuracy"), [(0.1, 1.0), (0.2, 1.0)])


def test_explode_nonzero_indices_avoids_interpreted_lambdas(spark, capsys):
    vectors = [
        Vectors.dense(0, -2, -0.0, 1),
        Vectors.sparse(4, {0: 0, 2: 5}),
        Vectors.sparse(4, {}),
        None,
    ]
    indices_df = explode_nonzero_indices(
        spark.createDataFrame(enumerate(vectors), ["key", "vector"]), "vector", "key"
    )
    assert_rows(indices_df, [(0, 1), (0, 3), (1, 2)])
    indices_df.explain("formatted")
    assert "lambda" not in capsys.readouterr().out


def test_one_hot_encoding_avoids_interpreted_lambdas(spark, capsys):
    df = spark.createDataFrame(
        [(text, None) for text in ("", "a", "b", "c", None)],
        "text string, blank string",
    )
    assembler = FeatureAssembler(inputCols=df.columns).fit(df.filter("text < 'c'"))
    assembled_df = assembler.transform(df).select("text", "features")
    assert dict(assembled_df.collect()) == {
        "": [1, 0, 0],
        "a": [0, 1, 0],
        "b": [0, 0, 1],
        "c": [0] * 3,
        None: [0] * 3,
    }
    assembled_df.explain("formatted")
    assert "lambda" not in capsys.readouterr().out
