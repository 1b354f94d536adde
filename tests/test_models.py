"""Tests for the training jobs. Tree counts are low because each tree costs several Spark jobs at any data size."""

import math
import subprocess
import sys
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, expr, lit

from cornerwise.ml import diagnostics
from cornerwise.ml.boosting import Boosting, staged_metrics, with_predictions
from cornerwise.ml.models import load_model
from cornerwise.operators.metrics import accuracy_and_log_loss
from cornerwise.plans import selection, train
from cornerwise.queries import CUTOFF, features, models, scrapes_sql, streams
from cornerwise.schemas import (
    LABEL,
    MATCHUP_SCHEMA,
    PRE_FIGHT_FEATURES_SCHEMA,
    is_in_bout,
    numeric_column_names,
)
from cornerwise.sources.tables import read_input_stream, read_input_table, read_table
from cornerwise.streaming import monitoring
from tests.support.compare import assert_rows, create_duckdb_connection, collect_rows
from tests.support.outputs import read_csv_records, remove_success_marker
from tests.support.plain_crawl import plain_crawl
from tests.support.tables import read_rows

FEW_TREES = Boosting(trees=6)
ONE_TREE = Boosting(trees=1)
LABELS = {"Red": 1, "Blue": 0}


def accuracy(scores: list[dict]) -> float:
    assert all(0 <= row["red_probability"] <= 1 for row in scores)
    assert all(row["predicted"] == (row["red_probability"] > 0.5) for row in scores)
    return np.mean([row["predicted"] == row[LABEL] for row in scores])


def held_out(scores: list[dict]) -> list[dict]:
    test_rows = [row for row in scores if row["side"] == "test"]
    assert len(test_rows) == math.ceil(len(scores) / 5)
    return test_rows


def test_classifier_trains_writes_reports_and_reloads(spark, data_dir, tmp_path):
    scores = collect_rows(
        models.train_and_evaluate(spark, data_dir, tmp_path, Boosting(trees=20))
    )
    test_rows = held_out(scores)
    assert accuracy(test_rows) > 0.8
    assert_rows(features.stratified_split(spark, data_dir), scores)

    (overall,) = [
        record
        for record in read_csv_records(tmp_path / "accuracy")
        if record["scope"] == "all"
    ]
    report = {
        record["entry"]: record
        for record in read_csv_records(tmp_path / "classification_report")
    }
    assert (
        float(overall["accuracy"])
        == float(report["accuracy"]["f1"])
        == pytest.approx(accuracy(test_rows))
    )
    cells = read_csv_records(tmp_path / "confusion_matrix")
    matrix = {
        (int(cell["actual"]), int(cell["predicted"])): int(cell["scores"])
        for cell in cells
    }
    assert matrix == Counter((row[LABEL], row["predicted"]) for row in test_rows)

    model = load_model(spark, tmp_path / "model")
    assert model.stages[-1].getNumTrees == 20
    assert not {"row_id", LABEL, "side"} & {
        row.feature for row in model.stages[0].feature_names(spark).collect()
    }
    assert_rows(
        with_predictions(
            model,
            read_input_table(spark, data_dir, "training_rows").drop(LABEL),
            "row_id",
        ),
        scores,
    )


def test_pre_fight_model_ignores_in_bout_columns_and_input_partitioning(
    spark, data_dir, tmp_path
):
    scores = collect_rows(models.pre_fight_model(spark, data_dir, boosting=FEW_TREES))
    assert accuracy(held_out(scores)) > 0.6
    overrides = {name: lit(7) for name in MATCHUP_SCHEMA if is_in_bout(name)} | {
        "method": col("winner")
    }
    matchups_df = (
        read_input_table(spark, data_dir, "matchups")
        .withColumns(overrides)
        .repartition(3)
    )
    assert_rows(
        train.train_pre_fight_model(matchups_df, tmp_path, FEW_TREES).drop(
            "fight_url", "scraped_at"
        ),
        scores,
    )


def test_model_is_independent_of_core_count():
    command = [sys.executable, "-m", "tests.support.fit_alone"]
    repo_root = Path(__file__).parents[1]
    processes = [
        subprocess.Popen([*command, cores], cwd=repo_root, stdout=subprocess.PIPE)
        for cores in ("2", "4")
    ]
    two_core_probs, four_core_probs = (
        np.array(proc.communicate(timeout=600)[0].splitlines()[-1].split(), float)
        for proc in processes
    )
    assert len(two_core_probs) == 12_000 and len(set(two_core_probs)) > 100
    assert ((two_core_probs > 0.5) == (four_core_probs > 0.5)).all() and np.allclose(
        two_core_probs, four_core_probs, rtol=0, atol=1e-9
    )


def test_saved_model_scores_rows_independently_in_batch_and_streaming(
    spark, skewed_dir, tmp_path
):
    scores = collect_rows(
        models.score_with_saved_model(spark, skewed_dir, tmp_path, FEW_TREES)
    )
    matchups = read_rows(skewed_dir, "matchups")
    new_labels_by_id = {
        row["row_id"]: LABELS.get(row["winner"])
        for row in matchups
        if row["scraped_at"] >= CUTOFF
    }
    assert {row["row_id"]: row[LABEL] for row in scores} == new_labels_by_id
    assert accuracy([row for row in scores if row[LABEL] is not None]) > 0.7

    failing_stage = SQLTransformer(
        statement=f"SELECT * FROM __THIS__ WHERE assert_true(row_id < {max(new_labels_by_id)}, 'stopped') IS NULL"
    )
    failing_model = PipelineModel(
        [failing_stage, *load_model(spark, tmp_path / "model").stages]
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        monitoring.start_scoring(
            read_input_stream(spark, skewed_dir, "matchups"), failing_model, tmp_path
        ).final()
    for _ in range(2):
        streamed_df = streams.stream_scoring(spark, skewed_dir, tmp_path)
    assert streamed_df.count() == len(matchups)
    assert_rows(streamed_df.where("is_new").drop("is_new"), scores)


def test_pages_to_model_resumes_after_interruption(spark, small_dir, tmp_path):
    scores_df = models.pages_to_model(spark, small_dir, tmp_path, ONE_TREE)
    crawl = plain_crawl(small_dir)
    matchups = crawl.matchups(crawl.bout_links)
    labelled_rows = [
        row | {LABEL: LABELS[row["winner"]]}
        for row in matchups
        if row["winner"] in LABELS
    ]
    assert_rows(scores_df.drop("side", "predicted", "red_probability"), labelled_rows)

    raw_df = (
        read_table(spark, tmp_path / "build/matchups")
        .where("winner <> 'Draw'")
        .drop("winner")
    )
    model = load_model(
        spark, tmp_path / "prepare/preparation", tmp_path / "train/model"
    )
    assert_rows(
        with_predictions(model, raw_df, "index_url", "event_pos", "bout_pos"),
        collect_rows(scores_df),
    )

    remove_success_marker(tmp_path / "train/model")
    assert_rows(
        models.pages_to_model(spark, small_dir, tmp_path, ONE_TREE),
        collect_rows(scores_df),
    )
    rewrite_paths = [*tmp_path.rglob("v000002"), *tmp_path.rglob("_versions")]
    rewritten_outputs = {
        "/".join(path.relative_to(tmp_path).parts[:2]) for path in rewrite_paths
    }
    assert rewritten_outputs == {
        "build/stage_report",
        *(f"train/{name}" for name in ("scores", "model", *train.REPORTS)),
    }


def test_backtest_scores_bouts_from_cutoff_and_reports_majority_class_baseline(
    spark, data_dir, tmp_path
):
    scores_df = models.forecast_backtest(spark, data_dir, tmp_path, FEW_TREES)
    expected_bouts = create_duckdb_connection(data_dir).sql(
        f"""SELECT fight_url, first_seen, (winner = 'Red')::INT FROM ({scrapes_sql.PROFILES_AS_OF})
        WHERE winner IN ('Red', 'Blue') AND first_seen >= '{CUTOFF}'"""
    )
    assert_rows(
        scores_df.drop("predicted", "red_probability"), expected_bouts.fetchall()
    )
    accuracy_by_model = {
        record["model_name"]: float(record["accuracy"])
        for record in read_csv_records(tmp_path / "metrics")
    }
    red_win_rate = np.mean([row[LABEL] for row in collect_rows(scores_df)])
    assert accuracy_by_model == pytest.approx(
        {"forecast": accuracy(collect_rows(scores_df)), "commoner_class": red_win_rate}
    )


def test_contenders_are_paired_within_weight_class(spark, data_dir):
    contenders_by_class = create_duckdb_connection(data_dir).sql(
        f"""SELECT weight_class, list((url, wins, career_wins) ORDER BY wins DESC, url)[:16] FROM (
            SELECT weight_class, if(winner = 'Red', red_url, blue_url) AS url, count(*) AS wins,
                   max(if(winner = 'Red', red_profile, blue_profile)[1]) AS career_wins
            FROM ({scrapes_sql.BOUTS_WITH_PROFILES}) WHERE winner IN ('Red', 'Blue') GROUP BY 1, 2
        ) WHERE weight_class IS NOT NULL AND career_wins IS NOT NULL GROUP BY 1"""
    )
    expected = {
        (weight_class, red[0], blue[0], red[1], blue[1]): red[2] - blue[2]
        for weight_class, contenders in contenders_by_class.fetchall()
        for red, blue in permutations(contenders, 2)
    }
    actual = models.predict_contender_pairings(spark, data_dir, FEW_TREES).collect()
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert (
        np.corrcoef(
            [(expected[row[:-1]], row.red_probability) for row in actual], rowvar=False
        )[0, 1]
        > 0
    )


def test_staged_metrics_and_feature_importances_match_fitted_model(spark, data_dir):
    holdout = train.Holdout.of(read_input_table(spark, data_dir, "training_rows"))
    classifier = holdout.fit(FEW_TREES)
    test_df = holdout.assembled("test")
    slicer, gbt_model = classifier.stages
    three_tree_metrics_df = accuracy_and_log_loss(
        with_predictions(holdout.fit(Boosting(trees=3)), test_df, LABEL)
    )
    assert_rows(
        staged_metrics(classifier, test_df).where("trees = 3").drop("trees"),
        collect_rows(three_tree_metrics_df),
    )

    loss_curve = (
        models.boosting_loss_curve(spark, data_dir, FEW_TREES)
        .orderBy("trees")
        .toPandas()
    )
    assert list(2 * loss_curve.test_log_loss) == pytest.approx(
        list(gbt_model.evaluateEachIteration(slicer.transform(test_df)))
    )
    assert loss_curve.train_log_loss.is_monotonic_decreasing
    assert list(loss_curve.index[loss_curve.is_best]) == [
        loss_curve.test_log_loss.idxmin()
    ]

    importances = models.feature_importance(spark, data_dir, FEW_TREES).toPandas()
    assert list(importances["rank"]) == list(range(1, 16))
    assert importances.importance.is_monotonic_decreasing and importances.in_bout[0]
    assert list(importances.importance) == pytest.approx(
        sorted(gbt_model.featureImportances.toArray())[:-16:-1]
    )


def test_cross_validation_scores_each_row_once(spark, data_dir, tmp_path):
    scores_df = models.cross_validate_classifier(spark, data_dir, tmp_path, FEW_TREES)
    assert_rows(scores_df.select("row_id", LABEL), read_rows(data_dir, "training_rows"))
    scores = collect_rows(scores_df)
    assert accuracy(scores) > 0.7
    fold_accuracies = [
        accuracy([row for row in scores if row["fold"] == fold]) for fold in range(5)
    ]
    expected = dict(zip("01234", fold_accuracies)) | {
        "mean": np.mean(fold_accuracies),
        "deviation": np.std(fold_accuracies, ddof=1),
    }
    actual = {
        record["fold"]: float(record["accuracy"])
        for record in read_csv_records(tmp_path / "fold_metrics")
    }
    assert actual == pytest.approx(expected)


def test_cross_validation_cannot_learn_random_labels(spark, data_dir, tmp_path):
    random_labels_df = read_input_table(spark, data_dir, "training_rows").withColumn(
        LABEL, expr("pmod(hash(row_id), 2)")
    )
    assert (
        accuracy(
            collect_rows(
                selection.cross_validate(
                    random_labels_df, tmp_path, folds=2, boosting=FEW_TREES
                )
            )
        )
        < 0.55
    )


def test_tuning_uses_validation_split_and_saves_best_model(spark, small_dir, tmp_path):
    training_df = read_input_table(spark, small_dir, "training_rows")
    trials = collect_rows(
        models.tune_classifier(
            spark, small_dir, tmp_path, depths=(1, 3), tree_counts=(2, 4)
        )
    )
    train_size = training_df.count() * 4 // 5
    assert [(row["fit_rows"], row["validation_rows"]) for row in trials] == [
        (train_size * 4 // 5, math.ceil(train_size / 5))
    ] * 8
    (best_trial,) = [row for row in trials if row["is_best"]]
    assert best_trial["log_loss"] == min(row["log_loss"] for row in trials)
    saved_model = load_model(spark, tmp_path / "model").stages[-1]
    assert (
        saved_model.getMaxDepth(),
        saved_model.getStepSize(),
        saved_model.getNumTrees,
    ) == tuple(best_trial.values())[:3]
    assert (
        sum(
            int(cell["scores"])
            for cell in read_csv_records(tmp_path / "confusion_matrix")
        )
        == training_df.count() - train_size
    )


def test_logistic_baseline_converges_to_optimum(spark, data_dir):
    feature_names = numeric_column_names(PRE_FIGHT_FEATURES_SCHEMA)
    rows = read_rows(data_dir, "training_rows")
    design_matrix = np.array(
        [[*(row[name] for name in feature_names), 1] for row in rows]
    )
    labels = np.array([row[LABEL] for row in rows])
    weights = np.zeros(len(feature_names) + 1)
    ridge = len(rows) * np.diag([0.01] * len(feature_names) + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + ridge @ weights
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix + ridge, gradient
        )
    expected = dict(zip([*feature_names, "intercept"], np.exp(weights)))
    assert len(feature_names) == 44
    assert dict(models.logistic_baseline(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_no_model_is_fitted_on_single_class_or_invalid_labels(
    spark, small_dir, tmp_path
):
    training_df = read_input_table(spark, small_dir, "training_rows")
    assert (
        diagnostics.logistic_odds_ratios(
            training_df.where(f"{LABEL} = 1"), ["red_age"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no labelled rows"):
        train.train_and_evaluate(training_df.withColumn(LABEL, lit(2)), tmp_path)
