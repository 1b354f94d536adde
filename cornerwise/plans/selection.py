"""Cross-validation and hyperparameter tuning. Models are fitted concurrently as far as memory allows."""

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain, product
from operator import itemgetter
from posixpath import join
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cornerwise.ml.boosting import (
    Boosting,
    max_concurrent_fits,
    staged_metrics,
    with_predictions,
)
from cornerwise.ml.models import fit_assembler
from cornerwise.operators.labels import filter_labelled_rows, ensure_key_columns
from cornerwise.operators.metrics import accuracy_and_log_loss
from cornerwise.operators.splits import assign_stratified_folds, stratified_split
from cornerwise.plans.train import Holdout
from cornerwise.schemas import LABEL
from cornerwise.session import run_in_parallel
from cornerwise.sources.csv_tables import write_csv
from cornerwise.sources.folders import materialize, release
from cornerwise.sources.tables import create_small_table, write_table

TRIAL_SCHEMA = {
    "max_depth": "int",
    "learning_rate": "double",
    "trees": "int",
    "fit_rows": "bigint",
    "validation_rows": "bigint",
    "log_loss": "double",
    "accuracy": "double",
    "is_best": "boolean",
}


class _Trial(NamedTuple):
    """A hyperparameter combination and its metrics. Sorts best first: by log loss, with ties going to the simpler model."""

    log_loss: float
    trees: int
    max_depth: int
    learning_rate: float
    accuracy: float
    validation_rows: int


def _materialize_splits(
    assembled_df: DataFrame, keys: Sequence[str], split_col: str
) -> tuple[DataFrame, Counter]:
    """Materialize the examples once for all fits, and return them with the row count of each split."""
    materialized_df = materialize(
        assembled_df.select(*keys, split_col, "feature_vector", LABEL)
    )
    return materialized_df, Counter(
        dict(materialized_df.groupBy(split_col).count().collect())
    )


def cross_validate(
    training_df: DataFrame,
    output_dir: str,
    folds: int = 5,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return out-of-fold predictions, scoring each labelled row with a classifier fitted without its `fold`.

    Writes `scores` and `fold_metrics`, which holds each fold's accuracy and log loss along with their mean
    and sample standard deviation.
    """
    spark = training_df.sparkSession
    training_df, keys = ensure_key_columns(training_df)
    assembler = fit_assembler(training_df)
    examples_df = assembler.transform(filter_labelled_rows(training_df)).select(
        *keys, "feature_vector", LABEL
    )
    folds_df, fold_sizes = _materialize_splits(
        assign_stratified_folds(examples_df, keys, folds), keys, "fold"
    )

    def score_fold(fold: int) -> DataFrame:
        classifier = boosting.fit_stored(
            folds_df.filter(f"fold <> {fold}"),
            keys,
            fold_sizes.total() - fold_sizes[fold],
        )
        return with_predictions(
            classifier, folds_df.filter(f"fold = {fold}"), *keys, "fold", LABEL
        )

    rows_per_fit = fold_sizes.total() - fold_sizes.total() // folds
    max_concurrency = max_concurrent_fits(
        rows_per_fit, assembler.width(), spark.sparkContext.defaultParallelism
    )
    fold_scores = run_in_parallel(
        spark, [partial(score_fold, fold) for fold in range(folds)], max_concurrency
    )
    scores_df = write_table(
        reduce(DataFrame.union, fold_scores), join(output_dir, "scores")
    )
    release(folds_df)
    write_csv(_compute_fold_metrics(scores_df), join(output_dir, "fold_metrics"))
    return scores_df


def _compute_fold_metrics(scores_df: DataFrame) -> DataFrame:
    report_df = per_fold_df = accuracy_and_log_loss(
        scores_df.withColumn("fold", col("fold").cast("string")), "fold"
    )
    for name, agg_func in (("mean", "avg"), ("deviation", "stddev_samp")):
        agg_exprs = (
            f"{agg_func}({metric}) AS {metric}" for metric in ("accuracy", "log_loss")
        )
        report_df = report_df.unionByName(
            per_fold_df.selectExpr(f"'{name}' AS fold", *agg_exprs),
            allowMissingColumns=True,
        )
    return report_df


def tune(
    training_df: DataFrame,
    output_dir: str,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.1, 0.2),
    tree_counts: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Run a grid search against a validation set drawn from the training split, and return the trials.

    A smaller ensemble is a prefix of a larger one, so one fit per depth and learning rate covers all tree
    counts. The combination with the lowest log loss is refitted on the full training split. Only that model
    is evaluated on the test split, and `evaluate_and_save` writes it.
    """
    spark = training_df.sparkSession
    holdout = Holdout.of(training_df)
    keys = holdout.keys
    inner_split_df, split_sizes = _materialize_splits(
        stratified_split(holdout.assembled("train"), keys), keys, "side"
    )
    inner_train_df = inner_split_df.filter("side = 'train'")

    def run_trials(depth: int, learning_rate: float) -> list[_Trial]:
        largest_model = Boosting(max(tree_counts), depth, learning_rate).fit_stored(
            inner_train_df, keys, split_sizes["train"]
        )
        metrics_df = staged_metrics(
            largest_model, inner_split_df.filter("side = 'test'")
        ).filter(col("trees").isin(*tree_counts))
        return [
            _Trial(
                row.log_loss, row.trees, depth, learning_rate, row.accuracy, row.scores
            )
            for row in metrics_df.collect()
        ]

    fit_tasks = [
        partial(run_trials, depth, learning_rate)
        for depth, learning_rate in product(depths, learning_rates)
    ]
    max_concurrency = max_concurrent_fits(
        split_sizes["train"],
        holdout.assembler.width(),
        spark.sparkContext.defaultParallelism,
    )
    trials = list(chain(*run_in_parallel(spark, fit_tasks, max_concurrency)))
    best_trial = min(trials)
    best_model = Boosting(
        best_trial.trees, best_trial.max_depth, best_trial.learning_rate
    ).fit_stored(inner_split_df, keys, split_sizes.total())
    release(inner_split_df)
    holdout.evaluate_and_save(best_model, output_dir, "tuned")

    trial_rows = [
        trial._asdict()
        | {"fit_rows": split_sizes["train"], "is_best": trial is best_trial}
        for trial in trials
    ]
    return write_table(
        create_small_table(
            spark, map(itemgetter(*TRIAL_SCHEMA), trial_rows), TRIAL_SCHEMA
        ),
        join(output_dir, "trials"),
    )
