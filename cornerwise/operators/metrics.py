"""Model evaluation metrics. Each score row has `model_name`, the label, `predicted` and `red_probability`.

All class-based metrics are derived from each model's four confusion matrix counts, so the scores are
aggregated only once, on the map side.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from cornerwise.operators.latest import latest
from cornerwise.operators.splits import SEED
from cornerwise.operators.timelines import prior_sum, add_prior_aggregates
from cornerwise.schemas import LABEL
from cornerwise.sources.folders import materialize

HAS_VALID_CLASSES = f"{LABEL} IN (0, 1) AND predicted IN (0, 1)"
HAS_VALID_PROBABILITY = f"{LABEL} IN (0, 1) AND red_probability BETWEEN 0 AND 1"

# Probabilities are clipped to this minimum so that a single wrong prediction cannot make log loss infinite.
LOG_LOSS_EPSILON = 1e-15

CALIBRATION_BINS = 10
BOOTSTRAP_RESAMPLES = 20_000


def deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Select the score ID, model, label and `columns`, dropping any duplicate rows in the log."""
    return scores.select("score_id", "model_name", LABEL, *columns).distinct()


def confusion_counts(scores: DataFrame, *group_columns: str) -> DataFrame:
    """Return the four confusion matrix counts, named `n<actual><predicted>`, per model and group."""
    count_exprs = [
        expr(
            f"count_if({LABEL} = {actual} AND predicted = {predicted}) AS n{actual}{predicted}"
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return (
        scores.where(HAS_VALID_CLASSES)
        .groupBy("model_name", *group_columns)
        .agg(*count_exprs)
    )


def _class_present_sql(label: int) -> str:
    return f"n{label}{label} + n01 + n10 > 0"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _log_loss_sql(probability: str) -> str:
    return f"-ln(greatest({probability}, {LOG_LOSS_EPSILON}))"


def accuracy(scores: DataFrame) -> DataFrame:
    """Compute each model's accuracy and the majority-class baseline, overall and per `weight_class`."""
    counts = confusion_counts(scores, "weight_class")
    totals_by_scope = counts.groupingSets(
        [["model_name"], ["model_name", "weight_class"]], "model_name", "weight_class"
    ).agg(
        expr("IF(grouping(weight_class) = 1, 'all', 'class') AS scope"),
        expr("sum(n00 + n01 + n10 + n11) AS scores"),
        expr("sum(n00 + n11) AS correct"),
        expr("greatest(sum(n00 + n01), sum(n10 + n11)) AS commoner"),
    )
    return totals_by_scope.selectExpr(
        "model_name",
        "scope",
        "weight_class",
        "scores",
        "correct",
        "correct / scores AS accuracy",
        "commoner / scores AS majority_accuracy",
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count each model's scores by `actual` and `predicted` class, including zero counts for observed classes."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, n{actual}{predicted}, {_class_present_sql(actual)} AND {_class_present_sql(predicted)}"
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    matrix_sql = f"stack(4, {stack_args}) AS (actual, predicted, scores, listed)"
    return (
        confusion_counts(scores)
        .selectExpr("model_name", matrix_sql)
        .where("listed")
        .drop("listed")
    )


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and macro and weighted averages."""
    metric_names = ("precision", "recall", "f1")

    def class_metrics_sql(label: int) -> str:
        true_pos = f"n{label}{label}"
        predicted_pos = f"n0{label} + n1{label}"
        support = f"n{label}0 + n{label}1"
        return f"""struct({_safe_divide_sql(true_pos, predicted_pos)} AS precision, {_safe_divide_sql(true_pos, support)} AS recall,
                          {_safe_divide_sql(f"2 * {true_pos}", f"{predicted_pos} + {support}")} AS f1,
                          {support} AS support, {_class_present_sql(label)} AS listed) AS class{label}"""

    def weighted_average_exprs(weight_field: str) -> list[str]:
        blue_weight, red_weight = (
            f"double(class{label}.{weight_field})" for label in (0, 1)
        )
        return [
            f"({blue_weight} * class0.{name} + {red_weight} * class1.{name}) / ({blue_weight} + {red_weight})"
            for name in metric_names
        ]

    entries = {
        str(label): [
            f"class{label}.{name}" for name in (*metric_names, "support", "listed")
        ]
        for label in (0, 1)
    }
    entries["accuracy"] = ["NULL", "NULL", "correct / total", "total", "true"]
    entries["macro avg"] = [*weighted_average_exprs("listed"), "total", "true"]
    entries["weighted avg"] = [*weighted_average_exprs("support"), "total", "true"]
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    class_metrics = confusion_counts(scores).selectExpr(
        "model_name",
        class_metrics_sql(0),
        class_metrics_sql(1),
        "n00 + n11 AS correct",
        "n00 + n01 + n10 + n11 AS total",
    )
    report = class_metrics.selectExpr(
        "model_name",
        f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support, listed)",
    )
    return report.where("listed").drop("listed")


def accuracy_and_log_loss(scores: DataFrame, *group_columns: str) -> DataFrame:
    """Return `scores, accuracy, log_loss` per group, using only rows with a valid label, prediction and probability."""
    return (
        scores.where(f"{HAS_VALID_CLASSES} AND {HAS_VALID_PROBABILITY}")
        .groupBy(*group_columns)
        .agg(
            expr("count(*) AS scores"),
            expr(f"avg(double(predicted = {LABEL})) AS accuracy"),
            expr(
                f"avg({_log_loss_sql(f'IF({LABEL} = 1, red_probability, 1 - red_probability)')}) AS log_loss"
            ),
        )
    )


def _cumulative_label_counts(scores: DataFrame) -> DataFrame:
    """Count red and blue wins per model and distinct probability, with cumulative counts over lower probabilities."""
    labels = {"reds": 1, "blues": 0}
    counts = scores.where(HAS_VALID_PROBABILITY).groupBy(
        "model_name", "red_probability"
    )
    counts = materialize(
        counts.agg(
            *(
                expr(f"count_if({LABEL} = {label}) AS {name}")
                for name, label in labels.items()
            )
        )
    )
    cumulative_sums = {f"{name}_below": prior_sum(col(name)) for name in labels}
    return add_prior_aggregates(
        counts, ["model_name"], ["red_probability"], cumulative_sums
    )


def probability_metrics(scores: DataFrame) -> DataFrame:
    """Compute each model's log loss, Brier score and exact ROC AUC.

    AUC uses a cumulative count of blue wins over the distinct probabilities, avoiding pairwise comparisons.
    """
    log_loss_sql = f"reds * {_log_loss_sql('red_probability')} + blues * {_log_loss_sql('1 - red_probability')}"
    squared_error_sql = (
        "reds * pow(1 - red_probability, 2) + blues * pow(red_probability, 2)"
    )
    by_model = _cumulative_label_counts(scores).groupBy("model_name")
    return by_model.agg(
        expr("sum(reds + blues) AS scores"),
        expr(f"sum({log_loss_sql}) / sum(reds + blues) AS log_loss"),
        expr(f"sum({squared_error_sql}) / sum(reds + blues) AS brier"),
        expr(
            "try_divide(sum(reds * (blues_below + blues / 2)), double(sum(reds)) * sum(blues)) AS auc"
        ),
    )


def find_best_thresholds(scores: DataFrame) -> DataFrame:
    """Find the decision `threshold` that maximizes each model's accuracy, and compare it with the default of 0.5.

    Red is predicted above the threshold. The candidates are every probability the model produced, plus -1,
    which always predicts red. Ties go to the lowest threshold.
    """
    # Relative to always predicting red, a threshold gains the blue wins at or below it and loses the red wins there.
    gain_sql = "blues_below + blues - reds_below - reds"
    by_model = _cumulative_label_counts(scores).groupBy("model_name")
    best_thresholds = by_model.agg(
        expr("sum(reds + blues) AS scores"),
        expr("sum(reds) AS red_wins"),
        expr(
            f"max(struct({gain_sql} AS gain, -red_probability, red_probability AS threshold)) AS best"
        ),
        expr("sum(IF(red_probability > 0.5, reds, blues)) AS usual"),
    )
    return best_thresholds.selectExpr(
        "model_name",
        "scores",
        "IF(best.gain > 0, best.threshold, -1) AS threshold",
        "(red_wins + greatest(best.gain, 0)) / scores AS accuracy",
        "usual / scores AS accuracy_at_half",
    )


def calibration_table(scores: DataFrame, num_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Return the mean predicted probability and the observed red win rate per model and probability bin."""
    bin_index = expr(
        f"int(least(floor(red_probability * {num_bins}), {num_bins - 1})) AS band"
    )
    return (
        scores.where(HAS_VALID_PROBABILITY)
        .groupBy("model_name", bin_index)
        .agg(
            count("*").alias("scores"),
            avg("red_probability").alias("mean_probability"),
            avg(LABEL).alias("red_win_rate"),
        )
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Build McNemar's contingency table for each pair of models, using their latest scores on shared bouts.

    Each bout is reduced to a pattern of which models were correct, with one entry per model. Bouts are
    counted per pattern, so only the distinct patterns are exploded into model pairs.
    """
    correctness = scores.where(HAS_VALID_CLASSES).selectExpr(
        "model_name",
        "fight_url",
        "scored_at",
        "score_id",
        f"predicted = {LABEL} AS correct",
    )
    pattern_counts = (
        latest(correctness, ["fight_url", "model_name"], ["scored_at", "score_id"])
        .groupBy("fight_url")
        .agg(expr("sort_array(collect_list(struct(model_name, correct))) AS pattern"))
        .groupBy("pattern")
        .count()
    )
    exploded = pattern_counts.selectExpr("*", "posexplode(pattern) AS (place, first)")
    pairs = exploded.selectExpr(
        "count", "first", "explode(slice(pattern, place + 2, size(pattern))) AS second"
    )
    cell_conditions = {
        "bouts": "true",
        "both_right": "first.correct AND second.correct",
        "only_first_right": "first.correct AND NOT second.correct",
        "only_second_right": "second.correct AND NOT first.correct",
        "both_wrong": "NOT (first.correct OR second.correct)",
    }
    contingency_tables = pairs.groupBy(
        expr("first.model_name AS first_model"),
        expr("second.model_name AS second_model"),
    ).agg(
        *(
            expr(f"sum(IF({condition}, count, 0)) AS {name}")
            for name, condition in cell_conditions.items()
        )
    )
    chi_square = "try_divide(pow(only_first_right - only_second_right, 2), only_first_right + only_second_right)"
    return contingency_tables.selectExpr("*", f"{chi_square} AS chi_square")


def accuracy_intervals(
    scores: DataFrame, num_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and red-class F1.

    Both metrics depend only on a resample's confusion counts, which follow a multinomial distribution.
    Sampling the counts directly is equivalent to resampling rows, at a cost independent of the row count.
    """

    def compute_metric(metric: str, counts: np.ndarray) -> np.ndarray:
        n00, n01, n10, n11 = counts.T
        numerator = n00 + n11 if metric == "accuracy" else 2 * n11
        return numerator / np.maximum(numerator + n01 + n10, 1)

    def compute_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model_name, counts in zip(
                batch["model_name"], batch[["n00", "n01", "n10", "n11"]].to_numpy()
            ):
                samples = np.random.default_rng(seed).multinomial(
                    counts.sum(), counts / counts.sum(), num_resamples
                )
                yield pd.DataFrame(
                    (
                        model_name,
                        metric,
                        counts.sum(),
                        compute_metric(metric, counts),
                        *bounds,
                    )
                    for metric in ("accuracy", "f1")
                    for bounds in [
                        np.quantile(compute_metric(metric, samples), [0.025, 0.975])
                    ]
                )

    schema = "model_name string, metric string, scores bigint, estimate double, lower double, upper double"
    return confusion_counts(scores).mapInPandas(compute_intervals, schema)
