"""Evaluation queries over `holdout_scores`, the holdout predictions of previously trained models."""

from pyspark.sql import DataFrame, SparkSession

from cornerwise.operators import metrics
from cornerwise.sources.tables import read_input_table


def _scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return metrics.deduplicate_scores(
        read_input_table(spark, data_dir, "holdout_scores"), *columns
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and the majority-class baseline, overall and per weight class."""
    return metrics.accuracy(_scores(spark, data_dir, "predicted", "weight_class"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and macro and weighted averages."""
    return metrics.classification_report(_scores(spark, data_dir, "predicted"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_scores(spark, data_dir, "predicted"))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss, Brier score and exact ROC AUC."""
    return metrics.probability_metrics(_scores(spark, data_dir, "red_probability"))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold on `red_probability` that maximizes each model's accuracy."""
    return metrics.find_best_thresholds(_scores(spark, data_dir, "red_probability"))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed red win rate, in ten bins."""
    return metrics.calibration_table(_scores(spark, data_dir, "red_probability"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the bouts that both scored."""
    return metrics.compare_models(read_input_table(spark, data_dir, "holdout_scores"))


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and F1."""
    return metrics.accuracy_intervals(_scores(spark, data_dir, "predicted"))
