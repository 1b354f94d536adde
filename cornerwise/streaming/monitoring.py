"""Streaming jobs for a deployed model: scoring new matchups and monitoring feature drift and accuracy."""

from collections.abc import Sequence
from posixpath import join

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from cornerwise.ml.boosting import with_predictions
from cornerwise.operators.column_stats import column_name_from_index, unpivot_numeric
from cornerwise.operators.metrics import HAS_VALID_CLASSES
from cornerwise.schemas import LABEL, NUMERIC_FEATURES
from cornerwise.session import WIDE_ROW_SETTINGS, configured
from cornerwise.streaming.runner import (
    StreamHandle,
    maintain_aggregate,
    deduplicate_stream,
    start,
)


def start_scoring(
    matchups: DataFrame,
    model: PipelineModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamHandle:
    """Score incoming matchups and append the results to `scores` with exactly-once semantics."""
    path = join(output_dir, "scores")
    scores_df = with_predictions(model, matchups, "row_id", "fight_url", "scraped_at")
    with configured(matchups.sparkSession, WIDE_ROW_SETTINGS):
        query = start(
            scores_df.writeStream.format("parquet").option("path", path),
            output_dir,
            trigger_interval,
        )
    return StreamHandle(
        query, lambda: matchups.sparkSession.read.schema(scores_df.schema).parquet(path)
    )


def start_feature_moments(
    matchups: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    feature_cols: Sequence[str] = tuple(NUMERIC_FEATURES),
) -> StreamHandle:
    """Track each feature's monthly null count, mean and population standard deviation to detect stale scaling."""
    monthly_df = matchups.withColumn("month", expr("trunc(date(scraped_at), 'month')"))
    moments_df = (
        unpivot_numeric(monthly_df, feature_cols, "month")
        .groupBy("month", "place")
        .agg(
            expr("count(value) AS present"),
            expr("count_if(value IS NULL) AS missing"),
            expr("avg(value) AS mean"),
            expr("stddev_pop(value) AS deviation"),
        )
    )
    feature_stats_df = moments_df.select(
        "month",
        column_name_from_index(feature_cols),
        "present",
        "missing",
        "mean",
        "deviation",
    )
    return maintain_aggregate(
        feature_stats_df, ["month", "column_name"], output_dir, trigger_interval
    )


def start_model_accuracy(
    scores: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamHandle:
    """Track each model's accuracy over four-week sliding windows that start every Monday."""
    predictions_df = scores.filter(HAS_VALID_CLASSES).select(
        "score_id", "model_name", "scored_at", "predicted", LABEL
    )
    # Windows are aligned to 1970-01-01, a Thursday, so offset them by four days to start on Monday.
    sliding_window = window(
        "scored_at", "28 days", slideDuration="7 days", startTime="4 days"
    )
    window_counts_df = (
        deduplicate_stream(predictions_df, "score_id")
        .groupBy("model_name", sliding_window)
        .agg(
            expr("count(*) AS scores"),
            expr(f"count_if(predicted = {LABEL}) AS correct"),
        )
    )
    accuracy_df = window_counts_df.selectExpr(
        "model_name",
        "date(window.start) AS period_start",
        "scores",
        "correct",
        "correct / scores AS accuracy",
    )
    return maintain_aggregate(
        accuracy_df, ["model_name", "period_start"], output_dir, trigger_interval
    )
