"""Queries that train, evaluate and apply winner prediction models."""

from collections.abc import Sequence
from datetime import date, datetime
from posixpath import join

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cornerwise.ml import diagnostics
from cornerwise.ml.boosting import Boosting, with_predictions
from cornerwise.ml.models import fit_winner_model, load_model, save_model
from cornerwise.operators.labels import encode_winner
from cornerwise.operators.latest import current_bouts, get_latest_profiles
from cornerwise.plans import end_to_end, forecast, selection, train
from cornerwise.queries import (
    AGES_AS_OF,
    CUTOFF,
    split_at_cutoff,
    resolve_output_folder,
)
from cornerwise.schemas import (
    BOUT_URLS_SCHEMA,
    LABEL,
    PRE_FIGHT_FEATURES_SCHEMA,
    SCRAPE_ORDER,
    numeric_column_names,
)
from cornerwise.sources.tables import read_input_table, write_table


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "training_rows")


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run the training job and return each row's train/test split and score. Saves the model and metrics."""
    return train.train_and_evaluate(
        _read_training_rows(spark, data_dir),
        resolve_output_folder(spark, output),
        boosting,
    )


def pages_to_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
    as_of: date = AGES_AS_OF,
) -> DataFrame:
    """Build, preprocess and train from `page_fetches`, and return the split and score of each bout with a winner."""
    fetches_df = read_input_table(spark, data_dir, "page_fetches")
    return end_to_end.run_pipeline_from_pages(
        fetches_df, resolve_output_folder(spark, output), as_of, boosting
    )


def pre_fight_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train on pre-fight features only and return each labelled matchup's split and score."""
    matchups_df = read_input_table(spark, data_dir, "matchups").drop(
        "fight_url", "scraped_at"
    )
    return train.train_pre_fight_model(
        matchups_df, resolve_output_folder(spark, output), boosting
    )


def fit_and_reload_winner_model(
    matchups_df: DataFrame, output_dir: str, boosting: Boosting
) -> PipelineModel:
    """Fit the full pipeline on raw matchups, save it as `model`, and return the reloaded model."""
    spark = matchups_df.sparkSession
    path = join(output_dir, "model")
    save_model(
        spark,
        fit_winner_model(encode_winner(matchups_df), ["row_id"], boosting=boosting),
        path,
    )
    return load_model(spark, path)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Score new matchups with a saved model trained on those before the cutoff. Writes `model` and `predictions`."""
    output_dir = resolve_output_folder(spark, output)
    historical_df, new_df = split_at_cutoff(
        read_input_table(spark, data_dir, "matchups"), cutoff
    )
    predictions_df = with_predictions(
        fit_and_reload_winner_model(historical_df, output_dir, boosting),
        encode_winner(new_df),
        "row_id",
        LABEL,
    )
    return write_table(predictions_df, join(output_dir, "predictions"))


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Backtest forecasts for the bouts after the cutoff, using only earlier bouts and profiles."""
    bouts_df, profiles_df = (
        read_input_table(spark, data_dir, name)
        for name in ("bout_scrapes", "profile_scrapes")
    )
    return forecast.backtest(
        bouts_df, profiles_df, cutoff, resolve_output_folder(spark, output), boosting
    )


def predict_contender_pairings(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict the red corner's win probability for every pairing of the top 16 fighters in each weight class."""
    scrapes_df = read_input_table(spark, data_dir, "bout_scrapes").select(
        *BOUT_URLS_SCHEMA, *SCRAPE_ORDER, "winner", "weight_class"
    )
    profiles_df = get_latest_profiles(
        read_input_table(spark, data_dir, "profile_scrapes")
    )
    return forecast.predict_contender_pairings(
        current_bouts(scrapes_df), profiles_df, boosting=boosting
    )


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the trained classifier's 15 most important features, flagging those that leak in-bout data."""
    holdout = train.Holdout.of(_read_training_rows(spark, data_dir))
    return diagnostics.feature_importance(
        holdout.fit(boosting), holdout.assembler.feature_names(spark)
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Compute each feature's contribution towards red or blue for every training row. Writes `feature_names`."""
    return train.explain_predictions(
        _read_training_rows(spark, data_dir),
        resolve_output_folder(spark, output),
        boosting,
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute training and holdout log loss after each tree, to show where overfitting starts."""
    holdout = train.Holdout.of(_read_training_rows(spark, data_dir))
    return diagnostics.loss_curve(
        holdout.fit(boosting), holdout.assembled("train"), holdout.assembled("test")
    )


def cross_validate_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return each training row's out-of-fold score from five-fold cross-validation."""
    return selection.cross_validate(
        _read_training_rows(spark, data_dir),
        resolve_output_folder(spark, output),
        boosting=boosting,
    )


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    **param_grid: Sequence
) -> DataFrame:
    """Run a grid search on a validation set (12 combinations by default). Saves the best model and its test metrics."""
    return selection.tune(
        _read_training_rows(spark, data_dir),
        resolve_output_folder(spark, output),
        **param_grid
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratios of an interpretable logistic regression baseline on the 44 numeric pre-fight features."""
    return diagnostics.logistic_odds_ratios(
        _read_training_rows(spark, data_dir),
        numeric_column_names(PRE_FIGHT_FEATURES_SCHEMA),
    )
