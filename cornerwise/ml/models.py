"""Fit, save and load MLlib pipelines for preprocessing, classification or both."""

from collections.abc import Collection, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cornerwise.ml.boosting import Boosting
from cornerwise.ml.stages import (
    FeatureAssembler,
    FeatureAssemblerModel,
    IndicatorEncoder,
    MedianScaler,
)
from cornerwise.operators.labels import get_feature_columns, filter_labelled_rows
from cornerwise.schemas import (
    FEATURES_SCHEMA,
    IDENTIFIERS_SCHEMA,
    LABEL,
    STANCES,
    UNKNOWN_STANCE,
    Columns,
    numeric_column_names,
)
from cornerwise.session import run_in_parallel
from cornerwise.sources.folders import Folder, resolve_read_path


def fit_preparation(
    matchups_df: DataFrame, feature_schema: Columns = FEATURES_SCHEMA
) -> PipelineModel:
    """Fit imputation and scaling for the numeric features, and one-hot encoding for both stance columns."""
    scaler = MedianScaler(inputCols=numeric_column_names(feature_schema))
    stance_encoder = IndicatorEncoder(inputCols=list(STANCES), fill=UNKNOWN_STANCE)
    fit_tasks = [
        lambda: scaler.fit(matchups_df),
        lambda: stance_encoder.fit(matchups_df),
    ]
    return PipelineModel(run_in_parallel(matchups_df.sparkSession, fit_tasks))


def fit_assembler(
    training: DataFrame,
    carried: Collection[str] = tuple(IDENTIFIERS_SCHEMA),
    matchup_features: bool = True,
) -> FeatureAssemblerModel:
    """Fit a feature assembler on all preprocessed columns except the label and the `carried` passthrough columns."""
    input_cols = list(get_feature_columns(training, carried))
    return FeatureAssembler(inputCols=input_cols, matchupFeatures=matchup_features).fit(
        training
    )


def fit_winner_model(
    matchups_df: DataFrame,
    keys: Sequence[str],
    feature_schema: Columns = FEATURES_SCHEMA,
    boosting: Boosting = Boosting(),
    matchup_features: bool = True,
) -> PipelineModel:
    """Fit an end-to-end pipeline that scores raw matchups using only the columns in `feature_schema`.

    Medians, scales and stance levels are fitted on all rows. The remaining stages use only labelled rows.
    """
    inputs_df = matchups_df.selectExpr(*keys, *feature_schema, LABEL)
    preprocessor = fit_preparation(inputs_df, feature_schema)
    train_df = filter_labelled_rows(preprocessor.transform(inputs_df))
    assembler = fit_assembler(train_df, keys, matchup_features)
    classifier = boosting.fit(assembler.transform(train_df), keys)
    return PipelineModel([*preprocessor.stages, assembler, *classifier.stages])


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting any existing model at `path`."""
    Folder(spark, path).publish(model.save)


def load_model(spark: SparkSession, *paths: str) -> PipelineModel:
    """Load models written by `save_model`, such as a preprocessor and a classifier, and chain them into one pipeline."""
    return PipelineModel(
        [
            stage
            for path in paths
            for stage in PipelineModel.load(resolve_read_path(spark, path)).stages
        ]
    )
