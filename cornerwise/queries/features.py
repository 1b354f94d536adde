"""Queries over `matchups` and `training_rows`: profiling, preprocessing, feature assembly and train/test splits."""

from datetime import datetime
from posixpath import join

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cornerwise.functions.times import is_before
from cornerwise.ml.models import fit_assembler, fit_preparation, load_model, save_model
from cornerwise.ml.stages import MATCHUP_FEATURES
from cornerwise.operators import column_stats, labels, splits
from cornerwise.plans import prepare
from cornerwise.queries import CUTOFF, split_at_cutoff, resolve_output_folder
from cornerwise.schemas import LABEL, MATCHUP_SCHEMA, NUMERIC_FEATURES, STANCES, quoted
from cornerwise.sources.csv_tables import write_csv
from cornerwise.sources.tables import read_input_table, write_table


def _read_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "matchups")


def _pack_prepared_rows(
    prepared_df: DataFrame, preprocessor: PipelineModel, *extra_cols: str
) -> DataFrame:
    """Pack preprocessed features into arrays so that the schema does not depend on the fitted stance categories."""
    _, stance_encoder = preprocessor.stages
    one_hot_exprs = [
        f"CAST(array({', '.join(map(quoted, stance_encoder.indicators(name)))}) AS array<boolean>) AS {name}_flags"
        for name in STANCES
    ]
    numeric_expr = f"array({', '.join(NUMERIC_FEATURES)}) AS numeric_features"
    return prepared_df.selectExpr(
        "row_id", "weight_class", "gender", numeric_expr, *extra_cols, *one_hot_exprs
    )


def prepare_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preprocessing job and return the labelled matchups, imputed, scaled and encoded."""
    result = prepare.prepare_training(
        _read_matchups(spark, data_dir), resolve_output_folder(spark, output)
    )
    return _pack_prepared_rows(result.table, result.preparation, LABEL)


def apply_saved_preparation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Transform new matchups with a saved `preparation` pipeline fitted only on those before the cutoff."""
    path = join(resolve_output_folder(spark, output), "preparation")
    historical_df, new_df = split_at_cutoff(_read_matchups(spark, data_dir), cutoff)
    save_model(spark, fit_preparation(historical_df), path)
    preprocessor = load_model(spark, path)
    return _pack_prepared_rows(preprocessor.transform(new_df), preprocessor)


def label_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each training label with both fighters' names. Writes `label_lookup` as CSV."""
    lookup_df = labels.label_lookup(_read_matchups(spark, data_dir), ["row_id"])
    write_csv(lookup_df, join(resolve_output_folder(spark, output), "label_lookup"))
    return lookup_df


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, missing count, distinct count and range of each of the 94 matchup columns."""
    return column_stats.missing_value_report(
        _read_matchups(spark, data_dir), MATCHUP_SCHEMA
    )


def fit_scaling_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the median, mean and standard deviation to impute and scale each numeric feature. Writes `statistics`."""
    statistics_df = column_stats.scaling_statistics(
        _read_matchups(spark, data_dir), NUMERIC_FEATURES
    )
    return write_table(
        statistics_df, join(resolve_output_folder(spark, output), "statistics")
    )


def category_vocabularies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sorted vocabularies for one-hot encoding stance, weight class and gender. Writes `levels`."""
    vocabularies_df = column_stats.build_vocabularies(_read_matchups(spark, data_dir))
    return write_table(
        vocabularies_df, join(resolve_output_folder(spark, output), "levels")
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the label to expose target leakage."""
    labelled_df = labels.filter_labelled_rows(
        labels.encode_winner(_read_matchups(spark, data_dir))
    )
    return column_stats.label_correlations(labelled_df, NUMERIC_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature in a single pass with bounded memory."""
    return column_stats.approximate_quartiles(
        _read_matchups(spark, data_dir), NUMERIC_FEATURES
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Measure each numeric feature's distribution drift since the cutoff, which indicates when to refit."""
    is_before_cutoff = is_before("scraped_at", cutoff)
    return column_stats.compute_distribution_drift(
        _read_matchups(spark, data_dir), NUMERIC_FEATURES, is_before_cutoff
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble the feature vector for each training row. Writes `feature_names` in vector order."""
    training_df = read_input_table(spark, data_dir, "training_rows")
    assembler = fit_assembler(training_df, ["row_id"])
    write_csv(
        assembler.feature_names(spark),
        join(resolve_output_folder(spark, output), "feature_names"),
    )
    return assembler.transform(training_df).select(
        "row_id", LABEL, *MATCHUP_FEATURES, "features"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Assign each training row to train or test using a stratified random split with exact sizes per label."""
    labels_df = read_input_table(spark, data_dir, "training_rows").select(
        "row_id", LABEL
    )
    return splits.stratified_split(labels_df, ["row_id"], test_share, seed)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows that duplicate a training row under the default split."""
    training_df = read_input_table(spark, data_dir, "training_rows")
    return splits.measure_split_leakage(
        splits.stratified_split(training_df, ["row_id"]),
        list(labels.get_feature_columns(training_df)),
    )
