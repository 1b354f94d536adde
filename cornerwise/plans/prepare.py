"""Preprocessing job that builds the training table and its label lookup from the matchup table."""

from collections.abc import Iterable, Sequence
from posixpath import join
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cornerwise.ml.models import fit_preparation, save_model
from cornerwise.operators.labels import (
    drop_non_features,
    encode_winner,
    get_feature_columns,
    get_identifier_columns,
    label_lookup,
    filter_labelled_rows,
    require_columns,
    ensure_key_columns,
)
from cornerwise.schemas import (
    IDENTIFIERS_SCHEMA,
    MATCHUP_SCHEMA,
    LEGACY_ATTEMPTS_SCHEMA,
    LEGACY_DIFFERENCE_SCHEMA,
    STANCES,
    Columns,
)
from cornerwise.session import run_in_parallel
from cornerwise.sources.csv_tables import read_csv, write_csv

OUTPUTS = ("training_table", "label_lookup", "preparation")
DECLARED_SCHEMA = MATCHUP_SCHEMA | LEGACY_ATTEMPTS_SCHEMA | LEGACY_DIFFERENCE_SCHEMA


class PreparationResult(NamedTuple):
    """The training table and the fitted preprocessing pipeline that produced it."""

    table: DataFrame
    preparation: PipelineModel


def read_matchups_csv(
    spark: SparkSession, path: str, extra: Columns | None = None
) -> DataFrame:
    """Read a matchup table from CSV with the declared schema, including any identifier columns present.

    Additional columns also become features. They take their types from `extra`, or have them inferred.
    """
    return read_csv(
        spark, path, IDENTIFIERS_SCHEMA | DECLARED_SCHEMA | (extra or {}), further=True
    )


def prepare_training(
    matchups_df: DataFrame,
    output_dir: str,
    also_drop: Iterable[str] = (),
    keys: Sequence[str] | None = None,
) -> PreparationResult:
    """Label the matchups, drop non-feature columns, impute, scale and encode, and keep the labelled rows.

    Statistics and stance levels are fitted on all rows, including draws. Writes `training_table` and
    `label_lookup` as CSV, and saves the fitted `preparation` pipeline. The standard identifier columns pass
    through unchanged. If `keys` is given, only those columns do.
    """
    spark = matchups_df.sparkSession
    require_columns(matchups_df, ["winner", *STANCES])
    matchups_df, _ = ensure_key_columns(matchups_df, keys)
    id_cols = get_identifier_columns(matchups_df, keys)
    inputs_df = drop_non_features(encode_winner(matchups_df)).drop(*also_drop)
    preparation = fit_preparation(inputs_df, get_feature_columns(inputs_df, id_cols))
    training_df = filter_labelled_rows(preparation.transform(inputs_df))
    write_tasks = [
        lambda: write_csv(training_df, join(output_dir, "training_table")),
        lambda: write_csv(
            label_lookup(matchups_df, id_cols), join(output_dir, "label_lookup")
        ),
        lambda: save_model(spark, preparation, join(output_dir, "preparation")),
    ]
    run_in_parallel(spark, write_tasks)
    return PreparationResult(training_df, preparation)
