"""End-to-end pipelines from the fetch log, or a single CSV file, to a saved winner model and its metrics."""

from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from cornerwise.ml.boosting import Boosting
from cornerwise.ml.diagnostics import extract_classifier_inputs
from cornerwise.ml.models import load_model
from cornerwise.plans import prepare, train
from cornerwise.plans.build import LINK_KEYS, MatchupBuild
from cornerwise.plans.stages import StageCache
from cornerwise.schemas import LABEL, TRAINING_SCHEMA, Columns, make_unique_name
from cornerwise.sources.csv_tables import read_csv_header, read_csv
from cornerwise.sources.folders import materialize, materialize_result
from cornerwise.sources.tables import read_table


def run_pipeline_from_pages(
    fetches_df: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run the `build`, `prepare` and `train` jobs, each in its own subdirectory, and return the scores.

    Each job reads the table written by the previous one, and is skipped if its outputs are complete.
    Load `prepare/preparation` and `train/model` together to score raw matchups.
    """
    spark = fetches_df.sparkSession
    matchups_df = MatchupBuild(fetches_df, join(output_dir, "build"), as_of).run()
    prepare_dir = join(output_dir, "prepare")
    train_dir = join(output_dir, "train")
    if not StageCache(spark, prepare_dir).are_complete(*prepare.OUTPUTS):
        prepare.prepare_training(matchups_df, prepare_dir)
    if not StageCache(spark, train_dir).are_complete(*train.OUTPUTS):
        training_df = materialize(
            train.read_training_csv(spark, join(prepare_dir, "training_table"))
        )
        train.train_and_evaluate(training_df, train_dir, boosting)
    scores_df = read_table(spark, join(train_dir, "scores"))
    return scores_df.select(
        *LINK_KEYS, "fight_url", "side", LABEL, "predicted", "red_probability"
    )


def run_pipeline_from_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    boosting: Boosting = Boosting(),
    extra: Columns | None = None,
) -> DataFrame:
    """Run the `prepare` and `train` jobs, each in its own subdirectory, on one CSV file of any size without key columns.

    Every column retained by preprocessing is a feature, regardless of its name. Additional columns take their
    types from `extra`, or have them inferred. Returns each labelled record with its 0-based `pos` in the file,
    its label, its classifier inputs (see `extract_classifier_inputs`), its `split` and its score. The output
    tables store the position as `row_id`, with trailing underscores if the file already has that column.

    A file that has the label but no `winner` column is treated as a training table. Preprocessing is skipped,
    and the classifier inputs are not returned because they are the file's own values.
    """
    header = read_csv_header(spark, path)
    row_id_col = make_unique_name("row_id", header)
    is_prepared = LABEL in header and "winner" not in header
    declared_schema = (TRAINING_SCHEMA if is_prepared else prepare.DECLARED_SCHEMA) | (
        extra or {}
    )
    records_df = materialize_result(
        lambda: read_csv(
            spark, path, declared_schema, further=True, position=row_id_col
        )
    )
    prepare_dir = join(output_dir, "prepare")
    train_dir = join(output_dir, "train")
    training_df = (
        records_df
        if is_prepared
        else prepare.prepare_training(records_df, prepare_dir, keys=[row_id_col]).table
    )
    scores_df = train.train_and_evaluate(training_df, train_dir, boosting, [row_id_col])
    input_cols = []
    if not is_prepared:
        model = load_model(
            spark, join(prepare_dir, "preparation"), join(train_dir, "model")
        )
        inputs_df = extract_classifier_inputs(model, records_df, row_id_col)
        scores_df = scores_df.join(inputs_df, row_id_col)
        input_cols = inputs_df.drop(row_id_col).columns
    return scores_df.selectExpr(
        f"{row_id_col} AS pos",
        LABEL,
        *input_cols,
        "side AS split",
        "predicted",
        "red_probability",
    )
