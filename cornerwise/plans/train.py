"""Training jobs that fit gradient-boosted trees on a training split and evaluate them on a test split."""

from collections.abc import Sequence
from functools import partial
from posixpath import join
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cornerwise.ml.boosting import Boosting, with_predictions
from cornerwise.ml.explanations import Explainer
from cornerwise.ml.models import fit_assembler, fit_winner_model, save_model
from cornerwise.ml.stages import FeatureAssemblerModel
from cornerwise.operators import metrics
from cornerwise.operators.labels import (
    encode_winner,
    get_identifier_columns,
    filter_labelled_rows,
    require_columns,
    ensure_key_columns,
)
from cornerwise.operators.splits import stratified_split
from cornerwise.schemas import (
    IDENTIFIERS_SCHEMA,
    LABEL,
    PRE_FIGHT_FEATURES_SCHEMA,
    TRAINING_SCHEMA,
    Columns,
    make_unique_name,
)
from cornerwise.session import WIDE_ROW_SETTINGS, configured, run_in_parallel
from cornerwise.sources.csv_tables import read_csv, write_csv
from cornerwise.sources.tables import write_table

REPORTS = {
    "accuracy": metrics.accuracy,
    "classification_report": metrics.classification_report,
    "confusion_matrix": metrics.confusion_matrix,
}
OUTPUTS = ("scores", "model", *REPORTS)


class Holdout(NamedTuple):
    """A train/test split of a training table's labelled rows (`examples`), with the fitted feature assembler.

    Each example has the `carried` identifier columns, `side`, `weight_class`, the label and `feature_vector`.
    Features exist only inside that vector, so their names cannot collide with the columns used in training.
    """

    examples: DataFrame
    keys: list[str]
    carried: list[str]
    assembler: FeatureAssemblerModel

    @classmethod
    def of(cls, training_df: DataFrame, keys: Sequence[str] | None = None) -> "Holdout":
        """Split a training table, and fit the category levels of its string columns on all rows."""
        require_columns(training_df, [LABEL])
        training_df, resolved_keys = ensure_key_columns(training_df, keys)
        id_cols = get_identifier_columns(training_df, keys)
        split_col = make_unique_name("side", training_df.columns)
        split_task = partial(
            stratified_split,
            filter_labelled_rows(training_df),
            resolved_keys,
            name=split_col,
        )
        split_df, assembler = run_in_parallel(
            training_df.sparkSession,
            [split_task, partial(fit_assembler, training_df, id_cols)],
        )
        weight_class_expr = (
            "weight_class"
            if "weight_class" in training_df.columns
            else "string(NULL) AS weight_class"
        )
        select_exprs = (
            *id_cols,
            f"{split_col} AS side",
            weight_class_expr,
            LABEL,
            "feature_vector",
        )
        return cls(
            assembler.transform(split_df).selectExpr(*select_exprs),
            resolved_keys,
            id_cols,
            assembler,
        )

    def assembled(self, split: str) -> DataFrame:
        """Return the examples in the given split."""
        return self.examples.filter(col("side") == split).drop("side")

    def fit(self, boosting: Boosting) -> PipelineModel:
        """Fit a classifier on the training split only."""
        return boosting.fit(self.assembled("train"), self.keys)

    def evaluate_and_save(
        self, classifier: PipelineModel, output_dir: str, model_name: str = "winner"
    ) -> DataFrame:
        """Score both splits and call `save_results`. The saved model expects preprocessed rows."""
        scores_df = with_predictions(
            classifier, self.examples, *self.carried, "side", "weight_class", LABEL
        )
        return save_results(
            PipelineModel([self.assembler, *classifier.stages]),
            scores_df,
            output_dir,
            model_name,
        )


def read_training_csv(
    spark: SparkSession, path: str, extra: Columns | None = None
) -> DataFrame:
    """Read a training table from CSV. Stance indicators are booleans, and all other features are doubles or strings.

    Additional columns take their types from `extra`, or have them inferred.
    """
    return read_csv(
        spark, path, TRAINING_SCHEMA | IDENTIFIERS_SCHEMA | (extra or {}), further=True
    )


def train_and_evaluate(
    training_df: DataFrame,
    output_dir: str,
    boosting: Boosting = Boosting(),
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Fit the classifier on a stratified 80% of the training table and evaluate it on the other 20%.

    All columns except the label and the standard identifiers are features. If `keys` is given, all columns
    except the label and those keys are features, regardless of name. See `save_results` for the outputs.
    """
    holdout = Holdout.of(training_df, keys)
    return holdout.evaluate_and_save(holdout.fit(boosting), output_dir)


def explain_predictions(
    training_df: DataFrame, output_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit as in `train_and_evaluate`, and compute each feature's contribution to each row's odds of a red win.

    Writes and returns `explanations` for both splits. Also writes `feature_names`, ordered to match the contribution arrays.
    """
    holdout = Holdout.of(training_df)
    explainer = Explainer(
        holdout.assembler, holdout.fit(boosting), holdout.assembled("train")
    )
    write_csv(
        holdout.assembler.feature_names(training_df.sparkSession),
        join(output_dir, "feature_names"),
    )
    explanations_df = explainer.explain(
        holdout.examples, *holdout.carried, "side", LABEL
    )
    return write_table(explanations_df, join(output_dir, "explanations"))


def train_pre_fight_model(
    matchups_df: DataFrame, output_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train and evaluate as in `train_and_evaluate`, but from raw matchups and without the in-bout features.

    Preprocessing is also fitted on the training split only, and is saved with the classifier.
    Career statistics still include the bout itself (target leakage), so this does not measure forecast accuracy.
    """
    matchups_df, keys = ensure_key_columns(matchups_df)
    id_cols = get_identifier_columns(matchups_df)
    split_df = stratified_split(
        filter_labelled_rows(encode_winner(matchups_df)).select(
            *id_cols, *PRE_FIGHT_FEATURES_SCHEMA, LABEL
        ),
        keys,
    )
    model = fit_winner_model(
        split_df.filter("side = 'train'"), keys, PRE_FIGHT_FEATURES_SCHEMA, boosting
    )
    return save_results(
        model,
        with_predictions(model, split_df, *id_cols, "side", "weight_class", LABEL),
        output_dir,
        "pre_fight",
    )


def save_results(
    model: PipelineModel, scores_df: DataFrame, output_dir: str, model_name: str
) -> DataFrame:
    """Write and return `scores` for both splits. Also write the `REPORTS` for the test split and save the `model`."""
    spark = scores_df.sparkSession

    def write_scores() -> DataFrame:
        with configured(spark, WIDE_ROW_SETTINGS):
            saved_scores_df = write_table(scores_df, join(output_dir, "scores"))
        test_df = saved_scores_df.filter("side = 'test'").withColumn(
            "model_name", lit(model_name)
        )
        run_in_parallel(
            spark,
            [
                partial(write_csv, build_report(test_df), join(output_dir, name))
                for name, build_report in REPORTS.items()
            ],
        )
        return saved_scores_df.drop("weight_class")

    return run_in_parallel(
        spark,
        [write_scores, partial(save_model, spark, model, join(output_dir, "model"))],
    )[0]
