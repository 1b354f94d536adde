"""Winner model diagnostics: classifier inputs, feature importance, loss curves and a linear baseline."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    unwrap_udt,
)

from cornerwise.ml.boosting import staged_metrics
from cornerwise.ml.stages import FeatureAssembler, explode_nonzero_indices
from cornerwise.operators.labels import filter_labelled_rows
from cornerwise.operators.skew import lookup_join
from cornerwise.schemas import LABEL, is_in_bout
from cornerwise.session import WIDE_ROW_SETTINGS, configured
from cornerwise.sources.folders import materialize
from cornerwise.sources.tables import create_small_table

TOP_FEATURES = 15


def extract_classifier_inputs(
    model: PipelineModel, matchups_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the key column, `numeric_features` and `indicators` from a full pipeline's vectors for raw matchups.

    `numeric_features` holds the scaled values in table column order. `indicators` holds the sorted
    `<column>_<level>` names of the active indicators.
    """
    scaler, stance_encoder, assembler, *_ = model.stages
    input_cols = assembler.getInputCols()
    indicator_range = assembler.indicator_places()
    stance_indicators = [
        (input_cols.index(indicator_col), f"{stance}_{level}")
        for stance in stance_encoder.getInputCols()
        for indicator_col, level in stance_encoder.indicators(stance).items()
    ]
    names_df = assembler.feature_names(matchups_df.sparkSession).filter(
        col("pos").between(indicator_range.start, indicator_range.stop - 1)
    )
    names_df = names_df.union(
        create_small_table(
            matchups_df.sparkSession, stance_indicators, dict(names_df.dtypes)
        )
    )
    vectors_df = PipelineModel([scaler, stance_encoder, assembler]).transform(
        matchups_df
    )
    vectors_df = materialize(
        vectors_df.select(col(key_col).alias("key"), "feature_vector")
    )
    # Numeric features come first in the vector and are all stored explicitly, even in a sparse vector.
    values = unwrap_udt("feature_vector")["values"]
    numeric_features = array(
        *(values[input_cols.index(name)] for name in scaler.getInputCols())
    ).alias("numeric_features")
    active_df = lookup_join(
        explode_nonzero_indices(vectors_df, "feature_vector", "key"), names_df, "pos"
    )
    indicators_df = active_df.groupBy("key").agg(
        sort_array(collect_list("feature")).alias("indicators")
    )
    inputs_df = vectors_df.select("key", numeric_features).join(
        indicators_df, "key", "left"
    )
    return inputs_df.withColumn(
        "indicators", coalesce("indicators", array())
    ).withColumnRenamed("key", key_col)


def feature_importance(
    classifier: PipelineModel, names_df: DataFrame, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return `rank, feature, importance, in_bout` for the features with the largest share of the split gain.

    `names_df` maps each feature to its vector index, `pos`. Features that no tree splits on have zero importance.
    """
    slicer, gbt_model = classifier.stages[-2:]
    spark = names_df.sparkSession
    feature_indices = slicer.getIndices()
    importances = gbt_model.featureImportances
    used_features = zip(
        (feature_indices[sliced_index] for sliced_index in importances.indices),
        importances.values.tolist(),
    )
    importance_df = names_df.join(
        create_small_table(spark, used_features, {"pos": "int", "share": "double"}),
        "pos",
        "left",
    ).fillna(0.0)
    top_features = (
        importance_df.orderBy(desc("share"), "feature")
        .select("feature", "share")
        .take(top_n)
    )
    rows = [
        (rank, name, importance, is_in_bout(name))
        for rank, (name, importance) in enumerate(top_features, 1)
    ]
    return create_small_table(
        spark,
        rows,
        {
            "rank": "int",
            "feature": "string",
            "importance": "double",
            "in_bout": "boolean",
        },
    )


def loss_curve(
    classifier: PipelineModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return the train and test log loss after each tree. `is_best` marks the earliest minimum of the test loss."""
    train_df, test_df = (
        staged_metrics(classifier, df).selectExpr(
            "trees", f"scores AS {split}_rows", f"log_loss AS {split}_log_loss"
        )
        for split, df in (("train", train_df), ("test", test_df))
    )
    # The unpartitioned window covers only one row per tree, regardless of data size.
    is_best = expr("row_number() OVER (ORDER BY test_log_loss, trees) = 1 AS is_best")
    with configured(train_df.sparkSession, WIDE_ROW_SETTINGS):
        curve_df = materialize(train_df.join(test_df, "trees"))
    return curve_df.select(
        "trees", "train_rows", "test_rows", "train_log_loss", "test_log_loss", is_best
    )


def logistic_odds_ratios(
    train_df: DataFrame, feature_cols: Sequence[str], l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression on `feature_cols` and return `feature, odds_ratio`, including an `intercept` row.

    The objective is the mean log loss plus `l2_penalty` times the sum of squared weights. Features are
    not standardized. The result is empty unless both classes are present.
    """
    labelled_df = filter_labelled_rows(train_df)
    odds_ratios = []
    if labelled_df.select(LABEL).distinct().count() == 2:
        assembler = FeatureAssembler(
            inputCols=list(feature_cols), matchupFeatures=False
        ).fit(labelled_df)
        regression = LogisticRegression(
            featuresCol="feature_vector",
            labelCol=LABEL,
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-9,
            maxIter=500,
        )
        model = regression.fit(
            assembler.transform(labelled_df).select("feature_vector", LABEL)
        )
        weights = [
            *zip(feature_cols, model.coefficients.toArray()),
            ("intercept", model.intercept),
        ]
        odds_ratios = [(name, math.exp(weight)) for name, weight in weights]
    return create_small_table(
        train_df.sparkSession,
        odds_ratios,
        {"feature": "string", "odds_ratio": "double"},
    )
