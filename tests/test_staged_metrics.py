"""Check the loss after each boosting iteration against MLlib's own, using synthetic data."""

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector

from cornerwise.ml.boosting import Boosting, staged_metrics
from cornerwise.schemas import LABEL

CATEGORICAL_METADATA = {
    "ml_attr": {"attrs": {"nominal": [{"idx": 2, "num_vals": 5}]}, "num_attrs": 3}
}


@pytest.mark.parametrize(
    ("metadata", "least_leaf_rows"), [({}, 10), (CATEGORICAL_METADATA, 10), ({}, 400)]
)
def test_staged_losses_match_mllib_without_row_by_row_scoring(
    spark, monkeypatch, metadata, least_leaf_rows
):
    label_expr = f"int(id % 5 IN (1, 3) OR hash(id) > hash(id, 1)) AS {LABEL}"
    df = spark.range(500).selectExpr(
        "id", "array(0, hash(id) / 2e13D, id % 5) AS x", label_expr
    )
    df = df.withColumn("feature_vector", array_to_vector("x")).withMetadata(
        "feature_vector", metadata
    )
    classifier = Boosting(trees=3, max_depth=3, least_leaf_rows=least_leaf_rows).fit(
        df, ["id"]
    )
    slicer, gbt_model = classifier.stages
    assert (" in {" in gbt_model.toDebugString) == bool(metadata)
    monkeypatch.setattr(
        GBTClassificationModel,
        "_transform",
        lambda *_: pytest.fail("MLlib takes one row at a time"),
    )
    curve = staged_metrics(classifier, df).orderBy("trees").toPandas()
    assert list(curve.trees) == [1, 2, 3] and list(curve.scores) == [500] * 3
    assert list(2 * curve.log_loss) == pytest.approx(
        list(gbt_model.evaluateEachIteration(slicer.transform(df))), 1e-12
    )
