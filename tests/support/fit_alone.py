"""Fit a small boosted-tree model on synthetic data using the given number of cores and print each row's predicted probability."""

import sys

from pyspark.ml.functions import array_to_vector

from cornerwise.ml.boosting import Boosting, with_predictions
from cornerwise.schemas import LABEL
from cornerwise.session import start_session


def main(cores: str) -> None:
    spark = start_session(
        "fit-alone",
        {"spark.master": f"local[{cores}]", "spark.sql.shuffle.partitions": cores},
    )
    features_df = spark.range(12_000).selectExpr(
        "id", "transform(sequence(0, 5), n -> hash(id, n) / 2e9D) AS numbers"
    )
    labelled_df = features_df.selectExpr(
        "*", f"int(numbers[0] + numbers[1] * numbers[2] > hash(id) / 2e9D) AS {LABEL}"
    )
    train_df = labelled_df.withColumn("feature_vector", array_to_vector("numbers"))
    predictions = with_predictions(
        Boosting(trees=5).fit(train_df, ["id"]), train_df, "id"
    ).collect()
    print(*(row.red_probability for row in sorted(predictions)))


if __name__ == "__main__":
    main(sys.argv[1])
