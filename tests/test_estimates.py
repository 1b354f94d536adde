"""Test metrics against a hand-computed example, and sketches and confidence intervals against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from cornerwise.operators import column_stats, metrics, sketches
from cornerwise.queries import features, scores, scrapes
from cornerwise.queries.scores_sql import SCORES_WITH_CLASSES
from cornerwise.schemas import LABEL, NUMERIC_FEATURES
from tests.support.compare import assert_rows, create_duckdb_connection, collect_rows
from tests.support.tables import make_df, read_rows

SCORE_SCHEMA = {"model_name": "string", LABEL: "int", "predicted": "int"}
SCORES = [
    *(
        ("mixed", int(label), int(prediction))
        for label, prediction in zip("1111110000", "1111100011")
    ),
    *[("one class", 1, 1), ("one class", None, 0), ("unusable", 2, 1)],
]


def test_confusion_matrix_lists_only_observed_classes(spark):
    mixed_counts = [
        ("mixed", 0, 0, 2),
        ("mixed", 0, 1, 2),
        ("mixed", 1, 0, 1),
        ("mixed", 1, 1, 5),
    ]
    assert_rows(
        metrics.confusion_matrix(make_df(spark, SCORE_SCHEMA, SCORES)),
        [*mixed_counts, ("one class", 1, 1, 1)],
    )


def test_classification_report(spark):
    blue_metrics = np.array([2 / 3, 1 / 2, 4 / 7])
    red_metrics = np.array([5 / 7, 5 / 6, 10 / 13])
    expected = [
        ("mixed", "0", *blue_metrics, 4),
        ("mixed", "1", *red_metrics, 6),
        ("mixed", "accuracy", None, None, 0.7, 10),
        ("mixed", "macro avg", *(blue_metrics + red_metrics) / 2, 10),
        ("mixed", "weighted avg", *(0.4 * blue_metrics + 0.6 * red_metrics), 10),
        ("one class", "accuracy", None, None, 1, 1),
        *(
            ("one class", entry, 1, 1, 1, 1)
            for entry in ("1", "macro avg", "weighted avg")
        ),
    ]
    assert_rows(
        metrics.classification_report(make_df(spark, SCORE_SCHEMA, SCORES)), expected
    )


def test_auc_counts_ties_as_half_and_log_loss_is_clipped(spark):
    rows = [
        ("m", 1, 0.5),
        ("m", 0, 0.5),
        ("m", 0, 0.0),
        ("m", 1, float("nan")),
        ("miss", 1, 0.0),
    ]
    schema = {"model_name": "string", LABEL: "int", "red_probability": "double"}
    result_df = metrics.probability_metrics(make_df(spark, schema, rows))
    assert_rows(
        result_df,
        [
            ("m", 3, 2 * np.log(2) / 3, 1 / 6, 0.75),
            ("miss", 1, -np.log(1e-15), 1, None),
        ],
    )


def test_confidence_intervals_match_row_level_bootstrap(spark, data_dir):
    intervals = collect_rows(scores.accuracy_intervals(spark, data_dir))
    pairs_sql = f"SELECT model_name, list([{LABEL}, predicted] ORDER BY score_id) FROM {SCORES_WITH_CLASSES} GROUP BY 1"
    pairs_by_model = dict(create_duckdb_connection(data_dir).sql(pairs_sql).fetchall())
    assert len(intervals) == 2 * len(pairs_by_model)
    for interval in intervals:
        pairs = np.array(pairs_by_model[interval["model_name"]])
        y_true, y_pred = np.concatenate(
            [[pairs], np.random.default_rng(0).choice(pairs, (4_000, len(pairs)))]
        ).T
        f1 = 2 * (y_true & y_pred).sum(0) / np.maximum((y_true + y_pred).sum(0), 1)
        exact, *resampled = (
            (y_true == y_pred).mean(0) if interval["metric"] == "accuracy" else f1
        )
        assert (interval["scores"], interval["estimate"]) == (
            len(pairs),
            pytest.approx(exact),
        )
        expected_bounds = pytest.approx(
            np.quantile(resampled, [0.025, 0.975]),
            abs=np.std(resampled) / 4 + 1 / len(pairs),
        )
        assert [interval["lower"], interval["upper"]] == expected_bounds
    assert_rows(scores.accuracy_intervals(spark, data_dir), intervals)


def assert_quartiles(row: dict, sorted_values: list[float]) -> None:
    assert row["present"] == len(sorted_values)
    for quantile, name in zip(
        (0.25, 0.5, 0.75), ("lower_quartile", "median", "upper_quartile")
    ):
        lower_rank = bisect_left(sorted_values, row[name])
        upper_rank = bisect_right(sorted_values, row[name])
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (quantile + 0.001) * len(sorted_values) + 1
            and upper_rank >= (quantile - 0.001) * len(sorted_values) - 1
        )


def test_feature_quartiles_are_within_rank_error(spark, data_dir):
    matchups = read_rows(data_dir, "matchups")
    quartiles = collect_rows(features.approx_feature_quantiles(spark, data_dir))
    assert sorted(row["column_name"] for row in quartiles) == sorted(NUMERIC_FEATURES)
    for row in quartiles:
        values = np.array(
            [matchup[row["column_name"]] for matchup in matchups], dtype=float
        )
        assert_quartiles(row, sorted(values[~np.isnan(values)]))


def test_quartiles_when_input_exceeds_sketch_size(spark):
    (row,) = collect_rows(
        column_stats.approximate_quartiles(
            spark.range(400_000).selectExpr("id * id AS x"), ["x"]
        )
    )
    assert_quartiles(row, [i * i for i in range(400_000)])


def test_distinct_counts_of_small_groups_are_exact(spark, any_dir):
    exact_counts = create_duckdb_connection(any_dir).sql(
        """SELECT 2 - grouping(class) - grouping(quarter), class, quarter, count(*) // 2,
                  count(DISTINCT url), count(DISTINCT fight_url)
        FROM (SELECT nullif(weight_class, '') AS class, date_trunc('quarter', scraped_at)::DATE AS quarter, fight_url,
                     unnest([red_url, blue_url]) AS url FROM bout_scrapes)
        GROUP BY ROLLUP (class, quarter)"""
    )
    assert_rows(scrapes.approx_active_fighters(spark, any_dir), exact_counts.fetchall())


def test_distinct_counts_of_large_groups_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    bouts_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS weight_class",
        "TIMESTAMP_NTZ '2024-01-01' AS scraped_at",
        "string(id) AS fight_url",
        "string(id DIV 2) AS red_url",
        "string(NULL) AS blue_url",
    )
    baseline_df = sketches.estimate_active_fighters(bouts_df).drop("row_count")
    assert baseline_df.filter("level = 0").select(
        "fighters", "bouts"
    ).first() == pytest.approx((100_000, 200_000), rel=0.03)
    assert_rows(
        sketches.estimate_active_fighters(bouts_df.union(bouts_df).repartition(5)).drop(
            "row_count"
        ),
        collect_rows(baseline_df),
    )


def test_finds_frequent_urls_in_long_tailed_data(spark):
    urls_df = spark.range(100_000).selectExpr(
        "CASE WHEN id % 997 = 1 THEN 'just over' WHEN id < 50 THEN 'under' ELSE string(id) END AS url"
    )
    assert_rows(
        sketches.find_most_fetched_urls(urls_df), [("just over", "other", 101, 100_000)]
    )
