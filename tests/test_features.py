"""Tests for difference features, feature preparation and dataset splits on small tables."""

from collections import Counter
from statistics import fmean, pstdev

import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import expr, format_string, lit, spark_partition_id

from cornerwise.ml import stages
from cornerwise.ml.models import fit_assembler, load_model, save_model
from cornerwise.operators import column_stats, splits
from cornerwise.operators.labels import ensure_key_columns, add_row_ids
from cornerwise.operators.matchups import add_corner_differences
from cornerwise.plans.prepare import prepare_training, read_matchups_csv
from cornerwise.plans.train import read_training_csv
from cornerwise.queries import features
from cornerwise.schemas import (
    DIFFERENCES_SCHEMA,
    LABEL,
    MATCHUP_SCHEMA,
    MATCHUPS,
    NUMERIC_FEATURES,
    is_in_bout,
)
from cornerwise.sources.csv_tables import write_csv
from cornerwise.sources.tables import read_input_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.executions import recorded, total
from tests.support.outputs import read_csv_records
from tests.support.tables import make_df, read_rows

NAN = float("nan")
NUMERIC_SCHEMA = {
    "id": "int",
    "gaps": "double",
    "constant": "double",
    "empty": "double",
    "huge": "double",
}
NUMERIC_ROWS = [
    (row_id, value, 0.1, NAN, 1e9 + row_id)
    for row_id, value in enumerate([1, 2, 3, 10, None])
]
LABELLED_SCHEMA = {"row_id": "bigint", LABEL: "int"}


def test_schemas_match_input_tables(spark, small_dir):
    assert read_input_table(spark, small_dir, "matchups").dtypes == list(
        MATCHUPS.items()
    )
    training_dtypes = read_input_table(spark, small_dir, "training_rows").dtypes
    assert [
        name for name, data_type in training_dtypes if data_type == "double"
    ] == NUMERIC_FEATURES
    assert (
        len(MATCHUP_SCHEMA),
        len(DIFFERENCES_SCHEMA),
        sum(map(is_in_bout, NUMERIC_FEATURES)),
    ) == (94, 26, 32)


def test_differences_skip_features_missing_a_corner_column(spark):
    df = make_df(
        spark,
        {"red_a": "int", "blue_a": "int", "red_b": "int"},
        [(20, 5, 0), (1, None, 1), (-(2**31), 1, 2)],
    )
    assert_rows(
        add_corner_differences(df, ["a", "b", "c"]).drop("red_a", "blue_a"),
        [(0, 15), (1, None), (2, None)],
    )


def test_scaling_statistics(spark):
    stats_df = column_stats.scaling_statistics(
        make_df(spark, NUMERIC_SCHEMA, NUMERIC_ROWS),
        ["gaps", "constant", "empty", "huge"],
    )
    expected = [
        ("gaps", 1, 2.5, 3.7, 10.36**0.5),
        ("constant", 0, 0.1, 0.1, 0),
        ("empty", 5, 0, 0, 0),
    ]
    assert_rows(stats_df, [*expected, ("huge", 0, 1e9 + 2, 1e9 + 2, 2**0.5)])
    assert stats_df.filter("deviation = 0").count() == 2


def test_reports_on_empty_table_list_every_column(spark):
    empty_df = make_df(spark, {"red_age": "int", "gender": "string", LABEL: "int"}, [])
    assert_rows(
        column_stats.scaling_statistics(empty_df, ["red_age"]),
        [("red_age", 0, 0, 0, 0)],
    )
    assert_rows(
        column_stats.approximate_quartiles(empty_df, ["red_age"]),
        [("red_age", 0, None, None, None)],
    )
    assert_rows(
        column_stats.label_correlations(empty_df, ["red_age"]),
        [("red_age", False, 0, None, None, None)],
    )


def test_signed_zeros_count_as_one_value_and_empty_string_is_not_missing(spark):
    schema = {"x": "double", "gender": "string"}
    report_df = column_stats.missing_value_report(
        make_df(spark, schema, [(0.0, ""), (-0.0, None), (NAN, "Men")]), schema
    )
    assert_rows(
        report_df,
        [
            ("x", "numeric", False, 1, 1, 0, 0),
            ("gender", "text", True, 1, 2, None, None),
        ],
    )


def test_constant_column_has_null_correlation(spark):
    df = make_df(
        spark,
        {"x": "double", "y": "double", LABEL: "int"},
        [(0.1, 1, 0), (0.1, 3, 1), (0.1, NAN, 1)],
    )
    correlations_df = column_stats.label_correlations(df, ["x", "y"]).select(
        "column_name", "row_count", "correlation"
    )
    assert_rows(correlations_df, [("x", 3, None), ("y", 2, 1)])


@pytest.mark.parametrize("inline_levels", [stages.INLINE_LEVELS, 1])
def test_fitted_pipeline_stages_round_trip_through_save_and_load(
    spark, tmp_path, monkeypatch, inline_levels
):
    monkeypatch.setattr(stages, "INLINE_LEVELS", inline_levels)
    schema = {
        "id": "int",
        "x": "double",
        "same": "int",
        "stance": "string",
        "class": "string",
    }
    train_df = make_df(
        spark,
        schema,
        [
            (0, 1, 7, "a.`b'", "Ж"),
            (1, 3, 7, "A.`b'", "${x}\\"),
            (2, None, 7, None, None),
        ],
    )
    scaler = stages.MedianScaler(inputCols=["x", "same"])
    encoder = stages.IndicatorEncoder(inputCols=["stance"], fill="U")
    input_cols = ["class", "x", "same", "stance_U", "stance_a.`b'_"]
    assembler = stages.FeatureAssembler(inputCols=input_cols, matchupFeatures=False)
    save_model(
        spark, Pipeline(stages=[scaler, encoder, assembler]).fit(train_df), tmp_path
    )

    model = load_model(spark, tmp_path)
    test_df = make_df(
        spark,
        schema,
        [
            (0, NAN, 9, None, "Ж"),
            (1, 3, 7, "a.`b'", "new"),
            (2, 2, None, "new", "${x}\\"),
        ],
    )
    expected = [
        (0, [0, 2, 1, 0, 0, 1]),
        (1, [1.5**0.5, 0, 0, 1, 0, 0]),
        (2, [0, 0, 0, 0, 1, 0]),
    ]
    assert_rows(model.transform(test_df).select("id", "features"), expected)
    assert_rows(
        model.stages[-1].feature_names(spark).filter("pos >= 4"),
        [(4, "class_${x}\\"), (5, "class_Ж")],
    )


def test_assembles_high_cardinality_categorical_column(spark, small_dir, tmp_path):
    template_df = (
        read_input_table(spark, small_dir, "training_rows")
        .limit(1)
        .withColumn("gender", lit("Men"))
    )
    training_df = template_df.withColumn(
        "row_id", expr("explode(sequence(0L, 10499L))")
    )
    training_df = training_df.withColumn(
        "weight_class", format_string("%05d", "row_id")
    ).repartition(8)
    training_df.write.parquet(str(tmp_path / "training_rows.parquet"))
    result_df = features.assemble_features(spark, tmp_path, tmp_path).selectExpr(
        "size(features) AS size",
        "array_position(slice(features, 89, 10500), 1D) - row_id AS own_place",
    )
    assert_rows(
        result_df.groupBy("size", "own_place").count(),
        [(88 + 10_500 + 1 + 4, 1, 10_500)],
    )
    assert read_csv_records(tmp_path / "feature_names")[88 + 10_499] == {
        "pos": "10587",
        "feature": "weight_class_10499",
    }


def test_extra_csv_columns_become_features(spark, small_dir, tmp_path):
    extra_columns = {
        "odds": expr("row_id % 7"),
        "city": expr("IF(row_id % 2 = 0, 'Rome', NULL)"),
        "zip": lit("01"),
    }
    write_csv(
        read_input_table(spark, small_dir, "matchups").withColumns(extra_columns),
        tmp_path / "matchups",
    )
    prepare_training(
        read_matchups_csv(spark, tmp_path / "matchups", {"zip": "string"}), tmp_path
    )
    training_df = read_training_csv(
        spark, tmp_path / "training_table", {"zip": "string"}
    )
    odds = {
        row["row_id"]: row["row_id"] % 7 for row in read_rows(small_dir, "matchups")
    }
    mean = fmean(odds.values())
    stddev = pstdev(odds.values())
    assert all(
        row.odds == pytest.approx((odds[row.row_id] - mean) / stddev)
        for row in training_df.collect()
    )
    feature_names = {
        row.feature for row in fit_assembler(training_df).feature_names(spark).collect()
    }
    assert {"odds", "city_Rome", "zip_01"} <= feature_names


def test_preparation_error_lists_missing_columns(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="winner, blue_stance"):
        prepare_training(
            read_input_table(spark, small_dir, "matchups").drop(
                "winner", "blue_stance"
            ),
            tmp_path,
        )


def test_preparation_from_keyless_csv_writes_matching_outputs(
    spark, data_dir, tmp_path
):
    write_csv(
        read_input_table(spark, data_dir, "matchups")
        .selectExpr(*MATCHUP_SCHEMA)
        .drop("referee_name"),
        tmp_path / "matchups",
    )
    prepared = prepare_training(
        read_matchups_csv(spark, tmp_path / "matchups"), tmp_path, also_drop=["absent"]
    )
    written_df = read_training_csv(spark, tmp_path / "training_table")
    assert written_df.dtypes == prepared.table.dtypes
    assert {
        "red_stance_Open Stance",
        "red_stance_Southpaw",
        "red_stance_southpaw_",
    } <= set(written_df.columns)
    assert_rows(written_df, collect_rows(prepared.table))
    label_lookup = [
        (int(record["row_id"]), int(record[LABEL]))
        for record in read_csv_records(tmp_path / "label_lookup")
    ]
    assert_rows(written_df.select("row_id", LABEL), label_lookup)


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({1: 60, 0: 40}, 0.2, {1: 48, 0: 32}),
        ({0: 2, 1: 2}, 0.2, {0: 2, 1: 1}),
        ({0: 15}, 0.2, {0: 12}),
        ({0: 100}, 0.07, {0: 93}),
        ({0: 1}, 0.2, {0: 0}),
        ({0: 10**12 + 1, 1: 10**12}, 0.5, {0: 5 * 10**11, 1: 5 * 10**11}),
    ],
)
def test_training_quotas(spark, sizes, share, quotas):
    sizes = make_df(spark, {"label": "int", "size": "bigint"}, sizes.items())
    assert_rows(splits.compute_training_quotas(sizes, share), quotas.items())


def test_stratified_split_handles_high_cardinality_labels(spark):
    df = spark.range(7_500).selectExpr("id AS row_id", f"int(id % 1500) AS {LABEL}")
    test_df = splits.stratified_split(df, ["row_id"]).filter("side = 'test'")
    assert_rows(test_df.select(LABEL), zip(range(1_500)))


def test_keyless_table_split_is_independent_of_partitioning(spark):
    def split(df):
        return splits.stratified_split(*ensure_key_columns(df))

    rows = [(i % 40 or None, None if i % 40 else 1, i % 2) for i in range(100)]
    df = make_df(spark, {"a": "int", "count": "int", LABEL: "int"}, rows)
    baseline = collect_rows(split(df))
    assert (
        len({row["row_id"] for row in baseline}) == 100
        and sum(row["side"] == "test" for row in baseline) == 20
    )
    assert_rows(split(df.repartition(3).sortWithinPartitions("a")), baseline)


def test_add_row_ids_avoids_shuffling_unique_rows_and_spreads_duplicates_across_partitions(
    spark,
):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS `a.b`", "'same' AS content", "1 AS count"
    )
    with recorded(spark, "Exchange") as shuffles:
        with_ids_df = add_row_ids(df, copies_per_task=100)
    assert 0 < total(shuffles, "shuffle records written", "content") < 1_000
    actual = collect_rows(with_ids_df.withColumn("task", spark_partition_id()))
    assert len({row["row_id"] for row in actual}) == 30_000
    assert Counter(row["a.b"] for row in actual) == Counter(
        row["a.b"] for row in collect_rows(df)
    )
    assert (
        max(Counter(row["task"] for row in actual if row["a.b"] == -1).values()) < 3_000
    )


def test_split_rejects_output_column_name_collision(spark):
    with pytest.raises(ValueError, match="another name"):
        splits.stratified_split(
            make_df(spark, LABELLED_SCHEMA | {"Side": "string"}, []), ["row_id"]
        )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(row_id, int(row_id < 60)) for row_id in range(100)] + [(100, 2)],
    )
    baseline = collect_rows(splits.stratified_split(df, ["row_id"]))
    assert Counter(row[LABEL] for row in baseline if row["side"] == "test") == {
        0: 8,
        1: 13,
    }
    assert_rows(
        splits.stratified_split(
            df.repartition(3).sortWithinPartitions(LABEL), ["row_id"]
        ),
        baseline,
    )
    assert collect_rows(splits.stratified_split(df, ["row_id"], seed=1)) != baseline


def test_fold_sizes_per_label_differ_by_at_most_one_row(spark):
    df = make_df(
        spark, LABELLED_SCHEMA, [(row_id, int(row_id < 3)) for row_id in range(45)]
    )
    fold_sizes = Counter(
        (row[LABEL], row["fold"])
        for row in collect_rows(splits.assign_stratified_folds(df, ["row_id"], 5))
    )
    assert [
        sorted(fold_sizes[label, fold] for fold in range(5)) for label in (0, 1)
    ] == [[8, 8, 8, 9, 9], [0, 0, 1, 1, 1]]
