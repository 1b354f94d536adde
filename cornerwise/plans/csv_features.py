"""Build classifier features from saved matchup CSV files with arbitrary columns.

Each file has its own header and is preprocessed independently. The data is therefore kept in long
format (one row per record and column), so a single query plan handles any number of files and columns.
"""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, when

from cornerwise.ml.stages import MATCHUP_FEATURES
from cornerwise.operators.medians import compute_exact_medians
from cornerwise.operators.skew import lookup_join
from cornerwise.schemas import (
    CORNERS,
    LABEL,
    NON_FEATURE_COLUMNS,
    STANCES,
    UNKNOWN_STANCE,
)
from cornerwise.session import run_in_parallel
from cornerwise.sources import saved_csv
from cornerwise.sources.folders import materialize, scratch_scope
from cornerwise.sources.run_files import MATCHUP_FILE
from cornerwise.sources.tables import create_small_table, write_table

REQUIRED_COLUMNS = ("winner", *STANCES)
MIN_STDDEV = 1e-9

_COLUMN_KEY_EXPR = "struct(run_id, place) AS column"


def build_features_from_csv(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return `features` (`run_id, pos, column_name, feature, value` and the label) for labelled bouts.

    Numeric columns are imputed and standardized over all records in their file. String columns are one-hot
    encoded, emitting only the active indicator. Nulls emit no indicator, except that a missing stance is its
    own category. Each of the four matchup features is added when both of its source columns are numeric, and
    replaces any existing column of the same name.
    Also writes the fitted `statistics` and `levels`, and a `quarantine` table of invalid files and records.
    """
    with scratch_scope():
        files_df = files_df.filter(col("file_name") == MATCHUP_FILE)
        columns_df = materialize(saved_csv.parse_header_columns(files_df))
        valid_runs_df = materialize(_find_valid_runs(columns_df))
        records_df = materialize(
            lookup_join(saved_csv.parse_csv_records(files_df), valid_runs_df, "run_id")
        )
        label = expr(
            "CASE get(fields, winner_place) WHEN 'Red' THEN 1 WHEN 'Blue' THEN 0 END"
        )
        cells_df = saved_csv.explode_cells(records_df.withColumn(LABEL, label), LABEL)

        feature_columns_df = materialize(
            _classify_feature_columns(
                columns_df.join(valid_runs_df, "run_id", "left_semi"), cells_df
            )
        )
        cells_df = lookup_join(
            cells_df.selectExpr("*", _COLUMN_KEY_EXPR),
            feature_columns_df.drop("run_id"),
            "column",
        )
        numeric_df = cells_df.filter("is_numeric").withColumn(
            "value", col("value").try_cast("double")
        )
        statistics_df = materialize(_compute_column_statistics(numeric_df))
        indicators_df = _extract_category_levels(
            cells_df.filter("NOT is_numeric AND NOT is_replaced")
        )
        outputs = {
            "features": _build_feature_rows(
                lookup_join(numeric_df, statistics_df, "column"), indicators_df
            ),
            "statistics": feature_columns_df.select("column", "run_id", "column_name")
            .join(statistics_df, "column")
            .drop("column"),
            "levels": indicators_df.groupBy("run_id", "column_name", "level").agg(
                count("*").alias("row_count")
            ),
            "quarantine": _build_quarantine_rows(files_df, valid_runs_df, records_df),
        }
        write_tasks = [
            partial(write_table, df, join(output_dir, name))
            for name, df in outputs.items()
        ]
        return run_in_parallel(files_df.sparkSession, write_tasks)[0]


def _find_valid_runs(columns_df: DataFrame) -> DataFrame:
    """Return `run_id, winner_place` for the files that contain all required columns."""
    required_by_run = columns_df.filter(
        col("column_name").isin(*REQUIRED_COLUMNS)
    ).groupBy("run_id")
    runs_df = required_by_run.agg(
        expr("count(*) AS found"),
        expr("max_by(place, column_name = 'winner') AS winner_place"),
    )
    return runs_df.filter(col("found") == len(REQUIRED_COLUMNS)).drop("found")


def _classify_feature_columns(columns_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return `run_id, column, column_name, is_numeric, is_replaced` and `feeds`, the matchup feature derived from the column."""
    column_name = col("column_name")
    typed_df = saved_csv.infer_column_types(
        columns_df.filter(~column_name.isin(LABEL, *NON_FEATURE_COLUMNS)), cells_df
    )
    is_numeric = (col("inferred_type") != "string") & ~column_name.isin(*STANCES)
    feature_columns_df = materialize(
        typed_df.select(
            "run_id",
            expr(_COLUMN_KEY_EXPR),
            column_name,
            is_numeric.alias("is_numeric"),
        )
    )
    source_rows = [
        (f"{corner}_{source}", feature)
        for feature, source in MATCHUP_FEATURES.items()
        for corner in CORNERS
    ]
    sources_df = broadcast(
        create_small_table(
            columns_df.sparkSession,
            source_rows,
            {"column_name": "string", "feeds": "string"},
        )
    )
    source_counts_df = (
        feature_columns_df.filter("is_numeric")
        .join(sources_df, "column_name")
        .groupBy("run_id", "feeds")
        .count()
    )
    derived_df = source_counts_df.filter(col("count") == len(CORNERS)).drop("count")
    replaced_df = derived_df.selectExpr(
        "run_id", "feeds AS column_name", "true AS is_replaced"
    )
    join_keys = ["run_id", "column_name"]
    return (
        feature_columns_df.join(derived_df.join(sources_df, "feeds"), join_keys, "left")
        .join(replaced_df, join_keys, "left")
        .fillna(False)
    )


def _compute_column_statistics(numeric_df: DataFrame) -> DataFrame:
    """Return `column, median, mean, deviation`: the exact median, and the mean and standard deviation after imputation."""
    counts_df = materialize(
        numeric_df.groupBy("column", "value").agg(count("*").alias("times"))
    )
    with_median_df = lookup_join(
        counts_df,
        compute_exact_medians(counts_df, "column", "value", "times"),
        "column",
        "left",
    )
    # Center on the median to avoid precision loss when the mean is large. Imputed nulls have distance 0.
    moments_df = (
        with_median_df.withColumn("distance", expr("coalesce(value - median, 0)"))
        .groupBy("column")
        .agg(
            expr("coalesce(max(median), 0) AS median"),
            expr("sum(times * distance) / sum(times) AS shift"),
            expr("sum(times * distance * distance) / sum(times) AS square"),
        )
    )
    return moments_df.selectExpr(
        "column",
        "median",
        "median + shift AS mean",
        "sqrt(square - shift * shift) AS deviation",
    )


def _extract_category_levels(categorical_df: DataFrame) -> DataFrame:
    """Return the cells that have a `level`. As in training, stances use all records and other columns only labelled ones."""
    is_stance = col("column_name").isin(*STANCES)
    levels_df = categorical_df.withColumn(
        "level", coalesce("value", when(is_stance, UNKNOWN_STANCE))
    )
    return levels_df.filter(
        col("level").isNotNull() & (is_stance | col(LABEL).isNotNull())
    )


def _build_feature_rows(numeric_df: DataFrame, indicators_df: DataFrame) -> DataFrame:
    def select_features(
        cells_df: DataFrame, name_expr: str, feature_expr: str, value_expr: str
    ) -> DataFrame:
        aliased_exprs = (
            f"{name_expr} AS column_name",
            f"{feature_expr} AS feature",
            f"{value_expr} AS value",
        )
        return cells_df.filter(f"{LABEL} IS NOT NULL").selectExpr(
            "run_id", "pos", *aliased_exprs, LABEL
        )

    z_score_expr = (
        f"IF(deviation < {MIN_STDDEV}, 0, (coalesce(value, median) - mean) / deviation)"
    )
    corner_difference = expr(
        f"sum(IF(startswith(column_name, 'red_'), 1, -1) * {z_score_expr}) AS difference"
    )
    differences_df = (
        numeric_df.filter("feeds IS NOT NULL")
        .groupBy("run_id", "pos", LABEL, "feeds")
        .agg(corner_difference)
    )
    return (
        select_features(
            numeric_df.filter("NOT is_replaced"),
            "column_name",
            "column_name",
            z_score_expr,
        )
        .union(
            select_features(
                indicators_df, "column_name", "concat(column_name, '_', level)", "1D"
            )
        )
        .union(select_features(differences_df, "feeds", "feeds", "difference"))
    )


def _build_quarantine_rows(
    files_df: DataFrame, valid_runs_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return `run_id, pos, reason, content` for invalid files and records. `pos` is null when a whole file is invalid."""
    invalid_files_df = files_df.join(valid_runs_df, "run_id", "left_anti")
    malformed_df = records_df.filter("size(fields) > width")
    return invalid_files_df.selectExpr(
        "run_id",
        "int(NULL) AS pos",
        "'no winner or stance column' AS reason",
        "content",
    ).union(malformed_df.selectExpr("run_id", "pos", "'too many fields'", "record"))
