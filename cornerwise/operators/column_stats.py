"""Compute statistics for many columns at once.

Columns are unpivoted into `(place, value)` rows, where `place` is the column index, so one scan and one
small aggregation cover all of them and the query plan does not grow with the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, get, lit

from cornerwise.functions.missing import number_sql
from cornerwise.functions.text import string_array_literal
from cornerwise.operators.labels import encode_winner, filter_labelled_rows
from cornerwise.operators.medians import compute_exact_medians
from cornerwise.operators.skew import coalesce_for_sketching
from cornerwise.operators.timelines import prior_count, prior_sum, add_prior_aggregates
from cornerwise.schemas import (
    FEATURES_SCHEMA,
    LABEL,
    STANCES,
    UNKNOWN_STANCE,
    Columns,
    is_in_bout,
    numeric_column_names,
    quoted,
    string_column_names,
)
from cornerwise.sources.folders import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

DRIFT_SIGNIFICANCE = 0.001


def unpivot_numeric(
    df: DataFrame, names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the named columns into `place, value` rows, casting values to double and NaN to null."""
    return df.selectExpr(
        *passthrough_cols,
        f"posexplode(array({', '.join(map(number_sql, names))})) AS (place, value)",
    )


def column_name_from_index(names: Sequence[str]) -> Column:
    """Return a `column_name` expression that maps an unpivoted row's `place` index to its column name."""
    return get(string_array_literal(names), "place").alias("column_name")


def _aggregate_per_column(
    unpivoted_df: DataFrame, names: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate by `column_name`, padding each column with a null row so that empty columns are retained."""
    padding_df = unpivoted_df.sparkSession.range(
        0, len(names), numPartitions=1
    ).selectExpr("int(id) AS place")
    padded_df = unpivoted_df.unionByName(padding_df, allowMissingColumns=True)
    return (
        padded_df.groupBy("place")
        .agg(*map(expr, agg_exprs))
        .select(column_name_from_index(names), "*")
        .drop("place")
    )


def _value_counts(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.groupBy("place", "value").agg(count("*").alias("times"))


def _unpivot_strings(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, names))})) AS (place, value)"
    )


_MISSING_COUNT_SQL = "coalesce(sum(times) FILTER (WHERE value IS NULL), 0) AS missing"


def scaling_statistics(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each column's missing count, exact median, and post-imputation mean and population standard deviation.

    A column with no values gets 0 for the median, mean and deviation. A constant column gets a deviation of exactly 0.
    """
    counts_df = materialize(_value_counts(unpivot_numeric(df, names)))
    # Safe to broadcast: there is one median per column, regardless of the row count.
    medians_df = broadcast(compute_exact_medians(counts_df, "place", "value", "times"))
    # Centring on the median avoids precision loss when the mean is large, and makes imputed values 0.
    centred_df = counts_df.join(medians_df, "place", "left").withColumn(
        "distance", expr("value - median")
    )
    moments_df = _aggregate_per_column(
        centred_df,
        names,
        _MISSING_COUNT_SQL,
        "coalesce(max(median), 0) AS median",
        "coalesce(sum(times * distance) / sum(times), 0) AS shift",
        "coalesce(sum(times * distance * distance) / sum(times), 0) AS square",
    )
    return moments_df.selectExpr(
        "column_name",
        "missing",
        "median",
        "median + shift AS mean",
        "sqrt(square - shift * shift) AS deviation",
    )


def level_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return `column_name, level, row_count` for each distinct non-null value of the named string columns."""
    counts_df = _value_counts(_unpivot_strings(df, names).filter("value IS NOT NULL"))
    return counts_df.select(
        column_name_from_index(names),
        col("value").alias("level"),
        col("times").alias("row_count"),
    )


def build_vocabularies(matchups: DataFrame) -> DataFrame:
    """Return the levels of each string feature with their index `pos` in code-point order and `indicator` name.

    As in training, stances are counted over all rows with null as its own level, and the other string
    features over labelled rows only.
    """
    non_stance_cols = [
        name for name in string_column_names(FEATURES_SCHEMA) if name not in STANCES
    ]
    levels_df = materialize(
        level_counts(matchups.fillna(UNKNOWN_STANCE, list(STANCES)), STANCES).union(
            level_counts(filter_labelled_rows(encode_winner(matchups)), non_stance_cols)
        )
    )
    indexed_df = add_prior_aggregates(
        levels_df, ["column_name"], ["level"], {"pos": prior_count()}
    )
    return indexed_df.selectExpr(
        "column_name",
        "level",
        "int(pos) AS pos",
        "concat(column_name, '_', level) AS indicator",
        "row_count",
    )


def missing_value_report(df: DataFrame, schema: Columns) -> DataFrame:
    """Report each column's type, whether it is a feature, its missing and distinct counts, and its range."""
    count_exprs = (_MISSING_COUNT_SQL, "count(value) AS distinct_values")
    numeric_cols = numeric_column_names(schema)
    string_cols = string_column_names(schema)
    range_exprs = ("min(value) AS minimum", "max(value) AS maximum")
    numeric_df = _aggregate_per_column(
        _value_counts(unpivot_numeric(df, numeric_cols)),
        numeric_cols,
        *count_exprs,
        *range_exprs,
    )
    string_df = _aggregate_per_column(
        _value_counts(_unpivot_strings(df, string_cols)), string_cols, *count_exprs
    )
    report_df = numeric_df.withColumn("kind", lit("numeric")).unionByName(
        string_df.withColumn("kind", lit("text")), allowMissingColumns=True
    )
    is_feature = col("column_name").isin(*FEATURES_SCHEMA).alias("is_feature")
    return report_df.select(
        "column_name",
        "kind",
        is_feature,
        "missing",
        "distinct_values",
        "minimum",
        "maximum",
    )


def label_correlations(labelled_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each column's mean per label and Pearson correlation with the label, ignoring missing values."""
    pairs_df = unpivot_numeric(labelled_df, names, f"double({LABEL}) AS label").filter(
        "value IS NOT NULL"
    )
    has_variance_sql = "min(value) < max(value) AND min(label) < max(label)"
    pearson_sql = (
        "try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))"
    )
    summary_df = _aggregate_per_column(
        pairs_df,
        names,
        "count(value) AS row_count",
        "avg(value) FILTER (WHERE label = 1) AS mean_red_won",
        "avg(value) FILTER (WHERE label = 0) AS mean_blue_won",
        f"IF({has_variance_sql}, {pearson_sql}, NULL) AS correlation",
    )
    in_bout = col("column_name").isin(*filter(is_in_bout, names)).alias("in_bout")
    return summary_df.select(
        "column_name",
        in_bout,
        "row_count",
        "mean_red_won",
        "mean_blue_won",
        "correlation",
    )


def approximate_quartiles(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Estimate each column's quartiles with a bounded-size sketch. Each quartile is a value from the column."""
    quantiles_df = _aggregate_per_column(
        unpivot_numeric(coalesce_for_sketching(df), names),
        names,
        "count(value) AS present",
        f"percentile_approx(value, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS cuts",
    )
    return quantiles_df.selectExpr(
        "column_name",
        "present",
        "cuts[0] AS lower_quartile",
        "cuts[1] AS median",
        "cuts[2] AS upper_quartile",
    )


def compute_distribution_drift(
    df: DataFrame, names: Sequence[str], is_earlier: Column
) -> DataFrame:
    """Compute each column's sample sizes and exact Kolmogorov-Smirnov `distance`, splitting rows by `is_earlier`.

    The distance is the maximum difference between the two samples' empirical CDFs. `drifted` is true
    when it exceeds the critical value at significance level `DRIFT_SIGNIFICANCE`.
    """
    values_df = unpivot_numeric(
        df.withColumn("is_earlier", is_earlier), names, "is_earlier"
    ).filter("value IS NOT NULL")
    count_exprs = [
        expr("count_if(is_earlier) AS earlier"),
        expr("count_if(NOT is_earlier) AS new"),
    ]
    counts_df = materialize(values_df.groupBy("place", "value").agg(*count_exprs))
    cumulative_counts = {
        f"{sample}_below": prior_sum(col(sample)) for sample in ("earlier", "new")
    }
    # Safe to broadcast: there is one row of totals per column, regardless of the row count.
    totals_df = counts_df.groupBy("place").agg(
        expr("sum(earlier) AS all_earlier"), expr("sum(new) AS all_new")
    )
    cdf_diff_sql = "abs(try_divide(earlier_below + earlier, all_earlier) - try_divide(new_below + new, all_new))"
    drift_df = _aggregate_per_column(
        add_prior_aggregates(counts_df, ["place"], ["value"], cumulative_counts).join(
            broadcast(totals_df), "place"
        ),
        names,
        "coalesce(max(all_earlier), 0) AS earlier_values",
        "coalesce(max(all_new), 0) AS new_values",
        f"max({cdf_diff_sql}) AS distance",
    )
    critical_value_sql = f"sqrt(-ln({DRIFT_SIGNIFICANCE} / 2) / 2 * (try_divide(1, earlier_values) + try_divide(1, new_values)))"
    return drift_df.selectExpr("*", f"distance > {critical_value_sql} AS drifted")
