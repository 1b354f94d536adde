"""Compute exact medians. Unlike Spark's `median`, this does not collect a group's values in one buffer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cornerwise.operators.skew import detect_hot_keys, salted_join
from cornerwise.operators.timelines import prior_sum, add_prior_aggregates


def compute_exact_medians(
    counts: DataFrame, key_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return the `median` per key from a frequency table with one row per key and distinct value.

    For an even number of values, the median is the mean of the middle two. Null values are ignored.
    """
    frequencies = counts.filter(f"{value_col} IS NOT NULL").selectExpr(
        key_col, f"double({value_col}) AS value", f"{count_col} AS times"
    )
    hot_keys = detect_hot_keys(frequencies.select(key_col))
    ranked = add_prior_aggregates(
        frequencies,
        [key_col],
        ["value"],
        {"below": prior_sum(col("times"))},
        hot=hot_keys,
    )
    totals = frequencies.groupBy(key_col).agg(F.sum("times").alias("total"))
    # The midpoint falls within one value's rank range, or on the boundary between two adjacent ranges.
    middle_values = salted_join(ranked, totals, key_col, "inner", hot_keys).filter(
        "total BETWEEN 2 * below AND 2 * (below + times)"
    )
    return middle_values.groupBy(key_col).agg(avg("value").alias("median"))
