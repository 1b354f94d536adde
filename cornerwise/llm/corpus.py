"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cornerwise.operators.skew import lookup_join
from cornerwise.sources.tables import estimate_size_bytes, read_input_table

# Below this many bytes on disk per core, Spark scans a table with fewer tasks than there are cores.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for the scan to use all cores."""
    docs = read_input_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < num_cores
        and estimate_size_bytes(docs) < num_cores * _MIN_SPLIT_BYTES
    ):
        return docs.repartition(num_cores, "doc_id")
    return docs


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a join key that matches results to their source rows, even if ids are null or shared by different texts."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_results_to_docs(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join `results` on `row` (a `row_key`), returning `doc_id` and the array `name`, empty if unmatched."""
    joined = docs.select(row_key().alias("row")).join(results, "row", "left")
    return joined.select("row.doc_id", coalesce(name, array()).alias(name))


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that special characters in their names are safe."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_rows(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in the single-column DataFrame `excluded_keys`."""
    key_col = unique_column_name(docs, "key")
    return lookup_join(
        docs.withColumn(key_col, key),
        excluded_keys.toDF(key_col),
        key_col,
        "left_anti",
        spread_by=None,
    ).drop(key_col)


def apply_text_changes(
    docs: DataFrame,
    changes: DataFrame,
    apply_change: Callable[[Column, Column], Column],
) -> DataFrame:
    """Set `text` to `apply_change(text, change)` for each row whose `row_key` is in the two-column table `changes`.

    Materialize `changes` first so that Spark knows its size and, if it is large, can split partitions skewed by
    duplicate rows.
    """
    key_col = unique_column_name(docs, "key")
    change_col = unique_column_name(docs, "change")
    text = when(col(change_col).isNull(), col("text")).otherwise(
        apply_change(col("text"), col(change_col))
    )
    joined = docs.withColumn(key_col, row_key()).join(
        changes.toDF(key_col, change_col), key_col, "left"
    )
    return joined.withColumn("text", text).drop(key_col, change_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise inline the expression into each lambda that uses it and re-evaluate it
    for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def window_starts(items: Column, width: int | Column) -> Column:
    """Return the 0-based start index of every sliding window of `width` elements in an array."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )
