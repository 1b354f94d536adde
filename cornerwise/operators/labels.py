"""Encode the training label and select key and feature columns."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from cornerwise.operators.skew import get_shuffle_partitions, add_bitmap_match_flag
from cornerwise.schemas import IDENTIFIERS_SCHEMA, LABEL, NON_FEATURE_COLUMNS, Columns
from cornerwise.sources.folders import materialize, materialize_with_count

DUPLICATES_PER_TASK = 100_000

# Column sets that uniquely identify a row in the jobs' output tables.
_CANDIDATE_KEYS = (
    ["row_id"],
    ["index_url", "event_pos", "bout_pos"],
    ["run_id", "bout_pos"],
)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from the DataFrame."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the table lacks the columns {', '.join(missing_cols)}")


def get_identifier_columns(
    df: DataFrame, keys: Sequence[str] | None = None
) -> list[str]:
    """Return the non-feature columns in `df`: only `keys` if given, otherwise all known ID and timestamp columns."""
    return [name for name in df.columns if name in (keys or IDENTIFIERS_SCHEMA)]


def ensure_key_columns(
    df: DataFrame, keys: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and its key columns: `keys` if given, else a candidate key, else a generated `row_id`."""
    if keys:
        require_columns(df, keys)
        return df, list(keys)
    for candidate_key in _CANDIDATE_KEYS:
        if set(candidate_key) <= set(df.columns):
            return df, candidate_key
    return add_row_ids(df), ["row_id"]


def add_row_ids(df: DataFrame, copies_per_task: int = DUPLICATES_PER_TASK) -> DataFrame:
    """Add `row_id`, a hash of the row's content and its ordinal among duplicates, independent of partitioning.

    Every row is first materialized with ordinal 1, and duplicates are found by counting these narrow IDs.
    Other rows are not shuffled. Each task pre-aggregates duplicates into one row with a count, and the
    copies are then regenerated in batches of `copies_per_task`, so that no task holds a whole large group.
    """
    content_df = df.select(struct("*").alias("content"))
    hashed_df = materialize(
        content_df.selectExpr("xxhash64(to_json(content), 1L) AS row_id", "content")
    )
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        hashed_df.groupBy("row_id").count().filter("count > 1").drop("count")
    )
    if n_duplicate_ids:
        flagged_df = add_bitmap_match_flag(
            hashed_df, duplicate_ids, n_duplicate_ids, "may_repeat"
        )
        counts_df = flagged_df.filter("may_repeat").groupBy("row_id", "content").count()
        batches_df = counts_df.selectExpr(
            "*", f"explode(sequence(1L, count, {copies_per_task})) AS first"
        )
        ordinal_sql = f"explode(sequence(first, least(first + {copies_per_task} - 1, count))) AS number"
        copies_df = batches_df.repartition(
            get_shuffle_partitions(df.sparkSession), "row_id", "first"
        ).selectExpr("*", ordinal_sql)
        rehashed_df = copies_df.selectExpr(
            "IF(number = 1, row_id, xxhash64(row_id, number)) AS row_id", "content"
        )
        hashed_df = (
            flagged_df.filter("NOT may_repeat")
            .drop("may_repeat")
            .unionByName(materialize(rehashed_df))
        )
    return hashed_df.select("row_id", "content.*")


def encode_winner(matchups: DataFrame) -> DataFrame:
    """Add the label column: 1 if `winner` is exactly `Red`, 0 if exactly `Blue`, and null otherwise."""
    return matchups.withColumn(
        LABEL, expr("CASE winner WHEN 'Red' THEN 1 WHEN 'Blue' THEN 0 END")
    )


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Keep only rows with a valid training label (0 or 1)."""
    return df.filter(f"{LABEL} IN (0, 1)")


def label_lookup(matchups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a lookup table of labels and both fighters' names, so that a prediction can be traced to its bout."""
    labelled_df = filter_labelled_rows(encode_winner(matchups))
    return labelled_df.select(
        *keys, "red_fighter_name", "blue_fighter_name", "winner", LABEL
    )


def drop_non_features(
    matchups: DataFrame, names: Iterable[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Drop the columns that must not be used as model inputs. Missing columns are ignored."""
    return matchups.drop(*names)


def get_feature_columns(
    df: DataFrame, excluded_cols: Collection[str] = tuple(IDENTIFIERS_SCHEMA)
) -> Columns:
    """Map column names to types, omitting the label and `excluded_cols` (by default the known identifiers)."""
    return {
        name: dtype for name, dtype in df.dtypes if name not in (LABEL, *excluded_cols)
    }
