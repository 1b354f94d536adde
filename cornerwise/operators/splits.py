"""Exact-size stratified random splits that avoid sorting or shuffling the full table.

Each row gets a hash of the seed and its keys (`draw`). A histogram of hash prefixes locates the small
bucket in which a label's quota is reached, and only that bucket is sorted. The hash at that rank becomes
a threshold, so the split itself is a projection and is independent of row order and partitioning.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    left,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cornerwise.operators.skew import HotKeys, get_hot_key_threshold, lookup_join
from cornerwise.operators.timelines import prior_count, add_prior_aggregates
from cornerwise.schemas import LABEL, quoted, make_unique_name
from cornerwise.sources.folders import materialize, materialize_result

SEED = 42
TEST_FRACTION = 0.2

# Length of the hex prefix used to bucket hashes. Each bucket holds about 1/65,536 of a label's rows.
BUCKET_DIGITS = 4
# Up to this many labels, thresholds are inlined in the query plan as literals. Above it, they are joined.
MAX_INLINE_LABELS = 100

# Maps `label, size` to `label, ranks`: the ranks within each label at which a new split starts.
CutPointsFn = Callable[[DataFrame], DataFrame]


def compute_training_quotas(label_counts: DataFrame, test_share: float) -> DataFrame:
    """Allocate training rows as `label, quota` by the largest remainder method, rounding the test size up."""
    total_rows, num_labels = label_counts.agg(
        expr("coalesce(sum(size), 1)"), count("*")
    ).first()
    train_size = int(total_rows * (1 - Fraction(str(test_share))))
    numerator_sql = f"CAST(size AS decimal(19, 0)) * {train_size}L"
    allocations = label_counts.selectExpr(
        "label",
        f"{numerator_sql} DIV {total_rows}L AS floor",
        f"{numerator_sql} % {total_rows}L AS remainder",
        "0 AS pool",
    )
    hot = (
        None
        if num_labels > get_hot_key_threshold(label_counts.sparkSession)
        else HotKeys()
    )
    ranked = add_prior_aggregates(
        allocations,
        ["pool"],
        [desc("remainder"), "label"],
        {"rank": prior_count()},
        hot=hot,
    )
    num_unallocated = train_size - allocations.agg(F.sum("floor")).scalar()
    return ranked.select(
        "label",
        (col("floor") + (col("rank") < num_unallocated).cast("int")).alias("quota"),
    )


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    name: str = "side",
) -> DataFrame:
    """Add a column `name` set to `train` or `test`, stratified by label. `keys` must uniquely identify a row."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must be from 0 to 1, not {test_share}")

    def compute_cut_points(label_counts: DataFrame) -> DataFrame:
        return compute_training_quotas(label_counts, test_share).selectExpr(
            "label", "array(quota) AS ranks"
        )

    with_split_index = _assign_split(rows, keys, seed, compute_cut_points, name)
    return with_split_index.withColumn(
        name, when(col(name) == 0, "train").otherwise("test")
    )


def assign_stratified_folds(
    rows: DataFrame, keys: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column such that each label's fold sizes differ by at most one."""

    def compute_cut_points(label_counts: DataFrame) -> DataFrame:
        ranks_sql = ", ".join(
            f"size * {fold} DIV {num_folds}" for fold in range(1, num_folds + 1)
        )
        return label_counts.selectExpr("label", f"array({ranks_sql}) AS ranks")

    return _assign_split(rows, keys, seed, compute_cut_points, "fold")


def measure_split_leakage(
    split_rows: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Count each label's test rows, and how many of them duplicate a training row on all `content_columns`.

    A bout that was linked twice can end up in both sets, which inflates the held-out accuracy.
    """
    content_groups = split_rows.groupBy(
        LABEL, expr(f"struct({', '.join(map(quoted, content_columns))})")
    ).agg(
        expr("count_if(side = 'test') AS tested"),
        expr("bool_or(side = 'train') AS learned"),
    )
    leakage_by_label = content_groups.groupBy(LABEL).agg(
        expr("sum(tested) AS test_rows"),
        expr("sum(IF(learned, tested, 0)) AS leaked_rows"),
    )
    return leakage_by_label.selectExpr(
        "*", "try_divide(leaked_rows, test_rows) AS leaked_share"
    )


def _assign_split(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    cut_points_fn: CutPointsFn,
    name: str,
) -> DataFrame:
    """Add each row's split index as `name`: the number of its label's cut points at or below its rank."""
    if make_unique_name(name, rows.columns) != name:
        raise ValueError(
            f"the table has a column {name} already, so its parts need another name"
        )
    hash_sql = f"md5(concat_ws(':', '{seed}', {', '.join(f'string({quoted(key)})' for key in keys)}))"
    row_hashes = rows.filter(f"{LABEL} IS NOT NULL").selectExpr(
        f"{LABEL} AS label", f"{hash_sql} AS draw"
    )
    thresholds = materialize_result(
        lambda: _compute_split_thresholds(row_hashes, cut_points_fn)
    )
    local_thresholds = thresholds.take(MAX_INLINE_LABELS + 1)
    if len(local_thresholds) <= MAX_INLINE_LABELS:
        split_index_expr = [
            f"int({LABEL} <=> {label} AND {hash_sql} >= '{start}')"
            for label, starts in sorted(local_thresholds)
            for start in starts
        ]
        return rows.withColumn(name, expr(" + ".join(["0", *split_index_expr])))
    joined = lookup_join(
        rows, thresholds.toDF(LABEL, name), LABEL, "left", spread_by=keys
    )
    split_index_expr = expr(
        f"coalesce(array_size(filter({name}, start -> {hash_sql} >= start)), 0) AS {name}"
    )
    return joined.select(*map(quoted, rows.columns), split_index_expr)


def _compute_split_thresholds(
    row_hashes: DataFrame, cut_points_fn: CutPointsFn
) -> DataFrame:
    """Return `label, starts`, the hashes at which a new split starts for each label. Scans the table twice."""
    row_hashes = row_hashes.withColumn("bucket", left("draw", lit(BUCKET_DIGITS)))
    bucket_counts = materialize(row_hashes.groupBy("label", "bucket").count())
    cut_points = cut_points_fn(
        bucket_counts.groupBy("label").agg(F.sum("count").alias("size"))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("label").orderBy("bucket")
    ) - col("count")
    boundaries = (
        bucket_counts.withColumn("below", bucket_offset)
        .join(
            cut_points.selectExpr("label", "posexplode(ranks) AS (cut, rank)"), "label"
        )
        .filter("rank >= below AND rank < below + count")
        .selectExpr(
            "struct(label, bucket) AS place", "cut", "rank - below + 1 AS wanted"
        )
    )
    boundary_rows = lookup_join(
        row_hashes.withColumn("place", struct("label", "bucket")), boundaries, "place"
    )
    ranked = boundary_rows.withColumn(
        "rank", row_number().over(Window.partitionBy("label", "cut").orderBy("draw"))
    )
    return (
        ranked.filter("rank = wanted")
        .groupBy("label")
        .agg(sort_array(collect_list("draw")).alias("starts"))
    )
