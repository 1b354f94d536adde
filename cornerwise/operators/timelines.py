"""Skew-resistant running aggregates and as-of joins over each key's ordered rows.

A plain window sorts all rows of a key in one task. Here the rows of hot keys are range partitioned
into ordered slices. Each slice is windowed separately, then combined with the aggregate of all
preceding slices, which is joined from a table with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    last,
    lead,
    lit,
    reverse,
    spark_partition_id,
    struct,
)

from cornerwise.operators.skew import HotKeys, detect_hot_keys
from cornerwise.sources.folders import materialize

SortOrder = Sequence[str | Column]


@dataclass(frozen=True)
class PriorAggregate:
    """An aggregate over the rows preceding each row, whose partial results can be merged across slices.

    `value` is the partial result for a single row, `fold` aggregates the partial results preceding the
    current row in a window, and `append` merges an earlier partial result with a later one.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    append: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def prior_sum(value: Column) -> PriorAggregate:
    """Sum an integer or boolean column over the preceding rows, giving 0 if there are none."""
    return PriorAggregate(
        coalesce(value.cast("bigint"), lit(0)),
        lambda values, window: coalesce(
            F.sum(values).over(_preceding_rows_frame(window)), lit(0)
        ),
        lambda earlier, later: earlier + later,
    )


def prior_count() -> PriorAggregate:
    """Count the preceding rows, which gives the zero-based row index."""
    return prior_sum(lit(1))


def prior_value(value: Column) -> PriorAggregate:
    """Take the last non-null value among the preceding rows."""
    return PriorAggregate(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda earlier, later: coalesce(later, earlier),
    )


def prior_values(value: Column, count: int) -> PriorAggregate:
    """Collect the values of up to `count` preceding rows, most recent first, including nulls."""

    def fold(values: Column, window: WindowSpec) -> Column:
        recent = collect_list(values).over(window.rowsBetween(-count, -1))
        return F.slice(flatten(reverse(recent)), 1, count)

    return PriorAggregate(
        array(value),
        fold,
        lambda earlier, later: F.slice(concat(later, earlier), 1, count),
    )


def add_prior_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *steps: dict[str, PriorAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the aggregates named in `steps`, computed over the preceding rows with the same `keys`.

    `order` must be unique within each key. A step may reference columns added by earlier steps, with no
    extra shuffle for non-hot keys.
    """
    hot = detect_hot_keys(rows.select(*keys)) if hot is None else hot
    if not hot:
        return _aggregate_with_window(rows, keys, order, steps)
    is_hot = hot.holds(*keys)
    non_hot_result = _aggregate_with_window(rows.filter(~is_hot), keys, order, steps)
    return non_hot_result.unionByName(
        _aggregate_with_slices(rows.filter(is_hot), keys, order, steps)
    )


def add_global_row_index(
    rows: DataFrame, order: SortOrder, name: str = "pos"
) -> DataFrame:
    """Add a consecutive zero-based row index without sorting the whole table in a single task."""
    return _aggregate_with_slices(rows, [], order, [{name: prior_count()}])


def _aggregate_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    steps: Sequence[dict[str, PriorAggregate]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    for step in steps:
        rows = rows.withColumns(
            {name: agg.fold(agg.value, window) for name, agg in step.items()}
        )
    return rows


def _aggregate_with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    steps: Sequence[dict[str, PriorAggregate]],
) -> DataFrame:
    # Wrap the keys in a struct so that the join is null-safe and also works with no key columns.
    slice_columns = {"_slice": spark_partition_id(), "_key": struct(lit(0), *keys)}
    rows = rows.repartitionByRange(*keys, *order).withColumns(slice_columns)
    within_slice = Window.partitionBy(*slice_columns).orderBy(*order)
    across_slices = Window.partitionBy("_key").orderBy("_slice")
    for step in steps:
        # Range bounds are sampled, so materialize to ensure that both sides of the join below see the same slices.
        is_last = lead("_slice").over(within_slice).isNull()
        rows = materialize(
            _aggregate_with_window(rows, list(slice_columns), order, [step]).withColumn(
                "_last", is_last
            )
        )
        prefix_exprs = [
            agg.fold(agg.append(col(name), agg.value), across_slices).alias(name)
            for name, agg in step.items()
        ]
        # Safe to broadcast: ranges are ordered by key, so there are fewer slices than hot keys plus partitions.
        prefix_aggregates = broadcast(
            rows.filter("_last").select(
                *slice_columns, struct(*prefix_exprs).alias("_carry")
            )
        )
        merged_exprs = {
            name: agg.append(col(f"_carry.{name}"), col(name))
            for name, agg in step.items()
        }
        rows = (
            rows.join(prefix_aggregates, list(slice_columns))
            .withColumns(merged_exprs)
            .drop("_carry", "_last")
        )
    return rows.drop(*slice_columns)


def as_of_join(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    probe_time: str,
    candidate_order: tuple[str, str],
    forward: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each probe row to the nearest candidate with the same key, as a struct column `match` (null if none).

    `candidate_order` names the candidates' time column and an ID column that breaks ties. The match is the
    last candidate strictly before the probe's time or, if `forward`, the first one at or after it.
    Both sides are unioned into one timeline, so no probe is paired with more than one candidate.
    """
    time_column, tiebreaker_column = candidate_order
    payload_sql = ", ".join(name for name in candidates.columns if name != key)
    timeline = probes.selectExpr(
        "*", f"{probe_time} AS _time", "true AS _probe", "xxhash64(*) AS _tie"
    )
    candidate_rows = candidates.filter(f"{key} IS NOT NULL").selectExpr(
        key,
        f"{time_column} AS _time",
        "false AS _probe",
        f"{tiebreaker_column} AS _tie",
        f"struct({payload_sql}) AS _offer",
    )
    hot = (
        detect_hot_keys(probes.select(key).union(candidate_rows.select(key)))
        if hot is None
        else hot
    )
    if hot:
        # Range partitioning cannot split identical rows, so deduplicate the candidates of hot keys first.
        candidate_rows = candidate_rows.filter(~hot.holds(key)).union(
            candidate_rows.filter(hot.holds(key)).distinct()
        )
    timeline = timeline.unionByName(candidate_rows, allowMissingColumns=True)
    order = (
        [desc("_time"), "_probe", desc("_tie")]
        if forward
        else ["_time", desc("_probe"), "_tie"]
    )
    matched = add_prior_aggregates(
        timeline, [key], order, {"match": prior_value(col("_offer"))}, hot=hot
    )
    return matched.filter("_probe").select(*probes.columns, "match")
