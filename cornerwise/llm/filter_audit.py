"""Audit what each document filter removes under every filter order, using sorted posting lists.

Every filter is evaluated once. The documents of each part are indexed in id order and split into ranges,
and each range has one sorted posting list of failing documents per filter. What a step removes depends
only on the set of preceding filters: it is the step's posting list minus the union of theirs. Ranges are
merged independently, across any number of tasks, and only the resulting counts are aggregated.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    rank,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    split,
    try_add,
    try_multiply,
    unhex,
    when,
)

from cornerwise.llm.corpus import bind_once, text_or_empty
from cornerwise.llm.postings import (
    intersection_size,
    difference,
    group_by_frequency,
    union,
)
from cornerwise.operators.skew import lookup_join
from cornerwise.schemas import to_ddl
from cornerwise.sources.folders import materialize, materialize_result
from cornerwise.sources.tables import create_small_table

MAX_DOCS_PER_RANGE = 65_536
# A set of filters is stored as a bitmask in a signed long.
MAX_FILTERS = 63

# `earlier` is a bitmask of the filters applied before the one at index `filter`.
_STEP_FIELDS = {"earlier": "bigint", "filter": "bigint"}
_COUNT_FIELDS = {"kept": "bigint", "removed": "bigint", "redundant": "bigint"}


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that fails a document if any document with a smaller id, in any part, has the same `key`."""

    key: Column


@dataclass(frozen=True)
class AuditLabels:
    """A label table with `doc_id`, and named conditions on its rows that select documents whose removal is counted."""

    table: DataFrame
    marks: Mapping[str, Column]


Filters = Mapping[str, Column | DuplicateFilter]
# Maps a range's document count and posting lists to rows of integers.
_MergeFn = Callable[[int, list[list[int]]], Iterable[tuple[int, ...]]]


def default_filters() -> Filters:
    """Return the default quality filters.

    A: under 200 words. B: under 50% distinct words. C: over 2% uppercase letters. D: markup characters.
    E: exact duplicates.
    """
    words = array_remove(
        split(regexp_replace(text_or_empty(), r"[\x09-\x0D]", " "), " "), ""
    )
    return {
        "A": size(words) < 200,
        "B": bind_once(
            words, lambda tokens: 2 * size(array_distinct(tokens)) < size(tokens)
        ),
        "C": 50 * regexp_count(text_or_empty(), lit("[A-Z]")).cast("bigint")
        > length(text_or_empty()),
        "D": text_or_empty().rlike(r"[#$%&*|]"),
        "E": DuplicateFilter(unhex(sha2(text_or_empty(), 256))),
    }


def _evaluate_filters(
    docs: DataFrame, filters: Filters, labels: AuditLabels | None, part: Column
) -> DataFrame:
    """Return `part, doc_id, row, flags`, with one failure flag per filter followed by one flag per label."""
    rules = {f"test_{i}": rule for i, rule in enumerate(filters.values())}
    evaluated = docs.select(
        coalesce(part.cast("string"), lit("")).alias("part"),
        col("doc_id").cast("bigint"),
        monotonically_increasing_id().alias("row"),
        *(
            (rule.key if isinstance(rule, DuplicateFilter) else rule).alias(name)
            for name, rule in rules.items()
        ),
    )
    rows = materialized = materialize(evaluated)
    for name in (
        name for name, rule in rules.items() if isinstance(rule, DuplicateFilter)
    ):
        groups = materialized.groupBy(name).agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        duplicate_keys = groups.filter("first_id < last_id").drop("last_id")
        rows = lookup_join(rows, duplicate_keys, name, "left", spread_by=["row"])
        rows = rows.withColumn(name, col("first_id") < col("doc_id")).drop("first_id")
    label_cols = (
        {f"mark_{i}": condition for i, condition in enumerate(labels.marks.values())}
        if labels
        else {}
    )
    if label_cols:
        by_id = labels.table.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        labelled = by_id.agg(
            *(bool_or(condition).alias(name) for name, condition in label_cols.items())
        ).filter(" OR ".join(label_cols))
        rows = lookup_join(rows, labelled, "doc_id", "left", spread_by=["row"])
    flags = array(*(col(name).eqNullSafe(True) for name in (*rules, *label_cols)))
    return rows.select("part", "doc_id", "row", flags.alias("flags"))


def build_posting_lists(
    docs: DataFrame,
    filters: Filters,
    labels: AuditLabels | None = None,
    part: str | Column = "source",
    range_documents: int = MAX_DOCS_PER_RANGE,
) -> DataFrame:
    """Return `part, doc_ids, lists` for each range of at most `range_documents` rows within a part.

    `doc_ids` is sorted ascending. `lists` holds one posting list of failing documents per filter, followed by
    one per label. Postings are ascending indices into `doc_ids`, so rows with a null or duplicate id stay distinct.
    """
    rows = _evaluate_filters(
        docs, filters, labels, col(part) if isinstance(part, str) else part
    )
    sort_cols = ["part", "doc_id", "row"]
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    with_range = sorted_rows.withColumn(
        "range", expr(f"monotonically_increasing_id() DIV {range_documents}")
    )
    ranges = with_range.groupBy("part", "range").agg(
        expr("sort_array(collect_list(struct(doc_id, flags))) AS members")
    )
    postings_expr = """
        transform(members[0].flags, (flag, list) ->
            filter(sequence(0, size(members) - 1), place -> members[place].flags[list])) AS lists"""
    return ranges.selectExpr("part", "members.doc_id AS doc_ids", postings_expr)


def _compute_step_counts(
    steps: Mapping[int, Collection[int]],
    n_filters: int,
    documents: int,
    lists: list[list[int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one range's counts for `steps`, which maps a bitmask of preceding filters to the filters applied next.

    Each row holds `_STEP_FIELDS`, `_COUNT_FIELDS`, the removals per label, and a histogram of the filter's
    failing documents by depth (the number of filters a document fails).
    """
    filter_postings = lists[:n_filters]
    label_postings = lists[n_filters:]
    by_depth = group_by_frequency(*filter_postings)
    depth_counts = [
        [intersection_size(ids, depth_ids) for depth_ids in by_depth]
        for ids in filter_postings
    ]
    for preceding_mask, filter_indices in steps.items():
        already_removed = union(
            *(ids for i, ids in enumerate(filter_postings) if preceding_mask >> i & 1)
        )
        for i in filter_indices:
            removed = difference(filter_postings[i], already_removed)
            counts = (
                documents - len(already_removed) - len(removed),
                len(removed),
                len(filter_postings[i]) - len(removed),
            )
            yield preceding_mask, i, *counts, *(
                intersection_size(removed, label_ids) for label_ids in label_postings
            ), *depth_counts[i]


def _aggregate_postings(
    postings: DataFrame,
    merge_fn: _MergeFn,
    keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Apply `merge_fn` to each range and sum the resulting `count_cols` by part and `keys`."""
    columns = [*keys, *count_cols]

    def merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, documents, lists in zip(*batch.columns):
                rows = list(merge_fn(documents.as_py(), lists.as_py()))
                yield pa.record_batch(
                    [pa.repeat(part, len(rows)), *map(pa.array, zip(*rows))],
                    ["part", *columns],
                )

    ranges = postings.select("part", size("doc_ids"), "lists")
    range_counts = ranges.mapInArrow(
        merge_ranges, to_ddl({"part": "string"} | dict.fromkeys(columns, "bigint"))
    )
    return range_counts.groupBy("part", *keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _total_removed_across_orders(depth_cols: Sequence[str]) -> Column:
    """Return a filter's removals summed over all orders, or null if the total overflows a long.

    If a document fails `depth` filters, each of them is the first to apply in the same number of orders.
    """
    n_orders = factorial(len(depth_cols))
    if n_orders >= 1 << 63:
        return lit(None).cast("bigint")
    return reduce(
        try_add,
        (
            try_multiply(name, lit(n_orders // depth))
            for depth, name in enumerate(depth_cols, 1)
        ),
    )


def _expand_order_steps(
    orders: Iterable[Sequence[str]], filter_names: list[str]
) -> Iterator[tuple]:
    separator = "" if all(len(name) == 1 for name in filter_names) else ","
    for order in orders:
        if len(set(order) & set(filter_names)) < len(order):
            raise ValueError(
                f"the order {order} repeats a filter or names an unknown one"
            )
        indices = [filter_names.index(name) for name in order]
        for step, index in enumerate(indices):
            yield separator.join(order), step + 1, filter_names[index], sum(
                1 << previous for previous in indices[:step]
            ), index


def audit_filters(
    docs: DataFrame,
    filters: Filters,
    labels: AuditLabels | None = None,
    part: str | Column = "source",
    orders: Iterable[Sequence[str]] | None = None,
    range_documents: int = MAX_DOCS_PER_RANGE,
) -> DataFrame:
    """Return one row per `part`, `filter_order` in `orders` (default: all permutations) and 1-based `step`.

    `filters` maps names to the conditions under which a document fails. `filter_name` is the filter applied
    at the step, and the other columns count documents within the part:

    - `kept`: remaining after the step;
    - `removed`: removed by the step;
    - `redundant`: failing the step's filter but already removed;
    - `unique_fails`: failing the step's filter and no other;
    - `<mark>_lost` for each label in `labels.marks`: labelled and removed by the step;
    - `shapley`: the filter's removals summed over all orders. Dividing by the number of orders gives the
      filter's Shapley value, its fair share of all removals. It is null if it overflows a long;
      `compute_filter_overlaps` returns the Shapley value directly.

    Only the steps in `orders` are computed, so auditing a few orders of dozens of filters is cheap and exact.

    Every row counts as a document, including duplicate rows and rows with a null or duplicate id.
    `DuplicateFilter` never fails a null id or key, nor an id that ties for smallest. A null condition is
    treated as false, and a null part as the empty string. A document has a label if any label row with its
    id does. Empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    filter_names = list(filters)
    step_rows = list(
        _expand_order_steps(
            permutations(filter_names) if orders is None else orders, filter_names
        )
    )
    if not step_rows:
        raise ValueError("there is no order to audit")
    required_steps = defaultdict(set)
    for *_, preceding_mask, filter_index in step_rows:
        required_steps[preceding_mask].add(filter_index)
    loss_cols = {
        f"lost_{i}": f"{label}_lost"
        for i, label in enumerate(labels.marks if labels else ())
    }
    depth_cols = [f"depth_{depth}" for depth in range(1, len(filter_names) + 1)]

    def compute_counts() -> DataFrame:
        postings = build_posting_lists(docs, filters, labels, part, range_documents)
        return _aggregate_postings(
            postings,
            partial(_compute_step_counts, required_steps, len(filter_names)),
            list(_STEP_FIELDS),
            [*_COUNT_FIELDS, *loss_cols, *depth_cols],
        )

    order_fields = {"filter_order": "string", "step": "int", "filter_name": "string"}
    # Safe to broadcast: the steps depend only on the filters, not on the size of the corpus.
    steps = broadcast(
        create_small_table(docs.sparkSession, step_rows, order_fields | _STEP_FIELDS)
    )
    return (
        materialize_result(compute_counts)
        .join(steps, list(_STEP_FIELDS))
        .select(
            "part",
            "filter_order",
            "step",
            *_COUNT_FIELDS,
            col(depth_cols[0]).alias("unique_fails"),
            *(col(name).alias(output_name) for name, output_name in loss_cols.items()),
            _total_removed_across_orders(depth_cols).alias("shapley"),
            "filter_name",
        )
    )


def compute_filter_overlaps(
    docs: DataFrame,
    filters: Filters,
    part: str | Column = "source",
    range_documents: int = MAX_DOCS_PER_RANGE,
) -> DataFrame:
    """Return order-independent statistics: `part, filter_name, fails, unique_fails, share, overlaps, covered_by`.

    `share` is the filter's Shapley value: each document is split equally among the filters it fails.
    `overlaps` counts the filter's failing documents that also fail each of `filters`, in the order given.
    `covered_by` lists the other filters that remove everything it does, making it redundant; if it removes
    nothing, all other filters are listed. Nulls and duplicates are handled as in `audit_filters`.
    """
    if not filters:
        raise ValueError("there is no filter to audit")
    filter_names = lit(list(filters))
    depth_cols, overlap_cols = (
        [f"{prefix}_{i}" for i in range(len(filters))] for prefix in ("depth", "both")
    )

    def count_overlaps(
        _: int, filter_postings: list[list[int]]
    ) -> Iterator[tuple[int, ...]]:
        comparison_lists = [*group_by_frequency(*filter_postings), *filter_postings]
        return (
            (
                i,
                len(ids),
                *(intersection_size(ids, other_ids) for other_ids in comparison_lists),
            )
            for i, ids in enumerate(filter_postings)
        )

    def is_covering_filter(_: Column, index: Column) -> Column:
        return (index != col("filter")) & (array(*overlap_cols)[index] == col("fails"))

    postings = build_posting_lists(docs, filters, None, part, range_documents)
    return _aggregate_postings(
        postings, count_overlaps, ["filter"], ["fails", *depth_cols, *overlap_cols]
    ).select(
        "part",
        filter_names[col("filter")].alias("filter_name"),
        "fails",
        col(depth_cols[0]).alias("unique_fails"),
        sum(col(name) / depth for depth, name in enumerate(depth_cols, 1)).alias(
            "share"
        ),
        array(*overlap_cols).alias("overlaps"),
        F.filter(filter_names, is_covering_filter).alias("covered_by"),
    )


def find_removed_documents(
    docs: DataFrame, filters: Filters, part: str | Column = "source"
) -> DataFrame:
    """Return `part, doc_id, removed_by, fails` for each row removed by applying the filters in the order given.

    This is the row-level detail for the audit's counts. `fails` lists every filter the row fails, and
    `removed_by` is the first of them. Nulls and duplicates are handled as in `audit_filters`.
    """
    rows = _evaluate_filters(
        docs, filters, None, col(part) if isinstance(part, str) else part
    )
    with_failures = rows.withColumn(
        "fails", F.filter(lit(list(filters)), lambda _, i: col("flags")[i])
    )
    return with_failures.filter("size(fails) > 0").selectExpr(
        "part", "doc_id", "fails[0] AS removed_by", "fails"
    )


def rank_orders_by_cost(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return `part, filter_order, cost, rank` for an audit, given each filter's cost per input document.

    All orders keep the same documents, so the best one to run is the cheapest, which has rank 1. Ties
    share a rank, and filters missing from `costs` have zero cost.
    """
    cost_per_doc = sum(
        (
            when(col("filter_name") == name, cost).otherwise(0)
            for name, cost in costs.items()
        ),
        lit(0.0),
    )
    totals = audit.groupBy("part", "filter_order").agg(
        F.sum(cost_per_doc * expr("kept + removed")).alias("cost")
    )
    return totals.withColumn(
        "rank", rank().over(Window.partitionBy("part").orderBy("cost"))
    )
