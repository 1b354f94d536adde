"""Mask text spans by replacing each with a `<kind>` placeholder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    concat,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from cornerwise.llm.corpus import bind_once, apply_text_changes


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text` with `<kind>` placeholders, merging overlapping spans.

    With starts and ends sorted independently, a span overlaps an earlier one if and only if it starts
    before the preceding end.
    """

    def build_masked_text(sorted_spans: Column, ends: Column) -> Column:
        def render_gap_and_mask(span: Column, i: Column) -> Column:
            gap = substr(text, ends[i] + 1, span["start"] - ends[i])
            return when(
                span["start"] >= ends[i], concat(gap, lit("<"), span["kind"], lit(">"))
            )

        return concat(
            array_join(transform(sorted_spans, render_gap_and_mask), ""),
            substr(text, array_max(ends) + 1),
        )

    sort_keys = transform(
        spans, lambda span: struct(span["start"], -span["end"], span["kind"])
    )
    by_start = sort_array(
        sort_keys.cast("array<struct<start bigint, rank bigint, kind string>>")
    )
    ends = sort_array(array_append(spans["end"].cast("array<int>"), 0))
    return bind_once(
        by_start,
        lambda sorted_spans: bind_once(
            ends, lambda sorted_ends: build_masked_text(sorted_spans, sorted_ends)
        ),
    )


def apply_masks(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Mask the spans in `docs` given by `spans`, a materialized table of `kind, start, end` keyed by `row_key`."""
    return apply_text_changes(docs, spans, _mask_spans)
