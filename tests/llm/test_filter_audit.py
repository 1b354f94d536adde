"""Tests for the filter audit against Python set operations, a brute-force run of every filter order, and SQL."""

import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, lower

from cornerwise.llm import queries, queries_sql
from cornerwise.llm.filter_audit import (
    AuditLabels,
    DuplicateFilter,
    audit_filters,
    compute_filter_overlaps,
    build_posting_lists,
    default_filters,
)
from cornerwise.llm.postings import (
    difference,
    galloping_search,
    group_by_frequency,
    union,
)
from tests.llm.support import EDGE_CASE_ROWS, random_text, with_clashing_columns
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
ID_LISTS = st.sets(st.integers(-40, 40)).map(sorted)


@given(ID_LISTS, st.integers(-50, 50), st.integers(0, 80))
def test_galloping_search_matches_bisect_left(ids, target, start):
    start = min(start, len(ids))
    assert galloping_search(ids, target, start) == bisect_left(ids, target, start)


@given(ID_LISTS, st.lists(ID_LISTS, max_size=5))
def test_union_and_difference_match_set_operations(ids, other_lists):
    merged = union(*other_lists)
    assert merged == sorted(set().union(*other_lists))
    assert difference(ids, merged) == sorted(set(ids) - set(merged))


@given(st.lists(ID_LISTS, max_size=6))
def test_groups_ids_by_posting_list_count(posting_lists):
    counts = Counter(doc_id for ids in posting_lists for doc_id in ids)
    assert group_by_frequency(*posting_lists) == [
        sorted(doc_id for doc_id in counts if counts[doc_id] == n + 1)
        for n in range(len(posting_lists))
    ]


def test_merge_with_short_list_avoids_full_scan_of_long_list():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    long_list = ReadCountingList(range(0, 200_000, 2))
    assert difference([7, 100_000, 150_001], long_list) == [7, 150_001]
    assert len(union([7, 150_001], long_list)) == 100_002 and long_list.reads < 200


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[dict]:
    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same_text_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == text and None not in (other_id, doc_id)
        ]
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text),
            any(other_id < doc_id for other_id in same_text_ids),
        )
        return {name for name, has_failed in zip("ABCDE", failure_flags) if has_failed}

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    audit_rows = []
    for part in {source or "" for *_, source in rows}:
        part_docs = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, source in rows
            if (source or "") == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(name in failed for _, failed in part_docs)
                    - len(removed),
                    "unique_fails": sum(failed == {name} for _, failed in part_docs),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed),
                }
                audit_rows.append(
                    {
                        "part": part,
                        "filter_order": "".join(order),
                        "step": step,
                        "filter_name": name,
                    }
                    | counts
                )
    totals = Counter()
    for row in audit_rows:
        totals[row["part"], row["filter_name"]] += row["removed"]
    return [
        row | {"shapley": totals[row["part"], row["filter_name"]]} for row in audit_rows
    ]


def make_labels(spark, labels: list[tuple]) -> AuditLabels:
    labels_df = with_clashing_columns(make_df(spark, LABEL_SCHEMA, labels))
    return AuditLabels(
        labels_df, {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    )


def test_audit_matches_brute_force_reference(spark, at_any_size):
    rng = random.Random(3)
    texts = [
        random_text(seed, n_words) for seed in range(12) for n_words in (199, 200)
    ] + ["a b " * 150, "a\va\fb\u00a0b\rb"]
    texts += ["A" + "x" * 49, "A" + "x" * 48, "a a b b", random_text(0, 150_000)]
    suffixes = ["", "", "|", "X" * 60]
    sources = ["hot", "hot", "", None]
    rows = [
        (7 * n * n, rng.choice(texts[:-1]) + rng.choice(suffixes), sources[n % 4])
        for n in range(250)
    ]
    rows += (
        [(*row, "odd") for row in EDGE_CASE_ROWS]
        + [(5, texts[-1], "long")]
        + [(28, "a heap", "hot")] * 120
    )
    labels = [
        (row[0], rng.choice([0, 1, None]), rng.choice([0, 1]))
        for row in rng.choices(rows, k=200)
    ]
    docs_df = (
        with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
        .withColumn("flags", lit(0))
        .repartition(3)
    )
    result_df = audit_filters(
        docs_df,
        default_filters(),
        make_labels(spark, [*labels, (None, 1, 1)]),
        range_documents=16,
    )
    assert_rows(result_df, reference_audit(rows, labels))


def test_splits_large_part_and_skewed_id_into_bounded_ranges(spark):
    docs_df = spark.range(900).selectExpr(
        "IF(id < 300, 0, id) AS doc_id", "'one' AS source"
    )
    ranges = collect_rows(
        build_posting_lists(
            docs_df, {"odd": col("doc_id") % 2 == 1}, range_documents=50
        )
    )
    assert (
        max(len(row["doc_ids"]) for row in ranges) == 50
        and sum(len(row["doc_ids"]) for row in ranges) == 900
    )
    assert all(row["lists"][0] == sorted(set(row["lists"][0])) for row in ranges)
    assert sorted(
        row["doc_ids"][index] for row in ranges for index in row["lists"][0]
    ) == list(range(301, 900, 2))


def test_supports_custom_filters_parts_and_orders(spark):
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a", "x"), (2, "A", "y"), (3, "bb", "y"), (4, "BB", "y"), (5, None, "y")],
    )
    filters = {"short": length("text") < 2, "copy": DuplicateFilter(lower("text"))}
    result_df = audit_filters(
        docs_df, filters, part=lit("all"), orders=[["copy", "short"]]
    )
    expected_steps = [(1, 3, 2, 0, 1, 3, "copy"), (2, 2, 1, 1, 1, 3, "short")]
    assert_rows(result_df, [("all", "copy,short", *step) for step in expected_steps])
    with pytest.raises(ValueError, match="repeats a filter"):
        audit_filters(docs_df, filters, orders=[["copy", "copy"]])


def make_divisor_filters(spark, n_filters: int) -> tuple:
    """Return numbered documents, one filter per divisor that rejects its multiples, and each document's failed filters."""
    divisors = {f"by {divisor}": divisor for divisor in range(2, n_filters + 2)}
    filters = {name: col("doc_id") % divisor == 0 for name, divisor in divisors.items()}
    failed_by_doc = [
        [name for name, divisor in divisors.items() if doc_id % divisor == 0]
        for doc_id in range(500)
    ]
    return (
        spark.range(500).selectExpr("id AS doc_id", "string(NULL) AS source"),
        filters,
        failed_by_doc,
    )


@pytest.mark.parametrize("n_filters", [19, 40])
def test_audits_single_order_without_enumerating_filter_subsets(spark, n_filters):
    docs_df, filters, failed_by_doc = make_divisor_filters(spark, n_filters)
    expected = []
    for name in filters:
        shapley_total = sum(
            factorial(n_filters) // len(failed)
            for failed in failed_by_doc
            if name in failed
        )
        removed_count = sum(failed[:1] == [name] for failed in failed_by_doc)
        expected.append(
            (
                name,
                removed_count,
                failed_by_doc.count([name]),
                shapley_total if shapley_total < 2**63 else None,
            )
        )
    result_df = audit_filters(docs_df, filters, orders=[list(filters)])
    assert_rows(
        result_df.select("filter_name", "removed", "unique_fails", "shapley"), expected
    )


def test_overlaps_attribute_removals_and_identify_redundant_filters(spark):
    docs_df, filters, failed_by_doc = make_divisor_filters(spark, 25)
    expected = []
    for name in filters:
        failures = [failed for failed in failed_by_doc if name in failed]
        overlaps = [sum(other in failed for failed in failures) for other in filters]
        covering_filters = [
            other
            for other in filters
            if other != name and all(other in failed for failed in failures)
        ]
        expected.append(
            (
                "",
                name,
                len(failures),
                failures.count([name]),
                sum(1 / len(failed) for failed in failures),
                overlaps,
                covering_filters,
            )
        )
    assert_rows(compute_filter_overlaps(docs_df, filters, range_documents=32), expected)
    assert compute_filter_overlaps(docs_df.filter("false"), filters).isEmpty()


def test_empty_input_returns_empty_audit(spark):
    result_df = audit_filters(
        make_df(spark, DOCUMENT_SCHEMA, []), default_filters(), make_labels(spark, [])
    )
    assert collect_rows(result_df) == [] and "toxic_lost" in result_df.columns


def test_corpus_audit_matches_sql_reference(spark, data_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir),
        queries_sql.FILTER_INTERACTIONS,
        data_dir,
    )
