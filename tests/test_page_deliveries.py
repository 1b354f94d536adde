"""Tests for incremental upserts of fetch log batches into the page store. The handwritten fetches are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from cornerwise.operators import page_store
from cornerwise.operators.page_store import PageStore
from cornerwise.schemas import PAGE_FETCHES_SCHEMA
from cornerwise.session import configured
from cornerwise.sources.folders import Folder
from cornerwise.sources.tables import (
    read_input_table,
    read_bucket_count,
    write_bucketed,
)
from tests.support.compare import assert_rows
from tests.support.executions import recorded, total
from tests.support.tables import make_df, read_rows


def make_fetch_batch(spark, *fetches: tuple):
    """Build a fetch DataFrame from (fetch ID, URL, day of January 2024, status, HTML) tuples."""
    rows = [
        (fetch_id, url, datetime(2024, 1, day), status, html)
        for fetch_id, url, day, status, html in fetches
    ]
    return make_df(spark, PAGE_FETCHES_SCHEMA, rows)


def test_out_of_order_batches_match_full_load(spark, small_dir, tmp_path):
    fetches_df = read_input_table(spark, small_dir, "page_fetches")
    path = tmp_path / "pages"
    for batch_index, num_partitions in enumerate([2, 5, 3]):
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            store = PageStore.update(
                fetches_df.filter(col("fetch_id") % 3 == batch_index), path
            )
    sorted_fetches = sorted(
        read_rows(small_dir, "page_fetches"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    latest_by_url = {
        row["url"]: row
        for row in sorted_fetches
        if row["status"] == 200 and row["html"] is not None
    }
    expected = [
        (url, row["fetch_id"], row["html"]) for url, row in latest_by_url.items()
    ]
    assert_rows(store.pages.select("url", "fetch_id", "html"), expected)
    version_path = Folder(spark, path).current()
    assert (
        read_bucket_count(spark, version_path) == 2
        and 0 < len([*Path(version_path).glob("kind=bout/*.parquet")]) <= 4
    )


def test_update_skips_failed_stale_and_duplicate_fetches_and_breaks_ties_by_highest_id(
    spark, tmp_path
):
    PageStore.update(make_fetch_batch(spark, (5, "a", 9, 200, "held")), tmp_path)
    ignored_fetches = [
        (6, "a", 20, 503, "down"),
        (7, "a", 1, 200, "late"),
        (5, "a", 9, 200, "held"),
        (8, "b", 9, 200, None),
    ]
    PageStore.update(
        make_fetch_batch(spark, *ignored_fetches, (4, "a", 9, 200, "lower")), tmp_path
    )
    assert Folder(spark, tmp_path).versions() == ["v000001"]
    store = PageStore.update(
        make_fetch_batch(spark, *[(9, "a", 9, 200, "")] * 2), tmp_path
    )
    assert_rows(store.pages.select("url", "fetch_id", "html"), [("a", 9, "")])


def test_failed_update_leaves_store_unchanged_and_retry_does_not_shuffle_existing_pages(
    spark, tmp_path, monkeypatch, as_if_large
):
    def failing_write(pages, path, **kwargs) -> None:
        write_bucketed(
            pages.withColumn("html", expr("string(raise_error('stopped'))")),
            path,
            **kwargs
        )

    PageStore.update(
        make_fetch_batch(spark, *((n, str(n), 1, 200, "old") for n in range(500))),
        tmp_path,
    )
    updates_df = make_fetch_batch(
        spark, (500, "7", 2, 200, "new"), (501, "x", 2, 200, "new")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(page_store, "write_bucketed", failing_write)
        PageStore.update(updates_df, tmp_path)
    assert_rows(
        PageStore.open(spark, tmp_path).pages.groupBy("html").count(), [("old", 500)]
    )
    with recorded(spark, "Exchange") as shuffles:
        store = PageStore.update(updates_df, tmp_path)
    assert_rows(store.pages.groupBy("html").count(), [("old", 499), ("new", 2)])
    assert 0 < total(shuffles, "shuffle records written") < 20
