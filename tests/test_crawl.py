"""Tests for driving a crawler from incremental fetch batches alone. The hand-written sites and fetches are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cornerwise.operators.pages import select_fetch_attempts, lookup_page_status
from cornerwise.operators.retries import (
    BackoffPolicy,
    due_urls,
    fetch_queue,
    build_retry_schedule,
)
from cornerwise.plans.crawl import CrawlStore
from cornerwise.queries import pages
from cornerwise.schemas import PAGE_FETCHES_SCHEMA
from cornerwise.sources.merged import MergedTable
from cornerwise.sources.tables import read_input_table, read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.executions import recorded
from tests.support.outputs import read_text_lines
from tests.support.pages import (
    INDEX_URL,
    make_bout_url,
    render_bout_page,
    make_event_url,
    render_event_page,
    make_fighter_url,
    render_fighter_page,
    render_index_page,
)
from tests.support.tables import make_df, read_rows

START = datetime(2024, 3, 9, 12)


def at_hour(hour: int) -> datetime:
    return START + timedelta(hours=hour)


def make_fetches(spark, *fetches: tuple):
    """Build a fetch log from `(fetch_id, url, hour, response)` tuples, where a response is a page body or a failure status."""
    rows = [
        (
            fetch_id,
            url,
            at_hour(hour),
            *((200, response) if isinstance(response, str) else (response, None)),
        )
        for fetch_id, url, hour, response in fetches
    ]
    return make_df(spark, PAGE_FETCHES_SCHEMA, rows).withColumn(
        "fetched_at", col("fetched_at").cast("timestamp_ntz")
    )


def test_crawl_loop_fetches_each_valid_page_once_and_builds_all_matchups(
    spark, tmp_path
):
    responses = {
        INDEX_URL: [503, render_index_page("one", "gone")],
        make_event_url("one"): [render_event_page("a", "b")],
        make_event_url("gone"): [404, 404],
        make_bout_url("a"): [render_bout_page(["cy", "bea"])],
        make_bout_url("b"): [render_bout_page(["ada", "cy"])],
        make_fighter_url("ada"): [render_fighter_page(record="Record: 1-0")],
        make_fighter_url("bea"): [render_fighter_page(record="Record: 2-0")],
        make_fighter_url("cy"): [render_fighter_page(record="Record: 3-0")],
    }
    store = CrawlStore(spark, tmp_path / "pages")
    output_dir = tmp_path / "build"
    url_batches = [[INDEX_URL]]
    while url_batches[-1]:
        hour = 24 * len(url_batches)
        store.deliver(
            make_fetches(
                spark,
                *(
                    (hour + n, url, hour, responses[url].pop(0))
                    for n, url in enumerate(url_batches[-1])
                ),
            )
        )
        store.follow(
            output_dir,
            at_hour(hour + 24),
            date(2025, 1, 1),
            BackoffPolicy(gone_after=2),
        )
        url_batches.append(read_text_lines(output_dir / "due_urls"))
    assert not any(responses.values())
    assert url_batches[-2] == [make_fighter_url(name) for name in ("cy", "ada", "bea")]
    wins_df = read_table(spark, output_dir / "matchups").select(
        "bout_pos", "red_total_wins", "blue_total_wins"
    )
    assert_rows(wins_df, [(0, 3, 2), (1, 1, 3)])
    assert_rows(
        read_table(spark, output_dir / "fetch_queue").select("url", "is_gone"),
        [(make_event_url("gone"), True)],
    )


def test_out_of_order_and_duplicate_batches_match_full_log(spark, small_dir, tmp_path):
    fetches_df = read_input_table(spark, small_dir, "page_fetches")
    store = CrawlStore(spark, tmp_path)
    for parity in (1, 0, 1):
        with recorded(spark, "Scan parquet") as scans:
            store.deliver(fetches_df.filter(col("fetch_id") % 2 == parity))
        assert 0 < sum("page_fetches" in scan.description for scan in scans) <= 2
    assert_rows(
        store.attempts(), collect_rows(select_fetch_attempts(fetches_df).distinct())
    )
    links_df = fetches_df.select("url").union(
        make_df(spark, {"url": "string"}, [("nowhere",), (None,)])
    )
    assert_rows(
        store.lookup(links_df), collect_rows(lookup_page_status(links_df, fetches_df))
    )


def test_interrupted_batch_keeps_written_pages_visible_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    def failing_merge(*_) -> None:
        raise OSError("stopped")

    store = CrawlStore(spark, tmp_path)
    batch_df = make_fetches(spark, (1, "a", 0, "page"), (2, "b", 0, 500))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(MergedTable, "merge", failing_merge)
        store.deliver(batch_df)
    assert_rows(
        store.lookup(batch_df.select("url")),
        [("a", "ok", 1, 200), ("b", "not_fetched", None, None)],
    )
    store.deliver(batch_df)
    assert_rows(
        store.lookup(batch_df.select("url")),
        [("a", "ok", 1, 200), ("b", "fetch_failed", 2, 500)],
    )


def test_backoff_doubles_with_each_failure_since_last_success(spark, as_if_large):
    fetch_log = [(1, "mended", 0, 500), (2, "mended", 0, "")]
    fetch_log += [
        (3, "stale", 0, 404),
        (4, "stale", 1, ""),
        (5, "stale", 1, 404),
        *[(6, "stale", 2, 404)] * 40,
    ]
    fetch_log += [(7, "gone", 9, 410), (8, "gone", 1, 500), (9, "gone", 2, 200)]
    fetch_log += [(n, "silent", 3, None) for n in range(10, 1_510)]
    expected = [
        ("stale", "other", True, 2, at_hour(1), at_hour(2), 404, at_hour(4), False),
        ("gone", "other", False, 3, at_hour(1), at_hour(9), 410, at_hour(13), True),
        (
            "silent",
            "other",
            False,
            1_500,
            at_hour(3),
            at_hour(3),
            None,
            at_hour(3 + 30 * 24),
            False,
        ),
    ]
    assert_rows(
        build_retry_schedule(select_fetch_attempts(make_fetches(spark, *fetch_log))),
        expected,
    )
    assert build_retry_schedule(select_fetch_attempts(make_fetches(spark))).isEmpty()
    with pytest.raises(ValueError, match="first wait"):
        BackoffPolicy(first=timedelta(0))


def test_fetch_queue_computes_retry_time_for_each_reject(spark, small_dir):
    fetch_log = sorted(
        read_rows(small_dir, "page_fetches"), key=lambda row: row["fetched_at"]
    )
    last_fetch_by_url = {row["url"]: row["fetched_at"] for row in fetch_log}
    expected = collect_rows(pages.crawl_rejects(spark, small_dir))
    for row in expected:
        row["last_fetched_at"] = fetched_at = last_fetch_by_url.get(row["url"])
        row["due_at"] = fetched_at and fetched_at + timedelta(
            hours=min(2 ** (row["attempts"] - 1), 30 * 24)
        )
        row["is_gone"] = row["attempts"] >= 3 and row["last_status"] in (404, 410)
    assert expected
    assert_rows(pages.fetch_queue(spark, small_dir).drop("links"), expected)
