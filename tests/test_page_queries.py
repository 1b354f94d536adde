"""Tests that compare the HTML parsing queries with a single-machine reference run over the full fetch log."""

from collections import deque
from datetime import timedelta

from cornerwise.queries import pages, streams
from cornerwise.schemas import CORNERS
from cornerwise.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.outputs import read_text_lines
from tests.support.plain_crawl import (
    classify_url,
    reference_bout,
    plain_crawl,
    reference_header,
    reference_hrefs,
    reference_totals,
    with_reference_fields,
)


def first(values: list[str], default: str | None = None) -> str | None:
    return values[0] if values else default


def test_event_links(spark, data_dir):
    crawl = plain_crawl(data_dir)
    expected = [
        (url, *link)
        for url in crawl.of_kind("index")
        for link in enumerate(crawl.events_of(url))
    ]
    assert_rows(pages.event_links(spark, data_dir), expected)


def test_fight_links(spark, data_dir, tmp_path):
    crawl = plain_crawl(data_dir)
    expected = [
        (url, *link)
        for url in crawl.of_kind("event")
        for link in enumerate(crawl.bouts_of(url))
    ]
    assert_rows(pages.fight_links(spark, data_dir, tmp_path), expected)
    assert read_text_lines(tmp_path / "fight_urls") == [
        url for _, _, url in sorted(expected)
    ]
    listed_urls = {
        url
        for index_url in crawl.of_kind("index")
        for url in crawl.events_of(index_url)
    }
    skipped_urls = {
        url
        for url in [*listed_urls, *crawl.attempts]
        if classify_url(url) == "event" and url not in crawl.pages
    }
    skip_reasons = [
        (url, "fetch_failed" if url in crawl.attempts else "not_fetched")
        for url in skipped_urls
    ]
    assert_rows(
        read_table(spark, tmp_path / "skipped").drop("last_status"), skip_reasons
    )


def test_fighter_links(spark, data_dir):
    expected = [
        (url, pos, CORNERS[pos % 2], href)
        for url, page in plain_crawl(data_dir).of_kind("bout").items()
        for pos, href in enumerate(page["person_hrefs"])
    ]
    assert_rows(pages.fighter_links(spark, data_dir), expected)


def test_profile_fields(spark, data_dir):
    fighter_pages = plain_crawl(data_dir).of_kind("fighter").items()
    expected = [
        (url, first(page["names"]), first(page["records"]), page["list_items"])
        for url, page in fighter_pages
    ]
    assert_rows(pages.profile_fields(spark, data_dir), expected)


def test_bout_fields(spark, data_dir):
    expected = [
        page
        | {
            "fight_url": url,
            "event_name": first(page["event_names"]),
            "title": first(page["titles"], ""),
        }
        | {"method": first(page["methods"]), "cells": page["cells"][:20]}
        for url, page in plain_crawl(data_dir).of_kind("bout").items()
    ]
    assert_rows(pages.bout_fields(spark, data_dir), expected)


def test_bout_headers(spark, data_dir):
    bout_pages = plain_crawl(data_dir).of_kind("bout").items()
    expected = [
        {"fight_url": url} | header
        for url, page in bout_pages
        if (header := reference_header(page))
    ]
    assert_rows(pages.bout_headers(spark, data_dir), expected)


def test_corner_totals(spark, data_dir):
    bout_pages = plain_crawl(data_dir).of_kind("bout").items()
    expected = [
        {"fight_url": url} | totals
        for url, page in bout_pages
        if (totals := reference_totals(page))
    ]
    assert_rows(pages.corner_totals(spark, data_dir), expected)


def test_fighter_records(spark, data_dir):
    expected = [
        {"fighter_url": url} | profile
        for url, profile in plain_crawl(data_dir).profiles.items()
    ]
    assert_rows(pages.fighter_records(spark, data_dir), expected)


def test_bout_records(spark, data_dir):
    assert_rows(
        pages.bout_records(spark, data_dir), plain_crawl(data_dir).bouts.values()
    )


def test_build_matchups(spark, any_dir):
    crawl = plain_crawl(any_dir)
    assert_rows(pages.build_matchups(spark, any_dir), crawl.matchups(crawl.bout_links))


def test_update_matchup_build(spark, data_dir):
    crawl = plain_crawl(data_dir)
    assert_rows(
        pages.update_matchup_build(spark, data_dir), crawl.matchups(crawl.bout_links)
    )


def test_crawl_rejects(spark, any_dir):
    crawl = plain_crawl(any_dir)
    fighter_urls = {
        row[f"{corner}_url"]
        for row in crawl.matchups(crawl.bout_links)
        for corner in CORNERS
    }
    missing_urls_by_stage = {
        "index": {url for url in crawl.attempts if classify_url(url) == "index"}
        - set(crawl.pages),
        "event": {
            url
            for index_url in crawl.of_kind("index")
            for url in crawl.events_of(index_url)
        }
        - set(crawl.pages),
        "bout": {link["fight_url"] for link in crawl.bout_links} - set(crawl.bouts),
        "fighter": fighter_urls - {None, *crawl.profiles},
    }
    expected = []
    for stage, urls in missing_urls_by_stage.items():
        for url in urls:
            statuses = crawl.attempts.get(url, [])
            reason = (
                "malformed"
                if url in crawl.pages
                else "fetch_failed" if statuses else "not_fetched"
            )
            expected.append((stage, url, reason, len(statuses), first(statuses[-1:])))
    assert_rows(pages.crawl_rejects(spark, any_dir), expected)


def test_unreached_bouts(spark, data_dir):
    crawl = plain_crawl(data_dir)
    flagged_urls = {
        url for event_url in crawl.of_kind("event") for url in crawl.bouts_of(event_url)
    }
    unreached_urls = set(crawl.bouts) - {link["fight_url"] for link in crawl.bout_links}
    causes = {
        url: "event_not_listed" if url in flagged_urls else "not_flagged"
        for url in unreached_urls
    }
    expected = [crawl.bouts[url] | {"cause": cause} for url, cause in causes.items()]
    assert_rows(pages.unreached_bouts(spark, data_dir), expected)


def test_link_depths(spark, any_dir):
    crawl = plain_crawl(any_dir)
    depths = dict.fromkeys(crawl.of_kind("index"), 0)
    queue = deque(depths)
    while queue:
        url = queue.popleft()
        for href in reference_hrefs(crawl.pages[url]["html"]):
            if href in crawl.pages and href not in depths:
                depths[href] = depths[url] + 1
                queue.append(href)
    assert_rows(
        pages.link_depths(spark, any_dir),
        [(url, classify_url(url), depths.get(url)) for url in crawl.pages],
    )


def test_stream_bout_records(spark, data_dir):
    bout_pages = [
        with_reference_fields(fetch)
        for fetch in plain_crawl(data_dir).usable
        if classify_url(fetch["url"]) == "bout"
    ]
    latest_valid_by_url = {
        page["url"]: page | bout
        for page in bout_pages
        if (bout := reference_bout(page))
    }
    assert_rows(
        streams.stream_bout_records(spark, data_dir), latest_valid_by_url.values()
    )


def test_stream_appearance_fetches(spark, any_dir):
    expected = plain_crawl(any_dir).appearances(timedelta(hours=24))
    assert_rows(streams.stream_appearance_fetches(spark, any_dir), expected)
