"""Deduplicate the crawler's fetch log to one page per URL and extract each page's raw fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length

from cornerwise.functions.markup import (
    ElementSelector,
    FieldSpec,
    PageLayout,
    with_extracted_fields,
)
from cornerwise.operators.latest import latest
from cornerwise.operators.skew import salted_join, prefilter_by_keys
from cornerwise.schemas import FETCH_ORDER

# The URL substring that identifies each page kind. The first match wins.
URL_PATTERNS = {
    "index": "/events/completed",
    "event": "/event-details/",
    "bout": "/fight-details/",
    "fighter": "/fighter-details/",
}
PAGE_KINDS = (*URL_PATTERNS, "other")

# The HTML tags and CSS classes that locate the fields of each page kind.
PAGE_LAYOUTS: dict[str, PageLayout] = {
    "index": {
        "event_hrefs": FieldSpec(
            ElementSelector("a", "b-link b-link_style_black"), "href"
        ),
    },
    "event": {
        "flag_hrefs": FieldSpec(
            ElementSelector("a", "b-flag b-flag_style_green", exact=True),
            "href",
            first_in=ElementSelector("tr", "b-fight-details__table-row__hover"),
        ),
    },
    "bout": {
        "person_hrefs": FieldSpec(
            ElementSelector("a", "b-link b-fight-details__person-link", exact=True),
            "href",
        ),
        "event_names": FieldSpec(ElementSelector("h2", "b-content__title"), "ends"),
        "names": FieldSpec(
            ElementSelector("h3", "b-fight-details__person-name"), "nodes"
        ),
        "statuses": FieldSpec(
            ElementSelector("i", "b-fight-details__person-status"), "nodes"
        ),
        "titles": FieldSpec(
            ElementSelector("i", "b-fight-details__fight-title"), "ends"
        ),
        "methods": FieldSpec(
            ElementSelector("i", "b-fight-details__text-item_first"), "ends"
        ),
        "details": FieldSpec(
            ElementSelector("i", "b-fight-details__text-item"), "nodes"
        ),
        "cells": FieldSpec(ElementSelector("p", "b-fight-details__table-text"), "ends"),
    },
    "fighter": {
        "names": FieldSpec(
            ElementSelector("span", "b-content__title-highlight"), "ends"
        ),
        "records": FieldSpec(
            ElementSelector("span", "b-content__title-record"), "ends"
        ),
        "list_items": FieldSpec(
            ElementSelector(
                "li",
                "b-list__box-list-item b-list__box-list-item_type_block",
                exact=True,
            ),
            "nodes",
        ),
    },
}
BOUT_LAYOUTS = {"bout": PAGE_LAYOUTS["bout"]}
PERSON_LINK_LAYOUTS = {"bout": {"person_hrefs": PAGE_LAYOUTS["bout"]["person_hrefs"]}}
ALL_LINK_LAYOUTS = {
    kind: {"hrefs": FieldSpec(ElementSelector("a"), "href")} for kind in PAGE_KINDS
}


class MissingIndexPageError(RuntimeError):
    """Raised when the fetch log has no usable index page to start the link traversal from."""


def page_kind() -> Column:
    """Derive the page kind from the `url` column."""
    when_clauses = " ".join(
        f"WHEN contains(url, '{pattern}') THEN '{kind}'"
        for kind, pattern in URL_PATTERNS.items()
    )
    return expr(f"CASE {when_clauses} ELSE 'other' END")


def is_usable_fetch() -> Column:
    """Return whether a fetch has status 200 and a non-null (possibly empty) body. The result is never null."""
    return expr("status IS NOT NULL AND status = 200 AND html IS NOT NULL")


def select_fetch_attempts(fetches: DataFrame) -> DataFrame:
    """Select each fetch's metadata without its HTML: `url, fetched_at, fetch_id, status, usable`."""
    return fetches.select(
        "url", *FETCH_ORDER, "status", is_usable_fetch().alias("usable")
    )


def filter_usable_fetches(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Return the usable fetches with their page `kind`, limited to `kinds` if any are given."""
    if kinds and set(kinds) <= set(URL_PATTERNS):
        # Unlike the filter on the derived `kind` column, this predicate is pushed down to the Parquet reader.
        fetches = fetches.filter(
            " OR ".join(f"contains(url, '{URL_PATTERNS[kind]}')" for kind in kinds)
        )
    usable_fetches = fetches.filter(is_usable_fetch()).select(
        "url", page_kind().alias("kind"), *FETCH_ORDER, "html"
    )
    return usable_fetches.filter(col("kind").isin(*kinds)) if kinds else usable_fetches


def get_latest_pages(
    fetches: DataFrame, *kinds: str, chosen: DataFrame | None = None
) -> DataFrame:
    """Return `url, kind, fetched_at, fetch_id, html` for each URL's latest usable fetch, ignoring later failures.

    The latest fetches are selected from a narrow projection, unless `chosen` already supplies their `fetch_id`.
    All other HTML is filtered out on the map side, and the only HTML shuffle deduplicates the selected fetches.
    """
    usable_fetches = filter_usable_fetches(fetches, *kinds)
    chosen = (
        latest(usable_fetches.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER)
        if chosen is None
        else chosen
    )
    return latest(
        prefilter_by_keys(usable_fetches, chosen.select("fetch_id")),
        ["url"],
        FETCH_ORDER,
    )


def filter_pages_by_url(pages: DataFrame, urls: DataFrame | None) -> DataFrame:
    """Keep pages whose URL is in the first column of `urls` (duplicates allowed), or all pages if `urls` is None."""
    return (
        pages
        if urls is None
        else pages.join(
            urls.select(urls[0].alias("url")).distinct(), "url", "left_semi"
        )
    )


def parse_latest_pages(
    fetches: DataFrame, *kinds: str, layouts: dict[str, PageLayout] = PAGE_LAYOUTS
) -> DataFrame:
    """Extract raw fields from the latest page for each URL, limited to `kinds` if any are given.

    Each page is shuffled and parsed once, no matter how often it was fetched. Jobs that follow links between
    pages should use a `PageStore` instead of calling this repeatedly.
    """
    kinds = kinds or tuple(layouts)
    return with_extracted_fields(
        get_latest_pages(fetches, *kinds), {kind: layouts[kind] for kind in kinds}
    )


def require_index_page(pages: DataFrame) -> None:
    """Raise `MissingIndexPageError` if `pages` contains no index page."""
    if pages.filter("kind = 'index'").isEmpty():
        raise MissingIndexPageError(
            f"no usable page has {URL_PATTERNS['index']!r} in its URL"
        )


def summarize_fetch_history(fetches: DataFrame) -> DataFrame:
    """Return each URL's attempt count, failure count and latest usable fetch, without shuffling any HTML."""
    attempts = fetches.select(
        "url",
        *FETCH_ORDER,
        is_usable_fetch().alias("usable"),
        length("html").alias("html_length"),
    ).distinct()
    history = attempts.groupBy("url").agg(
        expr(
            "max(struct(fetched_at, fetch_id, html_length)) FILTER (WHERE usable) AS page"
        ),
        expr("count(*) AS attempts"),
        expr("count_if(NOT usable) AS failures"),
    )
    page_columns = ("page.fetch_id", "page.fetched_at", "page.html_length")
    return history.select(
        "url", page_kind().alias("kind"), *page_columns, "attempts", "failures"
    )


def lookup_page_status(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the fetch `outcome` of each link's `url`: `ok`, `fetch_failed` (only failures) or `not_fetched`.

    `fetch_id` and `status` come from the latest usable fetch, falling back to the latest failure.
    """
    return lookup_page_status_from_attempts(links, select_fetch_attempts(fetches))


def lookup_page_status_from_attempts(
    links: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Like `lookup_page_status`, but takes the output of `select_fetch_attempts` instead of the full log."""
    best_attempts = latest(attempts, ["url"], ["usable", *FETCH_ORDER])
    outcome_sql = "CASE WHEN usable THEN 'ok' WHEN NOT usable THEN 'fetch_failed' ELSE 'not_fetched' END"
    joined = salted_join(links, best_attempts, "url")
    return joined.selectExpr(
        *links.columns, f"{outcome_sql} AS outcome", "fetch_id", "status"
    )
