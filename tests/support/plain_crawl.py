"""Slow, single-machine reference implementation of fetch log parsing, built on the standard library's HTML parser."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache, cached_property
from html.parser import HTMLParser
from math import sumprod
from xml.etree.ElementTree import Element, SubElement

from cornerwise.functions import markup
from cornerwise.queries import AGES_AS_OF
from cornerwise.schemas import (
    CORNER_TOTALS_SCHEMA,
    CORNER_PROFILE_SCHEMA,
    CORNERS,
    DIFFERENCES_SCHEMA,
    PROFILE_SOURCE_COLUMNS,
    RATES_SCHEMA,
    TOTALS_SCHEMA,
    numeric_column_names,
)
from tests.support.tables import read_rows

URL_PATTERNS = {
    "index": "/events/completed",
    "event": "/event-details/",
    "bout": "/fight-details/",
    "fighter": "/fighter-details/",
}


def _field_from_selector(
    selector: str, extract_mode: str, parent_selector: str | None = None
) -> markup.FieldSpec:
    """Build a field spec from a selector like ``tag class class``. An ``=`` after the tag requires an exact class match."""

    def parse_selector(text: str) -> markup.ElementSelector:
        tag, classes = text.split(" ", 1)
        return markup.ElementSelector(
            tag.removesuffix("="), classes, exact=tag.endswith("=")
        )

    return markup.FieldSpec(
        parse_selector(selector),
        extract_mode,
        parent_selector and parse_selector(parent_selector),
    )


# The site's selectors are defined independently of the library's so that tests catch a mistake in either copy.
LAYOUTS = {
    "index": {
        "event_hrefs": _field_from_selector("a b-link b-link_style_black", "href")
    },
    "event": {
        "flag_hrefs": _field_from_selector(
            "a= b-flag b-flag_style_green",
            "href",
            "tr b-fight-details__table-row__hover",
        )
    },
    "bout": {
        "person_hrefs": _field_from_selector(
            "a= b-link b-fight-details__person-link", "href"
        ),
        "event_names": _field_from_selector("h2 b-content__title", "ends"),
        "names": _field_from_selector("h3 b-fight-details__person-name", "nodes"),
        "statuses": _field_from_selector("i b-fight-details__person-status", "nodes"),
        "titles": _field_from_selector("i b-fight-details__fight-title", "ends"),
        "methods": _field_from_selector("i b-fight-details__text-item_first", "ends"),
        "details": _field_from_selector("i b-fight-details__text-item", "nodes"),
        "cells": _field_from_selector("p b-fight-details__table-text", "ends"),
    },
    "fighter": {
        "names": _field_from_selector("span b-content__title-highlight", "ends"),
        "records": _field_from_selector("span b-content__title-record", "ends"),
        "list_items": _field_from_selector(
            "li= b-list__box-list-item b-list__box-list-item_type_block", "nodes"
        ),
    },
}


class _TreeParser(HTMLParser):
    """Parse HTML into an element tree, storing each contiguous run of text as a separate `#text` node."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("#page")]
        self.run = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.run = None
        node = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        self.run = None
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.run = None

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            if self.run is None:
                self.run = SubElement(self.path[-1], "#text")
            self.run.text = (self.run.text or "") + data


def _find_descendants(node: Element, selector) -> list[Element]:
    def matches_classes(classes: list[str]) -> bool:
        return (
            " ".join(classes) == selector.classes
            if selector.exact
            else set(selector.classes.split()) <= set(classes)
        )

    return [
        element
        for element in node.iter(selector.tag)
        if element is not node and matches_classes(element.get("class", "").split())
    ]


def reference_fields(html: str, layout) -> dict[str, list]:
    """Compute the expected output of `extract_fields` from a full parse tree."""
    root = _TreeParser(html).path[0]
    extractors = {
        "href": lambda node: node.get("href"),
        "ends": lambda node: "".join(node.itertext()).strip(),
        "nodes": lambda node: "".join(text.strip() for text in node.itertext()),
    }
    fields = {}
    for name, field in layout.items():
        if field.first_in:
            nodes = [
                next(iter(_find_descendants(parent, field.element)), None)
                for parent in _find_descendants(root, field.first_in)
            ]
        else:
            nodes = _find_descendants(root, field.element)
        fields[name] = [
            None if node is None else extractors[field.take](node) for node in nodes
        ]
    return fields


def reference_hrefs(html: str) -> list[str | None]:
    return [anchor.get("href") for anchor in _TreeParser(html).path[0].iter("a")]


def _extract_numbers(pattern: str, text: str) -> list[float] | None:
    match = re.fullmatch(pattern, text, re.DOTALL)
    return match and [float(group or 0) for group in match.groups()]


def reference_profile(page: dict, as_of: date) -> dict | None:
    """Parse a fighter page's fields into a profile, or return None if they are malformed."""
    values = [item.partition(":")[2].strip() for item in page["list_items"]]
    if not (page["names"] and page["records"] and len(values) >= 14):
        return None
    record = _extract_numbers(r"Record:\s*(\d+)-(\d+)(?:-.*)?", page["records"][0])
    rate_patterns = [
        r"(\d+\.?\d*)%" if name.endswith(("accuracy", "defense")) else r"(\d+\.?\d*)"
        for name in RATES_SCHEMA
    ]
    rates = _extract_numbers(
        " ".join(rate_patterns), " ".join(values[5:9] + values[10:14])
    )
    if not (record and rates and re.fullmatch(r'--|\d+"', values[2])):
        return None
    measurements = {
        "height_cm": (_extract_numbers(r"(\d+)' (\d+)\".*", values[0]), [30.48, 2.54]),
        "weight_kg": (_extract_numbers(r"(\d+) lbs\..*", values[1]), [0.453592]),
        "reach_cm": (_extract_numbers(r'(\d+)"', values[2]), [2.54]),
    }
    profile = {
        name: parts and round(sumprod(parts, unit_factors), 2)
        for name, (parts, unit_factors) in measurements.items()
    }
    profile |= {
        name: rate / (100 if name.endswith(("accuracy", "defense")) else 1)
        for name, rate in zip(RATES_SCHEMA, rates)
    }
    profile |= {
        "name": page["names"][0] or None,
        "stance": values[3] or None,
        "age": None,
    }
    if values[4] != "--":
        try:
            birth_date = datetime.strptime(values[4], "%b %d, %Y")
        except ValueError:
            return None
        had_birthday = f"{as_of:%m-%d}" >= f"{birth_date:%m-%d}"
        profile["age"] = (
            as_of.year - birth_date.year
            if had_birthday
            else as_of.year - birth_date.year - 1
        )
    return profile | {"wins": int(record[0]), "losses": int(record[1])}


def reference_header(page: dict) -> dict | None:
    """Parse the header from a bout page's fields, or return None if they are malformed."""
    details_pattern = r"Round:(\d+)\|Time:(\d+):(\d+)\|\D*(\d+)?.*\|Referee:(.*)"
    details = re.fullmatch(details_pattern, "|".join(page["details"][:4]), re.DOTALL)
    if not (
        details
        and page["event_names"]
        and page["methods"]
        and page["names"][1:]
        and page["statuses"][1:]
    ):
        return None
    title = "".join(page["titles"][:1])
    red_status, blue_status = page["statuses"][:2]
    text_fields = {
        "event_name": page["event_names"][0],
        "red_fighter_name": page["names"][0],
        "blue_fighter_name": page["names"][1],
        "winner": (
            "Red" if red_status == "W" else "Blue" if blue_status == "W" else "Draw"
        ),
        "weight_class": title.partition(" Bout")[0],
        "gender": "Women" if "Women's" in title else "Men",
        "method": page["methods"][0].removeprefix("Method:"),
        "referee_name": details[5],
    }
    return {name: text.strip() or None for name, text in text_fields.items()} | {
        "is_title_bout": int("Title" in title),
        "finish_round": int(details[1]),
        "total_rounds": details[4] and int(details[4]),
        "fight_duration_seconds": 60 * int(details[2]) + int(details[3]),
    }


def reference_totals(page: dict) -> dict | None:
    """Parse the totals from a bout page's fields, or return None if they are malformed."""
    if len(page["cells"]) < 11:
        return dict.fromkeys(CORNER_TOTALS_SCHEMA)
    count_re = r"(\d+)"
    landed_of_re = r"(\d+) of (\d+)"
    percent_re = r"(?:(\d+)%|---)"
    duration_re = r"(?:(\d+):(\d+)|[^:;]*)"
    # The page has no cell for total strike accuracy. An empty capture group is a placeholder until it is computed below.
    row_pattern = ";".join(
        [
            count_re,
            landed_of_re,
            percent_re,
            landed_of_re + "()",
            landed_of_re,
            percent_re,
            count_re,
            count_re,
            duration_re,
        ]
    )
    totals = {}
    for first_cell, corner in enumerate(CORNERS, 2):
        values = _extract_numbers(row_pattern, ";".join(page["cells"][first_cell:20:2]))
        if values is None:
            return None
        values[6] = values[5] and round(values[4] / values[5] * 100)
        values[12:] = [60 * values[12] + values[13]]
        for (name, dtype), value in zip(TOTALS_SCHEMA.items(), values, strict=True):
            totals[f"{corner}_fight_{name}"] = (
                int(value) if dtype == "int" else value / 100
            )
    return totals


def with_arrays(row: dict) -> dict:
    """Return a flat matchup row extended with the array columns of the packed view."""
    arrays = {"differences": [row[name] for name in DIFFERENCES_SCHEMA]}
    for corner in CORNERS:
        arrays[f"{corner}_totals"] = [
            row[f"{corner}_fight_{name}"] for name in TOTALS_SCHEMA
        ]
        arrays[f"{corner}_profile"] = [
            row[f"{corner}_{name}"]
            for name in numeric_column_names(CORNER_PROFILE_SCHEMA)
        ]
    return row | arrays


def reference_matchup(bout: dict, *profiles: dict | None) -> dict:
    """Combine a bout with its red and blue profiles, then add the numeric differences and array columns."""
    row = dict(bout)
    for corner, profile in zip(CORNERS, profiles):
        row |= {
            f"{corner}_{name}": profile
            and profile[PROFILE_SOURCE_COLUMNS.get(name, name)]
            for name in CORNER_PROFILE_SCHEMA
        }
    for name in [key.removeprefix("red_") for key in row if key.startswith("red_")]:
        pair = row[f"red_{name}"], row[f"blue_{name}"]
        row[f"{name}_difference"] = (
            pair[0] - pair[1]
            if all(isinstance(value, int | float) for value in pair)
            else None
        )
    return with_arrays(row)


def classify_url(url: str) -> str:
    return next(
        (page_type for page_type, pattern in URL_PATTERNS.items() if pattern in url),
        "other",
    )


def with_reference_fields(fetch: dict) -> dict:
    return fetch | reference_fields(
        fetch["html"], LAYOUTS.get(classify_url(fetch["url"]), {})
    )


def reference_bout(page: dict) -> dict | None:
    header = reference_header(page)
    totals = reference_totals(page)
    red_url, blue_url, *_ = *page["person_hrefs"], None, None
    return (
        header
        and totals
        and {"fight_url": page["url"], "red_url": red_url, "blue_url": blue_url}
        | header
        | totals
    )


class ReferenceCrawl:
    """Expected pages, links and parsed records derived from a list of fetches."""

    def __init__(self, fetches: list[dict]):
        deduplicated = {fetch["fetch_id"]: fetch for fetch in fetches}.values()
        self.fetches = sorted(
            deduplicated, key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
        self.usable = [
            fetch
            for fetch in self.fetches
            if fetch["status"] == 200 and fetch["html"] is not None
        ]
        self.pages = {
            url: with_reference_fields(page)
            for url, page in {row["url"]: row for row in self.usable}.items()
        }
        self.attempts = defaultdict(list)
        for fetch in self.fetches:
            self.attempts[fetch["url"]].append(fetch["status"])

    def of_kind(self, page_type: str) -> dict[str, dict]:
        return {
            url: page
            for url, page in self.pages.items()
            if classify_url(url) == page_type
        }

    def links(self, url: str, field: str, url_pattern: str) -> list[str]:
        return [
            href
            for href in self.pages.get(url, {}).get(field, [])
            if url_pattern in (href or "")
        ]

    def events_of(self, url: str) -> list[str]:
        return self.links(url, "event_hrefs", URL_PATTERNS["event"])

    def bouts_of(self, url: str) -> list[str]:
        return self.links(url, "flag_hrefs", URL_PATTERNS["bout"])

    @cached_property
    def profiles(self) -> dict[str, dict]:
        pages = self.of_kind("fighter").items()
        return {
            url: profile
            for url, page in pages
            if (profile := reference_profile(page, AGES_AS_OF))
        }

    @cached_property
    def bouts(self) -> dict[str, dict]:
        return {
            url: bout
            for url, page in self.of_kind("bout").items()
            if (bout := reference_bout(page))
        }

    @cached_property
    def bout_links(self) -> list[dict]:
        return [
            {
                "index_url": index_url,
                "event_pos": event_pos,
                "bout_pos": bout_pos,
                "fight_url": bout_url,
            }
            for index_url in self.of_kind("index")
            for event_pos, event_url in enumerate(self.events_of(index_url))
            for bout_pos, bout_url in enumerate(self.bouts_of(event_url))
        ]

    def matchups(self, links: list[dict]) -> list[dict]:
        bouts = [
            link | self.bouts[link["fight_url"]]
            for link in links
            if link["fight_url"] in self.bouts
        ]
        return [
            reference_matchup(
                bout, *map(self.profiles.get, [bout["red_url"], bout["blue_url"]])
            )
            for bout in bouts
        ]

    def appearances(self, max_delay: timedelta) -> list[tuple]:
        """Left join each fighter link in each bout fetch to that fighter's next successful fetch within `max_delay`."""
        fetches_by_url, rows = defaultdict(list), []
        for fetch in self.usable:
            fetches_by_url[fetch["url"]].append(fetch)
        for page in (
            with_reference_fields(fetch)
            for fetch in self.usable
            if classify_url(fetch["url"]) == "bout"
        ):
            for corner, url in zip(CORNERS, page["person_hrefs"]):
                delays = (
                    (
                        fighter_fetch["fetch_id"],
                        fighter_fetch["fetched_at"] - page["fetched_at"],
                    )
                    for fighter_fetch in fetches_by_url[url]
                )
                matches = (
                    (fetch_id, int(delay.total_seconds()))
                    for fetch_id, delay in delays
                    if timedelta() <= delay <= max_delay
                )
                if url is not None:
                    rows.append(
                        (
                            page["fetch_id"],
                            corner,
                            page["url"],
                            url,
                            *next(matches, (None, None)),
                        )
                    )
        return rows


@cache
def plain_crawl(data_dir: str) -> ReferenceCrawl:
    return ReferenceCrawl(read_rows(data_dir, "page_fetches"))
