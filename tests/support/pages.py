"""Builders for small HTML pages and fetch logs. All names and figures are synthetic test data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cornerwise.schemas import PAGE_FETCHES_SCHEMA
from tests.support.tables import at_hour, make_df

INDEX_URL = "http://site.test/events/completed"

BOUT_CELLS = (
    *("Ada", "Bea", "1", "0", "15 of 30", "1 of 8", "50%", "12%", "23 of 40", "1 of 8"),
    *("1 of 4", "0 of 0", "25%", "---", "2", "0", "0", "1", "2:05", "--"),
)
BOUT_DETAILS = (
    "Round:3",
    "Time:4:20",
    "Time format:5 Rnd (5-5-5-5-5)",
    "Referee:Cy Dee",
)
PROFILE_ITEMS = (
    *(
        "Height:5' 11\"",
        "Weight:155 lbs.",
        'Reach:72"',
        "STANCE:Orthodox",
        "DOB:Jul 04, 1990",
    ),
    *("SLpM:4.25", "Str. Acc.:48%", "SApM:3.10", "Str. Def:57%", ""),
    *("TD Avg.:1.50", "TD Acc.:40%", "TD Def.:75%", "Sub. Avg.:0.6"),
)


def make_event_url(name: str) -> str:
    return f"http://site.test/event-details/{name}"


def make_bout_url(name: str) -> str:
    return f"http://site.test/fight-details/{name}"


def make_fighter_url(name: str) -> str:
    return f"http://site.test/fighter-details/{name}"


def replace_at(texts: Sequence[str], index: int, replacement: str) -> list[str]:
    return [*texts[:index], replacement, *texts[index + 1 :]]


def _render_elements(tag: str, classes: str, texts: Sequence[str | None]) -> str:
    return "".join(
        f'<{tag} class="{classes}">\n {text} </{tag}>'
        for text in texts
        if text is not None
    )


def _render_anchors(classes: str, urls: Sequence[str | None]) -> list[str]:
    return [
        f'<a class="{classes}" {f"href={url}" if url else ""}>link</a>' for url in urls
    ]


def render_index_page(*events: str) -> str:
    return "".join(
        _render_anchors(
            "b-link b-link_style_black", [make_event_url(name) for name in events]
        )
    )


def render_event_page(*bouts: str) -> str:
    bout_links = _render_anchors(
        "b-flag b-flag_style_green", [make_bout_url(name) for name in bouts]
    )
    return _render_elements("tr", "b-fight-details__table-row__hover", bout_links)


def render_bout_page(
    fighters: Sequence[str | None] = ("ada", "bea"),
    event_name: str | None = "Night 1",
    names: Sequence[str] = ("Ada", "Bea"),
    statuses: Sequence[str] = ("W", "L"),
    title: str | None = "Lightweight Bout",
    method: str | None = "Method: <i>Submission</i>",
    details: Sequence[str] = BOUT_DETAILS,
    cells: Sequence[str] = BOUT_CELLS,
) -> str:
    return "".join(
        [
            _render_elements("h2", "b-content__title", [event_name]),
            *_render_anchors(
                "b-link b-fight-details__person-link",
                [name and make_fighter_url(name) for name in fighters],
            ),
            _render_elements("h3", "b-fight-details__person-name", names),
            _render_elements("i", "b-fight-details__person-status", statuses),
            _render_elements("i", "b-fight-details__fight-title", [title]),
            _render_elements("i", "b-fight-details__text-item_first", [method]),
            _render_elements("i", "b-fight-details__text-item", details),
            _render_elements("p", "b-fight-details__table-text", cells),
        ]
    )


def render_fighter_page(
    name: str | None = "Ada",
    record: str | None = "Record: 20-3-1",
    items: Sequence[str] = PROFILE_ITEMS,
) -> str:
    return (
        _render_elements("span", "b-content__title-highlight", [name])
        + _render_elements("span", "b-content__title-record", [record])
        + _render_elements(
            "li", "b-list__box-list-item b-list__box-list-item_type_block", items
        )
    )


def make_fetch_log(spark: SparkSession, *crawls: dict[str, str | int]) -> DataFrame:
    """Build a fetch log with one row per URL per crawl, in order. Each URL maps to its HTML or an HTTP error status."""
    rows = [
        (
            fetch_id,
            url,
            at_hour(fetch_id),
            *((response, None) if isinstance(response, int) else (200, response)),
        )
        for fetch_id, (url, response) in enumerate(
            fetch for crawl in crawls for fetch in crawl.items()
        )
    ]
    return make_df(spark, PAGE_FETCHES_SCHEMA, rows)
