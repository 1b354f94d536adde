"""Extract ordered links from parsed pages: index to event, event to bout, and bout to fighter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cornerwise.operators.pages import URL_PATTERNS
from cornerwise.operators.skew import HotKeys, salted_join
from cornerwise.operators.timelines import add_global_row_index


def corner_for_position(position: Column) -> Column:
    """Map a 0-based link position to a corner: red for even positions, blue for odd."""
    return when(position % 2 == 0, "red").otherwise("blue")


def _explode_links_sql(kind: str, hrefs_col: str) -> str:
    return f"posexplode(filter({hrefs_col}, href -> contains(href, '{URL_PATTERNS[kind]}'))) AS (pos, url)"


def extract_event_links(pages: DataFrame) -> DataFrame:
    """Return `index_url, pos, url` for each event link on an index page, keeping duplicates."""
    return pages.filter("kind = 'index'").selectExpr(
        "url AS index_url", _explode_links_sql("event", "event_hrefs")
    )


def event_links_from_urls(events: DataFrame) -> DataFrame:
    """Convert event URLs to the `extract_event_links` schema, numbered in order of `pos` (if present), then `url`."""
    sort_columns = ["pos", "url"] if "pos" in events.columns else ["url"]
    indexed = add_global_row_index(events.select(*sort_columns), sort_columns, "place")
    return indexed.selectExpr("string(NULL) AS index_url", "int(place) AS pos", "url")


def extract_fight_links(pages: DataFrame) -> DataFrame:
    """Return `event_url, pos, url` for the bout linked by the first green flag in each row of an event page."""
    return pages.filter("kind = 'event'").selectExpr(
        "url AS event_url", _explode_links_sql("bout", "flag_hrefs")
    )


def extract_fighter_links(pages: DataFrame) -> DataFrame:
    """Return `fight_url, pos, corner, url` for each person link on a bout page. `url` is null if there is no href.

    Positions restart at 0 on each page, so a malformed page cannot swap the corners of another bout.
    """
    links = pages.filter("kind = 'bout'").selectExpr(
        "url AS fight_url", "posexplode(person_hrefs) AS (pos, url)"
    )
    return links.select(
        "fight_url", "pos", corner_for_position(col("pos")).alias("corner"), "url"
    )


def expand_events_to_bouts(
    events: DataFrame, pages: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join events (`pos`, `url` and any other columns) to the bouts linked from their pages.

    Renames `pos` to `event_pos` and adds `bout_pos` and `fight_url`. Duplicate events produce
    duplicate bouts, and events without a page are dropped.
    """
    event_links = events.withColumnsRenamed({"pos": "event_pos", "url": "event_url"})
    bout_links = extract_fight_links(pages).withColumnsRenamed(
        {"pos": "bout_pos", "url": "fight_url"}
    )
    return salted_join(event_links, bout_links, "event_url", "inner", hot_keys).drop(
        "event_url"
    )
