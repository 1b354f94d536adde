"""Queries over the `page_fetches` log: page lookup, link extraction, record parsing and the full matchup build."""

from datetime import date, datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from cornerwise.functions.times import is_before
from cornerwise.operators import (
    graphs,
    links,
    pages,
    records,
    rejects,
    retries,
    sketches,
)
from cornerwise.operators.matchups import pack_matchups
from cornerwise.operators.page_store import PageStore
from cornerwise.plans import build
from cornerwise.queries import AGES_AS_OF, CUTOFF, resolve_output_folder
from cornerwise.schemas import BOUT_URLS_SCHEMA
from cornerwise.session import run_in_parallel
from cornerwise.sources.folders import materialize
from cornerwise.sources.json_records import write_json
from cornerwise.sources.tables import read_input_table, write_table
from cornerwise.sources.url_lists import write_url_list


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "page_fetches")


def _read_bout_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_bout_fields(
        pages.parse_latest_pages(_read_fetches(spark, data_dir), "bout")
    )


def current_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each URL's latest page with attempt and failure counts. Writes the HTML to `pages` as a `PageStore`."""
    fetches_df = _read_fetches(spark, data_dir)
    history_df = materialize(pages.summarize_fetch_history(fetches_df))
    PageStore.of(
        fetches_df,
        join(resolve_output_folder(spark, output), "pages"),
        history_df.filter("fetch_id IS NOT NULL"),
    )
    return history_df


def update_page_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build the `pages` store as of the cutoff, upsert only the later fetches, and return each page's `change`."""
    fetches_df = _read_fetches(spark, data_dir)
    is_before_cutoff = is_before("fetched_at", cutoff)
    path = join(resolve_output_folder(spark, output), "pages")
    previous_df = PageStore.of(
        fetches_df.filter(is_before_cutoff), path
    ).pages.selectExpr("url", "fetch_id AS before")
    change_expr = "CASE WHEN before IS NULL THEN 'new' WHEN before = fetch_id THEN 'kept' ELSE 'replaced' END AS change"
    joined_df = PageStore.update(fetches_df.filter(~is_before_cutoff), path).pages.join(
        previous_df, "url", "left"
    )
    return joined_df.selectExpr(
        "url",
        "kind",
        "fetch_id",
        "fetched_at",
        "length(html) AS html_length",
        change_expr,
    )


def event_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract event links from the index pages. Writes `event_urls`, and raises if there is no index page."""
    parsed_df = materialize(
        pages.parse_latest_pages(_read_fetches(spark, data_dir), "index")
    )
    pages.require_index_page(parsed_df)
    links_df = links.extract_event_links(parsed_df)
    write_url_list(
        links_df,
        ["index_url", "pos"],
        join(resolve_output_folder(spark, output), "event_urls"),
    )
    return links_df


def fight_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract flagged bout links from the event pages. Writes `fight_urls`, and `skipped` for events with no page."""
    fetches_df = _read_fetches(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    parsed_df = materialize(pages.parse_latest_pages(fetches_df, "index", "event"))
    links_df = links.extract_fight_links(parsed_df)
    skipped_df = rejects.skipped_urls(
        links.extract_event_links(parsed_df), fetches_df, parsed_df, "event"
    )
    write_tasks = [
        lambda: write_url_list(
            links_df, ["event_url", "pos"], join(output_dir, "fight_urls")
        ),
        lambda: write_table(skipped_df, join(output_dir, "skipped")),
    ]
    run_in_parallel(spark, write_tasks)
    return links_df


def fighter_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract fighter links from the bout pages. Writes `fighter_urls`, and `skipped` for bouts with no page."""
    fetches_df = _read_fetches(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    parsed_df = materialize(
        pages.parse_latest_pages(
            fetches_df,
            "event",
            "bout",
            layouts=pages.PAGE_LAYOUTS | pages.PERSON_LINK_LAYOUTS,
        )
    )
    links_df = links.extract_fighter_links(parsed_df)
    skipped_df = rejects.skipped_urls(
        links.extract_fight_links(parsed_df), fetches_df, parsed_df, "bout"
    )
    write_tasks = [
        lambda: write_url_list(
            links_df, ["fight_url", "pos"], join(output_dir, "fighter_urls")
        ),
        lambda: write_table(skipped_df, join(output_dir, "skipped")),
    ]
    run_in_parallel(spark, write_tasks)
    return links_df


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw name, record and list items from every fighter page, including malformed ones."""
    return records.extract_profile_fields(
        pages.parse_latest_pages(_read_fetches(spark, data_dir), "fighter")
    )


def bout_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw header text and totals cells from every bout page, including malformed ones."""
    return _read_bout_fields(spark, data_dir).drop("red_url", "blue_url")


def bout_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the winner, weight class, finish and referee from every bout page with a valid header."""
    return records.filter_valid_records(
        records.parse_bout_headers(_read_bout_fields(spark, data_dir))
    )


def corner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 13 totals per corner from every bout page whose totals cells are valid or absent."""
    return records.filter_valid_records(
        records.parse_corner_totals(_read_bout_fields(spark, data_dir))
    )


def fighter_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AGES_AS_OF,
) -> DataFrame:
    """Parse typed fighter profiles in metric units. Writes `records` as JSON, and `rejects`."""
    records_df = records.parse_fighter_records(profile_fields(spark, data_dir), as_of)
    return _save_records(
        records_df, "fighter_url", resolve_output_folder(spark, output)
    )


def bout_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse typed bout records with their fighter URLs. Writes `records` as JSON, and `rejects`."""
    return _save_records(
        records.parse_bout_records(_read_bout_fields(spark, data_dir)),
        "fight_url",
        resolve_output_folder(spark, output),
    )


def _save_records(records_df: DataFrame, url_col: str, output_dir: str) -> DataFrame:
    records_df = materialize(records_df)
    write_tasks = [
        lambda: write_json(
            records.filter_valid_records(records_df), join(output_dir, "records")
        ),
        lambda: write_table(
            records.filter_malformed_records(records_df, url_col),
            join(output_dir, "rejects"),
        ),
    ]
    run_in_parallel(records_df.sparkSession, write_tasks)
    return records.filter_valid_records(records_df)


def build_matchups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AGES_AS_OF,
) -> DataFrame:
    """Run a `MatchupBuild` in the output directory and return one matchup per link to a usable bout page."""
    job = build.MatchupBuild(
        _read_fetches(spark, data_dir), resolve_output_folder(spark, output), as_of
    )
    return pack_matchups(job.run(), *build.LINK_KEYS, *BOUT_URLS_SCHEMA)


def update_matchup_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AGES_AS_OF,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build matchups as of the cutoff, then update them incrementally, parsing only new and refetched pages."""
    fetches_df = _read_fetches(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    build.MatchupBuild(
        fetches_df.filter(is_before("fetched_at", cutoff)), output_dir, as_of
    ).run()
    return pack_matchups(
        build.MatchupBuild(fetches_df, output_dir, as_of, update=True).run(),
        *build.LINK_KEYS,
        *BOUT_URLS_SCHEMA
    )


def crawl_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the pages the build needs but cannot use. Writes `rejects`; if `strict`, raises when there are any."""
    rejects_df = write_table(
        build.crawl_rejects(_read_fetches(spark, data_dir)),
        join(resolve_output_folder(spark, output), "rejects"),
    )
    if strict:
        rejects.require_none(rejects_df)
    return rejects_df


def fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages missing from the build, each with its pending inbound links and next retry time."""
    fetches_df = _read_fetches(spark, data_dir)
    links_df, rejects_df = build.links_and_rejects(fetches_df)
    return retries.fetch_queue(rejects_df, links_df, fetches_df)


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose latest fetch failed, with their consecutive failure count and next retry time."""
    return retries.build_retry_schedule(
        materialize(pages.select_fetch_attempts(_read_fetches(spark, data_dir)))
    )


def unreached_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bouts that the build never reaches, such as draws, which have no green flag on the event page."""
    return rejects.unreached_bouts(_read_fetches(spark, data_dir))


def link_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's link depth from an index page, following all link types."""
    return graphs.compute_link_depths(
        pages.parse_latest_pages(
            _read_fetches(spark, data_dir), layouts=pages.ALL_LINK_LAYOUTS
        )
    )


def approx_most_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: URLs that each account for more than 0.1% of the fetch log."""
    return sketches.find_most_fetched_urls(_read_fetches(spark, data_dir))
