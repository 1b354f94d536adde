"""DuckDB reference SQL for the queries in `saved_files` that do not parse JSON or CSV."""

from cornerwise.queries.common_sql import (
    PACKED_MATCHUP,
    IS_USABLE_FETCH,
    normalize_nulls_sql,
    latest_scrape_sql,
)
from cornerwise.schemas import BOUT_SCHEMA, BOUT_URLS_SCHEMA, MATCHUP_SCHEMA
from cornerwise.sources.csv_tables import MISSING_TOKENS

_TRIM_WHITESPACE_REGEX = r"'^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$'"

URL_LIST_LINES = rf"""
WITH lists AS (
    SELECT run_id, file_name,
           regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM stage_files WHERE file_name LIKE '%.txt' AND content <> ''
)
SELECT run_id, file_name, (generate_subscripts(lines, 1) - 1)::INT AS pos,
       regexp_replace(unnest(lines), {_TRIM_WHITESPACE_REGEX}, '', 'g') AS url
FROM lists
"""

SAVED_URL_OUTCOMES = f"""
WITH best AS (
    SELECT url, fetch_id, status, {IS_USABLE_FETCH} AS usable FROM page_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY usable DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT run_id, file_name, pos, url,
       CASE WHEN usable THEN 'ok' WHEN fetch_id IS NULL THEN 'not_fetched' ELSE 'fetch_failed' END AS outcome,
       fetch_id, status
FROM ({URL_LIST_LINES}) LEFT JOIN best USING (url) WHERE url <> ''
"""

FIGHTER_URL_LIST = rf"""
SELECT row_number() OVER (ORDER BY scraped_at, scrape_id, corner) - 1 AS pos,
       regexp_replace(regexp_replace(coalesce(link, ''), {_TRIM_WHITESPACE_REGEX}, '', 'g'), '[\r\n]', '', 'g') AS url
FROM (
    SELECT scraped_at, scrape_id, unnest([0, 1]) AS corner, unnest([red_url, blue_url]) AS link
    FROM {latest_scrape_sql("bout_scrapes", "fight_url")}
)
"""

MATCHUPS_AFTER_CSV = f"""
SELECT row_id, fight_url, {PACKED_MATCHUP}
FROM (SELECT row_id, {normalize_nulls_sql({"fight_url": "string"} | MATCHUP_SCHEMA, ["", *MISSING_TOKENS])} FROM matchups)
"""

BOUTS_AFTER_JSON = f"SELECT {normalize_nulls_sql(BOUT_URLS_SCHEMA | BOUT_SCHEMA, [])} FROM {latest_scrape_sql('bout_scrapes', 'fight_url')}"
