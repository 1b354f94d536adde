"""DuckDB reference SQL for the queries in `pages` that do not parse HTML."""

from cornerwise.queries import CUTOFF
from cornerwise.queries.common_sql import PAGE_KIND_EXPR, IS_USABLE_FETCH

CURRENT_PAGES = f"""
WITH fetches AS (SELECT DISTINCT * FROM page_fetches),
pages AS (
    FROM fetches WHERE {IS_USABLE_FETCH}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
tallies AS (
    SELECT url, count(*) AS attempts, count(*) FILTER (NOT {IS_USABLE_FETCH}) AS failures FROM fetches GROUP BY url
)
SELECT url, {PAGE_KIND_EXPR} AS kind, fetch_id, fetched_at, length(html)::INT AS html_length, attempts, failures
FROM tallies LEFT JOIN pages USING (url)
"""

UPDATED_PAGE_STORE = f"""
SELECT url, {PAGE_KIND_EXPR} AS kind, fetch_id, fetched_at, length(html)::INT AS html_length,
    CASE WHEN fetched_at < TIMESTAMP '{CUTOFF}' THEN 'kept'
         WHEN min(fetched_at) OVER (PARTITION BY url) < TIMESTAMP '{CUTOFF}' THEN 'replaced'
         ELSE 'new' END AS change
FROM page_fetches WHERE {IS_USABLE_FETCH}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

RETRY_SCHEDULE = f"""
WITH fetches AS (SELECT DISTINCT url, fetched_at, fetch_id, status, {IS_USABLE_FETCH} AS usable FROM page_fetches),
since_last_page AS (
    SELECT *, bool_or(usable) OVER (PARTITION BY url) AS has_page FROM fetches
    QUALIFY NOT bool_or(usable) OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
),
streaks AS (
    SELECT url, {PAGE_KIND_EXPR} AS kind, has_page, count(*) AS failures,
           min(fetched_at) AS failing_since, max(fetched_at) AS last_fetched_at,
           last(status ORDER BY fetched_at, fetch_id) AS last_status
    FROM since_last_page GROUP BY url, has_page
)
SELECT *, last_fetched_at + to_hours(least(2 ** least(failures - 1, 10), 30 * 24)::BIGINT) AS due_at,
       coalesce(last_status IN (404, 410) AND failures >= 3, false) AS is_gone
FROM streaks
"""

MOST_FETCHED = f"""
SELECT url, {PAGE_KIND_EXPR} AS kind, count(*) AS estimated_rows, (SELECT count(*) FROM page_fetches) AS total_rows
FROM page_fetches GROUP BY url HAVING count(*) * 1000 > (SELECT count(*) FROM page_fetches)
"""
