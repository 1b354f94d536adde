"""DuckDB reference SQL for the results of the queries in `streams` after processing a full table."""

from cornerwise.queries.common_sql import (
    PAGE_KIND_EXPR,
    IS_USABLE_FETCH,
    double_array_sql,
    latest_scrape_sql,
)
from cornerwise.queries.scores_sql import SCORES_WITH_CLASSES
from cornerwise.schemas import NUMERIC_FEATURES

PAGE_STORE = f"""
SELECT url, fetch_id, fetched_at, min(fetched_at) OVER (PARTITION BY url) AS first_fetched_at,
       length(html)::INT AS html_length
FROM page_fetches WHERE {IS_USABLE_FETCH}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

FETCH_HEALTH = f"""
SELECT fetched_at::DATE AS day, {PAGE_KIND_EXPR} AS kind, count(*) AS fetches, count(*) FILTER ({IS_USABLE_FETCH}) AS usable,
       count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status IS NULL) AS unanswered,
       fetches - usable - throttled - unanswered AS other_failures
FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY 1, 2
"""

FIGHTER_TALLIES = f"""
SELECT fighter_url, count(*) AS appearances, count(*) FILTER (winner = own) AS wins,
       count(*) FILTER (winner = other) AS losses, appearances - wins - losses AS undecided
FROM (
    SELECT winner, unnest([red_url, blue_url]) AS fighter_url,
           unnest(['Red', 'Blue']) AS own, unnest(['Blue', 'Red']) AS other
    FROM {latest_scrape_sql("bout_scrapes", "fight_url")}
)
WHERE fighter_url IS NOT NULL GROUP BY fighter_url
"""

FEATURE_MOMENTS = f"""
SELECT month, column_name, count(value) AS present, count(*) - count(value) AS missing,
       avg(value) AS mean, stddev_pop(value) AS deviation
FROM (
    SELECT date_trunc('month', scraped_at)::DATE AS month, unnest({NUMERIC_FEATURES}) AS column_name,
           unnest([if(isnan(number), NULL, number) FOR number IN {double_array_sql(NUMERIC_FEATURES)}]) AS value
    FROM matchups
)
GROUP BY month, column_name
"""

SLIDING_ACCURACY = f"""
SELECT model_name, date_trunc('week', scored_at)::DATE - 7 * weeks_back::INT AS period_start, count(*) AS scores,
       count(*) FILTER (predicted = winner_encoded) AS correct, correct / scores AS accuracy
FROM {SCORES_WITH_CLASSES}, range(4) AS periods(weeks_back) GROUP BY 1, 2
"""
