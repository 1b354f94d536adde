"""DuckDB reference SQL for the queries in `scrapes`, written for clarity rather than scalability."""

from cornerwise.queries.common_sql import (
    BEFORE_CUTOFF,
    PACKED_CORNERS,
    PACKED_MATCHUP,
    normalize_nulls_sql,
    latest_scrape_sql,
)
from cornerwise.schemas import (
    CORNER_TOTALS_SCHEMA,
    BOUT_SCHEMA,
    CORNER_PROFILE_SCHEMA,
    CORNERS,
    DIFFERENCES_SCHEMA,
    MATCHUP_SCHEMA,
    PROFILE_SCHEMA,
    PROFILE_SOURCE_COLUMNS,
)

_FIGHTER_URL_COLUMNS = {"red_url": "string", "blue_url": "string"}
_LATEST_BOUTS = latest_scrape_sql("bout_scrapes", "fight_url")
_FIRST_SEEN = "(SELECT fight_url, min(scraped_at) AS first_seen FROM bout_scrapes GROUP BY fight_url)"
_CORNER_COLUMNS = ", ".join(
    f"{corner}.{PROFILE_SOURCE_COLUMNS.get(name, name)} AS {corner}_{name}"
    for corner in CORNERS
    for name in CORNER_PROFILE_SCHEMA
)


def _bouts_sql(where: str = "true") -> str:
    latest_scrapes = latest_scrape_sql("bout_scrapes", "fight_url", where)
    return f"(SELECT fight_url, scrape_id, scraped_at, {normalize_nulls_sql(_FIGHTER_URL_COLUMNS | BOUT_SCHEMA)} FROM {latest_scrapes})"


def _matchups_sql(where: str = "true") -> str:
    profiles = f"(SELECT fighter_url, {normalize_nulls_sql(PROFILE_SCHEMA)} FROM {latest_scrape_sql('profile_scrapes', 'fighter_url', where)})"
    compared_columns = [name.removesuffix("_difference") for name in DIFFERENCES_SCHEMA]
    return f"""(
    SELECT *, {", ".join(f"red_{name} - blue_{name} AS {name}_difference" for name in compared_columns)}
    FROM (
        SELECT bouts.*, {_CORNER_COLUMNS} FROM {_bouts_sql(where)} bouts
        LEFT JOIN {profiles} red ON red.fighter_url = red_url
        LEFT JOIN {profiles} blue ON blue.fighter_url = blue_url
    ))"""


def _change_action_sql(columns: dict[str, str]) -> str:
    change_condition = " OR ".join(
        f"later.{name} IS DISTINCT FROM earlier.{name}"
        for name in _FIGHTER_URL_COLUMNS | columns
    )
    return f"CASE WHEN earlier.fight_url IS NULL THEN 'inserted' WHEN {change_condition} THEN 'updated' ELSE 'unchanged' END"


BOUTS_WITH_PROFILES = (
    f"SELECT fight_url, red_url, blue_url, {PACKED_CORNERS} FROM {_matchups_sql()}"
)

CURRENT_MATCHUPS = (
    f"SELECT fight_url, red_url, blue_url, {PACKED_MATCHUP} FROM {_matchups_sql()}"
)

CORNER_DIFFERENCES = (
    f"SELECT fight_url, {', '.join(DIFFERENCES_SCHEMA)} FROM {_matchups_sql()}"
)

UPSERTED_BOUTS = f"""
SELECT later.fight_url, later.scrape_id, later.scraped_at, {_change_action_sql(BOUT_SCHEMA)} AS action,
       later.* EXCLUDE (fight_url, scrape_id, scraped_at)
FROM {_bouts_sql()} later LEFT JOIN {_bouts_sql(BEFORE_CUTOFF)} earlier ON earlier.fight_url = later.fight_url
"""

REFRESHED_MATCHUPS = f"""
SELECT fight_url, action, red_url, blue_url, {PACKED_MATCHUP}
FROM (
    SELECT later.*, {_change_action_sql(MATCHUP_SCHEMA)} AS action
    FROM {_matchups_sql()} later LEFT JOIN {_matchups_sql(BEFORE_CUTOFF)} earlier ON earlier.fight_url = later.fight_url
)
"""

PROFILES_AS_OF = f"""
WITH bouts AS (
    SELECT fight_url, first_seen, red_url, blue_url, winner FROM {_LATEST_BOUTS} JOIN {_FIRST_SEEN} USING (fight_url)
),
profiles AS (
    SELECT fighter_url, scraped_at, scrape_id, {normalize_nulls_sql(PROFILE_SCHEMA)}
    FROM {latest_scrape_sql("profile_scrapes", "fighter_url, scraped_at")}
)
SELECT bouts.*, red.scrape_id AS red_scrape_id, blue.scrape_id AS blue_scrape_id, {_CORNER_COLUMNS}
FROM bouts
ASOF LEFT JOIN profiles red ON red.fighter_url = red_url AND first_seen > red.scraped_at
ASOF LEFT JOIN profiles blue ON blue.fighter_url = blue_url AND first_seen > blue.scraped_at
"""

REACH_ADVANTAGE = f"""
SELECT weight_class, count(*) AS bouts,
       count(*) FILTER (winner = if(reach_cm_difference > 0, 'Red', 'Blue')) AS longer_reach_wins,
       longer_reach_wins / bouts AS win_rate
FROM {_matchups_sql()} WHERE winner IN ('Red', 'Blue') AND reach_cm_difference <> 0 GROUP BY weight_class
"""

STANCE_WIN_RATES = f"""
SELECT coalesce(red_stance, 'Unknown') AS red_stance, coalesce(blue_stance, 'Unknown') AS blue_stance,
       count(*) AS bouts, count(*) FILTER (winner = 'Red') AS red_wins, count(*) FILTER (winner = 'Blue') AS blue_wins,
       red_wins / nullif(red_wins + blue_wins, 0) AS red_win_rate
FROM {_matchups_sql()} GROUP BY 1, 2
"""

OUTCOME_ROLLUP = f"""
SELECT (3 - grouping(gender) - grouping(weight_class) - grouping(method))::INT AS level, gender, weight_class, method,
       count(*) AS bouts, count(*) FILTER (winner = 'Red') AS red_wins, count(*) FILTER (winner = 'Blue') AS blue_wins,
       bouts - red_wins - blue_wins AS undecided, count(*) FILTER (is_title_bout = 1) AS title_bouts,
       avg(finish_round) AS mean_finish_round, median(fight_duration_seconds::DOUBLE) AS median_clock_seconds
FROM {_bouts_sql()} GROUP BY ROLLUP (gender, weight_class, method)
"""

PROFILE_HISTORY = f"""
WITH scrapes AS (SELECT DISTINCT fighter_url, scraped_at, scrape_id, {normalize_nulls_sql(PROFILE_SCHEMA)} FROM profile_scrapes),
marked AS (
    SELECT *, {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER timeline" for name in PROFILE_SCHEMA)} AS changed
    FROM scrapes WINDOW timeline AS (PARTITION BY fighter_url ORDER BY scraped_at, scrape_id)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY fighter_url ORDER BY scraped_at, scrape_id))::INT AS version
    FROM marked
)
SELECT fighter_url, version, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY fighter_url ORDER BY version) AS valid_to,
       count(*) AS scrapes, {", ".join(PROFILE_SCHEMA)}
FROM numbered GROUP BY fighter_url, version, {", ".join(PROFILE_SCHEMA)}
"""

CHANGED_RESULTS = """
WITH marked AS (
    SELECT *, winner <> lag(winner) OVER (PARTITION BY fight_url ORDER BY scraped_at, scrape_id) AS changed
    FROM bout_scrapes
)
SELECT fight_url,
       first(winner ORDER BY scraped_at, scrape_id) AS first_winner,
       last(winner ORDER BY scraped_at, scrape_id) AS last_winner,
       count(*) FILTER (changed) AS changes, max(scraped_at) FILTER (changed) AS last_changed_at,
       CASE WHEN first_winner || last_winner IN ('RedBlue', 'BlueRed') THEN 'flipped'
            WHEN first_winner IN ('Red', 'Blue') AND last_winner NOT IN ('Red', 'Blue') THEN 'lost'
            WHEN last_winner IN ('Red', 'Blue') AND first_winner NOT IN ('Red', 'Blue') THEN 'gained'
            ELSE 'none' END AS label_effect
FROM marked GROUP BY fight_url HAVING changes > 0
"""


def _exceeds_sql(*pairs: tuple[str, str]) -> str:
    return " OR ".join(
        f"{corner}_fight_{stat} > {corner}_fight_{upper_bound}"
        for corner in CORNERS
        for stat, upper_bound in pairs
    )


_ATTEMPT_STATS = ("significant_strikes", "total_strikes", "takedowns")
_ACCURACY_COLUMNS = ", ".join(
    name for name in CORNER_TOTALS_SCHEMA if name.endswith("accuracy")
)
_VIOLATION_CONDITIONS = {
    "missing_link": "red_url IS NULL OR blue_url IS NULL",
    "same_fighter": "red_url = blue_url",
    "no_profile": " OR ".join(
        f"{url} NOT IN (SELECT fighter_url FROM profile_scrapes)"
        for url in _FIGHTER_URL_COLUMNS
    ),
    "no_totals": " AND ".join(f"{name} IS NULL" for name in CORNER_TOTALS_SCHEMA),
    "landed_over_attempted": _exceeds_sql(
        *((f"{name}_landed", f"{name}_attempted") for name in _ATTEMPT_STATS)
    ),
    "significant_over_total": _exceeds_sql(
        ("significant_strikes_landed", "total_strikes_landed"),
        ("significant_strikes_attempted", "total_strikes_attempted"),
    ),
    "accuracy_range": f"least({_ACCURACY_COLUMNS}) < 0 OR greatest({_ACCURACY_COLUMNS}) > 1",
    "round_over_limit": "finish_round > total_rounds",
}

_VIOLATION_QUERIES = [
    f"SELECT fight_url, '{rule}' AS rule FROM bouts WHERE {condition}"
    for rule, condition in _VIOLATION_CONDITIONS.items()
]

BROKEN_RULES = f"""
WITH bouts AS (SELECT fight_url, red_url, blue_url, {normalize_nulls_sql(BOUT_SCHEMA)} FROM {_LATEST_BOUTS})
{" UNION ALL ".join(_VIOLATION_QUERIES)}
"""

_APPEARANCES = " UNION ALL ".join(
    f"""SELECT *, '{corner}' AS corner, {corner}_url AS fighter_url, {opponent}_url AS opponent_url,
        winner = '{corner.title()}' AS won, winner = '{opponent.title()}' AS lost,
        {corner}_fight_significant_strikes_landed AS landed, {corner}_fight_significant_strikes_attempted AS thrown,
        {opponent}_fight_significant_strikes_landed AS absorbed, {opponent}_fight_significant_strikes_attempted AS faced,
        {corner}_fight_takedowns_landed AS takedowns, {corner}_fight_takedowns_attempted AS shots,
        {opponent}_fight_takedowns_landed AS conceded, {opponent}_fight_takedowns_attempted AS shots_faced,
        {corner}_fight_submission_attempts AS submissions
    FROM {_LATEST_BOUTS} WHERE {corner}_url IS NOT NULL"""
    for corner, opponent in (CORNERS, CORNERS[::-1])
)

STALE_PROFILES = f"""
FROM (
    SELECT fighter_url, max(first_seen) AS last_bout_at,
           (SELECT max(scraped_at) FROM profile_scrapes WHERE fighter_url = sides.fighter_url) AS last_scraped_at
    FROM ({_APPEARANCES}) sides JOIN {_FIRST_SEEN} USING (fight_url) GROUP BY fighter_url
)
WHERE last_scraped_at IS NULL OR last_scraped_at < last_bout_at
"""

CAREER_RATES = f"""
SELECT fighter_url, count(*) AS appearances, sum((finish_round - 1) * 5 + fight_duration_seconds / 60) AS minutes,
       sum(landed) / nullif(minutes, 0) AS significant_strikes_landed_per_minute,
       sum(landed) / nullif(sum(thrown), 0) AS significant_strike_accuracy,
       sum(absorbed) / nullif(minutes, 0) AS significant_strikes_absorbed_per_minute,
       sum(faced - absorbed) / nullif(sum(faced), 0) AS significant_strike_defense,
       sum(takedowns) / nullif(minutes, 0) * 15 AS takedown_average,
       sum(takedowns) / nullif(sum(shots), 0) AS takedown_accuracy,
       sum(shots_faced - conceded) / nullif(sum(shots_faced), 0) AS takedown_defense,
       sum(submissions) / nullif(minutes, 0) * 15 AS submission_average
FROM ({_APPEARANCES})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name, dtype in CORNER_TOTALS_SCHEMA.items() if dtype == "int")}
GROUP BY fighter_url
"""

FORM_BEFORE_BOUT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fighter_url ORDER BY first_seen, fight_url) AS number
    FROM ({_APPEARANCES}) JOIN {_FIRST_SEEN} USING (fight_url) WHERE red_url IS DISTINCT FROM blue_url
)
SELECT fight_url, corner, fighter_url, number - 1 AS prior_bouts,
       count(*) FILTER (won) OVER earlier AS prior_wins, count(*) FILTER (lost) OVER earlier AS prior_losses,
       number - 1 - coalesce(max(number) FILTER (NOT won) OVER earlier, 0) AS win_streak,
       date_sub('second', max(first_seen) OVER earlier, first_seen) AS seconds_since_last,
       avg(landed - absorbed) OVER recent AS recent_strike_margin
FROM numbered
WINDOW earlier AS (PARTITION BY fighter_url ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY fighter_url ORDER BY number ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

HEAD_TO_HEAD = f"""
WITH met AS (
    SELECT fighter_url, opponent_url, count(*) AS meetings,
           count(*) FILTER (won) AS wins, count(*) FILTER (lost) AS losses
    FROM ({_APPEARANCES}) WHERE red_url <> blue_url GROUP BY ALL
),
shared AS (
    SELECT one.fighter_url, other.fighter_url AS opponent_url, one.wins AS first_won, other.wins AS second_won
    FROM met one JOIN met other ON one.opponent_url = other.opponent_url
)
SELECT fighter_url AS first_url, opponent_url AS second_url, meetings, wins AS first_wins, losses AS second_wins,
       count(first_won) AS common_opponents,
       count(*) FILTER (first_won > 0) AS first_beat, count(*) FILTER (second_won > 0) AS second_beat
FROM met LEFT JOIN shared USING (fighter_url, opponent_url) WHERE fighter_url < opponent_url GROUP BY ALL
"""

OPPONENT_GROUPS = f"""
WITH RECURSIVE sides AS (SELECT fight_url, fighter_url, opponent_url FROM ({_APPEARANCES})),
reached(origin, fighter_url) AS (
    SELECT fighter_url, fighter_url FROM sides
    UNION
    SELECT origin, opponent_url FROM reached JOIN sides USING (fighter_url) WHERE origin < opponent_url
),
members AS (SELECT fighter_url, min(origin) AS group_url FROM reached GROUP BY fighter_url),
sizes AS (
    SELECT group_url, count(DISTINCT fighter_url) AS group_fighters, count(DISTINCT fight_url) AS group_bouts
    FROM members JOIN sides USING (fighter_url) GROUP BY group_url
)
SELECT fighter_url, group_url, group_fighters, group_bouts FROM members JOIN sizes USING (group_url)
"""
