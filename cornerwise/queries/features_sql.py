"""DuckDB reference SQL for the queries in `features`."""

from cornerwise.queries.common_sql import (
    BEFORE_CUTOFF,
    normalize_nulls_sql,
    double_array_sql,
)
from cornerwise.schemas import (
    CORNERS,
    FEATURES_SCHEMA,
    MATCHUP_SCHEMA,
    NUMERIC_FEATURES,
    STANCES,
    numeric_column_names,
    string_column_names,
)

_LABEL_EXPR = "CASE winner WHEN 'Red' THEN 1 WHEN 'Blue' THEN 0 END"
_CLEANED_MATCHUPS = f"(SELECT row_id, scraped_at, {_LABEL_EXPR} AS winner_encoded, {normalize_nulls_sql(MATCHUP_SCHEMA, [])} FROM matchups)"


def _unpivot_sql(columns: list[str], values_expr: str | None = None) -> str:
    """Build a subquery that unpivots `columns` into one row per matchup and column."""
    return f"""(
    SELECT row_id, scraped_at, winner_encoded, unnest({columns}) AS column_name,
           unnest(range({len(columns)})) AS place, unnest({values_expr or double_array_sql(columns)}) AS value
    FROM {_CLEANED_MATCHUPS})"""


def _scaling_statistics_sql(where: str) -> str:
    return f"""
    WITH cells AS (FROM {_unpivot_sql(NUMERIC_FEATURES)} WHERE {where}),
    medians AS (SELECT column_name, coalesce(median(value), 0) AS median FROM cells GROUP BY column_name)
    SELECT column_name, count(*) - count(value) AS missing, median, avg(coalesce(value, median)) AS mean,
           stddev_pop(coalesce(value, median)) AS deviation
    FROM cells JOIN medians USING (column_name) GROUP BY column_name, median"""


def _prepared_features_sql(fit_filter: str, output_filter: str, label_expr: str) -> str:
    vocabulary_exprs = ", ".join(
        f"list_sort(list(DISTINCT coalesce({name}, 'Unknown'))) AS {name}s"
        for name in STANCES
    )
    one_hot_exprs = ", ".join(
        f"[level = coalesce({name}, 'Unknown') FOR level IN {name}s] AS {name}_flags"
        for name in STANCES
    )
    return f"""
    WITH scaled AS (
        SELECT row_id,
               list((coalesce(value, median) - mean) / if(deviation = 0, 1, deviation) ORDER BY place) AS numbers
        FROM {_unpivot_sql(NUMERIC_FEATURES)} JOIN ({_scaling_statistics_sql(fit_filter)}) USING (column_name) GROUP BY row_id
    )
    SELECT row_id, weight_class, gender, numbers AS numeric_features, {label_expr} {one_hot_exprs}
    FROM matchups JOIN scaled USING (row_id), (SELECT {vocabulary_exprs} FROM matchups WHERE {fit_filter}) WHERE {output_filter}"""


SCALING_STATISTICS = _scaling_statistics_sql("true")

TRAINING_TABLE = _prepared_features_sql(
    "true", "winner IN ('Red', 'Blue')", f"{_LABEL_EXPR} AS winner_encoded,"
)

PREPARED_NEW_MATCHUPS = _prepared_features_sql(
    BEFORE_CUTOFF, f"NOT {BEFORE_CUTOFF}", ""
)

LABEL_LOOKUP = f"""
SELECT row_id, red_fighter_name, blue_fighter_name, winner, {_LABEL_EXPR} AS winner_encoded
FROM matchups WHERE winner IN ('Red', 'Blue')
"""

MISSING_VALUE_REPORT = f"""
SELECT column_name, 'numeric' AS kind, column_name IN {list(FEATURES_SCHEMA)} AS is_feature,
       count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values,
       min(value) AS minimum, max(value) AS maximum
FROM {_unpivot_sql(numeric_column_names(MATCHUP_SCHEMA))} GROUP BY column_name
UNION ALL
SELECT column_name, 'text', column_name IN {list(FEATURES_SCHEMA)}, count(*) - count(value), count(DISTINCT value), NULL, NULL
FROM {_unpivot_sql(string_column_names(MATCHUP_SCHEMA), f"[{', '.join(string_column_names(MATCHUP_SCHEMA))}]")} GROUP BY column_name
"""

VOCABULARIES = """
WITH used(column_name, level) AS (
    SELECT 'red_stance', coalesce(red_stance, 'Unknown') FROM matchups
    UNION ALL SELECT 'blue_stance', coalesce(blue_stance, 'Unknown') FROM matchups
    UNION ALL SELECT 'weight_class', weight_class FROM matchups WHERE winner IN ('Red', 'Blue')
    UNION ALL SELECT 'gender', gender FROM matchups WHERE winner IN ('Red', 'Blue')
)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS pos,
       column_name || '_' || level AS indicator, count(*) AS row_count
FROM used WHERE level IS NOT NULL GROUP BY column_name, level
"""

LABEL_CORRELATIONS = f"""
SELECT column_name, column_name = 'finish_round' OR contains(column_name, 'fight_') AS in_bout,
       count(value) AS row_count,
       avg(value) FILTER (winner_encoded = 1) AS mean_red_won, avg(value) FILTER (winner_encoded = 0) AS mean_blue_won,
       nullif(corr(value, winner_encoded), 'NaN'::DOUBLE) AS correlation
FROM {_unpivot_sql(NUMERIC_FEATURES)} WHERE winner_encoded IS NOT NULL GROUP BY column_name
"""

FEATURE_DRIFT = f"""
WITH shares AS (
    SELECT column_name,
           count(*) FILTER ({BEFORE_CUTOFF}) OVER feature AS earlier_values,
           count(*) FILTER (NOT {BEFORE_CUTOFF}) OVER feature AS new_values,
           count(*) FILTER ({BEFORE_CUTOFF}) OVER (feature ORDER BY value) / earlier_values AS earlier_share,
           count(*) FILTER (NOT {BEFORE_CUTOFF}) OVER (feature ORDER BY value) / new_values AS new_share
    FROM {_unpivot_sql(NUMERIC_FEATURES)} WHERE value IS NOT NULL WINDOW feature AS (PARTITION BY column_name)
)
SELECT column_name, earlier_values, new_values, max(abs(earlier_share - new_share)) AS distance,
       2 * exp(-2 * distance ** 2 * earlier_values * new_values / (earlier_values + new_values)) < 0.001 AS drifted
FROM shares GROUP BY 1, 2, 3
"""

_STANCE_ONE_HOT_COLUMNS = [
    f"{corner}_stance_{level}"
    for corner in CORNERS
    for level in (
        "open_stance",
        "orthodox",
        "sideways",
        "southpaw",
        "switch",
        "unknown",
    )
]

ASSEMBLED_FEATURES = f"""
SELECT row_id, winner_encoded,
       red_reach_cm - blue_reach_cm AS reach_advantage,
       red_significant_strike_accuracy - blue_significant_strike_accuracy AS strike_accuracy_diff,
       red_takedown_accuracy - blue_takedown_accuracy AS takedown_accuracy_diff,
       red_significant_strike_defense - blue_significant_strike_defense AS defense_diff,
       {double_array_sql(NUMERIC_FEATURES + _STANCE_ONE_HOT_COLUMNS)}
       || [(level IS NOT DISTINCT FROM weight_class)::DOUBLE FOR level IN classes]
       || [(level IS NOT DISTINCT FROM gender)::DOUBLE FOR level IN genders]
       || [reach_advantage, strike_accuracy_diff, takedown_accuracy_diff, defense_diff] AS features
FROM training_rows, (
    SELECT list_sort(list_distinct(list(weight_class))) AS classes, list_sort(list_distinct(list(gender))) AS genders
    FROM training_rows
)
"""

STRATIFIED_SPLIT = """
WITH sizes AS (
    SELECT winner_encoded, count(*) AS size, sum(count(*)) OVER () AS total, total - (total + 4) // 5 AS training
    FROM training_rows GROUP BY winner_encoded
),
quotas AS (
    SELECT winner_encoded, training * size // total AS base,
           row_number() OVER (ORDER BY training * size % total DESC, winner_encoded)
               <= training - sum(training * size // total) OVER () AS gets_extra
    FROM sizes
)
SELECT row_id, winner_encoded,
       if(row_number() OVER (PARTITION BY winner_encoded ORDER BY md5('42:' || row_id)) <= base + gets_extra::INT,
          'train', 'test') AS side
FROM training_rows JOIN quotas USING (winner_encoded)
"""

SPLIT_LEAKAGE = f"""
WITH split AS (SELECT * EXCLUDE (row_id) FROM training_rows JOIN ({STRATIFIED_SPLIT}) USING (row_id, winner_encoded)),
marked AS (
    SELECT winner_encoded, side, bool_or(side = 'train') OVER (
        PARTITION BY winner_encoded, weight_class, gender, {", ".join(NUMERIC_FEATURES + _STANCE_ONE_HOT_COLUMNS)}
    ) AS learned
    FROM split
)
SELECT winner_encoded, count(*) AS test_rows, count(*) FILTER (learned) AS leaked_rows,
       leaked_rows / test_rows AS leaked_share
FROM marked WHERE side = 'test' GROUP BY winner_encoded
"""
