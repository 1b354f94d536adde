"""Schemas shared by the jobs: column names, order and types.

A schema is a dict from column name to Spark SQL type, so schemas combine with ``|`` and preserve column order.
"""

from collections.abc import Iterable

Columns = dict[str, str]

CORNERS = ("red", "blue")
LABEL = "winner_encoded"
STANCES = ("red_stance", "blue_stance")
UNKNOWN_STANCE = "Unknown"

# Sort keys that order log rows by recency: the timestamp, then the ID as a tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")
SCRAPE_ORDER = ("scraped_at", "scrape_id")


def to_ddl(columns: Columns) -> str:
    """Convert a schema to a DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Indicator column names may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to `name` until it is not in `existing_names`, ignoring case as Spark does."""
    casefolded_names = {existing.casefold() for existing in existing_names}
    while name.casefold() in casefolded_names:
        name += "_"
    return name


def prefix_columns(prefix: str, columns: Columns) -> Columns:
    """Return the schema with each column renamed to ``<prefix>_<name>``."""
    return {f"{prefix}_{name}": dtype for name, dtype in columns.items()}


def numeric_column_names(columns: Columns) -> list[str]:
    """Return the names of the numeric columns in a schema."""
    return [
        name
        for name, dtype in columns.items()
        if dtype in ("int", "bigint", "float", "double")
    ]


def string_column_names(columns: Columns) -> list[str]:
    """Return the names of the string columns in a schema."""
    return [name for name, dtype in columns.items() if dtype == "string"]


def is_in_bout(name: str) -> bool:
    """Return whether a feature is measured during the bout and is therefore unavailable before it."""
    return name == "finish_round" or "fight_" in name


HEADER_SCHEMA: Columns = {
    "event_name": "string",
    "red_fighter_name": "string",
    "blue_fighter_name": "string",
    "winner": "string",
    "weight_class": "string",
    "is_title_bout": "int",
    "gender": "string",
    "method": "string",
    "finish_round": "int",
    "total_rounds": "int",
    "fight_duration_seconds": "int",
    "referee_name": "string",
}

# One corner's statistics for a single bout.
TOTALS_SCHEMA: Columns = {
    "knockdowns": "int",
    "significant_strikes_landed": "int",
    "significant_strikes_attempted": "int",
    "significant_strike_accuracy": "double",
    "total_strikes_landed": "int",
    "total_strikes_attempted": "int",
    "total_strike_accuracy": "double",
    "takedowns_landed": "int",
    "takedowns_attempted": "int",
    "takedown_accuracy": "double",
    "submission_attempts": "int",
    "reversals": "int",
    "control_time_seconds": "int",
}

# A fighter's career statistics.
RATES_SCHEMA: Columns = {
    "significant_strikes_landed_per_minute": "double",
    "significant_strike_accuracy": "double",
    "significant_strikes_absorbed_per_minute": "double",
    "significant_strike_defense": "double",
    "takedown_average": "double",
    "takedown_accuracy": "double",
    "takedown_defense": "double",
    "submission_average": "double",
}

PROFILE_SCHEMA: Columns = {
    "name": "string",
    "wins": "int",
    "losses": "int",
    "height_cm": "double",
    "weight_kg": "double",
    "reach_cm": "double",
    "stance": "string",
    "age": "int",
} | RATES_SCHEMA

# Profile columns as joined to a bout, followed by the source names of those that the join renames.
CORNER_PROFILE_SCHEMA: Columns = {
    "total_wins": "int",
    "total_losses": "int",
    "age": "int",
    "height_cm": "double",
    "weight_kg": "double",
    "reach_cm": "double",
    "stance": "string",
    "significant_strikes_landed_per_minute": "double",
    "significant_strikes_absorbed_per_minute": "double",
    "significant_strike_accuracy": "double",
    "takedown_accuracy": "double",
    "significant_strike_defense": "double",
    "takedown_defense": "double",
    "submission_average": "double",
    "takedown_average": "double",
}
PROFILE_SOURCE_COLUMNS = {"total_wins": "wins", "total_losses": "losses"}

BOUT_URLS_SCHEMA: Columns = {
    "fight_url": "string",
    "red_url": "string",
    "blue_url": "string",
}
CORNER_TOTALS_SCHEMA: Columns = prefix_columns(
    "red_fight", TOTALS_SCHEMA
) | prefix_columns("blue_fight", TOTALS_SCHEMA)
BOUT_SCHEMA: Columns = HEADER_SCHEMA | CORNER_TOTALS_SCHEMA

# Legacy bout records store attempted takedowns as `takedown_attempts`. Only that name gets a difference
# column, so a table built from pages has 26 differences and one built from legacy records has 27.
LEGACY_TOTALS_SCHEMA: Columns = {
    name.replace("takedowns_attempted", "takedown_attempts"): dtype
    for name, dtype in TOTALS_SCHEMA.items()
}
LEGACY_ATTEMPTS_SCHEMA: Columns = {
    f"{corner}_fight_takedown_attempts": "int" for corner in CORNERS
}
LEGACY_DIFFERENCE_SCHEMA: Columns = {"fight_takedown_attempts_difference": "int"}
COMPARED_COLUMNS = (
    *prefix_columns("fight", LEGACY_TOTALS_SCHEMA),
    *numeric_column_names(CORNER_PROFILE_SCHEMA),
)

BOUT_WITH_PROFILES_SCHEMA: Columns = (
    HEADER_SCHEMA
    | prefix_columns("red_fight", TOTALS_SCHEMA)
    | prefix_columns("red", CORNER_PROFILE_SCHEMA)
    | prefix_columns("blue_fight", TOTALS_SCHEMA)
    | prefix_columns("blue", CORNER_PROFILE_SCHEMA)
)
DIFFERENCES_SCHEMA: Columns = {
    f"{name}_difference": BOUT_WITH_PROFILES_SCHEMA[f"red_{name}"]
    for name in COMPARED_COLUMNS
    if f"red_{name}" in BOUT_WITH_PROFILES_SCHEMA
}
MATCHUP_SCHEMA: Columns = BOUT_WITH_PROFILES_SCHEMA | DIFFERENCES_SCHEMA

# Matchup columns excluded from the features: names, the result, and the totals that leak it most.
NON_FEATURE_COLUMNS = (
    "event_name",
    "referee_name",
    "method",
    "red_fighter_name",
    "blue_fighter_name",
    "winner",
    "red_fight_total_strikes_landed",
    "blue_fight_total_strikes_landed",
    "red_fight_significant_strikes_landed",
    "blue_fight_significant_strikes_landed",
    "red_fight_takedowns_landed",
    "blue_fight_takedowns_landed",
    "red_fight_control_time_seconds",
    "blue_fight_control_time_seconds",
)
FEATURES_SCHEMA: Columns = {
    name: dtype
    for name, dtype in MATCHUP_SCHEMA.items()
    if name not in NON_FEATURE_COLUMNS
}
PRE_FIGHT_FEATURES_SCHEMA: Columns = {
    name: dtype for name, dtype in FEATURES_SCHEMA.items() if not is_in_bout(name)
}
PROFILE_FEATURES_SCHEMA: Columns = {
    name: dtype
    for name, dtype in PRE_FIGHT_FEATURES_SCHEMA.items()
    if name not in HEADER_SCHEMA
}
NUMERIC_FEATURES = numeric_column_names(FEATURES_SCHEMA)
# Schema of a prepared training table, excluding the stance indicator columns.
TRAINING_SCHEMA: Columns = (
    FEATURES_SCHEMA | dict.fromkeys(NUMERIC_FEATURES, "double") | {LABEL: "int"}
)

# Identifier and timestamp columns. They are passed through and never used as features.
IDENTIFIERS_SCHEMA: Columns = {
    "row_id": "bigint",
    "run_id": "bigint",
    "index_url": "string",
    "event_pos": "int",
    "bout_pos": "int",
    **BOUT_URLS_SCHEMA,
    "scraped_at": "timestamp_ntz",
}

PAGE_FETCHES_SCHEMA: Columns = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "html": "string",
}
STAGE_FILES: Columns = {
    "run_id": "bigint",
    "file_name": "string",
    "saved_at": "timestamp_ntz",
    "content": "string",
}
BOUT_SCRAPES: Columns = {
    "scrape_id": "bigint",
    **BOUT_URLS_SCHEMA,
    "scraped_at": "timestamp_ntz",
    **BOUT_SCHEMA,
}
PROFILE_SCRAPES: Columns = {
    "scrape_id": "bigint",
    "fighter_url": "string",
    "scraped_at": "timestamp_ntz",
    **PROFILE_SCHEMA,
}
MATCHUPS: Columns = {
    "row_id": "bigint",
    "fight_url": "string",
    "scraped_at": "timestamp_ntz",
    **MATCHUP_SCHEMA,
}
HOLDOUT_SCORES: Columns = {
    "score_id": "bigint",
    "model_name": "string",
    "fight_url": "string",
    "weight_class": "string",
    "scored_at": "timestamp_ntz",
    LABEL: "int",
    "predicted": "int",
    "red_probability": "double",
}
