"""Queries over `bout_scrapes` and `profile_scrapes`: current tables, histories, outcomes and careers."""

from collections.abc import Iterable
from datetime import datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerwise.operators import (
    careers,
    graphs,
    history,
    matchups,
    outcomes,
    sketches,
    strengths,
    validation,
)
from cornerwise.operators.latest import (
    current_bouts,
    get_latest_profiles,
    get_latest_bout_values,
)
from cornerwise.operators.skew import HotKeys, detect_hot_keys
from cornerwise.plans.upkeep import BoutTable, MatchupStore
from cornerwise.queries import CUTOFF, split_at_cutoff, resolve_output_folder
from cornerwise.schemas import (
    CORNER_TOTALS_SCHEMA,
    BOUT_SCHEMA,
    BOUT_URLS_SCHEMA,
    DIFFERENCES_SCHEMA,
    PROFILE_SCHEMA,
    SCRAPE_ORDER,
)
from cornerwise.sources.tables import read_input_table, write_table

# The corner columns do not use the profile's name, and Spark cannot prune a column from the latest-row aggregation.
_PROFILE_COLUMNS_WITHOUT_NAME = tuple(name for name in PROFILE_SCHEMA if name != "name")


def _read_bout_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "bout_scrapes")


def _read_profile_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "profile_scrapes")


def _read_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bout_values(
        _read_bout_scrapes(spark, data_dir), "red_url", "blue_url", "winner"
    )


def _detect_hot_fighters(bout_scrapes: DataFrame) -> HotKeys:
    """Detect hot fighter keys from the two URL columns of the raw scrapes, before any bouts are shuffled."""
    return detect_hot_keys(matchups.explode_fighter_urls(bout_scrapes))


def _read_bouts_with_profiles(
    spark: SparkSession,
    data_dir: str,
    bout_columns: Iterable[str] = BOUT_SCHEMA,
    profile_columns: Iterable[str] = _PROFILE_COLUMNS_WITHOUT_NAME,
) -> DataFrame:
    """Join current bouts to current profiles, reading and shuffling only the requested columns of each."""
    scrapes = _read_bout_scrapes(spark, data_dir)
    bouts = current_bouts(
        scrapes.selectExpr(*BOUT_URLS_SCHEMA, *SCRAPE_ORDER, *bout_columns)
    )
    profiles = get_latest_profiles(
        _read_profile_scrapes(spark, data_dir).selectExpr(
            "fighter_url", *SCRAPE_ORDER, *profile_columns
        )
    )
    # Drop the ordering columns: salting hashes every bout column, which would carry them into the next shuffle.
    return matchups.join_profiles(
        bouts.drop(*SCRAPE_ORDER), profiles, _detect_hot_fighters(scrapes)
    )


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current bout to both fighters' current profiles."""
    return matchups.pack_matchups(
        _read_bouts_with_profiles(spark, data_dir), *BOUT_URLS_SCHEMA
    )


def corner_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 26 red-minus-blue differences for each current bout."""
    bouts = _read_bouts_with_profiles(spark, data_dir, CORNER_TOTALS_SCHEMA)
    return matchups.add_corner_differences(bouts).selectExpr(
        "fight_url", *DIFFERENCES_SCHEMA
    )


def attach_profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bout to the latest profiles scraped before the bout was first seen."""
    return matchups.join_profiles_as_of(
        _read_bout_scrapes(spark, data_dir), _read_profile_scrapes(spark, data_dir)
    )


def reach_advantage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the fighter with the longer reach, per weight class."""
    return outcomes.reach_advantage_by_class(
        _read_bouts_with_profiles(
            spark, data_dir, ("winner", "weight_class"), ("reach_cm",)
        )
    )


def stance_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win counts and the red win rate for each pair of stances."""
    return outcomes.stance_win_rates(
        _read_bouts_with_profiles(spark, data_dir, ("winner",), ("stance",))
    )


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up label balance and finish statistics by gender, weight class and method."""
    columns = (
        "gender",
        "weight_class",
        "method",
        "winner",
        "is_title_bout",
        "finish_round",
        "fight_duration_seconds",
    )
    return outcomes.outcome_rollup(
        get_latest_bout_values(_read_bout_scrapes(spark, data_dir), *columns)
    )


def upsert_bouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write `bouts` as of the cutoff, upsert the newer scrapes, and return each bout with its merge action."""
    initial_scrapes, new_scrapes = split_at_cutoff(
        _read_bout_scrapes(spark, data_dir), cutoff
    )
    table = BoutTable(spark, join(resolve_output_folder(spark, output), "bouts"))
    table.merge(initial_scrapes)
    return table.upsert(new_scrapes).selectExpr(
        "fight_url",
        "scrape_id",
        "scraped_at",
        "action",
        "red_url",
        "blue_url",
        *BOUT_SCHEMA
    )


def refresh_matchups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write `matchups` as of the cutoff, apply the newer scrapes, and return each matchup with its merge action."""
    initial_bouts, new_bouts = split_at_cutoff(
        _read_bout_scrapes(spark, data_dir), cutoff
    )
    initial_profiles, new_profiles = split_at_cutoff(
        _read_profile_scrapes(spark, data_dir), cutoff
    )
    store = MatchupStore(spark, resolve_output_folder(spark, output))
    store.apply(initial_bouts, initial_profiles)
    return matchups.pack_matchups(
        store.refresh(new_bouts, new_profiles),
        "fight_url",
        "action",
        "red_url",
        "blue_url",
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fighter's profile versions with their validity intervals (SCD Type 2)."""
    return history.build_profile_history(_read_profile_scrapes(spark, data_dir))


def changed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bouts whose winner changed between scrapes, with the effect on their label."""
    return history.find_changed_results(_read_bout_scrapes(spark, data_dir))


def validate_bouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the rule violations of current bouts, writing them to `findings` and per-rule counts to `summary`."""
    scrapes = _read_bout_scrapes(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    bouts = get_latest_bout_values(
        scrapes,
        "red_url",
        "blue_url",
        "finish_round",
        "total_rounds",
        *CORNER_TOTALS_SCHEMA
    )
    violations = validation.find_rule_violations(
        bouts, _read_profile_scrapes(spark, data_dir), _detect_hot_fighters(scrapes)
    )
    violations = write_table(violations, join(output_dir, "findings"))
    write_table(
        validation.count_violations_per_rule(violations, scrapes),
        join(output_dir, "summary"),
    )
    return violations


def stale_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fighters who have fought since their profile was last scraped and need to be refetched."""
    bouts = get_latest_bout_values(
        _read_bout_scrapes(spark, data_dir),
        "red_url",
        "blue_url",
        "winner",
        first_seen=F.min("scraped_at"),
    )
    return validation.find_stale_profiles(bouts, _read_profile_scrapes(spark, data_dir))


def career_rates_from_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each fighter's eight career rates from their bout totals."""
    columns = (
        "red_url",
        "blue_url",
        "winner",
        "finish_round",
        "fight_duration_seconds",
        *careers.COUNTED_TOTALS,
    )
    return careers.career_rates(
        get_latest_bout_values(_read_bout_scrapes(spark, data_dir), *columns)
    )


def form_before_bout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fighter's record and recent form before each bout."""
    scrapes = _read_bout_scrapes(spark, data_dir)
    strike_columns = (
        "red_fight_significant_strikes_landed",
        "blue_fight_significant_strikes_landed",
    )
    bouts = get_latest_bout_values(
        scrapes,
        "red_url",
        "blue_url",
        "winner",
        *strike_columns,
        first_seen=F.min("scraped_at")
    )
    return careers.compute_pre_bout_form(bouts, _detect_hot_fighters(scrapes))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of fighters who have met by their head-to-head record and common opponents."""
    return graphs.head_to_head(_read_latest_results(spark, data_dir))


def opponent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the opponent graph, within which records are comparable."""
    return graphs.opponent_groups(
        get_latest_bout_values(
            _read_bout_scrapes(spark, data_dir), "red_url", "blue_url"
        )
    )


def fighter_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rating for each fighter, weighting each win by the opponent's rating."""
    return strengths.fighter_strengths(_read_latest_results(spark, data_dir))


def approx_active_fighters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fighter and bout counts, per weight class and quarter and overall."""
    return sketches.estimate_active_fighters(_read_bout_scrapes(spark, data_dir))
