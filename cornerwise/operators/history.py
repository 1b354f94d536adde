"""Track changes to profiles, results and stored tables between scrapes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from cornerwise.functions.missing import normalize_nulls
from cornerwise.operators.skew import detect_hot_keys
from cornerwise.operators.timelines import prior_sum, prior_value, add_prior_aggregates
from cornerwise.schemas import PROFILE_SCHEMA, SCRAPE_ORDER


def build_profile_history(scrapes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive scrapes with an unchanged fighter profile.

    A version is valid from its first scrape until the next version's first scrape. Reverting to earlier
    values creates a new version.
    """
    cleaned_df = normalize_nulls(scrapes, keep=["fighter_url"]).distinct()
    profiles_df = cleaned_df.selectExpr(
        "fighter_url", *SCRAPE_ORDER, f"struct({', '.join(PROFILE_SCHEMA)}) AS profile"
    )
    is_new_version = expr("profile IS DISTINCT FROM previous")
    lagged_df = add_prior_aggregates(
        profiles_df,
        ["fighter_url"],
        SCRAPE_ORDER,
        {"previous": prior_value(col("profile"))},
        {"earlier_versions": prior_sum(is_new_version)},
        hot=detect_hot_keys(scrapes.select("fighter_url")),
    ).withColumn("starts", is_new_version)
    # A scrape that starts a version also closes the previous one, which avoids a second window pass.
    events_df = lagged_df.selectExpr(
        "*",
        "stack(2, int(earlier_versions) + int(starts), false, int(earlier_versions), true) AS (version, closes)",
    ).filter("NOT closes OR (starts AND version > 0)")
    versions_df = events_df.groupBy("fighter_url", "version").agg(
        expr("min(scraped_at) AS valid_from"),
        expr("min(scraped_at) FILTER (WHERE closes) AS valid_to"),
        expr("count_if(NOT closes) AS scrapes"),
        expr("first(profile) FILTER (WHERE NOT closes) AS profile"),
    )
    return versions_df.select(
        "fighter_url", "version", "valid_from", "valid_to", "scrapes", "profile.*"
    )


def find_changed_results(scrapes: DataFrame) -> DataFrame:
    """Return the bouts whose winner changed between scrapes, with the effect on their training label."""
    results_df = scrapes.select("fight_url", *SCRAPE_ORDER, "winner").distinct()
    lagged_df = add_prior_aggregates(
        results_df,
        ["fight_url"],
        SCRAPE_ORDER,
        {"previous": prior_value(col("winner"))},
        hot=detect_hot_keys(scrapes.select("fight_url")),
    )
    bouts = lagged_df.groupBy("fight_url").agg(
        min_by("winner", struct(*SCRAPE_ORDER)).alias("first_winner"),
        max_by("winner", struct(*SCRAPE_ORDER)).alias("last_winner"),
        expr("count_if(winner <> previous) AS changes"),
        expr("max(scraped_at) FILTER (WHERE winner <> previous) AS last_changed_at"),
    )
    label_effect_sql = """
        CASE WHEN first_winner = last_winner THEN 'none'
             WHEN first_winner IN ('Red', 'Blue') AND last_winner IN ('Red', 'Blue') THEN 'flipped'
             WHEN first_winner IN ('Red', 'Blue') THEN 'lost'
             WHEN last_winner IN ('Red', 'Blue') THEN 'gained'
             ELSE 'none' END AS label_effect"""
    return bouts.filter("changes > 0").selectExpr("*", label_effect_sql)


def add_change_action(
    current_df: DataFrame, previous_df: DataFrame, key: str, compare_cols: Iterable[str]
) -> DataFrame:
    """Add an `action` column marking each row `inserted`, `updated` or `unchanged` relative to a previous snapshot."""
    content_sql = f"struct({', '.join(compare_cols)})"
    action_sql = f"""
        CASE WHEN _before IS NULL THEN 'inserted'
             WHEN _before <=> {content_sql} THEN 'unchanged'
             ELSE 'updated' END AS action"""
    joined_df = current_df.join(
        previous_df.selectExpr(key, f"{content_sql} AS _before"), key, "left"
    )
    return joined_df.selectExpr(*current_df.columns, action_sql)
