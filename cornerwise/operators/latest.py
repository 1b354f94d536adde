"""Deduplicate append-only logs to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cornerwise.functions.missing import normalize_nulls
from cornerwise.schemas import SCRAPE_ORDER


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **summaries: Column
) -> DataFrame:
    """Return the row with the greatest `order` per key, plus the `summaries` aggregates over all of the key's rows.

    Uses an aggregation rather than a window function, so each task shuffles only one row per key,
    regardless of how many rows the key has.
    """
    value_columns = ", ".join(
        name for name in rows.columns if name not in keys and name not in summaries
    )
    latest_row = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _newest"
    )
    extra_aggs = [agg.alias(name) for name, agg in summaries.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *extra_aggs)
        .select(*keys, "_newest.*", *summaries)
    )


def latest_bouts(scrapes: DataFrame, **summaries: Column) -> DataFrame:
    """Return the latest scrape of each bout, without normalizing its values."""
    return latest(scrapes, ["fight_url"], SCRAPE_ORDER, **summaries)


def get_latest_bout_values(
    scrapes: DataFrame, *columns: str, **summaries: Column
) -> DataFrame:
    """Return `columns` from each bout's latest scrape. Other columns are pruned, so they are not read or shuffled."""
    return latest_bouts(
        scrapes.selectExpr("fight_url", *SCRAPE_ORDER, *columns), **summaries
    )


def current_bouts(scrapes: DataFrame) -> DataFrame:
    """Return the latest scrape of each bout, with NaN and empty strings normalized to null."""
    return normalize_nulls(latest_bouts(scrapes), keep=["fight_url"])


def get_latest_profiles(scrapes: DataFrame, **summaries: Column) -> DataFrame:
    """Return the latest scrape of each fighter, with NaN and empty strings normalized to null."""
    return normalize_nulls(
        latest(scrapes, ["fighter_url"], SCRAPE_ORDER, **summaries),
        keep=["fighter_url"],
    )
