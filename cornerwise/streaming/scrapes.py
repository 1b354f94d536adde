"""Streaming jobs over typed scrapes: the matchup table and per-fighter win/loss counts."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerwise.operators.careers import appearances
from cornerwise.operators.latest import latest_bouts
from cornerwise.plans.upkeep import MatchupStore
from cornerwise.schemas import (
    BOUT_SCRAPES,
    BOUT_URLS_SCHEMA,
    PROFILE_SCRAPES,
    SCRAPE_ORDER,
)
from cornerwise.sources.merged import MergedTable
from cornerwise.streaming.runner import StreamHandle, start_foreach_batch

_RESULT_COLUMNS = {
    name: BOUT_SCRAPES[name] for name in (*BOUT_URLS_SCHEMA, *SCRAPE_ORDER, "winner")
}

# Maps each count column to the SQL predicate for the appearances it counts.
_TALLY_CONDITIONS = {
    "appearances": "true",
    "wins": "won",
    "losses": "lost",
    "undecided": "NOT (won OR lost)",
}


def matchups(
    bout_scrapes: DataFrame,
    profile_scrapes: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamHandle:
    """Maintain a `MatchupStore` from the bout and profile streams, regardless of arrival order.

    The streams are unioned into one query, so a single checkpoint covers both and their merges never race.
    """
    store = MatchupStore(bout_scrapes.sparkSession, output_dir)
    scrapes_df = bout_scrapes.unionByName(profile_scrapes, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bouts_df = batch_df.filter("fight_url IS NOT NULL").selectExpr(*BOUT_SCRAPES)
        profiles_df = batch_df.filter("fighter_url IS NOT NULL").selectExpr(
            *PROFILE_SCRAPES
        )
        store.apply(bouts_df, profiles_df, batch_id)

    return StreamHandle(
        start_foreach_batch(scrapes_df, process_batch, output_dir, trigger_interval),
        store.read,
    )


def start_fighter_tallies(
    bout_scrapes: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamHandle:
    """Maintain per-fighter win and loss counts in `tallies`, using only the latest scrape of each bout.

    Each micro-batch retracts the counts from its bouts' stored `results` and adds the updated ones,
    so a fighter's other bouts are never recounted.
    """
    spark = bout_scrapes.sparkSession
    results_table = MergedTable(
        spark, join(output_dir, "results"), _RESULT_COLUMNS, ["fight_url"], latest_bouts
    )
    tallies_table = MergedTable(
        spark,
        join(output_dir, "tallies"),
        {"fighter_url": "string"} | dict.fromkeys(_TALLY_CONDITIONS, "bigint"),
        ["fighter_url"],
        lambda df: df.groupBy("fighter_url").agg(
            *(F.sum(name).alias(name) for name in _TALLY_CONDITIONS)
        ),
    )

    def compute_deltas(bouts_df: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"IF({condition}, {sign}L, 0L) AS {name}"
            for name, condition in _TALLY_CONDITIONS.items()
        )
        return appearances(bouts_df).selectExpr("fighter_url", *delta_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = results_table.merge(batch_df, batch_id)
        previous_df = results_table.read(only=incoming_df, before=batch_id)
        tallies_table.merge(
            compute_deltas(latest_bouts(previous_df.unionByName(incoming_df)), 1).union(
                compute_deltas(previous_df, -1)
            ),
            batch_id,
        )

    query = start_foreach_batch(
        bout_scrapes.select(*_RESULT_COLUMNS),
        process_batch,
        output_dir,
        trigger_interval,
    )
    return StreamHandle(query, lambda: tallies_table.read().filter("appearances > 0"))
