"""Current-state profile, bout and matchup tables, maintained incrementally from batches of scrapes.

The latest scrape for each key always wins, so merges are idempotent and batches may arrive out of order.
"""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerwise.operators.history import add_change_action
from cornerwise.operators.latest import current_bouts, get_latest_profiles, latest
from cornerwise.operators.matchups import explode_fighter_urls, build_matchup_table
from cornerwise.operators.skew import lookup_join
from cornerwise.schemas import (
    BOUT_SCHEMA,
    BOUT_SCRAPES,
    BOUT_URLS_SCHEMA,
    MATCHUP_SCHEMA,
    PROFILE_SCHEMA,
    SCRAPE_ORDER,
)
from cornerwise.session import run_in_parallel
from cornerwise.sources.folders import materialize
from cornerwise.sources.merged import MergedTable, UpsertTable

_STORED_PROFILE_SCHEMA = {
    "fighter_url": "string",
    "scrape_id": "bigint",
    "scraped_at": "timestamp_ntz",
    "first_scraped_at": "timestamp_ntz",
} | PROFILE_SCHEMA
_CORNER_INDEX_SCHEMA = {"fighter_url": "string", "fight_url": "string"}


class ProfileTable(MergedTable):
    """Table of the latest profile per fighter, with the earliest scrape time in `first_scraped_at`."""

    def __init__(self, spark: SparkSession, path: str):
        def deduplicate(df: DataFrame) -> DataFrame:
            return latest(
                df,
                ["fighter_url"],
                SCRAPE_ORDER,
                first_scraped_at=F.min("first_scraped_at"),
            )

        super().__init__(
            spark, path, _STORED_PROFILE_SCHEMA, ["fighter_url"], deduplicate
        )

    def _delivered(self, df: DataFrame, batch_id: int) -> DataFrame:
        return get_latest_profiles(df, first_scraped_at=F.min("scraped_at"))


class BoutTable(MergedTable):
    """Table of the latest scrape per bout, which picks up corrected results and late-arriving totals."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BOUT_SCRAPES, ["fight_url"], current_bouts)

    def upsert(self, scrapes_df: DataFrame) -> DataFrame:
        """Upsert a batch of scrapes and return the table with each bout's change type in `action`."""
        previous_df = self.read()
        self.merge(scrapes_df)
        return add_change_action(
            self.read(), previous_df, "fight_url", BOUT_URLS_SCHEMA | BOUT_SCHEMA
        )


class MatchupStore:
    """Incrementally maintained matchup table, along with its upstream bout and profile tables.

    Each batch reads and recomputes only the affected bouts: those in the batch, and those of the fighters in
    the batch, looked up in the `corners` index. Matchups are merged last, so an interrupted run leaves the
    previous matchups intact, and reapplying the same batch completes the update.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.bouts = BoutTable(spark, join(base_dir, "bouts"))
        self.profiles = ProfileTable(spark, join(base_dir, "profiles"))
        self.corners = MergedTable(
            spark,
            join(base_dir, "corners"),
            _CORNER_INDEX_SCHEMA,
            ["fighter_url"],
            DataFrame.distinct,
        )
        self.matchups = UpsertTable(
            spark,
            join(base_dir, "matchups"),
            BOUT_URLS_SCHEMA | MATCHUP_SCHEMA,
            ["fight_url"],
        )

    def read(self) -> DataFrame:
        """Return the three URL columns and the 94 matchup columns for every bout."""
        return self.matchups.read()

    def apply(
        self,
        bout_scrapes_df: DataFrame,
        profile_scrapes_df: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Merge a batch of bout and profile scrapes. Streaming callers pass their micro-batch ID."""
        is_initial_load = self.bouts.is_new() and self.profiles.is_new()
        corners_df = bout_scrapes_df.selectExpr(
            "fight_url", "explode(array(red_url, blue_url)) AS fighter_url"
        ).dropna()
        updates_by_table = {
            self.bouts: bout_scrapes_df,
            self.profiles: profile_scrapes_df,
            self.corners: corners_df,
        }
        merge_tasks = [
            partial(table.merge, df, batch_id) for table, df in updates_by_table.items()
        ]
        bouts_df, profiles_df, _ = run_in_parallel(self._spark, merge_tasks)
        if not is_initial_load:
            corner_index_df = self.corners.unreduced(near=profiles_df)
            affected_df = lookup_join(
                corner_index_df,
                profiles_df.select("fighter_url"),
                "fighter_url",
                "left_semi",
            )
            bouts_df = materialize(
                self.bouts.read(
                    only=affected_df.select("fight_url").union(
                        bouts_df.select("fight_url")
                    )
                )
            )
            profiles_df = self.profiles.read(only=explode_fighter_urls(bouts_df))
        self.matchups.merge(build_matchup_table(bouts_df, profiles_df), batch_id)

    def refresh(
        self, bout_scrapes_df: DataFrame, profile_scrapes_df: DataFrame
    ) -> DataFrame:
        """Apply a batch and return the table with each matchup's change type in `action`."""
        previous_df = self.read()
        self.apply(bout_scrapes_df, profile_scrapes_df)
        return add_change_action(
            self.read(), previous_df, "fight_url", BOUT_URLS_SCHEMA | MATCHUP_SCHEMA
        )
