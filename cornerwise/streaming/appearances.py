"""Streaming check that each bout page fetch is followed by fetches of both fighters' profiles."""

from datetime import timedelta
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cornerwise.functions.markup import with_extracted_fields
from cornerwise.operators.pages import PERSON_LINK_LAYOUTS, filter_usable_fetches
from cornerwise.operators.skew import lookup_join
from cornerwise.operators.timelines import as_of_join
from cornerwise.schemas import FETCH_ORDER, Columns
from cornerwise.session import run_in_parallel
from cornerwise.sources.folders import materialize
from cornerwise.sources.merged import MergedTable
from cornerwise.streaming.runner import (
    StreamHandle,
    start_foreach_batch,
    repartition_small_batch,
)

PROFILE_FETCH_WINDOW = timedelta(hours=24)

# The `visits` table holds page fetches. The `appearances` table holds fighter links found on fetched bout pages.
_PROFILE_FETCH_COLUMNS: Columns = {
    "fighter_url": "string",
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
}
_APPEARANCE_COLUMNS: Columns = _PROFILE_FETCH_COLUMNS | {
    "corner": "string",
    "fight_url": "string",
}
_MATCH_COLUMNS: Columns = _APPEARANCE_COLUMNS | {
    "match": "struct<fetched_at: timestamp_ntz, fetch_id: bigint>"
}
_APPEARANCE_KEYS = ("fetch_id", "corner")


def start_appearance_fetches(
    fetches: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    max_delay: timedelta = PROFILE_FETCH_WINDOW,
) -> StreamHandle:
    """Match both fighters on each fetched bout page to their first profile fetch within `max_delay`.

    Either fetch may arrive first. A stream-stream join would need a watermark and drop late rows, so both
    sides are stored partitioned by month, and each micro-batch recomputes matches only for its own fighters
    and nearby dates.
    """
    matcher = _AppearanceMatcher(fetches.sparkSession, output_dir, max_delay)
    return StreamHandle(
        start_foreach_batch(
            filter_usable_fetches(fetches), matcher.add, output_dir, trigger_interval
        ),
        matcher.read,
    )


class _AppearanceMatcher:
    def __init__(self, spark: SparkSession, output_dir: str, max_delay: timedelta):
        def get_earliest_match(df: DataFrame) -> DataFrame:
            return df.groupBy(*_APPEARANCE_COLUMNS).agg(F.min("match").alias("match"))

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.distinct()

        self._spark, self._due = spark, max_delay
        month = expr("100 * year(fetched_at) + month(fetched_at)")
        self._visits = MergedTable(
            spark,
            join(output_dir, "visits"),
            _PROFILE_FETCH_COLUMNS,
            ["fetch_id"],
            deduplicate,
            month,
        )
        self._appearances = MergedTable(
            spark,
            join(output_dir, "appearances"),
            _APPEARANCE_COLUMNS,
            _APPEARANCE_KEYS,
            deduplicate,
            month,
        )
        self._matches = MergedTable(
            spark,
            join(output_dir, "matches"),
            _MATCH_COLUMNS,
            _APPEARANCE_KEYS,
            get_earliest_match,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = materialize(
            with_extracted_fields(
                repartition_small_batch(batch_df), PERSON_LINK_LAYOUTS
            )
        )
        corners_expr = "stack(2, 'red', get(person_hrefs, 0), 'blue', get(person_hrefs, 1)) AS (corner, fighter_url)"
        fighter_links_df = pages_df.selectExpr(
            *FETCH_ORDER, "url AS fight_url", corners_expr
        ).filter("fighter_url IS NOT NULL")
        merge_tasks = [
            lambda: self._appearances.merge(fighter_links_df, batch_id),
            lambda: self._visits.merge(
                pages_df.withColumnRenamed("url", "fighter_url"), batch_id
            ),
        ]
        appearances_df, visits_df = run_in_parallel(self._spark, merge_tasks)
        if batch_id > 0:
            incoming_df = visits_df.unionByName(
                appearances_df.select(*_PROFILE_FETCH_COLUMNS)
            )
            appearances_df, visits_df = (
                self._near(table, incoming_df)
                for table in (self._appearances, self._visits)
            )
        matched_df = as_of_join(
            appearances_df,
            visits_df,
            "fighter_url",
            "fetched_at",
            FETCH_ORDER,
            forward=True,
        )
        is_within_window = col("match.fetched_at") - col("fetched_at") <= lit(self._due)
        self._matches.merge(
            matched_df.withColumn("match", when(is_within_window, col("match"))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._matches.read().selectExpr(
            *_APPEARANCE_KEYS,
            "fight_url",
            "fighter_url",
            "match.fetch_id AS profile_fetch_id",
            "bigint(match.fetched_at - fetched_at) AS delay_seconds",
        )

    def _near(self, table: MergedTable, incoming_df: DataFrame) -> DataFrame:
        """Return stored rows that share a fighter with an incoming row and are close enough in time to match it."""
        window_days = self._due.days + 1
        day_offsets_df = incoming_df.selectExpr(
            "*", f"explode(sequence(-{window_days}, {window_days})) AS shift"
        )
        candidate_days_df = day_offsets_df.selectExpr(
            "fighter_url", "date(fetched_at) + shift AS fetched_at"
        )
        join_key = expr("xxhash64(fighter_url, date(fetched_at)) AS fighter_day")
        stored_df = table.unreduced(near=candidate_days_df).select("*", join_key)
        affected_keys_df = candidate_days_df.select(join_key).distinct()
        return materialize(
            lookup_join(stored_df, affected_keys_df, "fighter_day", "left_semi").drop(
                "fighter_day"
            )
        )
