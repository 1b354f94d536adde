"""Streaming jobs over the fetch log: the page store, bout records and crawl health metrics."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from cornerwise.functions.markup import with_extracted_fields
from cornerwise.operators import records
from cornerwise.operators.latest import latest
from cornerwise.operators.pages import (
    BOUT_LAYOUTS,
    is_usable_fetch,
    page_kind,
    filter_usable_fetches,
)
from cornerwise.schemas import BOUT_SCHEMA, BOUT_URLS_SCHEMA, FETCH_ORDER, Columns
from cornerwise.session import run_in_parallel
from cornerwise.sources.folders import materialize
from cornerwise.sources.merged import MergedTable
from cornerwise.streaming.runner import (
    StreamHandle,
    start_foreach_batch,
    maintain_aggregate,
    deduplicate_stream,
    repartition_small_batch,
)

_FETCH_COLUMNS: Columns = {"fetch_id": "bigint", "fetched_at": "timestamp_ntz"}

TOO_MANY_REQUESTS = 429


def _open_fetch_log(spark: SparkSession, path: str, columns: Columns) -> MergedTable:
    """Open a table of fetches that deduplicates redelivered rows."""
    return MergedTable(
        spark, path, _FETCH_COLUMNS | columns, ["fetch_id"], lambda df: df.distinct()
    )


def open_rejected_fetches(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of unusable fetches that `start_page_store` writes under `output_dir`."""
    return _open_fetch_log(
        spark, join(output_dir, "rejects"), {"url": "string", "status": "int"}
    )


def open_quarantined_fetches(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of malformed fetches that `start_bout_records` writes under `output_dir`."""
    return _open_fetch_log(
        spark,
        join(output_dir, "quarantine"),
        {"fight_url": "string", "fault": "string"},
    )


def start_page_store(
    fetches: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamHandle:
    """Upsert each URL's latest usable fetch into `pages`, and log unusable fetches in `rejects`."""
    spark = fetches.sparkSession
    pages_table = MergedTable(
        spark,
        join(output_dir, "pages"),
        {
            "url": "string",
            **_FETCH_COLUMNS,
            "first_fetched_at": "timestamp_ntz",
            "html_length": "int",
            "html": "string",
        },
        ["url"],
        lambda df: latest(
            df, ["url"], FETCH_ORDER, first_fetched_at=F.min("first_fetched_at")
        ),
    )
    rejects_table = open_rejected_fetches(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        usable_df = filter_usable_fetches(batch_df).selectExpr(
            "*", "fetched_at AS first_fetched_at", "length(html) AS html_length"
        )
        merge_tasks = [
            lambda: pages_table.merge(usable_df, batch_id),
            lambda: rejects_table.merge(batch_df.filter(~is_usable_fetch()), batch_id),
        ]
        run_in_parallel(spark, merge_tasks)

    return StreamHandle(
        start_foreach_batch(fetches, process_batch, output_dir, trigger_interval),
        pages_table.read,
    )


def start_bout_records(
    fetches: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamHandle:
    """Upsert each bout's latest valid record into `bouts`, and log malformed pages in `quarantine`."""
    spark = fetches.sparkSession
    bouts_table = MergedTable(
        spark,
        join(output_dir, "bouts"),
        _FETCH_COLUMNS | BOUT_URLS_SCHEMA | BOUT_SCHEMA,
        ["fight_url"],
        lambda df: latest(df, ["fight_url"], FETCH_ORDER),
    )
    quarantine_table = open_quarantined_fetches(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        extracted_df = with_extracted_fields(
            repartition_small_batch(batch_df), BOUT_LAYOUTS
        )
        parsed_df = materialize(
            records.parse_bout_records(
                records.extract_bout_fields(extracted_df, *_FETCH_COLUMNS),
                *_FETCH_COLUMNS,
            )
        )
        valid_df = records.filter_valid_records(parsed_df)
        invalid_df = parsed_df.filter("fault IS NOT NULL")
        run_in_parallel(
            spark,
            [
                lambda: bouts_table.merge(valid_df, batch_id),
                lambda: quarantine_table.merge(invalid_df, batch_id),
            ],
        )

    return StreamHandle(
        start_foreach_batch(
            filter_usable_fetches(fetches, "bout"),
            process_batch,
            output_dir,
            trigger_interval,
        ),
        bouts_table.read,
    )


def start_fetch_health(
    fetches: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamHandle:
    """Count fetches by day and page kind: total, usable, throttled, unanswered and other failures."""
    outcomes_df = fetches.select(
        "fetch_id",
        "status",
        to_date("fetched_at").alias("day"),
        page_kind().alias("kind"),
        is_usable_fetch().alias("is_usable"),
    )
    counts_df = (
        deduplicate_stream(outcomes_df, "fetch_id")
        .groupBy("day", "kind")
        .agg(
            expr("count(*) AS fetches"),
            expr("count_if(is_usable) AS usable"),
            expr(f"count_if(status = {TOO_MANY_REQUESTS}) AS throttled"),
            expr("count_if(status IS NULL) AS unanswered"),
            expr(
                f"count_if(NOT is_usable AND status <> {TOO_MANY_REQUESTS}) AS other_failures"
            ),
        )
    )
    return maintain_aggregate(counts_df, ["day", "kind"], output_dir, trigger_interval)
