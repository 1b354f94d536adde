"""Schedule crawler fetches and retries for pages that are missing from a build or keep failing."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    struct,
    timestamp_add,
)

from cornerwise.functions.times import is_before
from cornerwise.operators.pages import page_kind
from cornerwise.operators.skew import salted_join
from cornerwise.schemas import FETCH_ORDER

# HTTP status codes indicating that a page does not exist.
GONE_STATUSES = (404, 410)


@dataclass(frozen=True)
class BackoffPolicy:
    """Exponential backoff in whole seconds: starts at `first`, doubles per failed attempt and is capped at `longest`.

    A page is considered gone after at least `gone_after` attempts if its last status is in `GONE_STATUSES`.
    """

    first: timedelta = timedelta(hours=1)
    longest: timedelta = timedelta(days=30)
    gone_after: int = 3

    def __post_init__(self):
        if not timedelta(0) < self.first <= self.longest:
            raise ValueError(
                "the first wait must be positive and no longer than the longest"
            )

    def verdict(self, attempts_col: str) -> dict[str, Column]:
        """Derive `due_at` and `is_gone` from the attempt count in `attempts_col`, `last_fetched_at` and `last_status`."""
        uncapped_delay = self.first.total_seconds() * F.pow(
            lit(2), col(attempts_col) - 1
        )
        delay_seconds = least(uncapped_delay, lit(self.longest.total_seconds())).cast(
            "bigint"
        )
        is_gone = col("last_status").isin(*GONE_STATUSES) & (
            col(attempts_col) >= self.gone_after
        )
        return {
            "due_at": timestamp_add("SECOND", delay_seconds, "last_fetched_at"),
            "is_gone": is_gone.eqNullSafe(True),
        }


def build_retry_schedule(
    attempts: DataFrame, backoff: BackoffPolicy = BackoffPolicy()
) -> DataFrame:
    """Return each URL whose last fetch failed, with its consecutive `failures` and next retry time.

    `attempts` is the materialized output of `select_fetch_attempts`; duplicate rows count once. `has_page` indicates
    whether an older page is available as a fallback. A URL's fetches are never sorted or collected in a single task.
    """
    fetch_order = struct(*FETCH_ORDER)
    last_successes = (
        attempts.filter("usable").groupBy("url").agg(F.max(fetch_order).alias("page"))
    )
    failures = salted_join(
        attempts.filter("NOT usable").distinct(), last_successes, "url"
    )
    consecutive_failures = failures.filter(
        col("page").isNull() | (fetch_order > col("page"))
    ).groupBy("url", page_kind().alias("kind"))
    return consecutive_failures.agg(
        expr("bool_or(page IS NOT NULL) AS has_page"),
        expr("count(*) AS failures"),
        expr("min(fetched_at) AS failing_since"),
        expr("max(fetched_at) AS last_fetched_at"),
        max_by("status", fetch_order).alias("last_status"),
    ).withColumns(backoff.verdict("failures"))


def fetch_queue(
    rejects: DataFrame,
    links: DataFrame,
    attempts: DataFrame,
    backoff: BackoffPolicy = BackoffPolicy(),
) -> DataFrame:
    """Return a build's `rejects` with the number of `links` pointing to each page and its next fetch time.

    `due_at` is null for a page that was never attempted. Every attempt counts towards the backoff, including those
    that returned a malformed page, so a page that stays broken is retried less and less often.
    """
    link_counts = links.groupBy("stage", "url").agg(count("*").alias("links"))
    last_attempts = attempts.groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    queue = (
        rejects.join(link_counts, ["stage", "url"], "left")
        .join(last_attempts, "url", "left")
        .fillna(0, ["links"])
    )
    return queue.select(*rejects.columns, "last_fetched_at", "links").withColumns(
        backoff.verdict("attempts")
    )


def due_urls(queue: DataFrame, now: datetime) -> DataFrame:
    """Return one `url, links` row per `fetch_queue` page that is not gone and is due before `now` (UTC)."""
    is_due = ~col("is_gone") & (col("due_at").isNull() | is_before("due_at", now))
    return queue.filter(is_due).groupBy("url").agg(F.sum("links").alias("links"))
