"""Steering a crawler: take in what it fetched, bring the build up to date, and tell it what to fetch next."""

from datetime import date, datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from cornerwise.operators.page_store import PageStore
from cornerwise.operators.pages import (
    MissingIndexPageError,
    lookup_page_status_from_attempts,
    select_fetch_attempts,
)
from cornerwise.operators.retries import BackoffPolicy, due_urls, fetch_queue
from cornerwise.plans.build import MatchupBuild, links_and_rejects
from cornerwise.sources.folders import materialize, scratch_scope
from cornerwise.sources.merged import MergedTable
from cornerwise.sources.tables import write_table
from cornerwise.sources.url_lists import write_url_list

_ATTEMPT_SCHEMA = {
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
    "status": "int",
    "usable": "boolean",
}


class CrawlStore:
    """A `PageStore` in `folder`, together with a table of all attempts that holds no HTML.

    That is all that lookups, builds and their rejects need, so a delivery of the fetch log can be
    archived once it has been taken in.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = MergedTable(
            spark,
            join(folder, "_attempts"),
            _ATTEMPT_SCHEMA,
            ["fetch_id"],
            lambda rows: rows.distinct(),
        )

    def deliver(self, fetches: DataFrame) -> PageStore:
        """Take in new fetches, whose HTML is read twice. Deliveries may come in any order, and twice.

        One that is stopped leaves either all of its pages or none, and is finished by repeating it.
        """
        with scratch_scope():
            attempts = materialize(select_fetch_attempts(fetches))
            store = PageStore.update(fetches, self._folder, attempts)
            self._log.merge(attempts)
        return store

    def store(self) -> PageStore:
        return PageStore.open(self._spark, self._folder)

    def attempts(self) -> DataFrame:
        """Each delivered fetch once. That of a stored page is always among them, even after a stopped delivery."""
        of_pages = self.store().pages.selectExpr(
            "url", "fetched_at", "fetch_id", "200 AS status", "true AS usable"
        )
        return self._log.unreduced().unionByName(of_pages).distinct()

    def lookup(self, links: DataFrame) -> DataFrame:
        """The `page_lookup` of some links over all deliveries."""
        return lookup_page_status_from_attempts(links, self.attempts())

    def follow(
        self,
        folder: str,
        now: datetime,
        as_of: date | None = None,
        backoff: BackoffPolicy = BackoffPolicy(),
    ) -> DataFrame:
        """Update the `MatchupBuild` in a folder, and return the `due_urls` at `now`, in UTC.

        They are also written to the URL list `due_urls`, those with the most links first, and the whole
        `fetch_queue` as a table. Fetching and delivering them in turns leads from an index page to all
        pages of the build, and asks for a good page only once however many links it has. While no index
        page is usable, nothing is built and the queue holds just the index URLs that were tried.
        """
        store, attempts = self.store(), self.attempts()
        build = MatchupBuild(attempts, folder, as_of, update=True, store=store)
        with scratch_scope():
            try:
                links, rejects = build.followed_links, build.rejects
            except MissingIndexPageError:
                links, rejects = links_and_rejects(attempts, store)
            else:
                build.run()
            queue = write_table(
                fetch_queue(rejects, links, attempts, backoff),
                join(folder, "fetch_queue"),
            )
        due = due_urls(queue, now)
        write_url_list(
            due.selectExpr("url", "-links AS urgency"),
            ["urgency", "url"],
            join(folder, "due_urls"),
        )
        return due
