"""A persisted table of the latest page per URL, which jobs query at each step of a link traversal."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cornerwise.functions.markup import with_extracted_fields
from cornerwise.operators.latest import latest
from cornerwise.operators.pages import (
    PAGE_LAYOUTS,
    select_fetch_attempts,
    get_latest_pages,
    filter_pages_by_url,
)
from cornerwise.operators.skew import get_shuffle_partitions
from cornerwise.schemas import FETCH_ORDER
from cornerwise.session import configured
from cornerwise.sources.folders import (
    Folder,
    materialize,
    resolve_read_path,
    create_scratch_dir,
    scratch_scope,
)
from cornerwise.sources.tables import read_bucketed, read_bucket_count, write_bucketed

PAGE_SCHEMA = {
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
    "html": "string",
    "kind": "string",
}
_TABLE_LAYOUT = {"partition": "kind", "key": "url"}
# Force a bucketed scan so that one task rewrites all of a bucket's files and the file count does not grow per batch.
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


class PageStore(NamedTuple):
    """A Parquet table of `pages`, partitioned by kind and bucketed by URL.

    Building it scans the fetch log twice. After that, each traversal step reads only the partition for its kind,
    joins shuffle the URL list rather than the HTML, and a single-URL lookup reads one bucket.
    """

    pages: DataFrame

    @classmethod
    def of(
        cls,
        fetches: DataFrame,
        path: str | None = None,
        chosen: DataFrame | None = None,
    ) -> "PageStore":
        """Write a fetch log's latest pages to `path`, replacing any existing store, or to a scratch table by default."""
        spark = fetches.sparkSession
        folder = Folder(spark, path or create_scratch_dir(spark))
        with scratch_scope():
            # The pages are already shuffled by URL, so the shuffle partitions line up with the buckets.
            pages = get_latest_pages(fetches, chosen=chosen)
            published_path = folder.publish(
                partial(
                    write_bucketed,
                    pages,
                    **_TABLE_LAYOUT,
                    buckets=get_shuffle_partitions(spark),
                )
            )
        return cls(read_bucketed(spark, published_path, PAGE_SCHEMA, **_TABLE_LAYOUT))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PageStore":
        """Open the existing store at `path`."""
        return cls(
            read_bucketed(
                spark, resolve_read_path(spark, path), PAGE_SCHEMA, **_TABLE_LAYOUT
            )
        )

    @classmethod
    def update(
        cls, fetches: DataFrame, path: str, attempts: DataFrame | None = None
    ) -> "PageStore":
        """Upsert a batch of fetches into the store at `path`, creating it if needed, without rereading earlier batches.

        Updates are idempotent and order-independent: the result matches a store built from all batches at once.
        Only new or updated pages are shuffled; the rest are copied bucket by bucket into the next version.
        A batch with no such pages writes nothing, and an interrupted update leaves the store unchanged.
        Pass `attempts` if the batch's `select_fetch_attempts` output is already materialized.
        """
        spark = fetches.sparkSession
        folder = Folder(fetches.sparkSession, path)
        usable_attempts = (
            select_fetch_attempts(fetches) if attempts is None else attempts
        ).filter("usable")
        candidates = latest(
            usable_attempts.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
        )
        if (current_path := folder.current()) is None:
            return cls.of(fetches, path, candidates)
        store = cls.open(spark, current_path)
        num_buckets = read_bucket_count(spark, current_path)
        with scratch_scope(), configured(
            spark,
            _FORCE_BUCKETED_SCAN_CONF
            | {"spark.sql.shuffle.partitions": str(num_buckets)},
        ):
            upserts = materialize(store._newer(candidates))
            if upserts.isEmpty():
                return store
            pages = store.pages.join(upserts, "url", "left_anti").unionByName(
                get_latest_pages(fetches, chosen=upserts)
            )
            published_path = folder.publish(
                partial(write_bucketed, pages, **_TABLE_LAYOUT, buckets=num_buckets)
            )
        return cls.open(spark, published_path)

    def _newer(self, candidates: DataFrame) -> DataFrame:
        """Return `url, fetch_id` for candidates whose URL is not in the store or that are newer than the stored fetch."""
        joined = candidates.join(
            self.pages.select("url", struct(*FETCH_ORDER).alias("held")), "url", "left"
        )
        return joined.filter(
            col("held").isNull() | (struct(*FETCH_ORDER) > col("held"))
        ).select("url", "fetch_id")

    def listed(self, *kinds: str, only: DataFrame | None = None) -> DataFrame:
        """Return `url, fetch_id` for pages of the given kinds, optionally limited to the URLs in `only`. Reads no HTML."""
        return self._among(kinds, only).select("url", "fetch_id")

    def parsed(self, *kinds: str, only: DataFrame | None = None) -> DataFrame:
        """Extract raw fields from the pages that `listed` selects. Each is parsed once, even if `only` has duplicates."""
        return with_extracted_fields(
            self._among(kinds, only), {kind: PAGE_LAYOUTS[kind] for kind in kinds}
        )

    def _among(self, kinds: tuple[str, ...], only: DataFrame | None) -> DataFrame:
        return filter_pages_by_url(self.pages.filter(col("kind").isin(*kinds)), only)
