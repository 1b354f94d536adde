"""Helpers for starting streaming queries that maintain stored tables.

Scrapes can arrive weeks late and must still be counted, so no query uses a watermark. Each query stores
its checkpoint next to its tables and passes the batch ID to every merge. This makes merges idempotent:
a batch replayed after a restart overwrites its first attempt, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Iterator
from posixpath import join
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cornerwise.sources.folders import scratch_scope
from cornerwise.sources.merged import UpsertTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamHandle(NamedTuple):
    """A running streaming query and a `read` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every `trigger_interval` or, if that is unset, processes the available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", join(output_dir, "checkpoint"))
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_with_cleanup),
        output_dir,
        trigger_interval,
    )


def repartition_small_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a small batch across all task slots before expensive work. Large batches are not shuffled."""
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(parallelism)
        if 2 * batch_df.rdd.getNumPartitions() <= parallelism
        else batch_df
    )


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by `id_col`, no matter how far apart the duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow batch is
    deduplicated locally before the shuffle.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col], return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        [id_col]
    )


def maintain_aggregate(
    aggregate_df: DataFrame,
    keys: list[str],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamHandle:
    """Upsert a streaming aggregate into `output_dir/table`, writing only the groups that change.

    State never expires and would outgrow the heap, so it is kept on disk in RocksDB unless the session
    already configures a state store provider.
    """
    spark = aggregate_df.sparkSession
    table = UpsertTable(
        spark, join(output_dir, "table"), dict(aggregate_df.dtypes), keys
    )
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        query = start(
            aggregate_df.writeStream.outputMode("update").foreachBatch(table.merge),
            output_dir,
            trigger_interval,
        )
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE_SETTING)
    return StreamHandle(query, table.read)
