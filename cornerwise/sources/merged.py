"""Keyed merge-on-read tables, stored as plain partitioned Parquet with one batch appended per merge."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, lit, pmod

from cornerwise.operators.latest import latest
from cornerwise.schemas import Columns, to_ddl
from cornerwise.sources.folders import AtomicExport, Folder

NUM_BUCKETS = 16


class MergedTable:
    """A merge-on-read Parquet table partitioned by `writer`, `batch` and `bucket`.

    `reduce_fn` must reduce rows with the table's schema to one row per key, regardless of their order and
    grouping. A merge writes its reduced input as the next batch, so its cost depends only on the input size.
    Reads reduce across batches. A batch is visible only once Spark commits it, so an interrupted merge has no
    effect. `bucket` defaults to a hash of the keys, and lookups prune the buckets that contain no requested key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        bucket: Column | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._columns = columns
        self._keys = list(keys)
        self._reduce = reduce_fn
        self._bucket = (
            pmod(F.hash(*keys), lit(NUM_BUCKETS)) if bucket is None else bucket
        )

    def merge(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge a batch into the table and return its rows as stored.

        A streaming query passes its `batch_id`, so that a replay overwrites the first attempt. It must
        therefore be the only writer: it cannot merge into a table populated by another writer, including
        itself before a checkpoint was lost, and no other writer can merge into its table.
        """
        query_id = (
            self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or "stream"
        )
        writer = f"writer={'job' if batch_id is None else query_id}"
        if self._writers() not in ([], [writer]):
            raise ValueError(
                f"{self._folder.path} belongs to another writer, whose rows this merge could replace"
            )
        next_id = self._next_batch()
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id - 1:
            raise ValueError(
                f"{self._folder.path} already holds batch {next_id - 1}, so it cannot take {batch_id}"
            )
        batch_path = self._write(
            self._delivered(df, batch_id), self._folder.child(writer), batch_id
        )
        return self._parquet(batch_path).selectExpr(*self._columns)

    def read(
        self, only: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the keys in `only` and to batches earlier than `before`."""
        before = self._next_batch() if before is None else before
        keys_df = None if only is None else only.select(*self._keys).dropna()
        df = self.unreduced(keys_df, before)
        if keys_df is not None:
            df = df.join(keys_df.distinct(), self._keys, "left_semi")
        return (self._reduce(df) if before > 1 else df).selectExpr(*self._columns)

    def unreduced(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the stored rows, including superseded ones, optionally pruned to the buckets of `near`."""
        df = self._stored().filter(
            col("batch") < (self._next_batch() if before is None else before)
        )
        if near is not None:
            df = df.filter(
                array_contains(
                    near.agg(collect_set(self._bucket)).scalar(), col("bucket")
                )
            )
        return df.selectExpr(*self._columns)

    def is_new(self) -> bool:
        """Return True if no merge has been committed yet."""
        return self._next_batch() == 0

    def copy_to(self, path: str) -> None:
        """Write a compacted copy of the table to a new directory, where its writer can resume.

        The last batch is kept separate because a streaming query may replay it.
        """
        last_id = self._next_batch() - 1
        for writer in self._writers():
            target = Folder(self._spark, path).child(writer)
            self._write(
                self._reduce(self.unreduced(before=last_id)), target, last_id - 1
            )
            self._write(
                self._stored()
                .filter(col("batch") == last_id)
                .selectExpr(*self._columns),
                target,
                last_id,
            )

    def _delivered(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Prepare an incoming batch for storage by reducing it to one row per key."""
        return self._reduce(df.selectExpr(*self._columns))

    def _writers(self) -> list[str]:
        return self._folder.names("writer=*")

    def _next_batch(self) -> int:
        max_id = max(
            (
                int(name.removeprefix("batch="))
                for name in self._folder.names("writer=*/batch=*")
            ),
            default=0,
        )
        return max_id + any(
            self._folder.child(f"{writer}/batch={max_id}").is_complete()
            for writer in self._writers()
        )

    def _write(self, df: DataFrame, folder: Folder, batch_id: int) -> str:
        df_writer = (
            df.withColumn("bucket", self._bucket)
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
        )
        return AtomicExport(self._spark, folder.path, f"batch={batch_id}").publish(
            df_writer.parquet
        )

    def _stored(self) -> DataFrame:
        return self._parquet(
            *(self._folder.child(writer).path for writer in self._writers())
        )

    def _parquet(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(
            to_ddl(self._columns | {"batch": "bigint", "bucket": "int"})
        ).parquet(*paths)


class UpsertTable(MergedTable):
    """A `MergedTable` with upsert semantics: each batch must have one row per key, and the latest batch wins."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, keys: Sequence[str]
    ):
        versioned_columns = columns | {"revision": "bigint"}
        super().__init__(
            spark,
            path,
            versioned_columns,
            keys,
            lambda df: latest(df, keys, ["revision"]),
        )

    def read(
        self, only: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        return super().read(only, before).drop("revision")

    def _delivered(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("revision", lit(batch_id).cast("bigint")).selectExpr(
            *self._columns
        )
