"""Batch and streaming I/O for Parquet tables."""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from cornerwise import schemas
from cornerwise.session import configured
from cornerwise.sources.folders import Folder, resolve_read_path

# Tables with a fixed schema. Feature tables may have extra or missing columns.
FIXED_SCHEMAS = {
    "page_fetches": schemas.PAGE_FETCHES_SCHEMA,
    "stage_files": schemas.STAGE_FILES,
    "bout_scrapes": schemas.BOUT_SCRAPES,
    "profile_scrapes": schemas.PROFILE_SCRAPES,
    "holdout_scores": schemas.HOLDOUT_SCORES,
}
STREAM_SCHEMAS = FIXED_SCHEMAS | {"matchups": schemas.MATCHUPS}

# Process a backlog in micro-batches of this many files, so that a failure replays only one batch.
FILES_PER_BATCH = 10_000

_BUCKET_MARKER_PREFIX = "_buckets-"
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}
_CATALOG_LOCK = Lock()


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    reader = (
        spark.read.schema(schemas.to_ddl(FIXED_SCHEMAS[name]))
        if name in FIXED_SCHEMAS
        else spark.read
    )
    return reader.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, using its declared schema."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schemas.to_ddl(STREAM_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame that reads the written files."""
    spark = frame.sparkSession
    published_path = Folder(spark, path).publish(frame.write.parquet)
    return spark.read.schema(frame.schema).parquet(published_path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by `write_table` or any other tool."""
    return spark.read.parquet(resolve_read_path(spark, path))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Spark supports bucketing only via its catalog."""
    name = f"cornerwise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    frame: DataFrame, path: str, partition: str, key: str, buckets: int
) -> None:
    """Write Parquet to an empty directory, partitioned by `partition` and bucketed by `key`."""
    folder = Folder(frame.sparkSession, path)
    with _temp_table_name(folder.spark) as name:
        frame.write.bucketBy(buckets, key).saveAsTable(
            name, "parquet", partitionBy=partition, path=folder.absolute()
        )
    folder.touch(f"{_BUCKET_MARKER_PREFIX}{buckets}")


def read_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count of a table written by `write_bucketed`."""
    markers = Folder(spark, path).names(f"{_BUCKET_MARKER_PREFIX}*")
    if not markers:
        raise FileNotFoundError(f"{path} holds no bucketed table")
    return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))


def read_bucketed(
    spark: SparkSession, path: str, columns: schemas.Columns, partition: str, key: str
) -> DataFrame:
    """Read a `write_bucketed` table, with partition and bucket pruning and shuffle-free joins on `key`."""
    folder = Folder(spark, path)
    layout = f"PARTITIONED BY ({partition}) CLUSTERED BY ({key}) INTO {read_bucket_count(spark, path)} BUCKETS"
    location = folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
    with _CATALOG_LOCK, configured(
        spark, _PARTITION_DISCOVERY_SETTINGS
    ), _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schemas.to_ddl(columns)}) USING parquet {layout} LOCATION '{location}'"
        )
        return spark.table(name)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: schemas.Columns
) -> DataFrame:
    """Build a single-partition DataFrame in the JVM from a few rows of plain values, such as model weights."""
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    schema = f"array<struct<{schemas.to_ddl(columns)}>>"
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(rows_json), schema))
    )
