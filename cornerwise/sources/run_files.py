"""Load the output files of previous build runs as a table of file contents.

Large files are split into chunks, one per row. Each chunk is a small file in the same format, and `first_pos`
is the index of its first line or record in the original. The column is optional if every file is a single row.
"""

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode

from cornerwise.operators.skew import lookup_join
from cornerwise.sources.csv_tables import CSV_RECORD_SYNTAX
from cornerwise.sources.folders import Folder
from cornerwise.sources.json_records import split_arrays
from cornerwise.sources.split_records import (
    RecordSyntax,
    split_records,
    get_whole_file_bytes,
)
from cornerwise.sources.tables import read_input_table

# Output file names for each stage of a run.
EVENT_URLS_FILE = "event_urls.txt"
BOUT_URLS_FILE = "fight_urls.txt"
FIGHTER_URLS_FILE = "fighter_urls.txt"
PROFILE_FILE = "fighters_stats.json"
BOUT_FILE = "fight_data.json"
MATCHUP_FILE = "matchups.csv"

# Every chunk of a large CSV file repeats the header, so each should hold many records.
CSV_RECORDS_PER_ROW = 500

# A numeric directory name is used as the run ID. Any other name is hashed to a negative ID.
_RUN_ID_SQL = """
    IF(folder RLIKE '^(0|[1-9][0-9]{0,17})$', bigint(folder), -1 - shiftrightunsigned(xxhash64(folder), 1)) AS run_id"""


def load_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `stage_files` table from `data_dir`, falling back to its run directories if there is none."""
    if Folder(spark, data_dir).child("stage_files.parquet").exists():
        return read_input_table(spark, data_dir, "stage_files")
    return read_run_folders(spark, data_dir)


def _split_text_files(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    return split_records(spark, path, RecordSyntax(), larger_than=larger_than)


def _split_csv_files(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    records = split_records(spark, path, CSV_RECORD_SYNTAX, larger_than=larger_than)
    chunk_start = expr(
        f"greatest(pos - 1, 0) DIV {CSV_RECORDS_PER_ROW} * {CSV_RECORDS_PER_ROW} AS first"
    )
    body = expr(
        "array_join(sort_array(collect_list(IF(pos > 0, struct(pos, record), NULL))).record, '') AS body"
    )
    headers = records.filter("pos = 0").selectExpr("file", "record AS header")
    chunks = lookup_join(
        records.groupBy("file", chunk_start).agg(body),
        headers,
        "file",
        spread_by=["first"],
    )
    return chunks.selectExpr("file", "first", "concat(header, body)")


# Maps each file extension to the function that splits large files into (URI, start position, content) rows.
_SPLITTERS = {"txt": _split_text_files, "json": split_arrays, "csv": _split_csv_files}


def _scan_runs(spark: SparkSession, folders: str) -> DataFrame:
    return spark.read.format("binaryFile").load(
        posixpath.join(folders, f"*.{{{','.join(_SPLITTERS)}}}")
    )


def _add_path_columns(files: DataFrame) -> DataFrame:
    """Add `folder, file_name, run_id`, derived from the URI in the `file` column."""
    path = "url_decode(replace(file, '+', '%2B'))"
    folder = f"element_at(split({path}, '/'), -2) AS folder"
    name = f"substring_index({path}, '/', -1) AS file_name"
    return files.selectExpr("*", folder, name, _RUN_ID_SQL)


def _list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input files as a DataFrame, without transferring the listing from the JVM to Python."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return _add_path_columns(DataFrame(jdf, spark).toDF("file"))


def list_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return `run_id, folder` for each run that `read_run_folders` would read."""
    return (
        _list_scanned_files(_scan_runs(spark, posixpath.join(root, "*")))
        .select("run_id", "folder")
        .distinct()
    )


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every run directory under `root` with `read_run_folder`."""
    return read_run_folder(spark, posixpath.join(root, "*"))


def read_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the UTF-8 text, JSON and CSV files in a run directory as `run_id, file_name, saved_at, content`.

    Files larger than `get_whole_file_bytes` are read in parallel and split into multiple rows. A large JSON
    file that is not a valid array of objects yields a single row with null content.
    """
    scan_df = _scan_runs(spark, folder)
    max_bytes = get_whole_file_bytes(spark)
    saved_at = "convert_timezone('UTC', modificationTime) AS saved_at"
    files = _add_path_columns(
        scan_df.selectExpr("*", "_metadata.file_path AS file", saved_at)
    )
    metadata_cols = ["run_id", "file_name", "saved_at"]
    small_files = files.filter(col("length") <= max_bytes)
    large_files = files.filter(col("length") > max_bytes)
    # Scans skip zero-byte files, but an empty list differs from a missing one, so recover them from the listing.
    listed_files = _list_scanned_files(scan_df).selectExpr(
        "run_id", "file_name", "'' AS content"
    )
    dfs = [
        small_files.selectExpr(*metadata_cols, "string(content) AS content"),
        listed_files.join(files, ["run_id", "file_name"], "left_anti"),
    ]
    for (extension,) in (
        large_files.selectExpr("substring_index(file_name, '.', -1)")
        .distinct()
        .collect()
    ):
        chunks = _SPLITTERS[extension](
            spark, posixpath.join(folder, f"*.{extension}"), max_bytes
        )
        chunks = chunks.toDF("file", "first_pos", "content")
        metadata_df = large_files.select("file", *metadata_cols)
        dfs.append(
            lookup_join(chunks, metadata_df, "file", spread_by=["first_pos"]).drop(
                "file"
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_pos(files: DataFrame) -> Column:
    """Return the index of each row's first line or record within its file."""
    return coalesce("first_pos", lit(0)) if "first_pos" in files.columns else lit(0)


def explode_with_position(
    files: DataFrame, array_col: Column, name: str, *keep_cols: str
) -> DataFrame:
    """Explode `array_col` into rows of `keep_cols`, `pos` (the index within the file) and the element as `name`."""
    exploded = files.select(
        *keep_cols,
        first_pos(files).alias("first"),
        posexplode(array_col).alias("pos", name),
    )
    return exploded.selectExpr(*keep_cols, "first + pos AS pos", name)


def explode_and_repartition(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `records` into `run_id, pos, record` rows and repartition them evenly.

    Each input row is exploded by a single task. Repartitioning keeps that task from also casting all its records.
    """
    return explode_with_position(
        files, col("records"), "record", "run_id", *keep_cols
    ).repartition("run_id", "pos")
