"""Read and write URL lists: text files with one URL per line, where line position is significant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, translate

from cornerwise.functions.text import lines, strip
from cornerwise.operators.timelines import add_global_row_index
from cornerwise.sources.folders import (
    AtomicExport,
    resolve_read_path,
    write_single_file,
)
from cornerwise.sources.run_files import explode_with_position


def saved_url_lines(files: DataFrame, *file_names: str) -> DataFrame:
    """Return `run_id, file_name, pos, url` for each line of the named files, or of all `.txt` files by default.

    Lines are stripped. Blank and duplicate lines are kept, since dropping one would shift later positions.
    """
    file_name = col("file_name")
    url_files_df = files.filter(
        file_name.isin(*file_names) if file_names else file_name.endswith(".txt")
    )
    lines_df = explode_with_position(
        url_files_df, lines(col("content")), "url", "run_id", "file_name"
    )
    return lines_df.withColumn("url", strip(col("url")))


def _ordered_lines(links: DataFrame, order: Sequence[str], column: str) -> DataFrame:
    return links.orderBy(*order).select(
        strip(translate(coalesce(column, lit("")), "\r\n", "")).alias("url")
    )


def write_url_list(
    links: DataFrame, order: Sequence[str], path: str, column: str = "url"
) -> None:
    """Write a column as text files, sorted by `order` both across file names and within each file.

    Each row produces exactly one line: line breaks are removed, and null becomes a blank line.
    """
    AtomicExport(links.sparkSession, path).publish(
        _ordered_lines(links, order, column).write.text
    )


def write_url_file(
    links: DataFrame, order: Sequence[str], path: str, column: str = "url"
) -> None:
    """Write the same lines as `write_url_list` to a single new file."""
    write_single_file(
        links.sparkSession,
        path,
        _ordered_lines(links, order, column).write.mode("append").text,
    )


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Return `pos, url` for each line of a URL list, which may span any number of files of any size."""
    # IDs increase within each file block, and blocks are sorted by file name and offset. Sort by name
    # length first so that part 100000 follows part 99999.
    order = ["name_length", "file", "block", "line"]
    lines_df = spark.read.text(resolve_read_path(spark, path)).selectExpr(
        "value",
        "length(_metadata.file_name) AS name_length",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
    )
    return add_global_row_index(lines_df, order).select(
        "pos", strip(col("value")).alias("url")
    )
