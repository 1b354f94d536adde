"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files also accept an
`output` directory, which defaults to a new directory under `spark.checkpoint.dir`. The `*_sql`
modules define equivalent DuckDB SQL, which the tests use as a reference.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cornerwise.functions.times import is_before
from cornerwise.sources.folders import make_unique_path

# Reference date for computing ages, and the cutoff timestamp between historical and new scrapes.
AGES_AS_OF = date(2025, 2, 28)
CUTOFF = datetime(2024, 7, 1)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new directory path accessible to all executors."""
    return output or make_unique_path(spark, "output")


def split_at_cutoff(
    scrapes_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those scraped before the cutoff and the rest."""
    is_before_cutoff = is_before("scraped_at", cutoff)
    return scrapes_df.filter(is_before_cutoff), scrapes_df.filter(~is_before_cutoff)
