"""Helpers for building test input tables. All data is synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cornerwise.operators.skew import HOT_KEY_ROWS_CONF
from cornerwise.schemas import Columns
from cornerwise.sources.split_records import WHOLE_FILE_BYTES_SETTING

# Force small tables through the large-data code paths: a low hot-key threshold, no partition coalescing
# and no automatic broadcast joins. The unusual session time zone exposes unintended time zone conversions.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_CONF: "25",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Non-nullable columns of each table.
_NON_NULL_COLUMNS = {
    "page_fetches": "fetch_id fetched_at url",
    "bout_scrapes": "scrape_id scraped_at fight_url winner gender is_title_bout finish_round fight_duration_seconds",
    "profile_scrapes": "scrape_id scraped_at fighter_url wins losses",
    "matchups": "row_id scraped_at",
    "holdout_scores": "score_id scored_at model_name fight_url",
}


def block_size_settings(size: int) -> dict[str, str]:
    """Return Spark settings that treat every file as large and read it in splits of `size` bytes."""
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "1",
    }
    return split_settings | {
        "spark.sql.files.minPartitionNum": "1",
        WHOLE_FILE_BYTES_SETTING: "0",
    }


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of 2024."""
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def make_arrow_table(columns: Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_skewed_copy(source_dir: str, target_dir: Path) -> str:
    """Write a skewed copy of the tables in which hot keys and timestamps each cover about a third of the rows.

    Nulls, NaNs and empty strings are injected into nullable columns, and log tables get duplicate rows.
    """
    rng = random.Random(7)
    hot_fighter_url = read_rows(source_dir, "profile_scrapes")[0]["fighter_url"]
    hot_values = {
        "page_fetches": {"fetched_at": at_hour(0)},
        "bout_scrapes": {
            "red_url": hot_fighter_url,
            "fight_url": "bout/crowded",
            "scraped_at": at_hour(0),
        },
        "profile_scrapes": {"fighter_url": hot_fighter_url, "scraped_at": at_hour(0)},
        "matchups": {"weight_class": "Crowded", "red_age": 30},
        "holdout_scores": {"fight_url": "bout/crowded", "red_probability": 0.5},
    }
    for name in (*hot_values, "stage_files", "training_rows"):
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        for row in rows if name in hot_values else []:
            row.update(
                {
                    column: value
                    for column, value in hot_values[name].items()
                    if rng.random() < 1 / 3
                }
            )
            for column, value in row.items():
                if (
                    rng.random() < 0.01
                    and column not in _NON_NULL_COLUMNS[name].split()
                ):
                    row[column] = rng.choice(
                        [None, {str: "", float: float("nan")}.get(type(value))]
                    )
        if name in hot_values and name != "matchups":
            rows += rng.choices(rows, k=50) + rows[:1] * 60
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
