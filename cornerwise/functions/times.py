"""Timestamp helpers. Tables store timezone-naive UTC values, which must not be converted via the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_before(column: str, cutoff: datetime) -> Column:
    """Check whether a timestamp column is strictly before `cutoff`. Avoids `lit`, which would assume local time."""
    return expr(f"{column} < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
