"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "key",
    "row",
    "dropped",
    "count",
    "start",
    "words",
    "class_id",
    "spans",
    "shard",
    "part",
    "place",
    "a.`b",
]

# Null, empty and blank texts, unusual characters, a duplicate row, one ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t \r\n"),
    (9004, "\0 Ж\U0001f94a İß   漢字かな"),
    (9005, "twice the very same row"),
    (9005, "twice the very same row"),
    (9006, "one id"),
    (9006, "but two different texts under it"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def random_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no word n-grams in practice."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklnpqrstvwxz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )
