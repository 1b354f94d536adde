"""Hot key detection and skew-resistant joins.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Here one side is usually the output of an aggregate, such as the latest profile per fighter, so hot
keys are salted explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cornerwise.sources.folders import materialize_with_count
from cornerwise.sources.tables import estimate_size_bytes

HOT_KEY_ROWS_CONF = "spark.cornerwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

BROADCAST_ROWS_CONF = "spark.cornerwise.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
# Each bitmap word is stored as two longs, so this many words fit in the size budget of one broadcast row.
BITMAP_WORDS_PER_ROW = 8

# A salt bucket holds at most the average row count of a shuffle partition divided by this value.
SALT_BUCKETS_PER_PARTITION = 4

NARROW_ROWS_PER_TASK = 1_000_000
SKETCH_TASK_BYTES = 1 << 30


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (`lanes`) for each hot key, indexed by the key's 64-bit hash.

    Null is treated like any other key. A hash collision only causes an extra key to be treated as hot.
    """

    lanes_by_hash: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.lanes_by_hash)

    def holds(self, *key: str) -> Column:
        """Return a boolean column that is true where the given columns form a hot key."""
        return expr(_hash_in_sql(key, self.lanes_by_hash))

    def lanes(self, *key: str) -> Column:
        """Return the salt bucket count for the key formed by the given columns, or 1 if it is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.lanes_by_hash.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = " ".join(
            f"WHEN {_hash_in_sql(key, hashes)} THEN {num_buckets}"
            for num_buckets, hashes in hashes_by_bucket_count.items()
        )
        return expr(f"CASE {cases} ELSE 1 END")


def _hash_in_sql(key: Sequence[str], hashes: Iterable[int]) -> str:
    return f"xxhash64({', '.join(key)}) IN ({', '.join(map(str, hashes))})"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count a key must exceed before it can be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum row count at which a narrow table may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def detect_hot_keys(keys: DataFrame) -> HotKeys:
    """Detect hot keys in one pre-aggregated pass over a DataFrame that contains only key columns.

    A key is hot if it exceeds the capacity of one salt bucket, and gets a power-of-two bucket count that
    fits its rows. Capacity is a fixed fraction of the table, so at any size only a few keys per partition are hot.
    """
    spark = keys.sparkSession
    key_counts = keys.groupBy(xxhash64(*keys.columns).alias("key")).count()
    bucket_capacity = key_counts.agg(F.sum("count")).scalar() / (
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    load_factors = key_counts.select(
        "key",
        (
            col("count") / greatest(bucket_capacity, lit(get_hot_key_threshold(spark)))
        ).alias("lanes"),
    )
    return HotKeys(
        {
            key_hash: 4 << int(math.log2(load_factor))
            for key_hash, load_factor in load_factors.filter("lanes > 1").collect()
        }
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Run an inner, left, semi or anti join on `key`, salting the hot keys of `rows` to spread them across tasks.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. A hot key's `lookup`
    rows are replicated to each of its salt buckets; other keys are joined as usual.
    Pass `hot` if the same keys can be detected from a cheaper DataFrame than `rows`.
    """
    hot = detect_hot_keys(rows.select(key)) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    num_buckets = hot.lanes(key)
    salted_rows = rows.withColumn("_lane", pmod(F.hash(*spread_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_lane"], how).drop("_lane")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = ("*",),
) -> DataFrame:
    """Join `rows` to a narrow lookup table, avoiding a shuffle of `rows` if the lookup is small.

    The lookup is materialized, counted, and broadcast if within `get_broadcast_threshold`. Otherwise this
    uses `salted_join`, or a plain join if `spread_by` is None, which indicates that the key is unique in `rows`.
    """
    lookup, size = materialize_with_count(lookup)
    if size <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), key, how)
    if spread_by is None:
        return rows.join(lookup, key, how)
    return salted_join(rows, lookup, key, how, spread_by=spread_by)


def add_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without moving a whole group into one task.

    Rows are salted into 64 buckets by `spread_by`, and a group's aggregates are replicated only to the buckets
    it uses. This needs no upfront count, and both sides of the join come directly from a shuffle, so
    AQE can split any bucket that is still too large. Rows with a null key are dropped.
    """
    salted_rows = rows.withColumn("_lane", expr(f"pmod(hash({spread_by}), 64)"))
    groups = salted_rows.groupBy(key).agg(
        expr("bit_or(shiftleft(1L, _lane)) AS _lane"), *aggregates
    )
    used_buckets = expr("filter(sequence(0, 63), lane -> getbit(_lane, lane) = 1)")
    return salted_rows.join(
        groups.withColumn("_lane", explode(used_buckets)), [key, "_lane"]
    ).drop("_lane")


def add_bitmap_match_flag(
    rows: DataFrame, filter_keys: DataFrame, size: int, name: str
) -> DataFrame:
    """Add a boolean column `name` that is true if the row's key may be in `filter_keys` (one column, `size` rows).

    The keys are hashed into a bitmap, so false positives are possible, as with a Bloom filter. The bitmap's
    size is bounded regardless of the key count, so it is broadcast and `rows` is not shuffled.
    """
    (key,) = filter_keys.columns
    num_words = min(
        size, BITMAP_WORDS_PER_ROW * get_broadcast_threshold(rows.sparkSession)
    )
    word_index = expr(f"pmod(xxhash64({key}), {num_words}) AS _word")
    bit_mask = expr(f"shiftleft(1L, pmod(hash({key}), 64))")
    bitmap = filter_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = rows.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    return joined.withColumn(
        name, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, size: int | None = None
) -> DataFrame:
    """Semi join `rows` to the single-column `filter_keys`, dropping nearly all unmatched rows during the scan.

    A small key set is broadcast. For a large one, only rows flagged by `add_bitmap_match_flag` are shuffled
    for the exact join. Pass `size` if `filter_keys` is already materialized and counted.
    """
    (key,) = filter_keys.columns
    if size is None:
        filter_keys, size = materialize_with_count(filter_keys)
    if size <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(filter_keys), key, "left_semi")
    return (
        add_bitmap_match_flag(rows, filter_keys, size, "_may")
        .filter("_may")
        .drop("_may")
        .join(filter_keys, key, "left_semi")
    )


def in_tasks_for(rows: DataFrame, size: int) -> DataFrame:
    """Coalesce to the partition count needed for `size` narrow rows, or to the default parallelism if higher.

    Otherwise, a job with many small steps is dominated by the overhead of one task and file per shuffle partition.
    """
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(size / NARROW_ROWS_PER_TASK),
        )
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce to partitions of about `SKETCH_TASK_BYTES`, or to the default parallelism if that gives more.

    Spark merges some sketches in a single task per group, which should not receive one from every small
    input split. As the table grows, the number of tasks increases while their size stays bounded.
    """
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        max(
            min_partitions,
            min(math.ceil(estimate_size_bytes(rows) / SKETCH_TASK_BYTES), 2**31 - 1),
        )
    )
