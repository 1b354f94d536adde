"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are terminated with the end id, ordered by a keyed hash, concatenated and split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot, and each range
of slots is one file of raw little-endian ids. A trainer reads the files sequentially and can
resume from any slot with a single seek.

    folder/v000001/shard-000000.bin ...   the sequences, ordered by slot
    folder/v000001/placements/            Parquet: the location of each document segment
    folder/v000001/layout/                JSON: the fields of `ShardLayout`
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, astuple, dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cornerwise.llm.corpus import select_texts
from cornerwise.llm.feistel import permute_index
from cornerwise.llm.task_files import (
    FileSystemResolver,
    reach_by_scheme,
    require_reachable,
)
from cornerwise.llm.vocabulary import Vocabulary, tokenize
from cornerwise.operators.skew import lookup_join, get_shuffle_partitions
from cornerwise.session import configured
from cornerwise.sources.folders import (
    Folder,
    materialize,
    materialize_with_count,
    resolve_read_path,
    scratch_scope,
)
from cornerwise.sources.tables import create_small_table

# Delete a query's shuffle files as soon as it ends, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RANGES_PER_PARTITION = 8
_READ_BYTES = 4 << 20
# Duplicate rows are expanded in blocks of about this many tokens.
_BLOCK_TOKENS = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot. The last sequence of the corpus is padded with `end_id`."""

    tokens: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_tokens * self.id_bytes

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, index_in_shard = divmod(slot, self.shard_sequences)
        return f"shard-{shard:06d}.bin", index_in_shard * self.stride


@dataclass(frozen=True)
class TokenShards:
    """A complete set of shards."""

    spark: SparkSession
    path: str
    layout: ShardLayout
    reach: FileSystemResolver

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        reach: FileSystemResolver = reach_by_scheme,
    ) -> "TokenShards":
        path = resolve_read_path(spark, folder)
        return cls(
            spark,
            path,
            ShardLayout(
                **spark.read.json(posixpath.join(path, "layout")).first().asDict()
            ),
            reach,
        )

    def placements(self) -> DataFrame:
        """Return `doc_id, start, length, sequence_id, slot, offset` for each document segment in a sequence."""
        return self.spark.read.parquet(posixpath.join(self.path, "placements"))

    def read(self, from_slot: int = 0) -> DataFrame:
        """Return `slot, ids` for every sequence starting at `from_slot`, without reading earlier slots."""
        layout = self.layout
        resolver = self.reach
        uri = Folder(self.spark, self.path).uri()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = resolver(uri)
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                slot = max(from_slot, shard * layout.shard_sequences)
                file_name, offset = layout.locate(slot)
                with fs.open_input_file(f"{folder}/{file_name}") as source:
                    source.seek(min(offset, source.size()))
                    while data := source.read(
                        math.ceil(_READ_BYTES / layout.stride) * layout.stride
                    ):
                        ids = [
                            data[start : start + layout.stride]
                            for start in range(0, len(data), layout.stride)
                        ]
                        yield pa.record_batch(
                            {"slot": range(slot, slot + len(ids)), "ids": ids}
                        )
                        slot += len(ids)

        shards = self.spark.range(from_slot // layout.shard_sequences, layout.shards)
        return shards.mapInArrow(read_shards, "slot bigint, ids binary")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: int = 42,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 2,
    reach: FileSystemResolver = reach_by_scheme,
) -> TokenShards:
    """Write the shards of a corpus as a new version in `folder`.

    Tasks write through the PyArrow file system returned by `reach`. Pass a custom resolver if the store
    or its credentials are only configured in Hadoop. Access is checked before any text is read.

    Every row is a document, including rows with null or duplicate ids. An empty text yields only the end id,
    and an empty table yields no shards. The output bytes depend only on the rows, the key and the two sizes.
    Duplicate rows are shuffled across the corpus like any other documents.
    Slots are written in up to `passes` ranges, so shuffle files hold only that fraction of the ids at a
    time, which limits peak disk usage.
    """
    spark = docs.sparkSession

    def write_version(path: str) -> None:
        require_reachable(Folder(spark, path), reach)
        stream, total_tokens = _build_token_stream(docs, vocabulary, key)
        layout = ShardLayout(
            total_tokens,
            sequence_tokens,
            shard_sequences,
            vocabulary.id_bytes,
            vocabulary.end_id,
            key,
        )
        segments = _split_into_segments(stream, layout)
        segments.drop("ids").write.parquet(posixpath.join(path, "placements"))
        shards_per_pass = max(
            spark.sparkContext.defaultParallelism, math.ceil(layout.shards / passes)
        )
        for start in range(0, layout.shards, shards_per_pass):
            _write_shard_range(
                segments,
                layout,
                range(start, min(start + shards_per_pass, layout.shards)),
                path,
                reach,
            )
        layout_schema = dict.fromkeys(asdict(layout), "bigint")
        create_small_table(spark, [astuple(layout)], layout_schema).write.json(
            posixpath.join(path, "layout")
        )

    with scratch_scope(), configured(spark, _SHUFFLE_CLEANUP_CONF):
        return TokenShards.open(
            spark, Folder(spark, folder).publish(write_version), reach
        )


def _tokenize_with_copy_index(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id, n_tokens, ids, copy` for each row, where `copy` numbers otherwise identical rows.

    To avoid skew, duplicates are counted map-side and re-expanded in blocks, so no task receives all
    copies of a heavily repeated row. Only rows with a duplicate id take this path.
    """
    texts = select_texts(docs).withColumn("key", struct("doc_id"))
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        texts.groupBy("key").count().filter("count > 1").select("key")
    )

    def filter_and_tokenize(join_type: str) -> DataFrame:
        rows = (
            lookup_join(texts, duplicate_keys, "key", join_type, spread_by=None)
            if n_duplicate_keys
            else texts
        )
        return tokenize(rows, vocabulary, vocabulary.id_bytes)

    unique_docs = filter_and_tokenize("left_anti").selectExpr("*", "0L AS copy")
    if not n_duplicate_keys:
        return unique_docs
    duplicate_counts = (
        filter_and_tokenize("left_semi").groupBy("doc_id", "n_tokens", "ids").count()
    )
    with_step = duplicate_counts.selectExpr(
        "*", f"{_BLOCK_TOKENS} DIV n_tokens + 1 AS step"
    )
    blocks = with_step.selectExpr(
        "*", "explode(sequence(0L, count - 1, step)) AS block"
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id", "ids", "block"
    )
    copy_expr = "explode(sequence(block, least(block + step, count) - 1)) AS copy"
    return unique_docs.union(
        repartitioned.selectExpr("doc_id", "n_tokens", "ids", copy_expr)
    )


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, key: int
) -> tuple[DataFrame, int]:
    """Return `doc_id, n_tokens, ids, first` (the document's global token offset) and the total token count.

    The sort hash is bucketed into equal-width ranges, so no sampling is needed. Each range computes its
    own running sum, and only the range totals, a few per partition, are collected to the driver.
    """
    spark = docs.sparkSession
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()
    hashed = _tokenize_with_copy_index(docs, vocabulary).withColumn(
        "draw", xxhash64(lit(key), "doc_id", "ids", "copy")
    )
    bucketed = hashed.drop("copy").withColumn(
        "range", shiftrightunsigned("draw", 64 - range_bits)
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.withColumn(
        "first", F.sum("n_tokens").over(running_window) - col("n_tokens")
    )
    materialized = materialize(with_offsets.drop("draw"), compression="zstd")

    range_totals = dict(sorted(materialized.groupBy("range").sum("n_tokens").collect()))
    range_offsets = zip(range_totals, accumulate(range_totals.values(), initial=0))
    joined = materialized.join(
        broadcast(
            create_small_table(
                spark, range_offsets, {"range": "bigint", "before": "bigint"}
            )
        ),
        "range",
    )
    return joined.selectExpr(
        "doc_id", "n_tokens", "ids", "before + first AS first"
    ), sum(range_totals.values())


def _split_into_segments(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each segment its slot."""
    seq_len = layout.sequence_tokens
    id_bytes = layout.id_bytes
    sequence_ids = expr(
        f"sequence(first DIV {seq_len}, (first + n_tokens - 1) DIV {seq_len})"
    )
    segments = stream.withColumn("sequence_id", explode(sequence_ids)).selectExpr(
        "doc_id",
        f"greatest(sequence_id * {seq_len} - first, 0) AS start",
        f"least((sequence_id + 1) * {seq_len} - first, n_tokens) - start AS length",
        "sequence_id",
        f"(first + start) % {seq_len} AS offset",
        f"substring(ids, int(start * {id_bytes} + 1), int(length * {id_bytes})) AS ids",
    )
    slot = permute_index(col("sequence_id"), layout.sequences, layout.key)
    return segments.select(
        "doc_id", "start", "length", "sequence_id", slot.alias("slot"), "offset", "ids"
    )


def _write_shard_range(
    segments: DataFrame,
    layout: ShardLayout,
    shards: range,
    path: str,
    reach: FileSystemResolver,
) -> None:
    """Write a range of consecutive shards, streaming each from the single task that receives its slots.

    Each file is written to a temporary path and renamed once complete. Task retries are idempotent.
    """
    spark = segments.sparkSession
    uri = Folder(spark, path).uri()
    padding = layout.end_id.to_bytes(layout.id_bytes, "little") * (
        -layout.tokens % layout.sequence_tokens
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = reach(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["ids"])
        )
        for shard, shard_rows in groupby(rows, lambda row: row[0]):
            file_name, _ = layout.locate(shard * layout.shard_sequences)
            temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as sink:
                bytes_written = sum(
                    sink.write(ids.as_buffer()) for _, ids in shard_rows
                )
            fs.move(temp_path, f"{folder}/{file_name}")
            yield pa.record_batch({"bytes": [bytes_written]})

    is_last_segment = expr(
        f"sequence_id * {layout.sequence_tokens} + offset + length = {layout.tokens}"
    )
    padded = segments.select(
        expr(f"slot DIV {layout.shard_sequences} AS shard"),
        expr(f"slot * {layout.sequence_tokens} + offset AS place"),
        when(is_last_segment, concat("ids", lit(padding)))
        .otherwise(col("ids"))
        .alias("ids"),
    )
    n_partitions = min(len(shards), get_shuffle_partitions(spark))
    partition_id = expr(
        f"int((shard - {shards.start}) * {n_partitions} DIV {len(shards)})"
    )
    partitioned = padded.filter(
        col("shard").between(shards[0], shards[-1])
    ).repartitionById(n_partitions, partition_id)
    shard_sizes = partitioned.sortWithinPartitions("place").mapInArrow(
        write_shards, "bytes bigint"
    )
    total_bytes = shard_sizes.agg(F.sum("bytes")).first()[0]
    n_slots = (
        min(shards.stop * layout.shard_sequences, layout.sequences)
        - shards.start * layout.shard_sequences
    )
    if total_bytes != n_slots * layout.stride:
        raise RuntimeError(
            f"{total_bytes} bytes were written for {n_slots} slots of {layout.stride} bytes"
        )
