"""Deduplicate lines shared by many documents, using a sharded minimal perfect hash index.

Spark counts the documents that contain each distinct line hash. The hashes are partitioned into shards,
and each shard gets a perfect hash that indexes three flat arrays: fingerprints, counts and keepers (the
id of the document that retains the line). Documents probe these arrays map-side, so text is never joined
or shuffled. Most lines fall below the document count threshold and need no entry: their lookups fail
the fingerprint check.

A small index is broadcast to every task. For a large one, each block of stored documents gets a block
shard: the block's hashes are shuffled to their index shards, and the matching entries are collected into
one small shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    pmod,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from cornerwise.llm.batches import use_small_batches
from cornerwise.llm.corpus import (
    bind_once,
    quoted_columns,
    select_texts,
    unique_column_name,
    text_or_empty,
    window_starts,
)
from cornerwise.llm.perfect_hash import PerfectHash
from cornerwise.llm.task_files import (
    FileSystemResolver,
    reach_by_scheme,
    resolve_shared_folder,
    require_reachable,
)
from cornerwise.operators.skew import get_broadcast_threshold
from cornerwise.sources.folders import (
    Folder,
    materialize,
    materialize_with_count,
    release,
    create_scratch_dir,
)

MIN_CHARS = 40
MIN_DOCUMENTS = 5
KEYS_PER_SHARD = 100_000
BLOCK_ROWS = 32_768

_PROBES_PER_TASK = 500_000
# Replaces null ids so that they sort first.
_NULL_ID_SENTINEL = -(1 << 63)
_SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "level_words": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
)
_ENTRY_SCHEMA = (
    "shard bigint, hash bigint, fingerprint bigint, count bigint, keeper bigint"
)


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.ListArray:
    """Return `line, hash, fingerprint, is_first` for each line whose key has at least `min_chars` characters.

    The result has one list per text. `is_first` marks the first occurrence of a key within its text.
    """
    offsets = [0]
    line_numbers = []
    digests = bytearray()
    is_first = []
    for text in texts.cast(pa.large_binary()):
        seen = set()
        # On bytes, lower() and strip() only affect A-Z and ASCII whitespace.
        for line_number, line in enumerate(text.as_py().lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                digest = xxhash.xxh3_128_digest(key)
                line_numbers.append(line_number)
                digests += digest
                is_first.append(digest not in seen)
                seen.add(digest)
        offsets.append(len(line_numbers))
    digest_halves = np.frombuffer(digests, "<i8")
    columns = [
        pa.array(line_numbers, pa.int32()),
        digest_halves[0::2].copy(),
        digest_halves[1::2].copy(),
        pa.array(is_first, pa.bool_()),
    ]
    lines = pa.StructArray.from_arrays(
        columns, ["line", "hash", "fingerprint", "is_first"]
    )
    return pa.ListArray.from_arrays(offsets, lines)


def _explode_line_hashes(min_chars: int) -> Column:
    @arrow_udf(
        "array<struct<line int, hash bigint, fingerprint bigint, is_first boolean>>"
    )
    def hash_lines_udf(texts: pa.Array) -> pa.Array:
        return _hash_lines(texts, min_chars)

    return inline(hash_lines_udf(text_or_empty()))


def _sortable_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))


@dataclass(frozen=True)
class _Shard:
    """One index shard: a perfect hash and the arrays indexed by its slots."""

    slot_of: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @staticmethod
    def stored(entries: pa.Table) -> pa.Table:
        """Build a shard from index entries and serialize it as a single row."""
        hashes = entries["hash"].to_numpy()
        fingerprints = entries["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.build(hashes, fingerprints)
        by_slot = entries.take(np.argsort(perfect_hash.slots(hashes, fingerprints)))
        arrays = {
            "words": perfect_hash.words,
            "level_words": perfect_hash.level_words,
            "fingerprints": by_slot["fingerprint"].to_numpy(),
            "counts": by_slot["count"].to_numpy().clip(max=np.iinfo(np.uint32).max),
            "keepers": by_slot["keeper"].to_numpy(),
        }
        serialized = {
            name: [arrays[name].astype(dtype).tobytes()]
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        }
        return pa.table({"shard": entries["shard"][:1]} | serialized)

    @classmethod
    def load(cls, row: dict) -> "_Shard":
        words, level_words, *arrays = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        return cls(PerfectHash(words, level_words), *arrays)

    def find(
        self, hashes: np.ndarray, fingerprints: np.ndarray, min_documents: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and slots of the keys that occur in at least `min_documents` documents."""
        slots = self.slot_of.slots(hashes, fingerprints)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == fingerprints)
        hits = np.flatnonzero(is_indexed & (self.counts[slots] >= min_documents))
        return hits, slots[hits]


@dataclass(frozen=True)
class LineIndex:
    """Line index with one row per shard, at about 20 bytes per key. Supports any threshold >= `min_documents`."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_chars: int
    min_documents: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    keys_per_shard: int = KEYS_PER_SHARD,
    min_documents: int = 2,
) -> LineIndex:
    """Index the line keys of at least `min_chars` code points that `min_documents` hold: how many, and the largest id.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends and
    with A-Z in lower case. Every row counts as a document, also where its id is null or repeated.
    """
    if min_documents < 2:
        raise ValueError("a line must be in at least two documents to be a repeat")
    use_small_batches(docs.sparkSession)
    lines = docs.select(
        _sortable_doc_id().alias("id"), _explode_line_hashes(min_chars)
    ).filter("is_first")
    line_counts = lines.groupBy("hash", "fingerprint").agg(
        count("*").alias("count"), F.max("id").alias("keeper")
    )
    repeated_lines, n_keys = materialize_with_count(
        line_counts.filter(col("count") >= min_documents)
    )
    n_shards = max(1, math.ceil(n_keys / keys_per_shard))
    by_shard = repeated_lines.withColumn("shard", pmod("hash", lit(n_shards))).groupBy(
        "shard"
    )
    shards = materialize(by_shard.applyInArrow(_Shard.stored, _SHARD_SCHEMA))
    release(repeated_lines)
    return LineIndex(shards, n_shards, n_keys, min_chars, min_documents)


# Loads an index shard or block shard by id inside a task. Returns None if the shard has no entries.
_ShardLoader = Callable[[int], _Shard | None]


def _broadcast_shard_loader(index: LineIndex) -> _ShardLoader:
    rows = {row["shard"]: row for row in index.shards.toArrow().to_pylist()}
    broadcast = index.shards.sparkSession.sparkContext.broadcast(rows)
    return lambda shard_id: (
        _Shard.load(broadcast.value[shard_id]) if shard_id in broadcast.value else None
    )


def _with_block_id(docs: DataFrame, name: str) -> DataFrame:
    """Add a block id shared by `BLOCK_ROWS` consecutive rows of a Parquet file, independent of scan splits.

    Rows that are not read from Parquet have no file position, so they are materialized first.
    """

    def add_block_id(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            name,
            xxhash64(metadata["file_path"], floor(metadata["row_index"] / BLOCK_ROWS)),
        )

    try:
        return add_block_id(docs)
    except AnalysisException:
        return add_block_id(materialize(docs))


def _build_block_shards(
    probes: DataFrame, n_probes: int, index: LineIndex, min_documents: int
) -> DataFrame:
    """Build one shard row per `block`, keyed by block id and containing only the entries its probes match.

    Probes are salted by block (the `lane` column) and the index shards are replicated for each salt, so a
    very common line cannot overload one task. The number of salts scales with the number of probes.
    """

    def lookup_entries(probe_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        keys = probe_rows.group_by(
            ["block", "hash", "fingerprint"], use_threads=False
        ).aggregate([])
        hits = counts = keeper_ids = np.zeros(0, np.int64)
        for shard in map(_Shard.load, shard_rows.to_pylist()):
            hits, slots = shard.find(
                keys["hash"].to_numpy(), keys["fingerprint"].to_numpy(), min_documents
            )
            counts = shard.counts[slots].astype(np.int64)
            keeper_ids = shard.keepers[slots]
        columns = [*keys.take(hits).columns, counts, keeper_ids]
        return pa.table(columns, ["shard", "hash", "fingerprint", "count", "keeper"])

    n_salts = max(1, math.ceil(n_probes / index.n_shards / _PROBES_PER_TASK))
    salted_probes = probes.selectExpr(
        "*", f"pmod(hash, {index.n_shards}) AS shard", f"pmod(block, {n_salts}) AS lane"
    )
    replicated_shards = index.shards.selectExpr(
        "*", f"explode(sequence(0L, {n_salts - 1})) AS lane"
    )
    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        replicated_shards.groupBy("shard", "lane")
    )
    return (
        cogrouped.applyInArrow(lookup_entries, _ENTRY_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_Shard.stored, _SHARD_SCHEMA)
    )


def _file_shard_loader(
    docs: DataFrame,
    block_id: Column,
    index: LineIndex,
    min_documents: int,
    fs_resolver: FileSystemResolver,
) -> _ShardLoader:
    """Write the block shards to the shared folder and return a loader for them.

    Each task reads only the shards for its own rows and caches one at a time.
    """
    folder = Folder(docs.sparkSession, create_scratch_dir(docs.sparkSession))
    require_reachable(folder, fs_resolver)
    lines = docs.select(
        block_id.alias("block"), _explode_line_hashes(index.min_chars)
    ).filter("is_first")
    probes, n_probes = materialize_with_count(
        lines.select("block", "hash", "fingerprint")
    )
    _build_block_shards(probes, n_probes, index, min_documents).write.parquet(
        folder.path, "append", "shard"
    )
    release(probes)
    uri, cache = folder.uri(), {}

    def load_shard(shard_id: int) -> _Shard | None:
        if shard_id not in cache:
            fs, path = resolve_shared_folder(uri, fs_resolver)
            file_infos = fs.get_file_info(
                FileSelector(f"{path}/shard={shard_id}", allow_not_found=True)
            )
            part_files = [
                pq.ParquetFile(info.path, filesystem=fs)
                for info in file_infos
                if info.extension == "parquet"
            ]
            cache.clear()
            cache[shard_id] = (
                _Shard.load(part_files[0].read(use_threads=False).to_pylist()[0])
                if part_files
                else None
            )
        return cache[shard_id]

    return load_shard


def _dropped_line_numbers(
    index: LineIndex,
    min_documents: int,
    load_shard: _ShardLoader,
    block_id: Column | None = None,
) -> Column:
    """Return the line numbers to drop from each row.

    Lines are looked up in the row's block shard if `block_id` is given, otherwise in the shard for their hash.
    """
    n_shards = index.n_shards
    min_chars = index.min_chars
    by_block = block_id is not None

    @arrow_udf("array<int>")
    def dropped_lines_udf(
        doc_ids: pa.Array, texts: pa.Array, block_ids: pa.Array
    ) -> pa.Array:
        lines = _hash_lines(texts, min_chars)
        line_numbers, hashes, fingerprints = (
            field.to_numpy() for field in lines.values.flatten()[:3]
        )
        line_doc_ids, block_ids = (
            column.take(lines.value_parent_indices()).to_numpy()
            for column in (doc_ids, block_ids)
        )
        is_dropped = np.zeros(len(line_numbers), bool)
        shard_ids = block_ids if by_block else hashes % n_shards
        for shard_id in np.unique(shard_ids).tolist():
            if shard := load_shard(shard_id):
                indices = np.flatnonzero(shard_ids == shard_id)
                hits, slots = shard.find(
                    hashes[indices], fingerprints[indices], min_documents
                )
                is_dropped[indices[hits]] = (
                    shard.keepers[slots] != line_doc_ids[indices[hits]]
                )
        offsets = np.append(0, np.cumsum(is_dropped))[lines.offsets.to_numpy()]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), line_numbers[is_dropped]
        )

    return dropped_lines_udf(
        _sortable_doc_id(), text_or_empty(), block_id if by_block else lit(0)
    )


def _with_dropped_lines(
    docs: DataFrame,
    index: LineIndex | None,
    min_documents: int,
    fs_resolver: FileSystemResolver,
    name: str,
) -> DataFrame:
    index = index or build_line_index(docs, min_documents=min_documents)
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index holds only the lines of {index.min_documents} documents or more"
        )
    if index.n_keys <= get_broadcast_threshold(docs.sparkSession):
        return docs.withColumn(
            name,
            _dropped_line_numbers(index, min_documents, _broadcast_shard_loader(index)),
        )
    docs = _with_block_id(docs, name)
    block_id = col(name)
    load_shard = _file_shard_loader(docs, block_id, index, min_documents, fs_resolver)
    return docs.withColumn(
        name, _dropped_line_numbers(index, min_documents, load_shard, block_id)
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(window_starts(lines, 1), line_numbers), lambda i: lines[i]
            ),
            "\n",
        )

    return when(
        size(line_numbers) > 0, bind_once(split("text", "\n"), join_remaining_lines)
    ).otherwise(col("text"))


def find_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
    fs_resolver: FileSystemResolver = reach_by_scheme,
) -> DataFrame:
    """Return `doc_id, n_lines, dropped, text` per row, with the 0-based dropped line numbers and the remaining text.

    Lines whose key occurs in at least `min_documents` documents are dropped everywhere except in the rows
    with the largest id that contain the key; null ids sort first. A null or empty text counts as one empty
    line. By default the index is built from `docs`. If it has more keys than `get_broadcast_threshold`
    allows, tasks read it from the shared folder using `fs_resolver`.
    """
    annotated_df = _with_dropped_lines(
        select_texts(docs), index, min_documents, fs_resolver, "dropped"
    )
    n_lines = expr(
        "bigint(octet_length(text) - octet_length(replace(text, '\n')) + 1) AS n_lines"
    )
    return annotated_df.select(
        "doc_id", n_lines, "dropped", _remove_lines(col("dropped")).alias("text")
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
    fs_resolver: FileSystemResolver = reach_by_scheme,
) -> DataFrame:
    """Remove repeated lines from `text` as in `find_repeated_lines`, preserving all rows, columns and null texts."""
    dropped_col = unique_column_name(docs, "dropped")
    annotated_df = _with_dropped_lines(
        docs, index, min_documents, fs_resolver, dropped_col
    )
    return annotated_df.withColumn("text", _remove_lines(col(dropped_col))).select(
        *quoted_columns(docs)
    )
