"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of a fixed
target size, each a representative sample of the length distribution, and each group is packed independently.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cornerwise.llm.corpus import quoted_columns
from cornerwise.llm.vocabulary import Vocabulary, tokenize
from cornerwise.operators.labels import add_row_ids
from cornerwise.operators.skew import (
    detect_hot_keys,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from cornerwise.schemas import to_ddl
from cornerwise.sources.folders import materialize_with_count

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 20_000
# Use smaller groups when a task also holds the token ids in memory.
PIECES_PER_GROUP_WITH_IDS = 4_000
ID_BYTES = 4

_ARRAY_FIELDS = dict.fromkeys(["doc_ids", "starts", "lengths"], "array<bigint>")
_SEQUENCE_FIELDS = {"sequence_id": "bigint", **_ARRAY_FIELDS, "ids": "binary"}


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Tokenize each row and split its token ids, including the EOS token, into pieces of at most `capacity`.

    Returns `doc_id, piece, start, length, ids`. Only a document's first piece can be shorter than
    `capacity`, and an empty text yields just the EOS token. `ids` holds unsigned little-endian integers of
    `id_bytes` bytes each. Every row is a separate document, even if its id is null or duplicated.
    """
    pieces = tokenize(docs, vocabulary, id_bytes).selectExpr(
        "*",
        f"(n_tokens - 1) % {capacity} + 1 AS first_length",
        f"explode(sequence(0, int((n_tokens - 1) DIV {capacity}))) AS piece",
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"IF(piece = 0, 0, first_length + (piece - 1L) * {capacity}) AS start",
        f"IF(piece = 0, first_length, {capacity}) AS length",
        f"substring(ids, int(start * {id_bytes} + 1), int(length * {id_bytes})) AS ids",
    )


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths: list[int] = []
        self._items = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
        self._counts[length] += 1

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if len(self._items[length]) == 1:
            self.lengths.remove(length)
        return self._items[length].pop()

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill `free_space`, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves small items for later bins.
        """
        lengths = self._counts[:free_space].nonzero()[0]
        small_idx = np.arange(np.searchsorted(lengths, free_space // 2, "right"))[::-1]
        large_idx = (
            np.searchsorted(lengths, free_space - lengths[small_idx], "right") - 1
        )
        totals = (lengths[small_idx] + lengths[large_idx]) * (
            (large_idx > small_idx) | (self._counts[lengths[small_idx]] > 1)
        )
        if not totals.any():
            return ()
        best = totals.argmax()
        return int(lengths[large_idx[best]]), int(lengths[small_idx[best]])


def fill_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the items in each bin as indices into `lengths`.

    Each bin is filled greedily with the longest item that fits. Its smallest item is then swapped for
    two unpacked items if that leaves less free space.
    """
    if not all(length is not None and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be between 1 and {capacity}")
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked.lengths:
        items, free_space = [], capacity
        while n_fitting := bisect_right(unpacked.lengths, free_space):
            items.append(unpacked.take(unpacked.lengths[n_fitting - 1]))
            free_space -= lengths[items[-1]]
        if free_space and len(items) > 1:
            min_length = lengths[items[-1]]
            pair = unpacked.tightest_pair(free_space + min_length)
            if sum(pair) > min_length:
                replacements = [unpacked.take(length) for length in pair]
                unpacked.put(items.pop(), min_length)
                items += replacements
        yield items


def _pack_in_groups(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int,
    build_output: Callable[[pa.Table, dict[int, list[int]]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Pack each group, then call `build_output` with its pieces and a mapping of sequence id to row indices."""
    spark = pieces.sparkSession
    original_cols = pieces.columns
    # Rename columns by position so that arbitrary input column names are safe.
    positional_cols = [f"column_{i}" for i in range(len(original_cols))]
    hashed_df = pieces.select(
        *quoted_columns(pieces), xxhash64("doc_id", "piece", "length")
    ).toDF(*positional_cols, "draw")
    materialized_df, n_pieces = materialize_with_count(hashed_df)
    n_groups = max(1, math.ceil(n_pieces / pieces_per_group))
    if n_pieces > get_hot_key_threshold(spark) and (
        hot_keys := detect_hot_keys(materialized_df.select("draw"))
    ):
        # Rehash hot-key rows by their content and their position among identical rows to avoid skew.
        rehashed_df = add_row_ids(
            materialized_df.filter(hot_keys.holds("draw")).drop("draw")
        )
        materialized_df = materialized_df.filter(~hot_keys.holds("draw")).unionByName(
            rehashed_df.withColumnRenamed("row_id", "draw")
        )

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = (
            rows.sort_by([("draw", "ascending"), ("tie", "ascending")])
            .select(positional_cols)
            .rename_columns(original_cols)
        )
        bins = enumerate(fill_bins(rows["length"].to_pylist(), capacity))
        return build_output(
            rows,
            {key[0].as_py() + bin_index * n_groups: items for bin_index, items in bins},
        )

    content_hash = xxhash64(
        *(
            part
            for name in positional_cols
            for part in (isnull(name), col(name).cast("string"))
        )
    )
    assigned_df = materialized_df.withColumns(
        {"tie": content_hash, "group": pmod("draw", lit(n_groups)).cast("int")}
    )
    partitioned_df = assigned_df.repartitionById(
        min(n_groups, get_shuffle_partitions(spark)), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(pack_group, schema)


def assign_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add each piece's `sequence_id` and its contiguous `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns are passed through, except that existing
    `sequence_id` and `offset` columns are overwritten. Pieces of equal length are ordered by hash. A task
    holds about `pieces_per_group` rows, and each group leaves at most one sequence half empty. The result
    is independent of input partitioning and row order, even if many rows are duplicated or have a null id.
    """

    def add_positions(rows: pa.Table, sequences: dict[int, list[int]]) -> pa.Table:
        lengths = rows["length"].to_pylist()
        sequence_ids = [0] * len(lengths)
        offsets = [0] * len(lengths)
        for sequence_id, items in sequences.items():
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = sequence_id, offset
                offset += lengths[item]
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema.toNullable()))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return _pack_in_groups(pieces, capacity, pieces_per_group, add_positions, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP_WITH_IDS,
) -> DataFrame:
    """Pack the output of `split_documents` as in `assign_sequences` and concatenate each sequence's pieces.

    Returns `sequence_id, doc_ids, starts, lengths, ids`. The three arrays describe a sequence's pieces in
    order, which gives the boundaries for an attention mask. Sequences are concatenated in the task that
    packs them, so the token ids are shuffled only once.
    """

    def concat_pieces(rows: pa.Table, sequences: dict[int, list[int]]) -> pa.Table:
        offsets = [0, *accumulate(map(len, sequences.values()))]
        order = [*chain(*sequences.values())]
        columns = (
            rows[name].take(order).combine_chunks()
            for name in ("doc_id", "start", "length", "ids")
        )
        *metadata_arrays, token_ids = (
            pa.ListArray.from_arrays(offsets, column) for column in columns
        )
        return pa.table(
            [list(sequences), *metadata_arrays, pc.binary_join(token_ids, b"")],
            list(_SEQUENCE_FIELDS),
        )

    projected_df = pieces.select("doc_id", "piece", "start", "length", "ids")
    return _pack_in_groups(
        projected_df,
        capacity,
        pieces_per_group,
        concat_pieces,
        to_ddl(_SEQUENCE_FIELDS),
    )
