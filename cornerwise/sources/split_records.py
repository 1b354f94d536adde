"""Split text files of any size into numbered records, even when a record contains the separator.

Spark splits a text file at every separator, and a task cannot tell whether its block starts inside quotes
or brackets, so the fragments are scanned twice. The first scan computes each block's change in quote state
and nesting depth for both possible initial quote states. A prefix scan over these few rows gives each block
its actual start state, and the second scan concatenates fragments into records within each partition.
Only records that span block or batch boundaries are shuffled.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from cornerwise.schemas import to_ddl
from cornerwise.session import configured
from cornerwise.sources.folders import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHOLE_FILE_BYTES_SETTING = "spark.cornerwise.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 << 20

_BLOCK_COLUMNS = {"file": "string", "start": "bigint"}
# Final quote state and depth change of a fragment or block that starts outside (0) or inside (1) quotes.
_TRANSITION_COLUMNS = {
    "quoted_0": "boolean",
    "step_0": "bigint",
    "quoted_1": "boolean",
    "step_1": "bigint",
}
_STATE_COLUMNS = {"quoted": "boolean", "depth": "bigint"}
_SEGMENT_COLUMNS = {
    "batch": "bigint",
    "number": "bigint",
    "is_end": "boolean",
    "is_whole": "boolean",
    "text": "string",
}

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_SETTINGS_LOCK = Lock()


class RecordSyntax(NamedTuple):
    """Record boundary rules: a record ends at an unquoted `separator` nested no deeper than `depth`.

    If `separator` is None, any line ending is a separator. The callables build SQL expressions over a fragment,
    the text between two separators. `effect` returns whether the fragment leaves a quote open and its depth
    change, assuming it starts outside quotes. A fragment matching `is_blank` never ends a record and becomes
    part of the next one.
    """

    separator: str | None = None
    effect: Callable[[str], tuple[str, str]] = lambda fragment: ("false", "0")
    is_blank: Callable[[str], str] = lambda fragment: "false"
    depth: int = 0


def get_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file that is read by a single task."""
    return int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))


def _accumulate_states(
    transitions: pa.RecordBatch | pa.Table, quoted: bool, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `_STATE_COLUMNS` values at the start and after each consecutive fragment or block."""
    from_outside, outside_step, from_inside, inside_step = (
        np.asarray(transitions[name]) for name in _TRANSITION_COLUMNS
    )
    # A fragment preserves the quote state, toggles it, or resets it to a fixed value. Count toggles since the last reset.
    toggles = np.append(quoted, from_outside)
    resets = np.append(True, from_outside == from_inside)
    last_reset = np.maximum.accumulate(np.arange(len(resets)) * resets)
    toggle_counts = np.cumsum(toggles)
    states = (toggle_counts - (toggle_counts - toggles)[last_reset]) % 2 == 1
    return states, np.cumsum(
        np.append(depth, np.where(states[:-1], inside_step, outside_step))
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    def slice_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _BLOCK_COLUMNS
                )
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    [0, *np.flatnonzero(block_changed) + 1, len(batch)]
                )
            )

    return groupby(
        slice_by_block(),
        lambda batch: {name: batch[name][0].as_py() for name in _BLOCK_COLUMNS},
    )


def _compute_block_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, block_batches in _group_by_block(batches):
        end_states = [(False, 0), (True, 0)]
        for batch in block_batches:
            end_states = [
                tuple(values[-1].item() for values in _accumulate_states(batch, *state))
                for state in end_states
            ]
        yield pa.RecordBatch.from_pylist(
            [block | dict(zip(_TRANSITION_COLUMNS, end_states[0] + end_states[1]))]
        )


def _compute_block_start_states(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("start")
    quoted, depth = _accumulate_states(blocks, False, 0)
    return pa.table(
        [*(blocks[name] for name in _BLOCK_COLUMNS), quoted[:-1], depth[:-1]],
        [*_BLOCK_COLUMNS, *_STATE_COLUMNS],
    )


def _split_blocks(
    record_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, block_batches in _group_by_block(batches):
        state, record_count = None, 0
        for batch_index, batch in enumerate(block_batches):
            state = state or [batch[name][0].as_py() for name in _STATE_COLUMNS]
            if None in state:
                raise RuntimeError(f"{block['file']} changed while it was being read")
            quoted, depth = (values[1:] for values in _accumulate_states(batch, *state))
            record_ends = (
                np.flatnonzero(
                    ~quoted & (depth <= record_depth) & ~np.asarray(batch["is_blank"])
                )
                + 1
            )
            bounds = np.union1d(record_ends, [0, len(batch)]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds, batch["piece"]), "")
            indices = np.arange(len(texts))
            segment_arrays = [
                record_count + indices,
                indices < len(record_ends),
                (indices > 0) & (indices < len(record_ends)),
                texts,
            ]
            constant_arrays = (
                pa.repeat(value, len(texts)) for value in (*block.values(), batch_index)
            )
            yield pa.record_batch(
                [*constant_arrays, *segment_arrays],
                [*_BLOCK_COLUMNS, *_SEGMENT_COLUMNS],
            )
            state, record_count = [quoted[-1], depth[-1]], record_count + len(
                record_ends
            )


def _read_fragments(
    spark: SparkSession, path: str, syntax: RecordSyntax, larger_than: int
) -> DataFrame:
    text_df = spark.read.text(path, lineSep=syntax.separator).filter(
        col("_metadata.file_size") > larger_than
    )
    transition_exprs = (
        *syntax.effect("value"),
        *syntax.effect("""concat('"', value)"""),
    )
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        *(
            F.expr(expr).cast(dtype).alias(name)
            for expr, (name, dtype) in zip(
                transition_exprs, _TRANSITION_COLUMNS.items()
            )
        ),
        F.expr(syntax.is_blank("value")).alias("is_blank"),
        concat("value", lit(syntax.separator or "\n")).alias("piece"),
    )


def split_records(
    spark: SparkSession,
    path: str,
    syntax: RecordSyntax,
    parse: Callable[[str], str] = lambda text: text,
    larger_than: int = 0,
    keep_unfinished: bool = True,
) -> DataFrame:
    """Return `file, pos, record` for each record in the files at `path` that exceed `larger_than` bytes.

    `file` is a URI and `pos` is the zero-based index within that file. `record` is the result of applying the
    SQL expression built by `parse` to the record text, which always ends with a separator. Trailing text after
    a file's last complete record forms an extra record, whose text is null unless `keep_unfinished` is set.
    The result is materialized, so the files are not read again.
    """
    fragments_df = _read_fragments(spark, path, syntax, larger_than)
    transitions_df = fragments_df.select(
        *_BLOCK_COLUMNS, *_TRANSITION_COLUMNS
    ).mapInArrow(
        _compute_block_transitions, to_ddl(_BLOCK_COLUMNS | _TRANSITION_COLUMNS)
    )
    # Safe to broadcast: this and the offsets table have one row per input split, and Spark already holds a list of those.
    start_states_df = broadcast(
        transitions_df.groupBy("file").applyInArrow(
            _compute_block_start_states, to_ddl(_BLOCK_COLUMNS | _STATE_COLUMNS)
        )
    )
    segments_df = fragments_df.join(
        start_states_df, list(_BLOCK_COLUMNS), "left"
    ).mapInArrow(
        partial(_split_blocks, syntax.depth), to_ddl(_BLOCK_COLUMNS | _SEGMENT_COLUMNS)
    )
    is_whole = col("is_whole")
    text = col("text")
    parsed_record = F.expr(parse("text"))
    # Pin the input splits. They otherwise depend on the executor count, which may change between the two scans.
    with _SPLIT_SETTINGS_LOCK:
        min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
            spark.sparkContext.defaultParallelism
        )
        with configured(spark, {_MIN_PARTITIONS_SETTING: min_partitions}):
            materialized_df = materialize(
                segments_df.withColumns(
                    {
                        "record": when(is_whole, parsed_record),
                        "text": when(~is_whole, text),
                    }
                )
            )

    file_window = Window.partitionBy("file")
    record_count = col("ends")
    offsets_df = (
        materialized_df.groupBy(*_BLOCK_COLUMNS)
        .agg(count_if("is_end").alias("ends"))
        .select(
            *_BLOCK_COLUMNS,
            (
                F.sum(record_count).over(file_window.orderBy("start")) - record_count
            ).alias("offset"),
            F.sum(record_count).over(file_window).alias("finished"),
        )
    )
    indexed_df = materialized_df.join(
        broadcast(materialize(offsets_df)), list(_BLOCK_COLUMNS)
    ).withColumn("pos", F.expr("offset + number"))
    record_part = when(
        lit(keep_unfinished) | F.expr("pos < finished"),
        struct("start", "batch", "text"),
    )
    parts_df = (
        indexed_df.filter(~is_whole)
        .groupBy("file", "pos")
        .agg(sort_array(collect_list(record_part)).alias("parts"))
    )
    reassembled_df = parts_df.selectExpr(
        "file", "pos", "nullif(array_join(parts.text, ''), '') AS text"
    )
    boundary_records_df = materialize(
        reassembled_df.select("file", "pos", parsed_record.alias("record"))
    )
    return (
        indexed_df.filter(is_whole)
        .select("file", "pos", "record")
        .union(boundary_records_df)
    )
