"""Test the Feistel permutation and the lossless round trip between texts and token shard files."""

import math
import struct
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import col, raise_error
from tokenizers import Tokenizer

from cornerwise.llm import queries
from cornerwise.llm.feistel import permute_index
from cornerwise.llm.token_shards import TokenShards, write_token_shards
from cornerwise.session import configured
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (1, random_text(1, 900)),
    *((n, random_text(n, n)) for n in range(2, 30)),
]
SHARD_SIZES = {"sequence_tokens": 32, "shard_sequences": 25}


def collect_permutation(spark, size: int, key: int) -> list[int]:
    return [
        slot
        for (slot,) in spark.range(size)
        .select(permute_index(col("id"), size, key))
        .collect()
    ]


def read_token_ids(shards: TokenShards) -> np.ndarray:
    """Read the shard files directly, as a trainer would, and return one row of token IDs per slot."""
    files = sorted(Path(shards.path).glob("shard-*.bin"))
    return np.concatenate([np.fromfile(path, "<u2") for path in files]).reshape(
        -1, shards.layout.sequence_tokens
    )


@pytest.fixture(scope="module")
def shards(spark, vocabulary, tmp_path_factory) -> TokenShards:
    output_dir = tmp_path_factory.mktemp("token shards")
    return write_token_shards(
        with_clashing_columns(make_documents(spark, ROWS)),
        output_dir,
        vocabulary,
        **SHARD_SIZES,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 10_001])
def test_permutation_is_bijective(spark, size):
    assert sorted(collect_permutation(spark, size, key=7)) == list(range(size))


def reference_slot(index: int, size: int, key: int) -> int:
    modulus = math.ceil(math.sqrt(size))
    left, right = divmod(index, modulus)
    for round_number in range(1, 7):
        state = 42
        for part in (
            struct.pack("<i", key),
            struct.pack("<i", round_number),
            struct.pack("<q", right),
        ):
            state = xxhash.xxh64_intdigest(part, seed=state)
        left, right = right, (left + state - (state >> 63 << 64)) % modulus
    slot = left * modulus + right
    return slot if slot < size else reference_slot(slot, size, key)


def test_slots_match_reference_feistel_network(spark, shards):
    assert collect_permutation(spark, 1_025, key=7) == [
        reference_slot(index, 1_025, 7) for index in range(1_025)
    ]
    size = shards.layout.sequences
    key = shards.layout.key
    slots_df = shards.placements().select("sequence_id", "slot").distinct()
    assert_rows(
        slots_df, [(index, reference_slot(index, size, key)) for index in range(size)]
    )


def test_hadoop_only_uri_requires_custom_filesystem_resolver(
    spark, vocabulary, shards, tmp_path
):
    def resolve_filesystem(uri: str) -> tuple:
        return LocalFileSystem(), uri.replace(mount_uri, local_path)

    mount_uri = "viewfs://corpus/mounted"
    local_path = str(tmp_path)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./mounted", tmp_path.as_uri()
    )
    fail_on_read_df = spark.range(1).select(
        raise_error("the corpus was read").cast("bigint").alias("doc_id")
    )
    with pytest.raises(OSError, match="PyArrow cannot reach"):
        write_token_shards(fail_on_read_df, f"{mount_uri}/shards", vocabulary)
    written_shards = write_token_shards(
        make_documents(spark, ROWS),
        f"{mount_uri}/shards",
        vocabulary,
        **SHARD_SIZES,
        reach=resolve_filesystem,
    )
    assert_rows(written_shards.read(), collect_rows(shards.read()))


def test_different_keys_give_uncorrelated_permutations(spark):
    orders = [
        range(5_000),
        collect_permutation(spark, 5_000, key=1),
        collect_permutation(spark, 5_000, key=2),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05


def test_large_ranges_do_not_overflow(spark):
    size = 10**13 + 7
    slots_df = spark.range(size - 1_000, size).select(
        permute_index(col("id"), size, 3).alias("slot")
    )
    assert slots_df.filter(col("slot").between(0, size - 1)).distinct().count() == 1_000


def test_shards_contain_every_row_exactly_once(shards, vocabulary):
    slots = dict(shards.placements().select("sequence_id", "slot").collect())
    stream = read_token_ids(shards)[
        [slots[sequence_id] for sequence_id in range(len(slots))]
    ].ravel()
    assert not stream[shards.layout.tokens :].any() and list(slots) != list(
        slots.values()
    )
    stream = stream[: shards.layout.tokens]
    decode = Tokenizer.from_str(vocabulary.definition).decode
    texts = [
        decode(ids[:-1].tolist())
        for ids in np.split(stream, np.flatnonzero(stream == 0)[:-1] + 1)
    ]
    assert sorted(texts) == sorted(text or "" for _, text in ROWS)


def test_all_shards_but_the_last_are_full(shards):
    sizes = [path.stat().st_size for path in sorted(Path(shards.path).glob("*shard-*"))]
    assert len(sizes) == shards.layout.shards > 3 and set(sizes[:-1]) == {25 * 32 * 2}
    assert shards.layout.locate(52) == ("shard-000002.bin", 128)


@pytest.mark.parametrize("slot", [0, 37, 50, 10**6])
def test_read_resumes_from_any_slot(shards, slot):
    assert_rows(
        shards.read(slot),
        [
            (i, ids.tobytes())
            for i, ids in enumerate(read_token_ids(shards))
            if i >= slot
        ],
    )


def test_output_is_independent_of_row_order_partitioning_and_passes(
    spark, shards, vocabulary, tmp_path
):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        rewritten_shards = write_token_shards(
            make_documents(spark, ROWS[::-1]).coalesce(2),
            tmp_path,
            vocabulary,
            passes=1,
            **SHARD_SIZES,
        )
    assert (read_token_ids(rewritten_shards) == read_token_ids(shards)).all()


def test_duplicate_rows_are_preserved_and_shuffled(
    spark, vocabulary, tmp_path, at_any_size
):
    rows = (
        [(7, random_text(7, 900))] * 400
        + [(None, None)] * 400
        + [(n, random_text(n, 5)) for n in range(10, 810)]
    )
    shards = write_token_shards(make_documents(spark, rows), tmp_path, vocabulary)
    starts_df = shards.placements().filter("start = 0").orderBy("sequence_id", "offset")
    doc_order = [row["doc_id"] for row in collect_rows(starts_df)]
    assert Counter(doc_order) == Counter(doc_id for doc_id, _ in rows)
    assert max(len(list(run)) for _, run in groupby(doc_order)) < 15


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    empty_shards = write_token_shards(make_documents(spark, []), tmp_path, vocabulary)
    assert (
        empty_shards.layout.shards == 0
        and empty_shards.read().isEmpty()
        and empty_shards.placements().isEmpty()
    )


def test_placements_reconstruct_every_corpus_document(
    spark, small_dir, vocabulary, tmp_path
):
    summary_df = queries.training_shards(spark, small_dir, tmp_path)
    shards = TokenShards.open(spark, tmp_path)
    stored_ids = read_token_ids(shards)
    ids_by_doc = defaultdict(list)
    assert_rows(
        summary_df.select("slot", "ids_crc32"),
        enumerate(crc32(row.tobytes()) for row in stored_ids),
    )
    for row in collect_rows(shards.placements().orderBy("start")):
        ids_by_doc[row["doc_id"]] += stored_ids[
            row["slot"], row["offset"] : row["offset"] + row["length"]
        ].tolist()
    encode = Tokenizer.from_str(vocabulary.definition).encode
    assert ids_by_doc == {
        row["doc_id"]: [*encode(row["text"]).ids, 0]
        for row in read_rows(small_dir, "documents")
    }
