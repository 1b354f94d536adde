"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents that share a signature band are candidates. Every candidate pair is resolved without ever
materializing a table of pairs:

1. Documents with identical words are deduplicated.
2. Each bucket's most connected member becomes its leader. Buckets with the same leader are merged into a
   *candidate group*, so a set of near duplicates is shuffled and verified about once, not once per band.
3. Each group is verified in small blocks that all include the leader. A task returns only the edges that
   merge two clusters. In a large set of duplicates, this links almost every member to the leader.
4. The *unmatched* members of large groups (those not linked to the leader) are compared with all other
   blocks, tile by tile. An exact upper bound first prunes members with too much unique text to match
   any other, as happens when a group only shares one passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from cornerwise.llm import probminhash
from cornerwise.llm.batches import byte_slices, use_small_batches
from cornerwise.llm.corpus import (
    quoted_columns,
    select_texts,
    unique_column_name,
    text_or_empty,
    exclude_rows,
)
from cornerwise.operators.graphs import connected_components
from cornerwise.operators.skew import (
    in_tasks_for,
    lookup_join,
    prefilter_by_keys,
    add_group_aggregates,
)
from cornerwise.sources.folders import (
    materialize,
    materialize_with_count,
    materialize_result,
)

_CHUNK_BYTES = 1 << 20
_BAGS_PER_CALL = 48
# Verifying a document takes about as long as shuffling this many narrow rows.
_NARROW_ROWS_PER_DOCUMENT = 500
# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, the false negative rate is 6 in 100,000 for a pair at the threshold and
    3 in 10 million for a pair at 0.85. Block and tile sizes never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_documents: int = 128
    tile_documents: int = 512
    block_words: int = 500_000

    def bag(self, word_hashes: bytes) -> probminhash.ShingleBag:
        return probminhash.build_shingle_bag(
            np.frombuffer(word_hashes, "<u4"), self.shingle_words
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, class_id, is_duplicate` for each row.

    `class_id` is the smallest id in the cluster, and that document is not flagged as a duplicate.

    Two documents are linked if the probability Jaccard similarity of their lowercased word shingles
    meets the threshold, and clusters are the connected components. Texts shorter than a shingle match
    only texts with identical words, so null and empty texts form one cluster. Rows that share an id are
    treated as one document with the edges of all its texts. Rows with a null id are not compared and
    have no cluster.
    """
    ids = docs.select(col("doc_id").cast("bigint"))
    clustered_df = lookup_join(
        ids, _find_duplicates(docs, config), "doc_id", "left", spread_by=None
    )
    return clustered_df.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "isnotnull(class_id) AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row of each class of `near_duplicate_classes`, that with the smallest id, and all rows without an id.

    If several rows have that id, the one with the alphabetically first text stays.
    """
    doc_id = col("doc_id").cast("bigint")
    key_col = unique_column_name(docs, "key")
    canonical_df = exclude_rows(
        docs, doc_id, _find_duplicates(docs, config).select("doc_id")
    )
    rows_per_id = (
        docs.groupBy(doc_id.alias(key_col)).count().filter(col(key_col).isNotNull())
    )
    repeated_ids, n_repeated = materialize_with_count(
        rows_per_id.filter("count > 1").select(key_col)
    )
    if not n_repeated:
        return canonical_df
    tied_df = canonical_df.withColumn(key_col, doc_id).join(
        repeated_ids, key_col, "left_semi"
    )
    first_per_id = tied_df.groupBy(key_col).agg(
        min_by(struct(*quoted_columns(docs)), text_or_empty()).alias("row")
    )
    return exclude_rows(canonical_df, doc_id, repeated_ids).union(
        first_per_id.select("row.*")
    )


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `doc_id, class_id` for every document except the one with the smallest id in each cluster."""

    def compute() -> DataFrame:
        texts = select_texts(docs).filter("doc_id IS NOT NULL")
        sketches, n_docs = materialize_with_count(_compute_sketches(texts, config))
        exact_matches = add_group_aggregates(
            sketches.select("doc_id", "content"), "content", "doc_id", F.min("doc_id")
        )
        candidate_groups, n_members = materialize_with_count(
            _build_candidate_groups(sketches, n_docs * config.bands, config)
        )
        edges = exact_matches.drop("content").union(
            _verify_candidates(texts, candidate_groups, n_members, config)
        )
        components = materialize(
            in_tasks_for(connected_components(edges, n_docs + n_members), n_docs)
        )
        clusters = add_group_aggregates(
            components, "component", "node", F.min("node").alias("class_id")
        )
        return in_tasks_for(
            clusters.filter("node <> class_id").selectExpr(
                "node AS doc_id", "class_id"
            ),
            n_docs,
        )

    use_small_batches(docs.sparkSession)
    return materialize_result(compute)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `doc_id, content, n_words, bands`, where `content` is a 128-bit hash of all words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_registers = config.bands * config.band_registers
        for batch in batches:
            for rows in byte_slices(batch["text"], _CHUNK_BYTES):
                word_hashes = probminhash.hash_words(batch["text"][rows])
                bags = [
                    probminhash.build_shingle_bag(hashes, config.shingle_words)
                    for hashes in word_hashes
                ]
                chunks = (
                    bags[start : start + _BAGS_PER_CALL]
                    for start in range(0, len(bags), _BAGS_PER_CALL)
                )
                signatures = np.concatenate(
                    [
                        probminhash.compute_signatures(chunk, n_registers)
                        for chunk in chunks
                    ]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "content": [
                            xxhash.xxh3_128_digest(hashes.tobytes())
                            for hashes in word_hashes
                        ],
                        "n_words": [len(hashes) for hashes in word_hashes],
                        "bands": list(probminhash.hash_bands(signatures, config.bands)),
                    }
                )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, content binary, n_words bigint, bands array<bigint>",
    )


def _count_blocks(
    condition: Column, docs_per_block: int, config: SimilarityConfig
) -> Column:
    """Count the blocks needed for a group's rows matching `condition`, by row or word count, whichever needs more."""
    total_words = F.sum(when(condition, col("n_words")))
    return ceil(
        greatest(count_if(condition) / docs_per_block, total_words / config.block_words)
    ).cast("int")


def _build_candidate_groups(
    sketches: DataFrame, n_entries: int, config: SimilarityConfig
) -> DataFrame:
    """Return `leader, doc_id, n_words` and the group's `blocks` for each candidate group member, including leaders."""
    distinct_sketches = sketches.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"),
        *(any_value(name).alias(name) for name in ("n_words", "bands")),
    )
    size_partitions = partial(in_tasks_for, size=n_entries)
    entries = size_partitions(distinct_sketches).select(
        "doc_id", "n_words", explode("bands").alias("band")
    )
    buckets = lookup_join(
        entries,
        size_partitions(entries.groupBy("band").count().filter("count > 1")),
        "band",
    )
    with_degree = materialize(
        size_partitions(
            buckets.withColumn(
                "mates", F.sum("count").over(Window.partitionBy("doc_id"))
            )
        )
    )
    with_leader = add_group_aggregates(
        with_degree,
        "band",
        "doc_id",
        expr("min(struct(-mates, doc_id)).doc_id AS leader"),
    )
    n_blocks = _count_blocks(lit(True), config.block_documents, config).alias("blocks")
    members = materialize(
        size_partitions(
            size_partitions(with_leader)
            .select("leader", "doc_id", "n_words")
            .distinct()
        )
    )
    return size_partitions(add_group_aggregates(members, "leader", "doc_id", n_blocks))


def _verify_candidates(
    texts: DataFrame, candidate_groups: DataFrame, size: int, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified `doc_id, root` edges to connect all similar documents within each candidate group."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch["text"], _CHUNK_BYTES):
                serialized = [
                    hashes.tobytes()
                    for hashes in probminhash.hash_words(batch["text"][rows])
                ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "words": serialized}
                )

    candidate_texts = prefilter_by_keys(texts, candidate_groups.select("doc_id"), size)
    word_hashes = materialize(
        candidate_texts.mapInArrow(hash_batches, "doc_id bigint, words binary")
    )

    assignments = candidate_groups.selectExpr(
        "*",
        "true AS probes",
        "explode(IF(doc_id = leader, sequence(0, blocks - 1), array(pmod(hash(doc_id), blocks)))) AS task",
    )
    roots = in_tasks_for(
        _link_within_tasks(assignments, word_hashes, config),
        size * _NARROW_ROWS_PER_DOCUMENT,
    )
    roots, n_unmatched = materialize_with_count(roots, "blocks > 1 AND root <> leader")
    if n_unmatched:
        multi_block_members = roots.filter(
            "blocks > 1 AND doc_id <> leader"
        ).withColumn("probes", expr("root <> leader"))
        unresolved = in_tasks_for(_with_block_counts(multi_block_members, config), size)
        unresolved, n_multi_tile = materialize_with_count(
            unresolved, "stray_blocks > 1"
        )
        if n_multi_tile:
            remaining = materialize(
                in_tasks_for(
                    _prune_dissimilar_members(unresolved, word_hashes, config), size
                )
            )
            unresolved = in_tasks_for(_with_block_counts(remaining, config), size)
        roots = roots.union(
            _link_within_tasks(_assign_tiles(unresolved), word_hashes, config)
        )
    return roots.select("doc_id", "root")


def _with_block_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add per-group block counts for unmatched (`probes`) and matched members, dropping fully matched groups."""
    conditions = {"stray_blocks": col("probes"), "other_blocks": ~col("probes")}
    block_counts = (
        _count_blocks(condition, config.tile_documents, config).alias(name)
        for name, condition in conditions.items()
    )
    return add_group_aggregates(
        members.drop(*conditions), "leader", "doc_id", *block_counts
    ).filter("stray_blocks > 0")


def _prune_dissimilar_members(
    members: DataFrame, word_hashes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members with too much weight in shingles unique within their group to reach the threshold.

    This costs one row per shingle, so it only runs on groups whose unmatched members span multiple tiles.
    An id with several texts appears once per text, so its shingles are never unique and it is never dropped.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch["words"], _CHUNK_BYTES):
                bags = [
                    config.bag(hashes) for hashes in batch["words"][rows].to_pylist()
                ]
                parent_indices = np.repeat(
                    np.arange(len(bags)), [len(bag.shingles) for bag in bags]
                )
                shingles, weights = map(np.concatenate, zip(*bags))
                exploded = batch[rows].select(["leader", "doc_id"]).take(parent_indices)
                yield exploded.append_column(
                    "shingle", shingles.view(np.int64)
                ).append_column("weight", weights)

    shingles = (
        members.filter("stray_blocks > 1")
        .join(word_hashes, "doc_id")
        .mapInArrow(
            explode_shingles,
            "leader bigint, doc_id bigint, shingle bigint, weight double",
        )
    )
    shingle_counts = shingles.groupBy("leader", "shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("weight").alias("weight"),
    )
    unique_weights = (
        shingle_counts.filter("holders = 1")
        .groupBy("leader", "doc_id")
        .agg(F.sum("weight").alias("weight"))
    )
    dissimilar_members = unique_weights.filter(
        1 - col("weight") < config.threshold - _TOLERANCE
    )
    return members.join(dissimilar_members, ["leader", "doc_id"], "left_anti")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tasks so that each block of unmatched members is paired with every block in its group."""
    block_pairs = members.selectExpr(
        "*",
        "IF(probes, pmod(hash(doc_id), stray_blocks), stray_blocks + pmod(hash(doc_id), other_blocks)) AS block",
        "explode(sequence(0, stray_blocks - 1 + IF(probes, other_blocks, 0))) AS partner",
    )
    return block_pairs.selectExpr(
        "*",
        "bigint(greatest(block, partner)) * stray_blocks + least(block, partner) AS task",
    )


def _link_within_tasks(
    assignments: DataFrame, word_hashes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `leader, doc_id, n_words, blocks` for each assignment, plus the `root` of its cluster within the task.

    The leader is always the root of its own cluster.
    """
    passthrough_cols = ["leader", "doc_id", "n_words", "blocks"]

    def assign_roots(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        order = np.lexsort((ids, ids != rows["leader"][0].as_py()))
        serialized = rows["words"].to_pylist()
        bags = [config.bag(serialized[i]) for i in order]
        roots = np.empty_like(ids)
        roots[order] = ids[order][
            _find_connected_components(
                bags, rows["probes"].to_numpy()[order], config.threshold - _TOLERANCE
            )
        ]
        return rows.select(passthrough_cols).append_column("root", [roots])

    by_task = (
        assignments.select(*passthrough_cols, "probes", "task")
        .join(word_hashes, "doc_id")
        .groupBy("leader", "task")
    )
    return by_task.applyInArrow(
        assign_roots,
        "leader bigint, doc_id bigint, n_words bigint, blocks int, root bigint",
    )


def _find_connected_components(
    bags: list[probminhash.ShingleBag], is_probe: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the smallest index in each bag's component, using only edges with at least one end in `is_probe`.

    A pair is skipped only if it is already connected, or if the weight its documents share with any other
    bag, or with each other, is too low to reach the threshold. One pass over the shingles gives the latter
    bound for all of a probe's candidates, so pages that only share a template are never compared pairwise.
    """
    roots = np.arange(len(bags))
    shared_weights = np.ones(len(bags))
    if len(bags) > 3:
        shingles, weights = map(np.concatenate, zip(*bags))
        _, shingle_ids, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        offsets = np.cumsum([0, *(len(bag.shingles) for bag in bags[:-1])])
        shared_weights = np.add.reduceat(
            weights * (doc_freqs[shingle_ids] > 1), offsets
        )
    unvisited = np.ones(len(bags), bool)
    for probe in np.flatnonzero(is_probe):
        unvisited[probe] = False
        is_candidate = (
            probminhash.similarity_upper_bound(shared_weights[probe], shared_weights)
            >= threshold
        )
        is_candidate &= unvisited & (roots != roots[probe])
        if is_candidate.sum() > 3:
            probe_weights = np.zeros(len(doc_freqs))
            probe_weights[
                shingle_ids[offsets[probe] :][: len(bags[probe].shingles)]
            ] = bags[probe].weights
            probe_weights = probe_weights[shingle_ids]
            probe_overlap, candidate_overlap = (
                np.add.reduceat(shared, offsets)
                for shared in (probe_weights, weights * (probe_weights > 0))
            )
            is_candidate &= (
                probminhash.similarity_upper_bound(probe_overlap, candidate_overlap)
                >= threshold
            )
        for candidate in np.flatnonzero(is_candidate):
            min_root, max_root = sorted((roots[probe], roots[candidate]))
            if (
                min_root != max_root
                and probminhash.probability_jaccard(bags[probe], bags[candidate])
                >= threshold
            ):
                roots[roots == max_root] = min_root
    return roots
