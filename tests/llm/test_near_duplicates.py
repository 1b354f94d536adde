"""Tests for ProbMinHash against its definition, and for near-duplicate clustering against an all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cornerwise.llm import near_duplicates, probminhash, queries
from cornerwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_rows

TEXTS = st.lists(st.sampled_from("abc"), max_size=40).map(" ".join)


def bag(text: str, width: int = 5) -> probminhash.ShingleBag:
    return probminhash.build_shingle_bag(
        probminhash.hash_words(pa.array([text]))[0], width
    )


def shingles(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )


def reference_similarity(first: Counter, second: Counter) -> float:
    x, y = (
        np.array([counts[shingle] for shingle in first | second], float)
        for counts in (first, second)
    )
    weight_pairs = Counter(
        (first[shingle], second[shingle]) for shingle in first & second
    )
    return sum(
        count / np.maximum(x / x_i, y / y_i).sum()
        for (x_i, y_i), count in weight_pairs.items()
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    """Cluster documents by comparing every pair that shares at least one shingle."""
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_bag in bags.items():
        for shingle in doc_bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in bags}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        low, high = sorted((clusters[a], clusters[b]))
        if low != high and reference_similarity(bags[a], bags[b]) >= 0.8 - 1e-9:
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [
        (doc_id, cluster_id, cluster_id != doc_id)
        for doc_id, cluster_id in clusters.items()
    ]


def apply_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_similarity_matches_definition_and_respects_upper_bound(first, second):
    x, y = shingles(first, 2), shingles(second, 2)
    similarity = probminhash.probability_jaccard(bag(first, 2), bag(second, 2))
    assert similarity == pytest.approx(reference_similarity(x, y))
    overlap_fractions = (
        sum(counts[shingle] for shingle in x & y) / counts.total() for counts in (x, y)
    )
    assert similarity <= probminhash.similarity_upper_bound(*overlap_fractions) + 1e-9


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("a " * 30 + "b c", "a " + "b " * 20 + "c"),
        (random_text(1, 3_000), apply_edits(random_text(1, 3_000), 900, 1)),
        ("a", "a b"),
    ],
    ids=["weighted", "long", "short"],
)
def test_signature_collision_rate_approximates_similarity(first, second):
    first_signature, second_signature = probminhash.compute_signatures(
        [bag(first, 1), bag(second, 1)], 4_096
    )
    assert (first_signature == second_signature).mean() == pytest.approx(
        reference_similarity(shingles(first, 1), shingles(second, 1)), abs=0.03
    )


def test_signature_is_independent_of_batch_with_early_stopping():
    bags = [
        bag(random_text(seed, n_words))
        for seed, n_words in enumerate([0, 3, 40, 30_000, 700])
    ]
    batch_signatures = probminhash.compute_signatures(bags, 192)
    assert all(
        (probminhash.compute_signatures([doc_bag], 192)[0] == signature).all()
        for doc_bag, signature in zip(bags, batch_signatures)
    )
    assert all(
        np.isin(signature, doc_bag.shingles).all()
        for doc_bag, signature in zip(bags, batch_signatures)
    )


def test_blocking_and_tiling_preserve_clusters(spark, at_any_size):
    base_text = random_text(1, 150)
    shared_prefix = random_text(2, 100)
    edit_chain = [random_text(3, 120)]
    for step in range(25):
        edit_chain.append(apply_edits(edit_chain[-1], 2, step))
    texts = (
        [base_text] * 30
        + [apply_edits(base_text, 1 + seed % 5, seed) for seed in range(60)]
        + edit_chain
    )
    texts += [
        f"{shared_prefix} {random_text(100 + seed // 2, 8 + seed)} {seed}"
        for seed in range(50)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = cluster_near_duplicates(
        make_documents(spark, rows),
        SimilarityConfig(block_documents=4, tile_documents=8),
    )
    assert_rows(result_df, reference_clusters(rows))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(1, 60_000)
    base_text = random_text(2, 14)
    at_threshold = base_text.rsplit(" ", 2)[0]
    below_threshold = base_text.split(" ", 3)[3]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, apply_edits(long_text, 300, 1).upper()),
        (3, base_text),
        (4, at_threshold),
        (5, below_threshold),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    duplicate_of = {9002: 9001, 9003: 9001, 2: 1, 4: 3}
    assert_rows(
        cluster_near_duplicates(docs_df),
        [
            (doc_id, duplicate_of.get(doc_id, doc_id), doc_id in duplicate_of)
            for doc_id, _ in rows
        ],
    )
    deduplicated = {
        (row["doc_id"], row["text"]): row
        for row in collect_rows(docs_df)
        if row["doc_id"] not in duplicate_of
    }
    assert_rows(
        drop_near_duplicates(docs_df),
        [row for row in deduplicated.values() if row["text"] != "one id"],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_corpus_clusters_match_all_pairs_reference(spark, small_dir):
    expected = reference_clusters(
        [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    )
    assert any(is_duplicate for *_, is_duplicate in expected)
    assert_rows(queries.duplicate_classes(spark, small_dir), expected)


def test_templated_pages_avoid_all_pairs_comparison(monkeypatch):
    rng = random.Random(9)
    compared_pairs = []
    exact_jaccard = probminhash.probability_jaccard
    fields_per_page = (
        [random_text(100 * field + rng.randrange(20), 12) for field in range(1, 7)]
        for _ in range(300)
    )
    texts = [" ".join([random_text(0, 200), *fields]) for fields in fields_per_page]
    bags = [
        probminhash.build_shingle_bag(word_hashes, 5)
        for word_hashes in probminhash.hash_words(
            pa.array([*texts, f"{texts[7]} more"])
        )
    ]
    similar_pairs = [
        (a, b)
        for b in range(301)
        for a in range(b)
        if exact_jaccard(bags[a], bags[b]) >= 0.8
    ]
    monkeypatch.setattr(
        probminhash,
        "probability_jaccard",
        lambda *pair: compared_pairs.append(pair) or exact_jaccard(*pair),
    )
    roots = near_duplicates._find_connected_components(bags, np.ones(301, bool), 0.8)
    assert (7, 300) in similar_pairs and all(
        roots[a] == roots[b] for a, b in similar_pairs
    )
    assert len(set(roots)) >= 301 - len(similar_pairs) and len(compared_pairs) < 300
