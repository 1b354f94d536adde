"""Test closed syncmer selection against a reference implementation, and similarity scores for edited texts."""

import json
import random
from itertools import pairwise, product

import pytest
import xxhash
from pyspark.sql.functions import col

from cornerwise.llm import queries
from cornerwise.llm.syncmers import (
    extract_anchors,
    to_fingerprint,
    dice_similarity,
    find_shared_passages,
    parse_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import make_df, read_rows


def reference_positions(text: str, k: int, s: int) -> list[int]:
    def hash_smer(words: list[str]) -> int:
        state = 42
        for word in words:
            state = xxhash.xxh64_intdigest(word.encode(), seed=state)
        return state - (state >> 63 << 64)

    words = text.split()
    smer_hashes = [hash_smer(words[i : i + s]) for i in range(len(words) - s + 1)]
    return [
        i
        for i in range(len(words) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]


def collect_anchors(spark, texts: list[str], *sizes: int) -> list[list]:
    rows = (
        make_documents(spark, enumerate(texts))
        .select(extract_anchors(col("text"), *sizes))
        .collect()
    )
    return [
        list(zip(anchors.positions, anchors.hashes, strict=True)) for (anchors,) in rows
    ]


def collect_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = make_df(spark, {"first": "string", "second": "string"}, pairs)
    return [
        score
        for (score,) in pairs_df.select(
            dice_similarity(
                extract_anchors(pairs_df["first"]), extract_anchors(pairs_df["second"])
            )
        ).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(6, 2), (4, 1), (9, 3)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [
        random_text(num_words, num_words) for num_words in (*range(20), 50_000)
    ] + ["same " * 30]
    positions = [
        [position for position, _ in anchors]
        for anchors in collect_anchors(spark, texts, k, s)
    ]
    assert positions == [reference_positions(text, k, s) or [0] for text in texts]
    assert max(later - earlier for earlier, later in pairwise(positions[-2])) <= k - s
    assert len(positions[-2]) / 50_000 == pytest.approx(2 / (k - s + 1), abs=0.01)


def test_anchors_are_context_independent(spark):
    passage = random_text(1, 60)
    standalone, embedded = collect_anchors(
        spark, [passage, f"{random_text(2, 17)}\n{passage}  {random_text(3, 30)}"]
    )
    assert [
        (position - 17, anchor_hash)
        for position, anchor_hash in embedded
        if 17 <= position <= 17 + 60 - 6
    ] == standalone


def test_similarity_reflects_text_overlap(spark):
    words = random_text(1, 2_000).split()
    other_words = random_text(2, 2_000).split()
    blocks = [words[i : i + 20] for i in range(0, 2_000, 20)]
    random.Random(1).shuffle(blocks)
    variants = [
        words,
        other_words,
        words[:1_000] + other_words[:1_000],
        words[1_000:] + words[:1_000],
        sum(blocks, []),
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    identical, unrelated, half_overlap, rotated, shuffled = collect_similarities(
        spark, pairs
    )
    assert (
        (identical, unrelated) == (1, 0)
        and half_overlap == pytest.approx(0.5, abs=0.03)
        and rotated > 0.99
    )
    assert 0.5 < shuffled < 0.75


def test_short_text_similarity_varies_with_overlap(spark):
    halves = [
        [random_text(3 * num_words + n, num_words) for n in range(3)]
        for num_words in range(1, 9)
    ]
    edited = [(f"{prefix} {old}", f"{prefix} {new}") for prefix, old, new in halves]
    unrelated = [(f"{prefix} {old}", random_text(99, 10)) for prefix, old, _ in halves]
    contained = [
        (random_text(1, 5), random_text(1, num_words))
        for num_words in (5, 6, 12, 17, 18, 40, 400)
    ]
    scores = collect_similarities(
        spark, [*edited, *unrelated, *contained, (" two\n words", "two words")]
    )
    assert all(0.25 < score < 0.7 for score in scores[:8]) and max(scores[8:16]) < 0.1
    assert (
        all(higher > lower > 0 for higher, lower in pairwise(scores[16:-1]))
        and scores[16] == scores[-1] == 1
    )


def reference_similarity(*fingerprints: str) -> float:
    def build_weighted_features(parsed: dict) -> set[tuple]:
        anchors = list(zip(parsed["positions"], parsed["hashes"]))
        bigrams = [
            (anchor_hash, next_hash, next_pos - pos)
            for (pos, anchor_hash), (next_pos, next_hash) in pairwise(anchors)
        ]
        return {*product([*parsed["hashes"], *bigrams], range(5)), *zip(parsed["ends"])}

    first, second = (
        build_weighted_features(json.loads(fingerprint)) for fingerprint in fingerprints
    )
    return 2 * len(first & second) / (len(first) + len(second))


def test_similarity_depends_only_on_fingerprints(spark):
    texts = [
        None,
        "a",
        *(
            f"{random_text(1, prefix_len)} {random_text(2, suffix_len)}"
            for prefix_len in (1, 3, 8, 300)
            for suffix_len in (0, 2, 9, 300)
        ),
    ]
    docs_df = make_documents(spark, enumerate(texts))
    fingerprints = [
        fingerprint
        for (fingerprint,) in docs_df.select(
            to_fingerprint(extract_anchors(col("text")))
        ).collect()
    ]
    expected = pytest.approx(
        [reference_similarity(*pair) for pair in product(fingerprints, repeat=2)]
    )
    assert collect_similarities(spark, list(product(texts, repeat=2))) == expected
    pairs_df = make_df(
        spark, {"first": "string", "second": "string"}, product(fingerprints, repeat=2)
    )
    parsed_df = pairs_df.select(
        *(parse_fingerprint(pairs_df[side]).alias(side) for side in pairs_df.columns)
    )
    assert [
        score
        for (score,) in parsed_df.select(
            dice_similarity(col("first"), col("second"))
        ).collect()
    ] == expected


def test_only_duplicate_corpus_documents_share_a_fingerprint(spark, data_dir):
    fingerprints = dict(queries.document_fingerprints(spark, data_dir).collect())
    pairs = {
        (tuple(row["text"].split()), fingerprints[row["doc_id"]])
        for row in read_rows(data_dir, "documents")
    }
    assert (
        len(fingerprints)
        > len(pairs)
        == len(dict(pairs))
        == len(set(fingerprints.values()))
    )


def test_extracts_anchors_from_text_without_spaces(spark):
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=600)))
    assert collect_similarities(spark, [(text[:400], text[200:])]) == [
        pytest.approx(0.5, abs=0.06)
    ]


def test_edge_case_texts_share_a_fingerprint_only_when_words_match(spark):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    rows = docs_df.select(
        "text", to_fingerprint(extract_anchors(col("text")))
    ).collect()
    pairs = {(tuple((text or "").split()), fingerprint) for text, fingerprint in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert collect_similarities(spark, [(None, ""), ("", "word")]) == [1, 0]
    assert collect_anchors(spark, []) == []


def test_finds_shared_passages_at_expected_offsets(spark):
    passage_a = random_text(1, 60)
    passage_b = random_text(2, 25)
    pairs = [
        (
            0,
            f"{random_text(3, 10)} {passage_a} {random_text(4, 30)} {passage_b}",
            f"{passage_b} {random_text(5, 15)} {passage_a} {random_text(6, 5)}",
        ),
        (1, passage_a, passage_b),
        (2, None, passage_a),
        (3, None, ""),
        (4, "again " * 50_000, "again " * 50_000),
    ]
    texts_df = spark.createDataFrame(pairs, "pair int, first string, second string")
    anchors_df = texts_df.select(
        "pair",
        *(extract_anchors(col(side)).alias(side) for side in ("first", "second")),
    )
    passages = dict(
        anchors_df.select(
            "pair", find_shared_passages(col("first"), col("second"))
        ).collect()
    )
    assert [len(passages[pair_id]) for pair_id in range(5)] == [2, 0, 0, 1, 1]
    for passage, (first_start, second_start, num_words) in zip(
        passages[0], [(10, 40, 60), (100, 0, 25)]
    ):
        assert passage.second_at - passage.first_at == second_start - first_start
        assert (
            0 <= passage.first_at - first_start <= 4
            and 0 <= first_start + num_words - passage.first_at - passage.words <= 4
        )


def test_reports_every_occurrence_of_repeated_passage(spark):
    def make_repeated_text(seed: int, copies: int) -> str:
        return " ".join(
            f"{random_text(1, 40)} {random_text(seed + n, 10)}" for n in range(copies)
        )

    copy_counts = [(2, 1), (1, 3), (2, 2), (3, 5), (500, 400)]
    rows = [
        (
            n,
            make_repeated_text(1_000, first_copies),
            make_repeated_text(2_000, second_copies),
        )
        for n, (first_copies, second_copies) in enumerate(copy_counts)
    ]
    texts_df = spark.createDataFrame(rows, "pair int, first string, second string")
    anchors_df = texts_df.select(
        "pair",
        *(extract_anchors(col(side)).alias(side) for side in ("first", "second")),
    )
    passages = dict(
        anchors_df.select(
            "pair", find_shared_passages(col("first"), col("second"))
        ).collect()
    )
    for (pair_id, first, second), (first_copies, second_copies) in zip(
        rows, copy_counts
    ):
        assert len(passages[pair_id]) == max(first_copies, second_copies)
        assert {passage.first_at // 50 for passage in passages[pair_id]} == set(
            range(first_copies)
        )
        assert {passage.second_at // 50 for passage in passages[pair_id]} == set(
            range(second_copies)
        )
        first, second = first.split(), second.split()
        for first_start, second_start, num_words in passages[pair_id]:
            assert (
                num_words >= 32
                and first[first_start : first_start + num_words]
                == second[second_start : second_start + num_words]
            )
