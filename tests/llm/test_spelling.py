"""Test spelling variants against a brute-force all-pairs reference and SQL. The misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cornerwise.llm import queries, queries_sql, spelling
from cornerwise.llm.edit_tiles import find_single_edit_pairs
from cornerwise.llm.spelling import find_spelling_variants, extract_words
from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import make_df


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: correction
        for word, correction in top_neighbor.items()
        if counts[correction] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    pairs = ((word, corrections.get(word)) for word in counts)
    return [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(correction),
        )
        for word, correction in pairs
    ]


def make_occurrences(spark, counts: dict[str | None, int]):
    counts_df = make_df(spark, {"word": "string", "n": "int"}, counts.items())
    return counts_df.withColumn("group", expr("explode(sequence(1, n))"))


@settings(deadline=None)
@given(st.data(), st.integers(1, 5))
def test_single_edit_pairs_match_brute_force(data, length):
    words = data.draw(
        st.lists(
            st.text("ab\0\U0001f94a", min_size=length - 1, max_size=length), unique=True
        )
    )
    tiles = find_single_edit_pairs(
        pa.array(words, pa.string()), np.zeros(len(words)), length
    )
    actual = [
        (words[i], words[j])
        for first, second, _ in tiles
        for i, j in zip(first, second)
    ]
    expected = [
        pair
        for pair in combinations(words, 2)
        if is_one_edit_apart(*pair) and length in map(len, pair)
    ]
    assert sorted(actual) == sorted(expected)


def test_group_can_span_multiple_blocks():
    words = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    groups = np.arange(len(words)) // 250
    actual = [
        pair
        for first, second, _ in find_single_edit_pairs(pa.array(words), groups, 3)
        for pair in zip(first, second)
    ]
    pairs = combinations(range(len(words)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if groups[a] == groups[b] and is_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("group_words", [spelling.MAX_WORDS_PER_GROUP, 6])
def test_variants_match_brute_force(spark, at_any_size, group_words):
    rng = random.Random(2)
    words = [
        "".join(rng.choices("aaabÿ\U0001f94a", k=rng.randint(1, 7))) for _ in range(500)
    ]
    words += [
        "sharedstem" + "".join(rng.choices("abc", k=rng.randint(2, 4)))
        for _ in range(200)
    ]
    counts = {word: rng.choice([1, 2, 2, 19, 20, 20, 200]) for word in words}
    occurrences_df = with_clashing_columns(
        make_occurrences(spark, counts | {None: 5, "": 5})
    )
    variants_df = find_spelling_variants(
        occurrences_df, min_length=1, group_words=group_words
    )
    assert_rows(
        variants_df,
        reference_variants({word: n for word, n in counts.items() if n >= 2}),
    )


def test_group_size_is_bounded_for_words_with_shared_prefix(spark):
    vocabulary_df = spark.range(5_000).selectExpr(
        "concat('samestem', 10000 + id) AS word", "2L AS n"
    )
    group_sizes_df = (
        spelling._build_candidate_groups(vocabulary_df, 100).groupBy("group").count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_correction_chain_resolves_to_root(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaabbb": 2_000,
        "aaabbbb": 20_000,
        "aabbbbb": 200_000,
    }
    variants_df = find_spelling_variants(make_occurrences(spark, counts))
    assert_rows(variants_df, reference_variants(counts))
    assert {row["root"] for row in collect_rows(variants_df)} == {"aabbbbb"}


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "ab" * 300_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉCOLIER écolier2Écolier;écolier sixsix sixsix"),
        (2, f"{long_word} " * 20),
        *[(3, long_word[1:])] * 2,
    ]
    words_df = extract_words(with_clashing_columns(make_documents(spark, rows)))
    assert Counter(
        row["word"] for row in collect_rows(words_df.filter("doc_id = 1"))
    ) == {"Écolier": 2, "écolier": 2}
    expected = [(word, None, word, 2, 1, None) for word in ("Écolier", "écolier")]
    expected += [
        (long_word, None, long_word, 20, 1, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
    ]
    assert_rows(find_spelling_variants(words_df), expected)


def test_empty_input_has_no_variants_and_ratio_must_exceed_one(spark):
    words_df = extract_words(make_documents(spark, []))
    assert collect_rows(find_spelling_variants(words_df)) == []
    with pytest.raises(ValueError, match="more frequent"):
        find_spelling_variants(words_df, ratio=1)


def test_corpus_variants_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.spelling_variants(spark, data_dir),
        queries_sql.SPELLING_VARIANTS,
        data_dir,
    )
