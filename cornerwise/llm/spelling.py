"""Map rare spellings to frequent words at edit distance 1.

Words are compared in dense tiles, with blocking to avoid an all-pairs comparison. A single edit falls in one
half of a word and leaves the other unchanged, so a candidate group contains only words that match outside that
window. Oversized groups have their window bisected again. No pairs are missed, and each is counted only in the
window containing its first difference. Tasks emit a count and a best neighbour per word rather than all pairs.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    get,
    length,
    lit,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from cornerwise.llm.batches import run_starts
from cornerwise.llm.corpus import (
    bind_once,
    apply_text_changes,
    row_key,
    select_texts,
    text_or_empty,
)
from cornerwise.llm.edit_tiles import find_single_edit_pairs
from cornerwise.operators.skew import lookup_join
from cornerwise.sources.folders import (
    materialize,
    materialize_with_count,
    materialize_result,
)

LETTERS = r"A-Za-z\u00C0-\u00FF"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10
MAX_WORDS_PER_GROUP = 2_048

# Candidate groups are processed in batches of about this many code points.
_CODE_POINTS_PER_BATCH = 100_000
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return `doc_id, word` for each maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null and empty texts yield no rows. Duplicate input rows are not deduplicated.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    tokens = (
        select_texts(docs)
        .select("doc_id", explode_outer(matches).alias("run"))
        .filter("run IS NOT NULL")
    )
    lowercased = when(
        col("run").rlike("[A-Z]"), translate("run", ascii_uppercase, ascii_lowercase)
    )
    return tokens.select("doc_id", coalesce(lowercased, "run").alias("word"))


def _bisect_windows(entries: DataFrame) -> DataFrame:
    """Emit one row per half of each entry's window, hashing the text outside that half into the blocking key `group`.

    The window is `[low, high)` in a word of `length` code points. A shorter word is missing one code point in it.
    """
    midpoint = "shiftright(low + high, 1)"
    halves = entries.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    blocking_key = expr(
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    return halves.filter("low < high").withColumn("group", blocking_key)


def _build_candidate_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Assign each word, as both the longer and shorter side of a pair, to groups whose windows cover all positions.

    A group has at most `group_words` words, unless its window is a single position, giving one word per letter.
    """
    word_lengths = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS length"
    )
    entries = _bisect_windows(
        word_lengths.selectExpr("*", "0 AS low", "length AS high")
    )
    finalized = []
    while True:
        group_sizes = entries.filter("high - low > 1").groupBy("group").count()
        oversized, n_oversized = materialize_with_count(
            group_sizes.filter(col("count") > group_words).select("group")
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(lookup_join(entries, oversized, "group", "left_anti"))
        entries = materialize(
            _bisect_windows(lookup_join(entries, oversized, "group", "left_semi"))
        )


def _find_batch_neighbours(entries: pa.Table) -> pa.Table:
    """Return a `_NEIGHBOURS_SCHEMA` row for each entry that has neighbours within its group and window."""
    entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
    words = entries["word"].combine_chunks()
    lengths, groups, lows, highs = (
        entries[name].to_numpy() for name in ("length", "group", "low", "high")
    )
    n_neighbours = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    order = np.lexsort((groups, lengths))
    for bucket in np.split(order, run_starts(lengths[order])[1:]):
        for first, second, edit_pos in find_single_edit_pairs(
            words.take(bucket), groups[bucket], int(lengths[bucket[0]])
        ):
            pairs = bucket[np.stack([first, second])]
            pairs = pairs[
                :, (lows[pairs[0]] <= edit_pos) & (edit_pos < highs[pairs[0]])
            ]
            np.add.at(n_neighbours, pairs.ravel(), 1)
            np.minimum.at(best, pairs.ravel(), pairs[::-1].ravel())
    matched = n_neighbours.nonzero()[0]
    columns = [
        words.take(matched),
        n_neighbours[matched],
        words.take(best[matched]),
        entries["n"].take(best[matched]),
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _with_preferred_forms(
    vocabulary: DataFrame, ratio: float, group_words: int
) -> DataFrame:
    """Return `word, n, n_near, form, form_n` for each word in a materialized vocabulary."""
    (n_code_points,) = vocabulary.agg(F.sum(length("word"))).first()
    n_batches = max(1, math.ceil(4 * (n_code_points or 0) / _CODE_POINTS_PER_BATCH))
    entries = _build_candidate_groups(vocabulary, group_words).withColumn(
        "bundle", pmod("group", lit(n_batches))
    )
    neighbours = entries.groupBy("bundle").applyInArrow(
        _find_batch_neighbours, _NEIGHBOURS_SCHEMA
    )
    words = (
        vocabulary.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            expr("max(n) AS n"),
            expr("coalesce(sum(n_near), 0) AS n_near"),
            expr(
                "min_by(best, struct(-best_n, best)) FILTER (WHERE best IS NOT NULL) AS form"
            ),
            expr("max(best_n) AS form_n"),
        )
    )
    meets_ratio = col("form_n") >= ratio * col("n")
    return words.withColumns(
        {name: when(meets_ratio, col(name)) for name in ("form", "form_n")}
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return `form, root` for forms that map to another form. Pointer jumping doubles the hops followed per pass."""
    forms = words.selectExpr("form AS word").distinct()
    roots = (
        words.filter("form IS NOT NULL")
        .join(forms, "word", "left_semi")
        .selectExpr("word AS form", "form AS root")
    )
    roots, n_updated = materialize_with_count(roots)
    while n_updated:
        joined = lookup_join(
            roots.drop("next"),
            roots.selectExpr("form AS root", "root AS next"),
            "root",
            "left",
        )
        roots, n_updated = materialize_with_count(
            joined.withColumn("root", coalesce("next", "root")), "next IS NOT NULL"
        )
    return roots.select("form", "root")


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = MIN_FREQUENCY_RATIO,
    group_words: int = MAX_WORDS_PER_GROUP,
) -> DataFrame:
    """Return `word, form, root, n, n_near, form_n` for each distinct `word` in, e.g., the output of `extract_words`.

    A word is included if it has at least `min_length` code points and its row count `n` is at least `min_count`.
    `n_near` is the number of included words that differ from it by one code point insertion, deletion or
    substitution. `form` is the most frequent of these neighbours, with ties broken by code-point order, provided
    its count `form_n` is at least `ratio` times `n`; otherwise both are null. `root` is the end of the chain of
    forms, or the word itself if it has no form.

    Words may be of any length and script. Null words, empty words and other columns are ignored, and empty
    input returns no rows. `group_words` bounds the work per task and does not affect the result.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or following forms would never end"
        )

    def compute_forms() -> DataFrame:
        counts = (
            occurrences.filter(length("word") >= max(min_length, 1))
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        return _with_preferred_forms(
            materialize(counts.filter(col("n") >= min_count)), ratio, group_words
        )

    words = materialize_result(compute_forms)
    with_roots = lookup_join(words, _resolve_roots(words), "form", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def normalize_spelling(
    docs: DataFrame,
    variants: DataFrame,
    min_length: int = MIN_LENGTH,
    letters: str = LETTERS,
) -> DataFrame:
    """Replace each word with its `root` from `find_spelling_variants`, preserving all rows and columns of `docs`.

    Words are matched as in `extract_words`. All-caps and initial capitals are preserved for A-Z only. Texts
    without variants, including nulls, are unchanged. Duplicate rows and rows sharing an ID are each normalized.
    """
    pattern = f"[{letters}]{{{max(min_length, 1)},}}+"
    tokens = regexp_extract_all(text_or_empty(), lit(pattern), 0)

    def build_corrections() -> DataFrame:
        token, root = col("run"), col("root")
        exploded = docs.select(row_key().alias("row"), "text").select(
            "row", posexplode(tokens).alias("place", "run")
        )
        words = exploded.withColumn(
            "word", translate(token, ascii_uppercase, ascii_lowercase)
        )
        matched = lookup_join(
            words, variants.filter("word <> root").select("word", "root"), "word"
        )
        upper_root = translate(root, ascii_lowercase, ascii_uppercase)
        cased_root = when(
            token.rlike("[a-z]"), overlay(root, substring(upper_root, 1, 1), 1)
        ).otherwise(upper_root)
        correction = struct(
            "place",
            when(token.rlike("^[A-Z]"), cased_root).otherwise(root).alias("run"),
        )
        return matched.groupBy("row").agg(collect_set(correction))

    def apply_corrections(text: Column, changes: Column) -> Column:
        def rank_token(pos: Column, rank: int, token: Column) -> Column:
            return struct(
                pos.alias("place"), lit(rank).alias("rank"), token.alias("run")
            )

        # Sorting places each correction immediately before the token it replaces.
        replacements = transform(
            changes, lambda change: rank_token(change["place"], 0, change["run"])
        )
        merged = sort_array(
            concat(
                replacements,
                transform(tokens, lambda token, pos: rank_token(pos, 1, token)),
            )
        )
        corrected = bind_once(
            merged,
            lambda arr: F.filter(
                arr, lambda token, i: ~get(arr, i - 1)["rank"].eqNullSafe(0)
            ),
        )
        return array_join(
            zip_with(
                split(text, pattern), corrected["run"], lambda a, b: concat_ws("", a, b)
            ),
            "",
        )

    return apply_text_changes(
        docs, materialize_result(build_corrections), apply_corrections
    )
