"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer, here a sequence of k words, is a closed syncmer if its smallest s-mer (s consecutive words) is
the first or the last one. Selection is context-free, so a passage yields the same anchors regardless of
its position or the surrounding text. About 2 / (k - s + 1) of the k-mers are anchors, and any passage
of 2k - s - 1 words contains one. Word anchors cover the start and end of a text poorly, which is all a
short text has, so every fingerprint also includes character-level syncmers of the prefix and suffix.

All functions build column expressions that run in the JVM and need no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cornerwise.llm.corpus import bind_once, window_starts

KMER_WORDS = 6
INNER_WORDS = 2
KMER_CHARACTERS = 4
INNER_CHARACTERS = 2
END_CHARACTERS = 32

# A word-level feature represents about this many times as much text as a character-level syncmer.
_WORD_WEIGHT = 5
_FINGERPRINT_FIELDS = ("positions", "hashes", "ends")

# Split on whitespace. East Asian scripts do not use it, so each of their characters counts as a word.
_WORD_PATTERN = r"[^\s\u2E80-\u9FFF]+|\S"


def _closed_syncmers(tokens: Column, k: int, s: int) -> Column:
    """Return a `positions, hashes` struct of the closed syncmers in an array of words or characters."""
    last_offset = k - s

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            inner = [smer_hashes[pos + i] for i in range(1, last_offset)]
            return least(smer_hashes[pos], smer_hashes[pos + last_offset]) <= (
                least(*inner) if last_offset > 2 else inner[0]
            )

        def hash_kmer(pos: Column) -> Column:
            return F.hash(
                smer_hashes[pos],
                *(
                    smer_hashes[pos + i]
                    for i in (*range(s, last_offset, s), last_offset)
                ),
            )

        def with_hashes(positions: Column) -> Column:
            return struct(
                positions.alias("positions"),
                transform(positions, hash_kmer).alias("hashes"),
            )

        return bind_once(
            F.filter(window_starts(smer_hashes, last_offset + 1), is_closed),
            with_hashes,
        )

    def hash_smer(pos: Column) -> Column:
        return xxhash64(tokens[pos], *(tokens[pos + i] for i in range(1, s)))

    return bind_once(transform(window_starts(tokens, s), hash_smer), select_syncmers)


def _end_syncmers(words: Column) -> Column:
    """Return the distinct character syncmer hashes of a text's prefix and suffix, padded so even one letter has some."""

    def hash_syncmers(affix: Column) -> Column:
        return bind_once(
            split(affix, ""),
            lambda chars: _closed_syncmers(chars, KMER_CHARACTERS, INNER_CHARACTERS)[
                "hashes"
            ],
        )

    def join_and_pad(start: int | Column) -> Column:
        padding = lit("\n" * (KMER_CHARACTERS - 1))
        return concat(
            padding, array_join(F.slice(words, start, END_CHARACTERS), " "), padding
        )

    length = lit(END_CHARACTERS)
    suffix_start = greatest(size(words) - END_CHARACTERS, lit(0)) + 1
    affixes = array(
        F.left(join_and_pad(1), length), F.right(join_and_pad(suffix_start), length)
    )
    return array_distinct(flatten(transform(affixes, hash_syncmers)))


def extract_anchors(text: Column, k: int = KMER_WORDS, s: int = INNER_WORDS) -> Column:
    """Return the closed syncmers of a text in order, as a struct of arrays.

    `positions` holds each anchor's word offset and `hashes` its 32-bit hash; `features` is derived from both.
    `ends` holds the character-level syncmer hashes. S-mers are compared by hash, and ties go to the first or
    last s-mer. A text too short to contain a word-level syncmer, such as a null or empty one, gets a single
    anchor that hashes all its words.
    """
    if not 0 < s < k - 1:
        raise ValueError(
            "an inner run must have at least one word and two fewer than the k-mer"
        )

    def build_anchors(words: Column) -> Column:
        def with_fallback_and_ends(found: Column) -> Column:
            fallback = struct(
                lit([0]).alias("positions"), array(F.hash(words)).alias("hashes")
            )
            return (
                when(size(found["hashes"]) > 0, found)
                .otherwise(fallback)
                .withField("ends", _end_syncmers(words))
            )

        return bind_once(_closed_syncmers(words, k, s), with_fallback_and_ends)

    return bind_once(
        bind_once(
            regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0),
            build_anchors,
        ),
        _with_features,
    )


def _with_features(found: Column) -> Column:
    """Add `features`: the distinct anchor hashes, plus a hash of each adjacent anchor pair and its distance."""
    positions = found["positions"]
    hashes = found["hashes"]

    def hash_adjacent_pair(i: Column) -> Column:
        return F.hash(hashes[i], hashes[i + 1], positions[i + 1] - positions[i])

    return found.withField(
        "features",
        array_union(hashes, transform(window_starts(hashes, 2), hash_adjacent_pair)),
    )


def to_fingerprint(found: Column) -> Column:
    """Serialize the result of `extract_anchors` to JSON, for storage and whole-document comparison."""
    return to_json(struct(*(found[name].alias(name) for name in _FINGERPRINT_FIELDS)))


def parse_fingerprint(fingerprint: Column) -> Column:
    """Deserialize the result of `to_fingerprint` back into an anchors struct."""
    return bind_once(
        from_json(
            fingerprint, ", ".join(f"{name} array<int>" for name in _FINGERPRINT_FIELDS)
        ),
        _with_features,
    )


def dice_similarity(first: Column, second: Column) -> Column:
    """Estimate the overlap of two texts, from 0 to 1, given their `extract_anchors` columns.

    Computes the weighted Dice coefficient of `features` and `ends`, using the same formula for texts of any
    length. Adjacent anchors must be equally far apart in both texts, so moving a passage is not penalized,
    but fragmenting it is. Needs only the two fingerprints and runs in time linear in their size.
    """
    weights = {"features": _WORD_WEIGHT, "ends": 1}.items()
    overlap = sum(
        weight * size(array_intersect(first[name], second[name]))
        for name, weight in weights
    )
    return (
        2
        * overlap
        / sum(
            weight * (size(first[name]) + size(second[name]))
            for name, weight in weights
        )
    )


def find_shared_passages(first: Column, second: Column, k: int = KMER_WORDS) -> Column:
    """Return `first_at, second_at, words` for each passage two texts share, given their `extract_anchors` columns.

    Anchors are matched by hash, and adjacent or overlapping matches with the same shift are chained into a
    passage. A passage is bounded by its outermost anchors, so each end can be up to k - s words short.
    Occurrences of a repeated anchor are matched in order, cycling through those of the text that has fewer.
    Every occurrence in either text is therefore matched, possibly in fragments, for the cost of a sort.
    Identical texts that are too short for a syncmer share one passage of k words.
    """

    def tag_with_side(found: Column, side: int) -> Column:
        def to_entry(anchor_hash: Column, pos: Column) -> Column:
            return struct(
                anchor_hash.alias("hash"), lit(side).alias("side"), pos.alias("at")
            )

        return zip_with(found["hashes"], found["positions"], to_entry)

    def match_anchors(entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            prev = get(entries, i - 1)
            curr = get(entries, i)
            return ~(
                (prev["hash"] == curr["hash"]) & (prev["side"] == curr["side"])
            ).eqNullSafe(True)

        def match_occurrences(start: Column, middle: Column, end: Column) -> Column:
            def to_match(i: Column) -> Column:
                left = entries[start + i % (middle - start)]
                right = entries[middle + i % (end - middle)]
                return struct(
                    (right["at"] - left["at"]).alias("shift"), left["at"].alias("at")
                )

            indices = sequence(lit(0), greatest(middle - start, end - middle) - 1)
            return when(
                entries[start]["hash"] == entries[middle]["hash"],
                transform(indices, to_match),
            )

        def match_groups(bounds: Column) -> Column:
            return transform(
                window_starts(bounds, 3),
                lambda i: match_occurrences(bounds[i], bounds[i + 1], bounds[i + 2]),
            )

        return sort_array(
            flatten(
                array_compact(
                    bind_once(
                        F.filter(window_starts(entries, 0), is_boundary), match_groups
                    )
                )
            )
        )

    def chain_matches(matches: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            prev = get(matches, i - 1)
            curr = get(matches, i)
            return ~(
                (prev["shift"] == curr["shift"]) & (curr["at"] - prev["at"] <= k)
            ).eqNullSafe(True)

        def to_passage(first_match: Column, last_match: Column) -> Column:
            offsets = first_match["at"].alias("first_at"), (
                first_match["at"] + first_match["shift"]
            ).alias("second_at")
            return struct(
                *offsets, (last_match["at"] + k - first_match["at"]).alias("words")
            )

        def build_passages(bounds: Column) -> Column:
            return transform(
                window_starts(bounds, 2),
                lambda i: to_passage(matches[bounds[i]], matches[bounds[i + 1] - 1]),
            )

        return sort_array(
            bind_once(F.filter(window_starts(matches, 0), is_boundary), build_passages)
        )

    return bind_once(
        bind_once(
            sort_array(concat(tag_with_side(first, 0), tag_with_side(second, 1))),
            match_anchors,
        ),
        chain_matches,
    )
