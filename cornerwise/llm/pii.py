"""PII detection by bootstrapping from seed entities (Brin, 1998; Agichtein and Gravano, 2000).

Seeds are identifiers that are supplied or recognised directly. Their adjacent words become context
patterns. A pattern is trusted if a large share of its corpus occurrences are adjacent to known
identifiers, and identifier-like strings adjacent to a trusted pattern are added to the known set.
Scoring iterates over this bipartite graph of patterns and instances until no new instances are found.

All processing runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cornerwise.llm.corpus import (
    join_results_to_docs,
    bind_once,
    row_key,
    select_texts,
    text_or_empty,
    window_starts,
)
from cornerwise.llm.masks import apply_masks
from cornerwise.operators.skew import (
    get_broadcast_threshold,
    lookup_join,
    add_group_aggregates,
)
from cornerwise.sources.folders import (
    materialize,
    materialize_with_count,
    materialize_result,
)

# Base PII formats, in reporting order. The lookbehinds and possessive quantifiers do not affect the
# matches; they prevent quadratic backtracking and deep recursion on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = [*PII_PATTERNS, DISCOVERED_KIND]

# An identifier-like string that follows one of these labels is also a seed.
SEED_LABELS = (
    "account number",
    "api key",
    "iban",
    "passport",
    "passport number",
    "password",
    "ssn",
)

# Generated key format. A match supports its context patterns, but is reported only if one of them is trusted.
HEX_KEY_PATTERN = r"(?i)\A(?=[0-9]*+[a-f])[0-9a-f]{32,}+\z"
# Checksums share that format, so the words that introduce them are excluded from context patterns.
CHECKSUM_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "revision",
    "sha",
    "sum",
)

# Extraction candidates: six or more grouped digits, a handle, or six or more characters including a digit or @.
_IDENTIFIER_LIKE = (
    r"(?<![\p{L}\p{N}_@+(])(?<![A-Za-z0-9][./-])(?:"
    r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![\p{L}_@])"
    r"|@[A-Za-z0-9_]{3,}+"
    r"|(?=(?:[A-Za-z]++[._/+-]?+)*+[0-9@])(?=[A-Za-z0-9._@/+-]{5}[._@/+-]?[A-Za-z0-9])"
    r"[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+)"
)
_CONTEXT_CHARS = 80
# The most punctuation or whitespace allowed between an instance and an adjacent context word.
_CONTEXT_SEPARATOR = r"[^\p{L}\p{N}]{0,4}"
_SPAN_KEY = ["row", "start", "end"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Seed settings and thresholds for bootstrapping.

    A pattern is trusted once it has `min_support` distinct known instances and reaches `min_confidence`.
    Its confidence is the sum of the instance confidences over its occurrences, divided by the corpus
    frequency of its phrase plus one. Seeds have confidence 1, and a discovered instance inherits that of its
    best pattern. Confidence therefore decays with each hop from the seeds, which prevents semantic drift.

    Seeds are the base spans, `seed_entities` and values that follow one of `seed_labels`. Strings matching
    `key_format` are weak seeds: they contribute `key_confidence`, but are reported only if discovered.
    """

    min_support: int = 3
    min_confidence: float = 0.4
    seed_labels: Sequence[str] = SEED_LABELS
    seed_entities: Sequence[str] = ()
    key_format: str | None = HEX_KEY_PATTERN
    key_confidence: float = 0.8
    ignored_words: Sequence[str] = CHECKSUM_WORDS


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octet_pattern = "^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern)),
        )
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _context_phrases(context: Column, side: str) -> Column:
    """Return the unigram and bigram of `context` that are adjacent to the instance on the given side."""
    adjacency_pattern = (
        rf"\p{{L}}{_CONTEXT_SEPARATOR}\z"
        if side == "before"
        else rf"\A{_CONTEXT_SEPARATOR}\p{{L}}"
    )

    def adjacent_ngrams(words: Column) -> Column:
        ngrams = {
            size: F.slice(words, -size if side == "before" else 1, size)
            for size in (1, 2)
        }
        phrases = (
            when(F.size(ngram) == size, array_join(ngram, " "))
            for size, ngram in ngrams.items()
        )
        return array_compact(array(*phrases))

    return bind_once(
        _extract_words(when(context.rlike(adjacency_pattern), context).otherwise("")),
        adjacent_ngrams,
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return `row, kind, start, end, value, before, after` for base matches and identifier-like strings.

    Each text is split on each pattern's matches. The gaps provide the contexts and cumulative lengths
    provide the offsets, so the cost stays linear even if a text consists entirely of matches.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all("text", lit(pattern), 0),
                lambda value, i: struct(
                    lit(kind).alias("kind"),
                    i.alias("n"),
                    value.alias("value"),
                    (length(gaps[i]) + length(value)).alias("advance"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        return bind_once(split("text", pattern), build_match_structs)

    patterns = PII_PATTERNS | {DISCOVERED_KIND: _IDENTIFIER_LIKE}
    texts = select_texts(docs).filter(col("text").rlike("[0-9@]"))
    matches = texts.select(row_key().alias("row"), "text").select(
        "row",
        inline(
            concat(
                *(extract_matches(kind, pattern) for kind, pattern in patterns.items())
            )
        ),
    )
    offset_window = (
        Window.partitionBy("row", "kind")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_spans = (
        matches.distinct()
        .repartition("row")
        .withColumn("end", F.sum("advance").over(offset_window))
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid(col("kind"), col("value")))
    )
    is_base = col("kind") != DISCOVERED_KIND
    prev_base_end = F.max(when(is_base, col("end"))).over(
        Window.partitionBy("row").orderBy("start")
    )
    next_base_start = F.min(when(is_base, col("start"))).over(
        Window.partitionBy("row").orderBy(desc("start"))
    )
    overlaps_base = (
        (prev_base_end > col("start")) | (next_base_start < col("end"))
    ).eqNullSafe(True)
    mentions = valid_spans.withColumn("wanted", is_base | ~overlaps_base).filter(
        "wanted"
    )
    contexts = (
        _context_phrases(col(side), side).alias(side) for side in ("before", "after")
    )
    return mentions.select(*_SPAN_KEY, "kind", "value", *contexts)


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Return corpus-wide `phrase, occurrences` for the hashed unigrams and bigrams in `target_phrases`."""
    target_phrases, n_targets = materialize_with_count(target_phrases)
    tokenized = docs.select(_extract_words(text_or_empty()).alias("words"))
    phrases = tokenized.select(
        "words", explode(window_starts(col("words"), 1)).alias("n")
    ).selectExpr(
        "stack(2, xxhash64(words[n]), xxhash64(concat(words[n], ' ', get(words, n + 1)))) AS phrase"
    )
    count_expr = count("*").alias("occurrences")
    if n_targets <= get_broadcast_threshold(docs.sparkSession):
        return (
            phrases.join(broadcast(target_phrases), "phrase", "left_semi")
            .groupBy("phrase")
            .agg(count_expr)
        )
    return phrases.groupBy("phrase").agg(count_expr).join(target_phrases, "phrase")


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `pattern, value, share` edges, where `share` is the instance's fraction of the pattern's occurrences.

    Patterns with fewer than `min_support` distinct instances can never be trusted and are pruned.
    """
    contexts = mentions.selectExpr(
        "value", "stack(2, 'before', before, 'after', after) AS (side, phrases)"
    )
    phrases = contexts.selectExpr("value", "side", "explode(phrases) AS words")
    phrases = phrases.filter(
        ~exists(split("words", " "), lambda word: word.isin(list(config.ignored_words)))
    )
    edges = phrases.groupBy(struct("side", "words").alias("pattern"), "value").count()
    edges_with_counts = add_group_aggregates(
        edges, "pattern", "value", count("*").alias("instances")
    )
    edges = materialize(
        edges_with_counts.filter(col("instances") >= config.min_support)
    )
    edges = edges.withColumn("phrase", xxhash64("pattern.words"))
    joined = lookup_join(
        edges, _count_phrases(docs, edges.select("phrase").distinct()), "phrase"
    )
    return materialize(
        joined.selectExpr("pattern", "value", "count / (occurrences + 1) AS share")
    )


def _select_seeds(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return `value, kind, is_weak` for each distinct seed."""
    is_labelled = exists("before", lambda phrase: phrase.isin(list(config.seed_labels)))
    is_strong = (
        (col("kind") != DISCOVERED_KIND)
        | is_labelled
        | col("value").isin(list(config.seed_entities))
    )
    is_key = col("value").rlike(config.key_format) if config.key_format else lit(False)
    by_value = (
        mentions.withColumn("is_weak", ~is_strong)
        .filter(is_key | ~col("is_weak"))
        .groupBy("value")
    )
    return materialize(
        by_value.agg(F.min("kind").alias("kind"), bool_and("is_weak").alias("is_weak"))
    )


def _bootstrap_instances(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `value, confidence, found_by` for the strong seeds and all instances of trusted patterns."""
    known = seeds.filter("NOT is_weak").selectExpr(
        "value", "1D AS confidence", "string(NULL) AS found_by"
    )
    weak = seeds.filter("is_weak").select("value", lit(config.key_confidence))
    pattern_label_sql = (
        "format_string(IF(pattern.side = 'before', '%s _', '_ %s'), pattern.words)"
    )
    best_pattern = expr(f"max(struct(confidence, {pattern_label_sql} AS found_by))")
    while True:
        evidence = (
            known.drop("found_by")
            .union(weak)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        scored = (
            graph.join(evidence, "value")
            .groupBy("pattern")
            .agg(
                count("*").alias("support"),
                expr("least(round(sum(share * confidence), 9), 1D) AS confidence"),
            )
        )
        trusted = scored.filter(
            (col("support") >= config.min_support)
            & (col("confidence") >= config.min_confidence)
        )
        candidates = (
            lookup_join(graph, trusted, "pattern")
            .groupBy("value")
            .agg(best_pattern.alias("best"))
        )
        new, n_new = materialize_with_count(
            candidates.join(known, "value", "left_anti").select("value", "best.*")
        )
        if not n_new:
            return known
        known = known.union(new)


def _build_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = materialize(_extract_mentions(docs))
    is_base = col("kind") != DISCOVERED_KIND
    known = _bootstrap_instances(
        _build_pattern_graph(docs, mentions, config),
        _select_seeds(mentions, config),
        config,
    )
    base = mentions.filter(is_base).select(
        *_SPAN_KEY, "kind", lit(1.0).alias("confidence")
    )
    discovered = lookup_join(
        mentions.filter(~is_base).select(*_SPAN_KEY, "kind", "value"), known, "value"
    ).drop("value")
    spans = base.unionByName(discovered, allowMissingColumns=True)
    ranked_span = struct(
        array_position(lit(KINDS), col("kind")),
        struct("kind", "start", "end", "confidence", "found_by").alias("span"),
    )
    return spans.groupBy("row").agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans")
    )


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect PII and return `doc_id, spans` for each row.

    Spans are `kind, start, end, confidence, found_by` structs, sorted in `KINDS` order and then by start.
    Offsets are zero-based code points, end-exclusive. Base spans are the leftmost matches of each format
    that pass validation: IP octets up to 255, cards of 13 to 19 digits with a valid Luhn check digit, and
    phones of 9 to 15 digits. They may overlap across kinds, but a discovered span never overlaps a base span.
    `found_by` is the pattern that discovered the value. Rows with a null or duplicate ID get the spans of
    their own text. Duplicate rows count once as evidence, but every copy counts towards phrase occurrences.
    """
    return join_results_to_docs(
        docs, materialize_result(lambda: _build_spans(docs, config)), "spans"
    )


def evaluate_holdout_recall(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig(), num_folds: int = 5
) -> DataFrame:
    """Return `kind, withheld, rediscovered`: counts of distinct seeds held out and recovered by bootstrapping.

    A seed is held out if its CRC-32 is divisible by `num_folds`. The recovered fraction estimates recall on unseen
    identifiers of that kind without labelled data. Kinds with no held-out seeds are omitted.
    """

    def count_rediscovered() -> DataFrame:
        mentions = materialize(_extract_mentions(docs))
        seeds = _select_seeds(mentions, config)
        is_holdout = crc32("value") % num_folds == 0
        known = _bootstrap_instances(
            _build_pattern_graph(docs, mentions, config),
            seeds.filter(~is_holdout),
            config,
        )
        by_kind = seeds.filter(is_holdout).join(known, "value", "left").groupBy("kind")
        return by_kind.agg(
            count("*").alias("withheld"), count("found_by").alias("rediscovered")
        )

    return materialize_result(count_rediscovered)


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each `detect_pii` span with its kind, such as `<email>`, preserving all rows and columns of `docs`.

    Overlapping spans merge into one mask named after the earliest span, with ties going to the longest.
    Texts without spans, including nulls, are unchanged.
    """
    return apply_masks(docs, materialize_result(lambda: _build_spans(docs, config)))
