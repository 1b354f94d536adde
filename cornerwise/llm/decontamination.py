"""Detect benchmark contamination in a corpus, including copies with changed numbers, names and units.

Texts are normalised to templates that replace such words with typed placeholders (slots). Sliding windows
of the document templates are hash-joined with those of the benchmark items. Matches with the same offset
between document and item form one occurrence of the item. An occurrence counts if it preserves the item's
wording, which rules out plain tables and lists, and if its slots are filled consistently: values that are
equal in the item are equal in the document, and distinct names stay distinct. Windows of plain lower-cased
words are matched too, so literal copies are detected regardless of case and punctuation. Boilerplate
shared by many different items, such as an instruction, is not treated as evidence for any of them.

The corpus is canonicalised once and never shuffled, and everything here runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cornerwise.llm.corpus import (
    join_results_to_docs,
    bind_once,
    row_key,
    text_or_empty,
    window_starts,
    exclude_rows,
)
from cornerwise.operators.skew import (
    get_broadcast_threshold,
    lookup_join,
    salted_join,
    add_bitmap_match_flag,
)
from cornerwise.sources.folders import (
    materialize,
    materialize_with_count,
    materialize_result,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# English number words, common units and currencies, and the pronouns that change with a name.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    % percent $ € £ ¥ dollar dollars euro euros cent cents usd eur gbp yen
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mi mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes hr hour hours day days week weeks month months year years
    degree degrees celsius fahrenheit kb mb gb tb
""".split()
PRONOUNS = "he she they him her them his hers their himself herself themselves".split()
# Words that start a question or a task. Capitalisation tags them as names, but they count as wording.
SENTENCE_STARTERS = """
    what which who whom whose when where why how if is are was were do does did can
    add subtract multiply divide calculate compute convert evaluate express find round simplify solve sort
""".split()

# Thai, Lao, Chinese and Japanese are written without spaces, so they are tokenised by character.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u2E80-\u9FFF"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+|[0-9]+(?:[.,][0-9]+)*+|[%\p{{Sc}}\p{{L}}]"
_OCCURRENCE_KEY = ["row", "item", "shift"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    A document leaks an item if its matching windows cover at least `min_tokens` of the item's tokens, or
    a `min_share` fraction of them.

    An item shorter than the window must match in full. An occurrence with changed slots must preserve half a
    window of the item's words, not necessarily adjacent, or else span the whole item and preserve its wording.
    An item below `min_template_tokens` or without any wording, such as a row of numbers, only matches literally.

    A window is boilerplate if it occurs in more than `most_templates` distinct item templates. Boilerplate
    tokens are excluded from both the matched count and the item's length, unless the item has no other tokens.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.5
    min_consistency: float = 0.75
    min_template_tokens: int = 4
    most_templates: int = 10


def canonical_forms(text: Column) -> Column:
    """Tokenise a text into the struct `words, template`: lower-cased tokens, without and with placeholders.

    Any mixed-case word is treated as a name. This includes the first word of a sentence, which is
    harmless because the same word fills that slot in a copy.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            when((word < ":") & (word >= "0") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(word.isin(PRONOUNS), PRONOUN)
            .when((token != word) & (token != upper(token)), NAME)
            .otherwise(word)
        )

    def build_forms(tokens: Column) -> Column:
        return bind_once(
            transform(tokens, lambda token: lower(token)),
            lambda words: struct(
                words.alias("words"),
                zip_with(tokens, words, to_template_token).alias("template"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), build_forms)


def _hash_windows(forms_df: DataFrame, key_col: str, widths: list[int]) -> DataFrame:
    """Hash every sliding window of each width, in both literal and template form.

    Returns `key_col`, `at, width, is_literal, window` and the fields of the `forms` struct, where `window`
    is the hash of the window's tokens. Spark does not copy the token arrays when they pass through a
    subsequent broadcast join.
    """
    stack_args = ", ".join(f"{width}, true, {width}, false" for width in widths)
    stacked = forms_df.selectExpr(
        key_col,
        "forms.*",
        f"stack({2 * len(widths)}, {stack_args}) AS (width, is_literal)",
    )
    with_form = stacked.withColumn(
        "form", when(col("is_literal"), col("words")).otherwise(col("template"))
    )
    exploded = with_form.select(
        "*", explode(window_starts(col("form"), col("width"))).alias("at")
    )
    hash_args = ", ".join(
        f"IF({n} < width, form[at + {n}], NULL)" for n in range(max(widths))
    )
    return exploded.selectExpr(
        "*", f"xxhash64(is_literal, {hash_args}) AS window"
    ).drop("form")


def _build_item_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    """Return `window, is_literal, item, item_at, before, after` for each window of the benchmark items.

    Each item also gets a template without name placeholders, to match copies that have lost their case.
    A placeholder-only window would match throughout any table or list, so it is anchored to the nearest
    fixed words: `before` and `after` hold each anchor's `word` and its offset (`step`) from the window start.
    Both are null for other windows. If a template has no fixed words, its names are used as anchors.
    """

    def get_anchor(offset_col: str) -> Column:
        anchor = struct(
            col(offset_col).alias("step"),
            get("words", col("at") + col(offset_col)).alias("word"),
        )
        return when(col(offset_col).isNotNull(), anchor)

    uncased = expr(
        f"zip_with(forms.words, forms.template, (word, slot) -> IF(slot = '{NAME}', word, slot))"
    )
    variants = items.union(
        items.withColumn("forms", col("forms").withField("template", uncased))
    )
    is_word = transform("forms.template", lambda slot: ~slot.startswith("<"))
    is_name = transform("forms.template", lambda slot: slot == NAME)
    is_fixed = when(array_contains(is_word, True), is_word).otherwise(is_name)
    is_fixed = when(col("may_vary"), is_fixed).otherwise(array())
    flagged = variants.withColumn("forms", col("forms").withField("is_fixed", is_fixed))
    by_width = (
        _hash_windows(flagged.filter(col("width") == width), "item", [width])
        for width in widths
    )
    windows = reduce(DataFrame.union, by_width).filter(
        "is_literal OR array_contains(is_fixed, true)"
    )
    with_offsets = windows.selectExpr(
        "*",
        "NOT is_literal AND NOT array_contains(slice(is_fixed, at + 1, width), true) AS is_bare",
        "IF(is_bare, -int(nullif(array_position(reverse(slice(is_fixed, 1, at)), true), 0)), NULL) AS back",
        "IF(is_bare, int(nullif(array_position(slice(is_fixed, at + 2, size(is_fixed)), true), 0)), NULL) AS ahead",
    )
    anchors = get_anchor("back").alias("before"), get_anchor("ahead").alias("after")
    return with_offsets.select(
        "window", "is_literal", "item", col("at").alias("item_at"), *anchors
    ).distinct()


def _exclude_boilerplate(
    items: DataFrame, windows: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the items with boilerplate token positions in `stock`, and the materialised windows to match on."""
    window_templates = windows.join(
        items.selectExpr("item", "xxhash64(forms.template) AS template"), "item"
    )
    shared = window_templates.groupBy("window").agg(
        count_distinct("template").alias("templates")
    )
    shared, n_shared = materialize_with_count(
        shared.filter(col("templates") > config.most_templates)
    )
    no_positions = array().cast("array<int>")
    if not n_shared:
        return items.withColumn("stock", no_positions), windows
    windows = lookup_join(windows, shared, "window", "left")
    starts = collect_set("item_at").alias("starts")
    boilerplate = (
        windows.filter("is_literal AND templates IS NOT NULL")
        .groupBy("item")
        .agg(starts)
    )
    positions = expr(
        "array_distinct(flatten(transform(starts, at -> sequence(at, at + width - 1))))"
    )
    flagged = items.join(boilerplate, "item", "left").withColumn(
        "all_stock", array_size(positions) == col("n_tokens")
    )
    items = materialize(
        flagged.withColumn(
            "stock", when(~col("all_stock"), positions).otherwise(no_positions)
        )
    )
    usable_windows = windows.join(items.select("item", "all_stock"), "item").filter(
        "templates IS NULL OR all_stock"
    )
    return items, materialize(usable_windows.drop("templates", "all_stock"))


def _match_windows(
    docs: DataFrame, index: DataFrame, size: int, widths: list[int]
) -> DataFrame:
    """Return `row, item, shift, item_at, is_literal, words` for each window a document shares with an item.

    `index` holds at most `size` item windows and is broadcast if small enough. Otherwise a bitmap of it is
    broadcast as a pre-filter, and only the candidate windows are shuffled, along with their context words.
    """
    probes = _hash_windows(
        docs.select(
            row_key().alias("row"), canonical_forms(text_or_empty()).alias("forms")
        ),
        "row",
        widths,
    )
    index = index.drop("is_literal")
    if size <= get_broadcast_threshold(docs.sparkSession):
        joined = probes.withColumn("inside", col("at")).join(broadcast(index), "window")
    else:
        lookbehind, lookahead = index.selectExpr(
            "coalesce(-min(before.step), 0)", "coalesce(max(after.step), 0)"
        ).first()
        candidates = add_bitmap_match_flag(
            probes, index.select("window"), size, "is_likely"
        ).filter("is_likely")
        context = f"slice(words, at - inside + 1, inside + {max(lookahead + 1, *widths)}) AS words"
        candidates = candidates.selectExpr(
            "row",
            "at",
            "width",
            "is_literal",
            "window",
            f"least(at, {lookbehind}) AS inside",
            context,
        )
        joined = salted_join(
            materialize(candidates), index, "window", "inner", spread_by=["row", "at"]
        )
    anchor_condition = """
        before IS NULL AND after IS NULL
        OR get(words, inside + before.step) = before.word OR get(words, inside + after.step) = after.word
    """
    match_cols = ["row", "item", "at - item_at AS shift", "item_at", "is_literal"]
    return materialize(
        joined.filter(anchor_condition).selectExpr(
            *match_cols, "slice(words, inside + 1, width) AS words"
        )
    )


def _score_occurrences(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Return each matched token with its `slot`, its item and document values, and its occurrence's `consistency`.

    Only slots whose value repeats in the item, and names merged with another name, are informative.
    Consistency is the fraction of these that are filled correctly, or 1 if there are none. Numbers are often
    equal by chance, so they are scored separately, with every preserved word counted as correct. `has_wording`
    indicates whether the occurrence preserves enough fixed words and names, as described in `MatchConfig`.
    """
    tokens = matches.select(
        *_OCCURRENCE_KEY,
        "item_at",
        "is_literal",
        posexplode("words").alias("step", "word"),
    )
    position = struct("item", (col("item_at") + col("step")).alias("at")).alias("place")
    matched_tokens = tokens.groupBy(*_OCCURRENCE_KEY, position, "word").agg(
        bool_or("is_literal").alias("is_literal")
    )
    item_tokens = items.selectExpr(
        "*", "posexplode(forms.template) AS (at, slot)"
    ).selectExpr(
        "struct(item, at) AS place",
        *("item_id", "n_tokens", "n_wording", "width", "slot"),
        "forms.words[at] AS original",
        "array_contains(stock, at) AS is_stock",
        "n_tokens - size(stock) AS n_own",
    )
    aligned = lookup_join(matched_tokens, item_tokens, "place").repartition(
        "row", "item"
    )

    by_original = Window.partitionBy(*_OCCURRENCE_KEY, "slot", "original")
    by_doc_word = Window.partitionBy(*_OCCURRENCE_KEY, "slot", "word")
    is_split = F.min("word").over(by_original) != F.max("word").over(by_original)
    is_merged = (col("slot") == NAME) & (
        F.min("original").over(by_doc_word) != F.max("original").over(by_doc_word)
    )
    is_informative = col("slot").isin(NUMBER, NAME, UNIT) & (
        (count("*").over(by_original) > 1) | is_merged
    )
    scored = aligned.withColumn(
        "is_right", when(is_informative, ~is_split & ~is_merged).cast("int")
    )
    by_occurrence = Window.partitionBy(*_OCCURRENCE_KEY)
    is_preserved = ~col("slot").isin(NUMBER, UNIT, PRONOUN) & (
        col("word") == col("original")
    )
    n_preserved = count_if(is_preserved).over(by_occurrence)
    is_full_match = count("*").over(by_occurrence) == col("n_tokens")
    number_scores, other_scores = (
        when(condition, col("is_right"))
        for condition in (col("slot") == NUMBER, col("slot") != NUMBER)
    )
    number_consistency = try_divide(
        F.sum(number_scores).over(by_occurrence) + n_preserved,
        count(number_scores).over(by_occurrence) + n_preserved,
    )
    consistency = least(
        number_consistency, avg(other_scores).over(by_occurrence), lit(1.0)
    )
    has_wording = (2 * n_preserved >= col("width")) | is_full_match & (
        n_preserved >= col("n_wording")
    )
    return scored.withColumns({"consistency": consistency, "has_wording": has_wording})


def _items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Deduplicate and tokenise the benchmark into `item, item_id, forms, n_tokens, width, n_wording, may_vary`.

    `item` is a surrogate key that distinguishes items sharing an id. An item's wording is its fixed words
    and sentence starters or, if it has none, its names.
    """
    deduplicated = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    forms = canonical_forms(col("text")).alias("forms")
    tokenized = materialize(
        deduplicated.select(xxhash64("item_id", "text").alias("item"), "item_id", forms)
    )
    with_lengths = tokenized.selectExpr(
        "*",
        "size(forms.words) AS n_tokens",
        f"least(n_tokens, {config.window}) AS width",
    )
    wording = F.filter(
        "forms.words",
        lambda word, i: (col("forms.template")[i] == word)
        | word.isin(SENTENCE_STARTERS),
    )
    names = F.filter("forms.template", lambda slot: slot == NAME)
    n_wording = F.size(when(F.size(wording) > 0, wording).otherwise(names))
    allows_variants = col("n_tokens") >= config.min_template_tokens
    return with_lengths.withColumns(
        {"n_wording": n_wording, "may_vary": allows_variants}
    ).filter("n_tokens > 0")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `row, item_id, matched_tokens, share, changed_slots` for each item that a document leaks."""

    def compute() -> DataFrame:
        items = _items(benchmark, config)
        widths = sorted(items.agg(collect_set("width")).first()[0]) or [1]
        windows, n_windows = materialize_with_count(_build_item_windows(items, widths))
        items, index = _exclude_boilerplate(items, windows, config)
        tokens = _score_occurrences(
            _match_windows(docs, index, n_windows, widths), items
        )
        is_variant = col("has_wording") & (col("consistency") >= config.min_consistency)
        valid_tokens = tokens.filter(
            (col("is_literal") | is_variant) & ~col("is_stock")
        )
        pair_key = ["row", "item", "item_id", "n_own"]
        positions = valid_tokens.groupBy(*pair_key, "place").agg(
            expr("bool_and(word <> original) AS is_changed")
        )
        pairs = positions.groupBy(*pair_key).agg(
            expr("count(*) AS matched_tokens"),
            expr("count(*) / n_own AS share"),
            expr("count_if(is_changed) AS changed_slots"),
        )
        is_leak = (col("matched_tokens") >= config.min_tokens) | (
            col("share") >= config.min_share
        )
        return pairs.filter(is_leak).drop("item", "n_own")

    return materialize_result(compute)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id, leaks` for each row, with `item_id, matched_tokens, share, changed_slots` per leaked item.

    `benchmark` must have `item_id` and `text`. Null and empty texts on either side match nothing, and
    duplicate items count once. Rows and items with a null or duplicate id are evaluated on their own text.
    There is no minimum item length, so exclude items that are everyday phrases from `benchmark`.
    """
    leak = struct("item_id", "matched_tokens", "share", "changed_slots")
    leaks_by_row = (
        _find_leaks(docs, benchmark, config)
        .groupBy("row")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    return join_results_to_docs(docs, leaks_by_row, "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that leak any benchmark item, using the same criteria as `detect_contamination`."""
    return exclude_rows(
        docs, row_key(), _find_leaks(docs, benchmark, config).select("row").distinct()
    )
