"""Tests for detecting verbatim and re-parameterised leaks of synthetic questions, plus an n-gram check of the corpus."""

import random
import re

from cornerwise.llm import queries
from cornerwise.llm.decontamination import detect_contamination, drop_contaminated
from cornerwise.operators.skew import BROADCAST_ROWS_CONF
from cornerwise.session import configured
from cornerwise.sources.tables import read_input_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.executions import recorded
from tests.support.tables import make_df, read_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} at the gate. "
    "Then {} carries {} baskets home for {}. How many {} has {} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", "Ada", 12, "Ben", "miles", "she"
)
CHINESE_QUESTION = "一个农夫有3只鸭子，每天能得到几个蛋？"
DUCKS_TEMPLATE = (
    "{} has {} ducks and each duck lays {} eggs. How many eggs are there altogether?"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "What is 17 times 23, exactly?"),
    (3, "1 2 3 5 8 13 21 34 55 89 144 233 377 610"),
    (4, "Yes or no?"),
    (None, random_text(0, 40)),
    (5, None),
    (6, ""),
    (7, CHINESE_QUESTION),
    (8, DUCKS_TEMPLATE.format("Janet", 3, 3)),
]
# Maps each text to its expected leaks as (item_id, matched_tokens, changed_slots) tuples.
CASES = {
    ORIGINAL_QUESTION: [(1, 29, 0)],
    ORIGINAL_QUESTION.upper().replace(" ", "!! "): [(1, 29, 0)],
    ORIGINAL_QUESTION.title(): [(1, 29, 0)],
    QUESTION_TEMPLATE.format(
        "Cy", "4.5", "km", "Dee", "Cy", "seven", "Dee", "km", "he"
    ): [(1, 29, 9)],
    QUESTION_TEMPLATE.format(
        "Ada", 9, "miles", "Ben", "Ada", "1,000", "Ben", "miles", "she"
    ).lower(): [(1, 29, 2)],
    QUESTION_TEMPLATE.format("Cy", 4, "km", "Dee", "Eve", 7, "Flo", "hours", "he"): [],
    QUESTION_TEMPLATE.format("Cy", 4, "km", "Cy", "Cy", 7, "Cy", "km", "he"): [],
    " ".join(ORIGINAL_QUESTION.split()[:13]): [(1, 13, 0)],
    " ".join(ORIGINAL_QUESTION.split()[:9]): [],
    "What is 5 times 6, exactly?": [(2, 6, 2)],
    "1 2 3 5 8 13 21 34 55 89 144 233 377 610": [(3, 14, 0)],
    " ".join(map(str, range(100, 140))): [],
    "Yes or no?": [(4, 3, 0)],
    "Maybe or no?": [],
    f"今天的问题是{CHINESE_QUESTION}请回答": [(7, 17, 0)],
    CHINESE_QUESTION.replace("3", "12"): [(7, 17, 1)],
    DUCKS_TEMPLATE.format("Carla", 4, 6): [(8, 16, 3)],
    f"{random_text(5, 80_000)} {random_text(0, 40)}": [(None, 40, 0)],
}
ROWS = [
    (n, f"{random_text(n + 10, n)} {text} {random_text(n + 50, 9)}")
    for n, text in enumerate(CASES)
]
ROWS += [(None, ORIGINAL_QUESTION), (9006, ORIGINAL_QUESTION), ROWS[0], *EDGE_CASE_ROWS]
EXPECTED_LEAKS = [*CASES.values(), *[[(1, 29, 0)]] * 3, *[[]] * len(EDGE_CASE_ROWS)]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        make_df(spark, {"item_id": "bigint", "text": "string"}, items)
    )


def assert_leaks(spark) -> None:
    result_df = detect_contamination(
        with_clashing_columns(make_documents(spark, ROWS)), make_benchmark(spark)
    )
    expected = [
        (doc_id, *([leak[n] for leak in leaks] for n in range(3)))
        for (doc_id, _), leaks in zip(ROWS, EXPECTED_LEAKS)
    ]
    assert_rows(
        result_df.select(
            "doc_id", "leaks.item_id", "leaks.matched_tokens", "leaks.changed_slots"
        ),
        expected,
    )


def test_detects_consistent_variants_without_false_positives(spark):
    assert_leaks(spark)


def test_detects_same_leaks_above_broadcast_threshold(spark, as_if_large):
    with configured(spark, {BROADCAST_ROWS_CONF: "60"}):
        assert_leaks(spark)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_clashing_columns(make_documents(spark, ROWS))
    assert_rows(
        drop_contaminated(docs_df, make_benchmark(spark)),
        [row for row, leaks in zip(collect_rows(docs_df), EXPECTED_LEAKS) if not leaks],
    )


def test_detects_slot_heavy_questions_but_ignores_tabular_text(spark):
    def format_number_range(start: int, count: int = 20) -> str:
        return ", ".join(map(str, range(start, start + count)))

    # The questions and their variants are synthetic, written for this test.
    items = [
        "Tom has 5 dollars and Mary has 3 dollars. How many dollars do they have?",
        "Tom ran 5 miles in 2 hours. Mary ran 3 miles in 1 hour. Who was faster?",
        "What is 15% of 80?",
        f"Find the median of {format_number_range(1)}.",
        f"{format_number_range(31)}: which comes next?",
        f"Sort {format_number_range(61)}.",
        "Tom Buys 5 Pens At 3 Dollars Each. What Does He Pay?",
        "Tom owes Mary 5 dollars.",
    ]
    cases = {
        "Tom has 7 dollars and Mary has 9 dollars. How many dollars do they have?": [
            (0, 15, 2)
        ],
        "Ann has 7 euros and Bob has 9 euros. How many euros do they have?": [
            (0, 15, 7)
        ],
        "Ann has 7 euros and Bob has 9 euros. How many euros": [(0, 12, 7)],
        "Ann has 7 euros and Ann has 9 miles. How many hours do they have?": [],
        "Ann ran 8 km in 4 hours. Bob ran 6 km in 1 hour. Who was faster?": [
            (1, 17, 7)
        ],
        "What is 20% of 50?": [(2, 6, 2)],
        "Revenue is 20% of 50.": [],
        f"Find the median of {format_number_range(100)}.": [(3, 24, 20)],
        f"{format_number_range(100, 5_000)}: which comes next?": [(4, 23, 20)],
        f"Sort {format_number_range(100)}.": [(5, 21, 20)],
        "Ann Buys 7 Pens At 2 Euros Each. What Does She Pay?": [(6, 12, 5)],
        "Ann owes Bob 7 euros.": [(7, 5, 4)],
        f"a table of {format_number_range(100, 5_000)}": [],
        f"Pages {format_number_range(100)}": [],
        "Ann 7 euros Bob 9 euros Cy 4 euros and Dee 2 euros Eve 6 euros": [],
        "Ann Lee 7 Oak Road 2 km North Bob Ray Her Flat": [],
    }
    docs_df = make_documents(
        spark,
        [
            (n, f"{random_text(n, n)} {text} {random_text(n + 50, n % 2)}")
            for n, text in enumerate(cases)
        ],
    )
    leaks_by_doc = dict(
        detect_contamination(
            docs_df, make_benchmark(spark, list(enumerate(items)))
        ).collect()
    )
    for n, (text, expected) in enumerate(cases.items()):
        assert [
            (leak.item_id, leak.matched_tokens, leak.changed_slots)
            for leak in leaks_by_doc[n]
        ] == expected, text[:80]
    clean_df = drop_contaminated(
        docs_df, make_benchmark(spark, list(enumerate(items)))
    ).select("doc_id")
    assert_rows(clean_df, [(n,) for n, leaks in enumerate(cases.values()) if not leaks])


def test_large_benchmark_scans_corpus_once(spark, small_dir):
    docs_df, benchmark_df = (
        read_input_table(spark, small_dir, name) for name in ("documents", "benchmark")
    )
    with configured(spark, {BROADCAST_ROWS_CONF: "100"}), recorded(
        spark, "Scan parquet"
    ) as scans:
        drop_contaminated(docs_df, benchmark_df)
    assert sum("documents.parquet" in scan.description for scan in scans) == 1


def test_shared_instruction_prefix_is_not_flagged_as_leak(spark):
    instruction = random_text(1, 18)
    items = [
        (n, f"{instruction} {random_text(100 + n, 2 + n % 20).capitalize()}")
        for n in range(200)
    ]
    rows = [
        (-1, f"{instruction} Then {random_text(2, 30)}"),
        (-2, instruction),
        *items[:20],
    ]
    result_df = detect_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert_rows(
        result_df.select("doc_id", "leaks.item_id"),
        [(n, [n] if n >= 0 else []) for n, _ in rows],
    )
    instruction_only_df = detect_contamination(
        make_documents(spark, rows[1:2]),
        make_benchmark(spark, [*items, (999, instruction)]),
    )
    assert_rows(instruction_only_df.select("leaks.item_id"), [([999],)])


def test_leaks_in_generated_variants_match_regex_reference(spark):
    rng = random.Random(6)
    names = ["Ada", "Ben", "Cy", "Dee", "Eve", "Flo"]
    slot_patterns = {
        "first": "[A-Z][a-z]+",
        "second": "[A-Z][a-z]+",
        "unit": "(?:km|euros|cups)",
    }

    def render_template(template: list[str]) -> str:
        slot_values = dict(
            zip(
                slot_patterns,
                [*rng.sample(names, 2), rng.choice(["km", "euros", "cups"])],
            )
        )
        return " ".join(
            str(rng.randint(2, 4)) if word == "#" else slot_values.get(word, word)
            for word in template
        )

    def build_regex(template: list[str]) -> str:
        def word_to_regex(index: int, word: str) -> str:
            if word in slot_patterns:
                return (
                    f"(?P={word})"
                    if word in template[:index]
                    else f"(?P<{word}>{slot_patterns[word]})"
                )
            return word.replace("#", "[0-9]+")

        return " ".join(
            word_to_regex(index, word) for index, word in enumerate(template)
        )

    word_lists = [
        random_text(n, rng.randint(9, 25)).split()
        + ["#"] * 3
        + rng.choices([*slot_patterns], k=5)
        for n in range(40)
    ]
    templates = [rng.sample(words, len(words)) for words in word_lists]
    variants_per_doc = (
        map(render_template, rng.sample(templates, n % 3)) for n in range(300)
    )
    rows = [
        (n, " ".join([random_text(500 + n, 9), *variants, random_text(900 + n, 9)]))
        for n, variants in enumerate(variants_per_doc)
    ]
    expected = [
        (
            n,
            [
                item_id
                for item_id, template in enumerate(templates)
                if re.search(build_regex(template), text)
            ],
        )
        for n, text in rows
    ]
    result_df = detect_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, list(enumerate(map(render_template, templates)))),
    )
    assert sum(len(item_ids) for _, item_ids in expected) == 300
    assert_rows(result_df.select("doc_id", "leaks.item_id"), expected)


def test_handles_empty_inputs(spark):
    assert detect_contamination(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    assert_rows(
        detect_contamination(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark(spark, [])
        ),
        [(1, [])],
    )


def test_corpus_leaks_match_ngram_reference(spark, data_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(data_dir, "benchmark"))
    )
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in read_rows(data_dir, "documents")
    ]
    assert any(is_leak for _, is_leak in expected)
    assert_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
