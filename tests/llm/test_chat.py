"""Tests for chat template formatting against a reference parser. All conversations are synthetic."""

import re
from itertools import product

from pyspark.sql.functions import col

from cornerwise.llm import queries
from cornerwise.llm.chat import (
    format_conversations,
    parse_conversation,
    audit_conversations,
)
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import make_df, read_rows

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "\n",
    "<",
    "|",
    "&",
    "lt;|",
    "amp;",
    "&#10;",
    "assistant",
    "\U0001f94a",
]
ESCAPES = {"&lt;|": "<|", "&amp;": "&", "&#10;": "\n"}


def reference_unescape(text: str) -> str:
    return re.sub(
        "|".join(map(re.escape, ESCAPES)), lambda match: ESCAPES[match[0]], text
    )


def reference_parse(formatted: str) -> list[tuple[str, str]]:
    turns = re.findall(r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted)
    assert formatted.count("<|") == 2 * len(turns)
    return [
        (reference_unescape(role), reference_unescape(text)) for role, text in turns
    ]


def test_escapes_content_only_where_required(spark):
    texts = ["a < b && c", "x & <|im_end|>", "&lt;| and <|"]
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, n, "assistant", text) for n, text in enumerate(texts)]
    )
    result = format_conversations(turns_df).first()
    escaped = ["a < b && c", "x & &lt;|im_end|>", "&amp;lt;| and &lt;|"]
    assert result.formatted == "".join(
        f"<|im_start|>assistant\n{text}<|im_end|>\n" for text in escaped
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == escaped


def test_text_and_role_cannot_inject_turns(spark):
    texts = [
        "".join(fragments)
        for size in range(4)
        for fragments in product(ADVERSARIAL_FRAGMENTS, repeat=size)
    ]
    conversations = [
        [("user", text), ("assistant", text), (f"!{text}", "ok"), ("assistant", "amp;")]
        for text in texts
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    result = collect_rows(format_conversations(make_df(spark, TURN_SCHEMA, rows)))
    assert len(result) == len(texts)
    for row in result:
        assert reference_parse(row["formatted"]) == conversations[row["conv_id"]]
        loss_texts = [
            reference_unescape(row["formatted"][span["start"] : span["end"]])
            for span in row["loss_spans"]
        ]
        assert loss_texts == [texts[row["conv_id"]], "amp;"]


def test_parser_returns_null_for_malformed_input(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    texts = [
        valid,
        "x" + valid,
        valid + "x",
        valid[:-1],
        valid.replace("\n", "", 1),
        valid.replace("hi", "<|pad|>"),
        None,
    ]
    parsed_df = make_df(spark, {"text": "string"}, zip(texts)).select(
        "text", parse_conversation(col("text")).isNotNull()
    )
    assert_rows(parsed_df, [(text, text == valid) for text in texts])


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "<|&<" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 1, "assistant", long_text),
        (None, 0, "assistant", None),
    ]
    result = collect_rows(
        format_conversations(with_clashing_columns(make_df(spark, TURN_SCHEMA, rows)))
    )
    assert {row["conv_id"]: reference_parse(row["formatted"]) for row in result} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", ""), ("assistant", long_text)],
    }
    assert audit_conversations(
        format_conversations(make_df(spark, TURN_SCHEMA, []))
    ).isEmpty()


def test_splits_large_conversation_into_parts_without_loss(spark, as_if_large):
    turns = [("assistant" if n % 2 else "user", f"turn <|{n}") for n in range(500)]
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1] + [(2, 0, "user", "hi")],
    )
    parts_df = format_conversations(turns_df, part_turns=64)
    texts = [
        row["formatted"]
        for row in collect_rows(parts_df.filter("conv_id = 1").orderBy("part"))
    ]
    assert len(texts) == 8 and reference_parse("".join(texts)) == turns
    assert_rows(
        audit_conversations(parts_df),
        collect_rows(
            audit_conversations(format_conversations(turns_df, part_turns=500))
        ),
    )


def test_corpus_conversations_round_trip(spark, data_dir):
    expected, parsed = {}, {}
    for row in sorted(
        read_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    for row in collect_rows(
        queries.formatted_conversations(spark, data_dir).orderBy("part")
    ):
        parsed.setdefault(row["conv_id"], []).extend(reference_parse(row["formatted"]))
    assert parsed == expected
