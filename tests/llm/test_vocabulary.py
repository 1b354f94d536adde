"""Test that token IDs match those produced by the `tokenizers` library."""

from functools import cache

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cornerwise.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary, get_tokenizer_path

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        " ",
        "'s",
        "'ll",
        "a",
        "7",
        ".",
        "<|endoftext|>",
    ]
)


@cache
def both_encoders(name: str):
    return Vocabulary.load(get_tokenizer_path(name)).encoder(), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def assert_same_ids(name: str, text: str) -> None:
    encode, tokenizer = both_encoders(name)
    assert (
        encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join))
@example("")
@example("a" * 200_000)
@example(" " * 1_100_000 + "end")
def test_fast_encoder_matches_tokenizers_library(text):
    assert_same_ids(DEFAULT_TOKENIZER, text)


def test_only_plain_byte_level_models_use_fast_encoder(vocabulary):
    assert vocabulary.merge_ranks and vocabulary.id_bytes == 2
    assert Vocabulary.load(get_tokenizer_path("word_bpe_49k.json")).merge_ranks is None
    assert_same_ids("word_bpe_49k.json", "Some  Words,\nand más 123")
