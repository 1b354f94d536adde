"""Encode documents as token ids using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cornerwise.llm.batches import byte_slices, use_small_batches
from cornerwise.llm.corpus import select_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, minus the rule that attaches the last whitespace before a word
# to that word. That rule needs a lookahead, which would rule out the regex engine's fast automaton. It is
# applied up front instead, by inserting a split marker (a Unicode noncharacter) into whitespace runs.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WHITESPACE = r"\t-\r\x{85}\p{Z}"
_WHITESPACE_RUN_END = f"([{_WHITESPACE}])([{_WHITESPACE}][^{_WHITESPACE}])"
_SPLIT_MARKER = "\uffff"
_CHUNK_BYTES = 2 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the spec is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None
    # The tokenizer file stores printable bytes as is and maps the rest to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with each task, so executors do not need the tokenizer file."""

    definition: str
    size: int
    end_id: int
    added_tokens: tuple[str, ...]
    merge_ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load a tokenizer file. `end_id` is the end-of-document token id."""
        definition = Path(path or get_tokenizer_path(DEFAULT_TOKENIZER)).read_text(
            "utf-8"
        )
        spec = json.loads(definition)
        size = max(
            len(spec["model"]["vocab"]),
            end_id + 1,
            *(token["id"] + 1 for token in spec["added_tokens"]),
        )
        added_tokens = tuple(token["content"] for token in spec["added_tokens"])
        return cls(definition, size, end_id, added_tokens, _extract_merge_ranks(spec))

    @property
    def id_bytes(self) -> int:
        """The bytes per token id: 2 if every id fits in uint16, otherwise 4."""
        return 2 if self.size <= 1 << 16 else 4

    def encoder(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a batch encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)` for each text.

        Plain byte-level BPE uses `tiktoken`, which applies the same merges ten times as fast. Other
        models, and texts that contain an added token or the split marker, fall back to `tokenizers`.
        """
        fast_encoder = fallback_tokenizer = None
        if self.merge_ranks:
            fast_encoder = tiktoken.Encoding(
                "",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=self.merge_ranks,
                special_tokens={_SPLIT_MARKER: self.size},
            )

        def encode(text: str, marked_text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if fast_encoder and not any(
                token in text for token in (_SPLIT_MARKER, *self.added_tokens)
            ):
                ids = fast_encoder.encode_to_numpy(
                    marked_text, allowed_special={_SPLIT_MARKER}, disallowed_special=()
                )
                return ids[ids != self.size]
            if fallback_tokenizer is None:
                fallback_tokenizer = Tokenizer.from_str(self.definition)
                fallback_tokenizer.no_truncation()
                fallback_tokenizer.no_padding()
            return np.array(
                fallback_tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )

        def encode_all(texts: pa.Array) -> list[np.ndarray]:
            marked_texts = pc.replace_substring_regex(
                texts, _WHITESPACE_RUN_END, rf"\1{_SPLIT_MARKER}\2"
            )
            return list(map(encode, texts.to_pylist(), marked_texts.to_pylist()))

        return encode_all


def tokenize(docs: DataFrame, vocabulary: Vocabulary, id_bytes: int) -> DataFrame:
    """Return `doc_id, n_tokens, ids` for each row, packing its token ids and the end id as unsigned little-endian integers."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        end_bytes = vocabulary.end_id.to_bytes(id_bytes, "little")
        for batch in batches:
            for chunk in byte_slices(batch["text"], _CHUNK_BYTES):
                ids = [
                    token_ids.astype(f"<u{id_bytes}").tobytes() + end_bytes
                    for token_ids in encode(batch["text"][chunk])
                ]
                counts = [len(packed_ids) // id_bytes for packed_ids in ids]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "n_tokens": counts, "ids": ids}
                )

    use_small_batches(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, ids binary"
    )
