"""Count document tokens under a unigram model without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts the
distinct pre-tokens of its batch into a trie and computes one forward score per node, that is, once
per shared prefix. A document's count is the sum of the counts at its pre-tokens' terminal nodes.
No shuffle is needed.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cornerwise.llm.batches import byte_slices
from cornerwise.llm.corpus import select_texts
from cornerwise.llm.vocabulary import get_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0

# Bytes of text per pre-token deduplication chunk, and bytes of pre-tokens per trie.
_CHUNK_BYTES = 24 << 20
_TRIE_BYTES = 1 << 17
# Longer prefixes are rarely shared, so they are not stored in the trie.
MAX_TRIE_DEPTH = 4_096


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities by piece. An unknown character counts as one token, or one per byte with `byte_fallback`."""

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def load(cls, path: str | None = None) -> "UnigramModel":
        """Load the pieces and scores of a SentencePiece model.

        Unigram models provide log-probabilities. BPE models only provide integer ranks, which are
        converted to probabilities using Zipf's law. The resulting counts are those of a unigram
        tokenizer with the same vocabulary, so they only approximate the BPE counts.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_file=path or get_tokenizer_path(DEFAULT_MODEL)
        )
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
            scores = {piece: -math.log(rank * harmonic) for rank, piece in ranked}
        return cls(scores, any(map(processor.is_byte, ids)))

    @property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY


class ForwardTrie:
    """A trie of pre-tokens. Each node stores the score and token count of its prefix's best segmentation."""

    def __init__(self, model: UnigramModel, depth: int = MAX_TRIE_DEPTH):
        # Index every suffix of every piece, so that the backward search can stop at the first miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._endings |= model.scores
        self._unknown_score = model.unknown_score
        self._byte_fallback = model.byte_fallback
        self._depth = depth
        self._longest_piece = max(map(len, model.scores), default=1)
        self.clear()

    def clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = [0.0], [0]

    def __len__(self) -> int:
        """Return the number of scored prefixes."""
        return len(self._children)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, scoring any new prefixes, and return its token count."""
        children = self._children
        scores = self._scores
        counts = self._counts
        suffix_scores = self._endings
        node, path = 0, [0]
        for end, char in enumerate(pre_token[: self._depth], 1):
            parent, edge = node, node << 21 | ord(char)
            node = children.get(edge)
            if node is None:
                score = suffix_scores.get(char, -math.inf)
                n_tokens = 1
                if score == -math.inf:
                    score, n_tokens = self._unknown(char)
                best_score = scores[parent] + score
                best_count = counts[parent] + n_tokens
                start = end - 2
                while (
                    start >= 0
                    and (score := suffix_scores.get(pre_token[start:end])) is not None
                ):
                    start_node = path[start]
                    score += scores[start_node]
                    if (
                        score > best_score
                        or score == best_score
                        and counts[start_node] < best_count
                    ):
                        best_score = score
                        best_count = counts[start_node] + 1
                    start -= 1
                node = children[edge] = len(scores)
                scores.append(best_score)
                counts.append(best_count)
            path.append(node)
        return (
            counts[node]
            if len(pre_token) <= self._depth
            else self._count_with_tail(pre_token, path)
        )

    def _unknown(self, char: str) -> tuple[float, int]:
        return self._unknown_score, len(char.encode()) if self._byte_fallback else 1

    def _count_with_tail(self, pre_token: str, path: list[int]) -> int:
        """Count tokens past the maximum trie depth, keeping a sliding window of scores as long as the longest piece."""
        # Negate the counts so that `max` picks the most likely segmentation, then the shortest on ties.
        window = deque(
            ((self._scores[node], -self._counts[node]) for node in path),
            self._longest_piece,
        )
        for end in range(len(path), len(pre_token) + 1):
            candidates = []
            for length, (prev_score, prev_neg_count) in enumerate(reversed(window), 1):
                score = self._endings.get(pre_token[end - length : end])
                n_tokens = 1
                if length == 1 and score in (None, -math.inf):
                    score, n_tokens = self._unknown(pre_token[end - 1])
                if score is None:
                    break
                candidates.append((prev_score + score, prev_neg_count - n_tokens))
            window.append(max(candidates))
        return -window[-1][1]


def _count_word_tokens(words: pa.Array, trie: ForwardTrie) -> np.ndarray:
    """Return the token count of each distinct word. Words are sorted so that clearing a full trie loses little reuse."""
    order = pc.sort_indices(words).to_numpy()
    words, counts = words.take(order), np.zeros(len(words), np.int32)
    for chunk in byte_slices(words, _TRIE_BYTES):
        trie.clear()
        counts[order[chunk]] = [
            trie.insert(WORD_START + word) for word in words[chunk].to_pylist()
        ]
    return counts


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return `doc_id, n_pre_tokens, n_tokens` for each row, including rows with null or duplicate ids.

    A pre-token is `WORD_START` followed by the text up to the next space. Texts are not normalized,
    and an empty text has no tokens. Ties between equally likely segmentations go to the shortest.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ForwardTrie(model)
        for batch in batches:
            for chunk in byte_slices(batch["text"], _CHUNK_BYTES):
                word_lists = pc.split_pattern(batch["text"][chunk], " ")
                words = word_lists.flatten().dictionary_encode()
                offsets = word_lists.offsets.to_numpy()
                tokens_per_word = _count_word_tokens(words.dictionary, trie)[
                    words.indices.to_numpy()
                ]
                has_text = pc.binary_length(batch["text"][chunk]).to_numpy() > 0
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_pre_tokens": np.diff(offsets).astype(np.int64) * has_text,
                        "n_tokens": np.add.reduceat(
                            tokens_per_word, offsets[:-1], dtype=np.int64
                        )
                        * has_text,
                    }
                )

    return select_texts(docs).mapInArrow(
        count_batches, "doc_id bigint, n_pre_tokens bigint, n_tokens bigint"
    )
