"""End-to-end tests for the five pipeline stages, using a synthetic corpus with one test case per stage."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cornerwise.llm.vocabulary import Vocabulary
from cornerwise.sources.folders import materialize
from cornerwise.sources.tables import read_input_table
from tests.llm.support import random_text, with_clashing_columns
from tests.support.compare import collect_rows
from tests.support.tables import make_arrow_table

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
FOOTER = random_text(90, 12)
ITEM = random_text(91, 30)
TEXTS = {n: f"{random_text(n, 150)}\n{FOOTER}" for n in range(6)} | {
    10: None,
    11: "12345 !!!",
    12: random_text(0, 150) + " more",
    13: f"{random_text(13, 50)} {ITEM} {random_text(14, 50)}",
    14: random_text(15, 3_000),
    None: random_text(16, 20),
}


def write_tables(input_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, text and len(text))
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), input_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table({"item_id": "bigint", "text": "string"}, [(0, ITEM)]),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def decode_sequences(sequences_df) -> dict[int | None, str]:
    vocabulary = Vocabulary.load()
    chunks_by_doc = defaultdict(dict)
    for row in collect_rows(sequences_df):
        token_ids = np.frombuffer(row["ids"], f"<u{vocabulary.id_bytes}")
        assert len(token_ids) == sum(row["lengths"]) <= 2_048
        for doc_id, start, chunk in zip(
            row["doc_ids"],
            row["starts"],
            np.split(token_ids, np.cumsum(row["lengths"])),
        ):
            chunks_by_doc[doc_id][start] = chunk.tolist()
    tokens_by_doc = {
        doc_id: sum((chunks[start] for start in sorted(chunks)), [])
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert all(
        token_ids.pop() == vocabulary.end_id for token_ids in tokens_by_doc.values()
    )
    return dict(
        zip(
            tokens_by_doc,
            Tokenizer.from_str(vocabulary.definition).decode_batch(
                list(tokens_by_doc.values())
            ),
        )
    )


def test_each_stage_removes_expected_content_and_preserves_schema(spark, tmp_path):
    input_dir = write_tables(tmp_path, [*TEXTS.items(), (14, TEXTS[14])])
    docs_df = with_clashing_columns(read_input_table(spark, input_dir, "documents"))
    expected_dtypes = docs_df.dtypes
    expected_ids = set(TEXTS)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, set(), {12}, {13}]
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        expected_ids -= removed_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and {row["doc_id"] for row in collect_rows(docs_df)} == expected_ids
        )
    retained_rows = collect_rows(docs_df)
    assert len(retained_rows) == len(expected_ids) and all(
        row["n_chars"] == len(row["text"]) for row in retained_rows
    )
    assert [row["doc_id"] for row in retained_rows if FOOTER in row["text"]] == [5]
    assert decode_sequences(corpus_pipeline.pack(spark, docs_df, input_dir)) == {
        row["doc_id"]: row["text"] for row in retained_rows
    }


def test_packed_sequences_decode_to_retained_texts(spark, tmp_path):
    long_text = random_text(17, 60_000)
    expected = (
        {n: random_text(n, 150) for n in range(5)}
        | {n: TEXTS[n] for n in (5, 14, None)}
        | {20: long_text}
    )
    assert (
        decode_sequences(
            corpus_pipeline.run(
                spark, write_tables(tmp_path, [*TEXTS.items(), (20, long_text)])
            )
        )
        == expected
    )


def test_language_stage_warns_and_retains_unlabelled_corpus(spark, tmp_path):
    docs_df = read_input_table(
        spark, write_tables(tmp_path, [(0, "some words"), (None, None)]), "documents"
    )
    with pytest.warns(UserWarning, match="no text is labelled"):
        assert (
            corpus_pipeline.identify_languages(spark, docs_df, str(tmp_path)).count()
            == 2
        )


@pytest.mark.filterwarnings("ignore:no text is labelled")
def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
