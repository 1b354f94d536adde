"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages
except the last preserve the columns of `docs`, whatever their names. Texts are never truncated, and
empty input produces empty output.
"""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cornerwise.llm.corpus import read_documents
from cornerwise.llm.decontamination import drop_contaminated
from cornerwise.llm.language_id import fit_profiles, filter_by_language
from cornerwise.llm.line_dedup import drop_repeated_lines
from cornerwise.llm.near_duplicates import drop_near_duplicates
from cornerwise.llm.packing import split_documents, pack_sequences
from cornerwise.llm.vocabulary import Vocabulary
from cornerwise.sources.folders import materialize_result, release
from cornerwise.sources.tables import read_input_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages learned from the labels in the `lang` column.

    Texts that are null, empty or contain no letters are dropped. Ties between languages are kept, and duplicate
    rows are all kept or all dropped. If there is no labelled text to train on, warn and keep all rows.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        warnings.warn(
            "no text is labelled in the column lang, so no document is judged by its language",
            stacklevel=2,
        )
        return docs
    return filter_by_language(docs, profiles)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in five or more documents, and recompute `n_chars`.

    Such a line is kept only in the rows with the largest ID, with null IDs sorting lowest. Duplicate rows count
    as separate documents. No rows are dropped, and null texts stay null.
    """
    cleaned_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The row with the smallest ID is kept, with ties broken by text order, so identical rows collapse to one.
    Null and empty texts count as duplicates of each other. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated with an item from the `benchmark` table.

    Each row is checked on its own text, regardless of ID. Null or empty texts and benchmark items never match.
    """
    return drop_contaminated(docs, read_input_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, as `sequence_id, doc_ids, starts, lengths, ids`.

    `ids` holds token IDs as little-endian integers of the vocabulary's `id_bytes` width. Every input row, including
    duplicates and rows with a null ID, is a document terminated by the end-of-document token. A null or empty text
    produces only that token.
    """
    vocabulary = Vocabulary.load()
    return pack_sequences(
        split_documents(docs, vocabulary, id_bytes=vocabulary.id_bytes)
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet and releasing the previous one."""
    docs = read_documents(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
