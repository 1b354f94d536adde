"""Predefined corpus queries: functions of `(spark, data_dir)` that run on full tables with default parameters.

`data_dir` contains the Parquet tables `documents` (`doc_id, text, lang, source`), `benchmark` (`item_id, text`),
`labels` (`doc_id, quality, toxic`) and `conversations` (`conv_id, turn, role, text`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from cornerwise.llm import (
    chat,
    credentials,
    decontamination,
    filter_audit,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    pii,
    spelling,
    syncmers,
)
from cornerwise.llm.corpus import read_documents
from cornerwise.llm.token_counts import UnigramModel, count_tokens
from cornerwise.llm.token_shards import write_token_shards
from cornerwise.llm.vocabulary import Vocabulary
from cornerwise.queries import resolve_output_folder
from cornerwise.sources.tables import read_input_table

NUM_FOLDS = 5


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the 80% of documents that are not `held_out`."""
    docs = read_documents(spark, data_dir)
    is_holdout = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    prediction = language_id.detect_language(
        col("text"), language_id.fit_profiles(docs.filter(~is_holdout))
    )
    predictions = docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards and return per-slot metadata, with a checksum of the token IDs read back."""
    shards = write_token_shards(
        read_documents(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        Vocabulary.load(),
    )
    slot_contents = (
        shards.placements()
        .groupBy("slot", "sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr("sort_array(collect_list(struct(offset, doc_id))).doc_id AS doc_ids"),
        )
    )
    stored_slots = shards.read().selectExpr(
        "slot",
        f"slot DIV {shards.layout.shard_sequences} AS shard",
        f"slot % {shards.layout.shard_sequences} * {shards.layout.stride} AS byte_offset",
        "crc32(ids) AS ids_crc32",
    )
    return stored_slots.join(slot_contents.hint("merge"), "slot")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a 2,048-token sequence, with a checksum replacing its token IDs."""
    chunks = packing.split_documents(read_documents(spark, data_dir), Vocabulary.load())
    return packing.assign_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and tokens using a unigram model with a 32,000-piece vocabulary."""
    return count_tokens(read_documents(spark, data_dir), UnigramModel.load())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and SHA-256 of the remaining text."""
    return line_dedup.find_repeated_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _span_summary_columns(*base_kinds: str) -> list[Column]:
    """Return columns for the span count per base kind, a hash of the base spans, and all spans as `kind:start:end`."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return [
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span counts, a hash of its base spans, and all spans as `kind:start:end`."""
    detections = pii.detect_pii(read_documents(spark, data_dir))
    n_discovered = (
        size(_filter_spans_by_kind(pii.DISCOVERED_KIND))
        .cast("bigint")
        .alias("n_discovered")
    )
    return detections.select(
        "doc_id", *_span_summary_columns(*pii.PII_PATTERNS), n_discovered
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(read_documents(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return it with the assistant spans used as training targets."""
    return chat.format_conversations(read_input_table(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's closed-syncmer fingerprint, used to estimate similarity between documents."""
    doc_anchors = read_documents(spark, data_dir).select(
        "doc_id", syncmers.extract_anchors(col("text")).alias("anchors")
    )
    return doc_anchors.select(
        "doc_id", syncmers.to_fingerprint(col("anchors")).alias("fingerprint")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest coverage of a benchmark item, and matched items."""
    detections = decontamination.detect_contamination(
        read_documents(spark, data_dir), read_input_table(spark, data_dir, "benchmark")
    )
    return detections.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.share), 0D) AS largest_share",
        "aggregate(leaks.changed_slots, 0L, (total, slots) -> total + slots) AS changed_slots",
        "array_join(leaks.item_id, ',') AS items",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, good and toxic documents removed per source at each step of every order of the five default filters."""
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    labels = filter_audit.AuditLabels(
        read_input_table(spark, data_dir, "labels"), label_conditions
    )
    return filter_audit.audit_filters(
        read_documents(spark, data_dir), filter_audit.default_filters(), labels
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base secrets, and all spans including linked credential parts."""
    detections = credentials.find_secret_spans(read_documents(spark, data_dir))
    n_linked = expr("bigint(size(filter(spans, span -> span.is_linked))) AS n_linked")
    return detections.select(
        "doc_id", *_span_summary_columns(*credentials.BASE_KINDS), n_linked
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated word of seven letters or more, with the far more frequent word that it may be a misspelling of."""
    return spelling.find_spelling_variants(
        spelling.extract_words(read_documents(spark, data_dir))
    )
