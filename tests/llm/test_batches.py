"""Tests for the size of the Arrow batches that pass texts to Python workers."""

import pyarrow as pa

from cornerwise.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches
from cornerwise.session import configured


def test_limits_batch_size_without_truncating_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    spark.conf.unset(BATCH_BYTES_SETTING)
    use_small_batches(spark)
    texts_df = spark.range(0, 100, 1, 1).selectExpr(
        f"repeat('x', IF(id = 99, {2 * BATCH_BYTES}, 100000)) AS text"
    )
    lengths_by_batch = [
        row["lengths"]
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert sum(lengths_by_batch, []) == [100_000] * 99 + [2 * BATCH_BYTES]
    assert all(sum(lengths[:-1]) <= BATCH_BYTES for lengths in lengths_by_batch)


def test_preserves_configured_batch_size(spark):
    with configured(spark, {BATCH_BYTES_SETTING: "123456"}):
        configured_size = spark.conf.get(BATCH_BYTES_SETTING)
        use_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == configured_size
