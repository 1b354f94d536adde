"""Tests for language identification against a pure-Python n-gram reference, and for its holdout accuracy."""

from collections import Counter
from zlib import crc32

import pytest
import regex
from pyspark.sql.functions import col, expr, lit

from cornerwise.llm import queries
from cornerwise.llm.language_id import (
    fit_profiles,
    filter_by_language,
    detect_language,
    count_rejections,
)
from cornerwise.sources.tables import read_input_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import make_df, read_rows

LABELLED_SCHEMA = {"lang": "string", "text": "string"}
TRAINING_SAMPLES = [
    (
        "en",
        "The quick brown fox jumps over the lazy dog, and then the other dog thinks that this is nothing.",
    ),
    (
        "de",
        "Über den Fluß springt der schnelle Fuchs, und die anderen Hunde schauen ihm schläfrig nach.",
    ),
    ("de", None),
    ("fr", "1234 ..."),
    (None, "une ligne sans étiquette"),
]


def reference_profile(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(
        r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text)
    ):
        counts.update(word)
        counts.update(
            f" {word} "[start : start + n]
            for n in (2, 3)
            for start in range(len(word) + 3 - n)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(
    text: str | None, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile = reference_profile(text, size)
    distance, language = min(
        (
            sum(
                abs(rank - profile.index(ngram)) if ngram in profile else size
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (len(doc_profile) * size)


def test_predictions_match_out_of_place_distance_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "the other thing"),
        (2, "DIE HUNDE"),
        (3, "42 + 1"),
        (4, "the " * 9 + "und die " * 90_000),
    ]
    profiles = {
        language: reference_profile(text, 60) for language, text in TRAINING_SAMPLES[:2]
    }
    prediction = detect_language(
        col("text"),
        fit_profiles(make_df(spark, LABELLED_SCHEMA, TRAINING_SAMPLES), size=60),
    )
    result_df = make_documents(spark, rows).select(
        "doc_id", "text", prediction["lang_pred"], prediction["score"]
    )
    assert_rows(
        result_df, [(*row, *reference_prediction(row[1], profiles, 60)) for row in rows]
    )


def test_breaks_ties_alphabetically(spark):
    profiles = fit_profiles(
        make_df(spark, LABELLED_SCHEMA, [("nb", "samme tekst"), ("da", "samme tekst")])
    )
    prediction_df = spark.range(1).select(
        detect_language(lit("samme tekst"), profiles).alias("guess")
    )
    assert_rows(prediction_df.select("guess.*"), [("da", 1.0, 0.0)])
    docs_df = make_documents(spark, [(1, "samme tekst")])
    assert (
        filter_by_language(docs_df, profiles, wanted=["da"]).isEmpty()
        and filter_by_language(docs_df, profiles).count() == 1
    )


def test_predicts_undetermined_without_training_labels(spark):
    profiles = fit_profiles(make_df(spark, LABELLED_SCHEMA, []))
    assert spark.range(1).select(detect_language(lit("words"), profiles)).first()[
        0
    ] == ("und", 0.0, 0.0)
    with pytest.raises(ValueError, match="no language was learned"):
        filter_by_language(make_documents(spark, EDGE_CASE_ROWS), profiles)
    assert filter_by_language(make_documents(spark, []), profiles).isEmpty()


def test_filter_rejects_unknown_scripts_and_preserves_columns(spark):
    profiles = fit_profiles(make_df(spark, LABELLED_SCHEMA, TRAINING_SAMPLES))
    rows = [
        (1, "the other dog"),
        (None, "die anderen Hunde"),
        (3, "совсем другое письмо"),
        (4, "12 34"),
        (5, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    assert_rows(filter_by_language(docs_df, profiles), collect_rows(docs_df)[:2])
    assert_rows(
        filter_by_language(docs_df, profiles, wanted=["en"]), collect_rows(docs_df)[:1]
    )
    expected_rejections = [
        ("no_letter", 2),
        ("unknown_language", 1),
        ("unwanted_language", 1),
    ]
    assert_rows(count_rejections(docs_df, profiles, wanted=["en"]), expected_rejections)


def test_margin_threshold_is_independent_of_text_length(spark):
    profiles = fit_profiles(make_df(spark, LABELLED_SCHEMA, TRAINING_SAMPLES))
    docs_df = make_documents(spark, [(1, "dog"), (2, "dog " * 200)])
    (margin,) = {
        row[0]
        for row in docs_df.select(
            detect_language(col("text"), profiles)["margin"]
        ).collect()
    }
    assert [
        filter_by_language(
            docs_df, profiles, ["en"], min_margin=margin * factor
        ).count()
        for factor in (0.5, 2)
    ] == [2, 0]


def test_filter_retains_language_with_multiple_labels(spark, data_dir):
    docs_df = read_input_table(spark, data_dir, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", expr("IF(lang = 'en' AND doc_id % 20 = 0, 'en-GB', lang)")
    )
    english_df = docs_df.filter("lang = 'en' AND text RLIKE '[a-z]'")
    assert (
        filter_by_language(english_df, fit_profiles(relabelled_df)).count()
        == english_df.count()
        > 0
    )


def test_language_count_limit_can_be_disabled(spark):
    with pytest.raises(ValueError, match="over 1 values"):
        fit_profiles(
            make_df(spark, LABELLED_SCHEMA, TRAINING_SAMPLES), most_languages=1
        )
    assert fit_profiles(
        make_df(spark, LABELLED_SCHEMA, TRAINING_SAMPLES), most_languages=None
    ).languages == ["de", "en"]


def test_holdout_accuracy_exceeds_threshold(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    predictions = collect_rows(queries.predicted_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0)
        and 0 <= row["score"] <= 1
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
