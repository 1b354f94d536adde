"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language or a document, most frequent first.
The distance from a document to a language is the out-of-place measure: the sum of each document
n-gram's rank difference between the two profiles. N-grams are one to three characters long and are
taken from lower-cased words padded with a space on either side.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, row_number, when

from cornerwise.llm.batches import byte_slices, run_starts, use_small_batches
from cornerwise.llm.corpus import text_or_empty
from cornerwise.sources.folders import materialize

UNDETERMINED = "und"
PROFILE_SIZE = 400
MIN_SCORE = 0.1
MIN_MARGIN = 0.02

# Sanity limit: more distinct labels than there are languages indicates the wrong column.
MAX_LANGUAGES = 10_000
# Each n-gram is packed into one integer with this many bits per code point, so n-grams never collide.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHUNK_BYTES = 1 << 20


class _NgramCounter:
    """Counts character n-grams, caching the normalised form of each code point it encounters."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.int64)

    def _fold(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text}  ".encode("utf-32-le"), np.uint32)
        folded = self._folded[code_points]
        if folded.all():
            return folded
        for char in map(chr, np.unique(code_points[folded == 0])):
            self._folded[ord(char)] = (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in "LM"
                else _SPACE
            )
        return self._folded[code_points]

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct n-grams in ascending order, and their counts."""
        chars = self._fold(text)
        trigrams = np.sort(
            chars[:-2] << 2 * _CODE_POINT_BITS
            | chars[1:-1] << _CODE_POINT_BITS
            | chars[2:]
        )
        # Unigrams and bigrams are prefixes of the trigrams, so a single sort groups them too.
        trigram_starts = run_starts(trigrams)
        trigrams, offsets = trigrams[trigram_starts], np.append(
            trigram_starts, len(trigrams)
        )
        first_is_letter = trigrams >> 2 * _CODE_POINT_BITS != _SPACE
        second_is_letter = (trigrams >> _CODE_POINT_BITS) % (
            1 << _CODE_POINT_BITS
        ) != _SPACE
        ngrams, counts = [], []
        for n_dropped, in_word in (
            (2, first_is_letter),
            (1, first_is_letter | second_is_letter),
            (0, second_is_letter),
        ):
            prefixes = trigrams >> n_dropped * _CODE_POINT_BITS
            prefix_starts = run_starts(prefixes)
            bounds = offsets[np.append(prefix_starts, len(trigrams))]
            is_valid = in_word[prefix_starts]
            ngrams.append(prefixes[prefix_starts][is_valid])
            counts.append((bounds[1:] - bounds[:-1])[is_valid])
        return np.concatenate(ngrams), np.concatenate(counts)


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages in alphabetical order, and a row of ranked n-grams for each, padded with -1."""

    languages: list[str]
    grams: np.ndarray

    def nearest(
        self, ngrams: np.ndarray, counts: np.ndarray, is_competitor: np.ndarray
    ) -> tuple[str, float, float]:
        """Return the nearest language for these n-gram counts, its score, and its margin over the best competitor."""
        profile_size = self.grams.shape[1]
        top_indices = np.argsort(-counts, kind="stable")[:profile_size]
        ranks = np.argsort(top_indices)
        ngrams = ngrams[top_indices[ranks]]
        positions = np.searchsorted(ngrams, self.grams).clip(max=len(ngrams) - 1)
        is_shared = ngrams[positions] == self.grams
        out_of_place = (
            np.abs(ranks[positions] - np.arange(profile_size)) * is_shared
        ).sum(axis=1)
        distances = out_of_place + (len(ngrams) - is_shared.sum(axis=1)) * profile_size
        scores = 1 - distances / (len(ngrams) * profile_size)
        best = distances.argmin()
        runner_up_score = np.delete(scores * is_competitor, best).max(initial=0.0)
        return (
            self.languages[best],
            float(scores[best]),
            float(scores[best] - runner_up_score),
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in batches:
        for chunk in byte_slices(batch["text"], _CHUNK_BYTES):
            texts_by_language = {}
            for row in batch[chunk].to_pylist():
                texts_by_language.setdefault(row["lang"], []).append(row["text"])
            for language, texts in texts_by_language.items():
                ngrams, counts = counter.count(" ".join(texts))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def fit_profiles(
    labelled_docs: DataFrame,
    size: int = PROFILE_SIZE,
    most_languages: int | None = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams for each `lang`, counted over every labelled `text`.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. Frequency ties
    are broken by n-gram length, shortest first, and then alphabetically. To guard against using the wrong
    column, more than `most_languages` distinct labels raise a `ValueError`; pass None to disable the check.
    """
    use_small_batches(labelled_docs.sparkSession)
    texts = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    counts = (
        texts.mapInArrow(
            _count_ngrams_by_language, "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("sum(n)"), "gram"))
    top_ngrams = counts.withColumn("rank", rank).filter(col("rank") <= size)
    ranked = top_ngrams.groupBy("lang").agg(
        expr("array_sort(collect_list(struct(rank, gram))).gram")
    )
    ranked = ranked.orderBy("lang")
    profiles = (
        ranked.collect() if most_languages is None else ranked.take(most_languages + 1)
    )
    if most_languages is not None and len(profiles) > most_languages:
        raise ValueError(
            f"the column lang holds over {most_languages} values; lift most_languages if that is right"
        )
    ngram_matrix = np.full((len(profiles), size), -1)
    for row, (_, ngrams) in zip(ngram_matrix, profiles):
        row[: len(ngrams)] = ngrams
    return LanguageProfiles([language for language, _ in profiles], ngram_matrix)


def detect_language(
    text: Column, profiles: LanguageProfiles, competitors: Collection[str] | None = None
) -> Column:
    """Predict the language of a text as the struct `lang_pred, score, margin`.

    `score` is 1 minus the distance normalised by its maximum possible value. `margin` is the score gap to
    the next-best language, restricted to `competitors` if given. Ties go to the alphabetically first language.
    The result is `und` with score 0 if the text is null or has no letters, or if `profiles` is empty.
    """
    is_competitor = np.array(
        [
            competitors is None or language in competitors
            for language in profiles.languages
        ]
    )

    @arrow_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()

        def classify(text: str | None) -> tuple[str, float, float]:
            if profiles.languages and any(map(str.isalpha, text or "")):
                return profiles.nearest(*counter.count(text), is_competitor)
            return UNDETERMINED, 0.0, 0.0

        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
        )
        for texts in batches:
            yield pa.array([classify(text.as_py()) for text in texts], result_type)

    return predict(text)


def _rejection_reason(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return the rejection reason for each row of `docs`, or null if the row is accepted."""
    if (
        not profiles.languages
        and not docs.filter(text_or_empty().rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no language was learned, so every text would be rejected; label some in the column lang"
        )
    use_small_batches(docs.sparkSession)
    unwanted = (
        []
        if wanted is None
        else [language for language in profiles.languages if language not in wanted]
    )
    prediction = detect_language(text_or_empty(), profiles, unwanted)
    return (
        when(prediction["lang_pred"] == UNDETERMINED, "no_letter")
        .when(prediction["score"] < min_score, "unknown_language")
        .when(prediction["lang_pred"].isin(unwanted), "unwanted_language")
        .when(prediction["margin"] < min_margin, "too_close_to_call")
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Keep the documents confidently classified as one of the `wanted` languages (default: any in `profiles`).

    Also drops texts that are null or have no letters, that score below `min_score` (e.g. an unknown script),
    or whose margin over an unwanted language is below `min_margin`. A tie between two wanted languages is
    accepted. Each row is classified on its text alone. If `profiles` is empty and any text contains a
    letter, raises a `ValueError` rather than dropping the whole corpus.
    """
    return docs.filter(
        _rejection_reason(docs, profiles, wanted, min_score, min_margin).isNull()
    )


def count_rejections(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    **thresholds: float,
) -> DataFrame:
    """Count the rows that `filter_by_language` drops with the same arguments, as `reason, documents`."""
    reasons = docs.select(
        _rejection_reason(docs, profiles, wanted, **thresholds).alias("reason")
    )
    return materialize(
        reasons.groupBy("reason").agg(F.count("*").alias("documents"))
    ).dropna()
