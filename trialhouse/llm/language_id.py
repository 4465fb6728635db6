"""Language identification using rank-order n-gram profiles.

A profile lists a text's most frequent character n-grams in descending order of frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    try_element_at,
)

from trialhouse.llm import ngrams
from trialhouse.llm.frames import is_holdout, temp_column_name
from trialhouse.llm.tasks import Batches, map_batches, ship_library, slice_by_text_bytes

UNDETERMINED_LANG = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_PROFILE_ROWS = 500_000
MIN_SCORE = 0.25
# Foreign text and noise written in a language's script reach about 0.4 of its typical score.
MEDIAN_SCORE_FRACTION = 0.55

_CHUNK_BYTES = 1 << 17

Profiles = Mapping[str, Sequence[str]]


def fit_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over untruncated texts.

    Ties are broken lexicographically. Rows with a null language or text are ignored, and duplicate
    rows are counted each time. The profiles are collected to the driver, so more than
    ``MAX_PROFILE_ROWS`` entries raise a ``ValueError``.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", _valid_text().alias("text")
    )
    counts = map_batches(
        labelled, _count_ngrams_by_language, "lang string, ngram bigint, n bigint"
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(F.sum("n").desc(), "ngram")
    )
    ranked = (
        counts.groupBy("lang", "ngram")
        .agg(rank.alias("rank"))
        .where(col("rank") <= size)
    )
    rows = ranked.orderBy("lang", "rank").limit(MAX_PROFILE_ROWS + 1).collect()
    if len(rows) > MAX_PROFILE_ROWS:
        raise ValueError("lang has too many distinct values to be a language label")
    profiles: dict[str, list[str]] = {}
    for row in rows:
        profiles.setdefault(row.lang, []).append(ngrams.decode_ngram(row.ngram))
    return profiles


def identify_language(
    docs: DataFrame, profiles: Profiles, document_ngrams: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, based only on ``text``.

    The score is 1 minus the out-of-place distance divided by the maximum possible distance. Ties go
    to the language that sorts first. Null texts and texts without letters get ``und`` with score 0,
    as does every text if ``profiles`` is empty. Long texts are not truncated, and duplicate rows
    get identical results. Existing ``lang_pred`` and ``score`` columns are overwritten; all other
    columns are preserved, including nulls. Empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles, document_ngrams)
        for texts in batches:
            chunks = slice_by_text_bytes(texts, _CHUNK_BYTES, ngrams.MAX_OWNERS)
            yield pa.concat_arrays(
                [matcher.match(texts[rows].to_pylist()) for rows in chunks]
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    temp_col = temp_column_name()
    prediction = predict_language.asNondeterministic()(_valid_text())
    columns = {name: col(temp_col)[name] for name in ("lang_pred", "score")}
    return docs.withColumn(temp_col, prediction).withColumns(columns).drop(temp_col)


def fit_language_thresholds(docs: DataFrame) -> dict[str, float]:
    """Return, for each ``lang``, the minimum score required to accept a text as that language.

    The threshold is a fraction of the median score of the language's holdout documents, using
    profiles fitted on the remaining documents. Typical scores vary by language, and the median is
    robust to a minority of wrong labels. Languages with no correctly classified holdout document
    are omitted.
    """
    profiles = fit_language_profiles(docs.where(~is_holdout()))
    holdout = docs.where(is_holdout() & col("lang").isNotNull()).select("lang", "text")
    correct = identify_language(holdout, profiles).where(
        col("lang_pred") == col("lang")
    )
    # Round to limit the number of distinct values the exact median has to hold in memory.
    medians = correct.groupBy("lang").agg(F.median(F.round("score", 3)))
    return {lang: MEDIAN_SCORE_FRACTION * median for lang, median in medians.collect()}


def filter_known_languages(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose text contains letters and matches one of the profiles.

    The score must reach both ``min_score`` and the predicted language's entry in ``thresholds``.
    Languages without an entry fall back to the lowest threshold.
    """
    cutoff = lit(min_score)
    if thresholds:
        lookup = create_map(
            *(lit(value) for entry in thresholds.items() for value in entry)
        )
        lang_threshold = try_element_at(lookup, col("lang_pred"))
        cutoff = greatest(
            cutoff, coalesce(lang_threshold, lit(min(thresholds.values())))
        )
    scored = identify_language(docs.select(struct("*").alias("row"), "text"), profiles)
    is_known = (col("lang_pred") != UNDETERMINED_LANG) & (col("score") >= cutoff)
    return scored.where(is_known).select("row.*")


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_text_bytes(
            batch["text"], 16 * _CHUNK_BYTES, ngrams.MAX_OWNERS
        ):
            langs = batch["lang"][rows].dictionary_encode()
            texts = batch["text"][rows]
            lang_idx, ngram, n = ngrams.count_ngrams(
                texts.to_pylist(), langs.indices.to_numpy()
            )
            lang = langs.dictionary.take(lang_idx)
            yield pa.record_batch({"lang": lang, "ngram": ngram, "n": n})


class _ProfileMatcher:
    """Matches texts to languages using a language-by-n-gram rank matrix (-1 where absent)."""

    def __init__(self, profiles: Profiles, document_ngrams: int):
        langs = sorted(profiles) or [UNDETERMINED_LANG]
        encoded = [
            [ngrams.number(ngram) for ngram in profiles.get(lang, ())] for lang in langs
        ]
        self._names = pa.array([*langs, UNDETERMINED_LANG])
        self._known = np.array(sorted({0}.union(*encoded)))
        self._ranks = np.full((len(langs), len(self._known)), -1, np.int32)
        for ranks, profile in zip(self._ranks, encoded):
            ranks[np.searchsorted(self._known, profile)] = np.arange(len(profile))
        self._document_ngrams = document_ngrams
        self._penalty = max(document_ngrams, *map(len, encoded))

    def match(self, texts: list[str]) -> pa.Array:
        doc_idx, ngram, doc_rank = self._profile(texts)
        vocab_idx = np.searchsorted(self._known, ngram, "right") - 1
        vocab_idx *= self._known[vocab_idx] == ngram
        distances = np.empty((len(self._ranks), len(texts)))
        for distance, ranks in zip(distances, self._ranks):
            lang_rank = ranks.take(vocab_idx)
            out_of_place = np.where(
                lang_rank < 0, self._penalty, np.abs(lang_rank - doc_rank)
            )
            distance[:] = np.bincount(doc_idx, out_of_place, len(texts))
        max_distance = np.bincount(doc_idx, minlength=len(texts)) * self._penalty
        lang_idx = np.where(
            max_distance > 0, distances.argmin(axis=0), len(self._ranks)
        )
        score = (max_distance - distances.min(axis=0)) / np.maximum(max_distance, 1)
        columns = [self._names.take(lang_idx), score]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _profile(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most frequent n-grams and their ranks; shorter n-grams win ties."""
        doc_idx, ngram, counts = ngrams.count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((doc_idx << 32) - counts, kind="stable")
        doc_idx = doc_idx[order]
        rank = (
            np.arange(len(doc_idx))
            - np.searchsorted(doc_idx, np.arange(len(texts)))[doc_idx]
        )
        is_top = rank < self._document_ngrams
        return doc_idx[is_top], ngram[order[is_top]], rank[is_top]
