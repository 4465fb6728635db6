import zlib
from collections import Counter

import numpy as np
import pytest

from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trialhouse.llm import language_id, ngrams
from trialhouse.llm.inputs import read_table
from trialhouse.llm.queries import document_languages


def reference_ngram_counts(text: str | None) -> Counter:
    letters = "".join(char if char.isalpha() else " " for char in (text or "").lower())
    counts = Counter()
    for word, word_count in Counter(f"_{word}_" for word in letters.split()).items():
        for n in (1, 2, 3):
            for start in range(len(word) - n + 1):
                counts[word[start : start + n]] += word_count
    del counts["_"]
    return counts


def reference_prediction(text: str | None, profiles) -> tuple[str, float]:
    counts = reference_ngram_counts(text)
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:300]
    penalty = max(300, *map(len, profiles.values()))
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(ranked)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return (
        (lang, pytest.approx(1 - distance / penalty / len(ranked)))
        if ranked
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return language_id.fit_language_profiles(
        with_conflicting_columns(documents(EDGE_CASE_DOCUMENTS)), size=150
    )


def test_counts_ngrams_across_windows_of_long_text():
    texts = ["ab_C, é語語語 " * 200_000, "", "x"]
    actual = [Counter() for _ in texts]
    for text_index, ngram, count in zip(*ngrams.count_ngrams(texts, np.arange(3))):
        actual[text_index][ngrams.decode_ngram(ngram)] = count
        assert ngrams.number(ngrams.decode_ngram(ngram)) == ngram
    assert actual == [reference_ngram_counts(text) for text in texts]


def test_profiles_contain_most_frequent_ngrams_per_language(profiles):
    assert set(profiles) == {"de", "en"}
    for lang, profile in profiles.items():
        counts = reference_ngram_counts(
            " ".join(row[1] or "" for row in EDGE_CASE_DOCUMENTS if row[2] == lang)
        )
        assert (
            profile == sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:150]
        )


def test_edge_case_predictions_match_reference(profiles):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, f"{generate_text(1, 300)} {generate_text(1, 3000, 'de')}", "en"),
    ]
    tied_profiles = profiles | {"twin": profiles["en"]}
    predictions_df = language_id.identify_language(
        with_conflicting_columns(documents(rows)), tied_profiles
    )
    predictions = values(predictions_df, "doc_id", "text", "lang_pred", "score")
    assert len(predictions) == len(rows)
    assert all(
        row[2:] == reference_prediction(row[1], tied_profiles) for row in predictions
    )
    assert [row[0] for row in predictions if row[2] == "und"] == [0, 1, 2, 3]
    assert [row[2] for row in predictions if row[0] in (8, 9)] == ["en", "de"]


def test_filter_drops_unknown_languages_and_preserves_other_rows(profiles):
    docs = with_conflicting_columns(
        documents([*EDGE_CASE_DOCUMENTS[:5], (9, "Совсем другой язык")])
    )
    assert (
        values(language_id.filter_known_languages(docs, profiles)) == values(docs)[:1]
    )


def test_language_is_undetermined_without_labels(spark):
    assert language_id.fit_language_profiles(documents([])) == {}
    assert values(language_id.identify_language(documents([]), {})) == []
    predictions_df = language_id.identify_language(documents([(1, "words")]), {})
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_high_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "lang"))
    rows = values(document_languages(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    assert all(0 <= row[3] <= 1 for row in rows)
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.97
    )
