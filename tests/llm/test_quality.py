"""Tests for document quality scoring. The low-quality texts and the sites are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_sorted, sort_nulls_first, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trialhouse.llm import quality
from trialhouse.llm.inputs import SCHEMAS, read_table
from trialhouse.llm.quality_model import fit_quality_model
from trialhouse.llm.queries import document_quality, page_quality

SITE_COLUMNS = "source", "lang"


def text(seed: int, is_good: bool) -> str:
    return (
        generate_text(seed, 40)
        if is_good
        else generate_text(seed, 40).upper().replace(" ", "!! ")
    )


def score(docs, model):
    return quality.score_quality(docs, model, *map(col, SITE_COLUMNS))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        [(n, text(n, n % 2)) for n in range(100, 300)] + EDGE_CASE_DOCUMENTS
    )
    labels = [(n, n % 2) for n in range(100, 310)] + [
        (None, 1),
        (6, None),
        (0, 0),
        (101, 1),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs), make_df(SCHEMAS["labels"], labels), 150
    )


def test_score_uses_site_prior_with_shrinkage_for_sparse_sites(model):
    # (host, path) -> (total documents, good documents)
    sites = {
        ("good", "x"): (60, 58),
        ("mixed", "articles"): (40, 36),
        ("mixed", "ads"): (40, 4),
        ("sparse", "x"): (1, 0),
        ("spam", "x"): (60, 0),
        ("new", "x"): (0, 0),
    }
    rows = [(0, generate_text(0, 40), path, host) for host, path in sites]
    for (host, path), (n, n_good) in sites.items():
        rows += [(1, text(k, k < n_good), path, host) for k in range(n)]
    scores = score(documents(rows), model).cache()
    same_text = scores.where("doc_id = 0").orderBy("quality")
    assert collect_sorted(same_text, "host") == [
        "spam",
        "mixed",
        "sparse",
        "new",
        "mixed",
        "good",
    ]
    priors = dict(collect_sorted(same_text, "host", "path_prior"))
    text_scores = values(scores, "text_quality")
    assert priors["new"] == pytest.approx(
        (sum(text_scores) + 1) / (len(text_scores) + 2)
    )
    for text_score, prior, posterior in values(
        same_text, "text_quality", "path_prior", "quality"
    ):
        odds = (
            text_score
            / (1 - text_score)
            / math.exp(model.prior_log_odds)
            * prior
            / (1 - prior)
        )
        assert posterior == pytest.approx(odds / (1 + odds))


@pytest.mark.parametrize(
    "strength, low, high", [(5, 4, 6), (40, 30, 55), (1e9, 500, math.inf)]
)
def test_estimates_prior_strength_from_site_counts(spark, strength, low, high):
    rng = np.random.default_rng(0)
    n = rng.integers(1, 80, 2000)
    n_good = rng.binomial(n, rng.beta(0.7 * strength, 0.3 * strength, len(n))).tolist()
    groups = make_df(
        "n bigint, good double, squares double", zip(n.tolist(), n_good, n_good)
    )
    assert low < quality.estimate_prior_strength(groups, lit("all")) < high


def test_scores_every_edge_case_document(model):
    scores = score(with_conflicting_columns(documents(EDGE_CASE_DOCUMENTS)), model)
    rows = values(scores, "doc_id", "quality", "keep", "host_prior", "path_prior")
    assert [row[0] for row in rows] == sort_nulls_first(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert [row[1:3] for row in rows if row[0] in (0, 1, 2)] == [(0, False)] * 3
    assert all(0 <= row[1] <= 1 and 0 < row[3] < 1 for row in rows)
    assert all(row[3] == row[4] for row in rows if row[0] in (1, 4, 5))


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_documents_when_trained_without_negative_labels(spark, labels):
    docs = documents([(1, "some words"), (2, "OTHER!!")])
    model = fit_quality_model(docs, make_df(SCHEMAS["labels"], labels))
    assert values(score(docs, model), "keep") == [True, True]


def test_empty_input_returns_no_scores(model):
    assert values(score(documents([]), model)) == []


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.com:81/news/a?c=/d/",
        "http://m.example.org/top",
        "no url",
        None,
    ]
    site_columns = quality.url_host(col("url")), quality.url_section(col("url"))
    actual = collect_sorted(make_df("url string", zip(urls)), *site_columns)
    assert actual == [
        ("example.com", "news"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]


def test_held_out_predictions_match_sample_labels(spark, sample_dir):
    labels = dict(values(read_table(spark, sample_dir, "labels"), "doc_id", "quality"))
    rows = values(document_quality(spark, sample_dir), "doc_id", "keep", "held_out")
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert (
        np.mean(
            [
                keep == labels[k]
                for k, keep, held_out in rows
                if held_out and k in labels
            ]
        )
        > 0.95
    )


def test_scores_every_sample_page(spark, sample_dir):
    rows = values(page_quality(spark, sample_dir), "page_id", "keep", "host")
    assert [row[0] for row in rows] == values(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    assert {row[1] for row in rows} == {False, True} and all(row[2] for row in rows)
