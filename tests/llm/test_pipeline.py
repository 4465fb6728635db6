import base64
import random
import string
from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trialhouse.llm.inputs import read_table
from trialhouse.scratch import materialize


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_documents_and_extra_columns(spark, name, stage):
    docs = with_conflicting_columns(documents(EDGE_CASE_DOCUMENTS))
    result_df = stage(spark, docs, "unused")
    assert name == "best_fit_packing" or result_df.dtypes == docs.dtypes
    dropped_ids = {
        "language_id": {0, 1, 2, 3},
        "line_dedup": {8},
        "simhash_near_dedup": {1, 2, 8},
    }
    checked_ids = {None, -5, 0, 1, 2, 3, 5, 6, 7, 8} - (
        {1} if name == "source_mixing" else set()
    )
    assert set(
        values(result_df, "doc_id")
    ) & checked_ids == checked_ids - dropped_ids.get(name, set())


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    clean_rows = [
        (k, generate_text(k, 2000), "en", "small" if k < 4 else "tall")
        for k in range(20)
    ]
    dirty_texts = {
        20: "1234 !!",
        21: clean_rows[0][1],
        22: f"{generate_text(22, 60)}\n{clean_rows[1][1]}",
        23: clean_rows[2][1].upper() + " again",
    }
    docs = documents(
        clean_rows + [(k, text, "en", "tall") for k, text in dirty_texts.items()]
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = values(docs, "doc_id", "text", "n_chars")
    assert [row[0] for row in stage_outputs["language_id"]] == [*range(20), 21, 22, 23]
    assert [row[0] for row in stage_outputs["line_dedup"]] == [*range(20), 22, 23]
    expected = [
        (k, text, len(text))
        for k, text, *_ in [*clean_rows, (22, generate_text(22, 60))]
    ]
    assert stage_outputs["simhash_near_dedup"] == expected
    copy_counts = Counter(row[0] for row in stage_outputs["source_mixing"])
    assert [copy_counts[k] for k in range(4)] == [3] * 4
    assert sum(copy_counts[k] for k in range(4, 20)) == 8

    packed_df = corpus_pipeline.pack_sequences(spark, docs, "unused")
    token_counts = {
        k: copy_counts[k] * len(plain_ids(text)) // 4
        for k, text, _ in stage_outputs["source_mixing"]
    }
    assert dict(values(packed_df.groupBy("doc_id").sum("length"))) == token_counts


def test_language_filter_drops_only_unknown_languages_and_noise(spark, sample_dir):
    # The unknown-language sentences and the noise are synthetic test data.
    rng = random.Random(0)
    invalid_texts = [
        "Huomenna aamulla lähdemme yhdessä järvelle kalastamaan, jos sää pysyy kauniina.",
        "Besok pagi kami akan pergi ke pasar untuk membeli sayuran dan buah yang masih segar.",
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(300)),
        base64.b64encode(rng.randbytes(1500)).decode(),
    ]
    clean_df = read_table(spark, sample_dir, "documents")
    docs = clean_df.unionByName(
        documents([(-1 - k, text) for k, text in enumerate(invalid_texts)])
    )
    filtered_df = corpus_pipeline.filter_languages(spark, docs, "unused")
    assert values(filtered_df, "doc_id") == values(clean_df, "doc_id")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []
