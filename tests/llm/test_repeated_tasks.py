"""Tests for task retries after executor loss. Files from a lost attempt must not affect reads."""

import pytest

from tests.builders import make_df, values
from tests.llm.corpus import documents, generate_text
from trialhouse.llm import token_files, warc_writer
from trialhouse.llm.inputs import SCHEMAS
from trialhouse.llm.tasks import map_batches
from trialhouse.llm.warc_reader import extract_archived_pages, read_warc


@pytest.fixture(autouse=True)
def every_task_runs_twice(monkeypatch):
    def map_batches_with_retry(df, func, schema):
        map_batches(df, func, schema).write.format("noop").mode("append").save()
        return map_batches(df, func, schema)

    for writer in (token_files, warc_writer):
        monkeypatch.setattr(writer, "map_batches", map_batches_with_retry)


def test_retry_does_not_duplicate_tokenized_documents(
    spark, tmp_path, vocabulary, plain_ids
):
    texts = [generate_text(k, 30) for k in range(12)]
    token_files.write_token_files(
        documents([*enumerate(texts)]), str(tmp_path), vocabulary
    )
    n_indexed_files = spark.read.parquet(str(tmp_path / "_index")).count()
    assert len([*tmp_path.glob("*.tok")]) > n_indexed_files
    stored = values(token_files.read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert stored == [*enumerate(map(plain_ids, texts))]


def test_retry_does_not_duplicate_archived_pages(spark, tmp_path):
    # The pages and their URLs are synthetic.
    pages = [
        (k, f"http://example.com/{k}", generate_text(k % 4, 50)) for k in range(12)
    ]
    warc_writer.write_warc(make_df(SCHEMAS["pages"], pages), str(tmp_path))
    stored = values(
        extract_archived_pages(read_warc(spark, str(tmp_path))), "page_id", "refers_to"
    )
    assert stored == [(k, None if k < 4 else k % 4) for k in range(12)]
