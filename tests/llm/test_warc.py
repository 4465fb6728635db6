"""Tests for WARC reading and writing. The pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib

import duckdb
import pytest

from tests.builders import make_arrow_table, make_df, sort_nulls_first, values
from tests.comparison import assert_same_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from trialhouse.llm.inputs import SCHEMAS, read_table
from trialhouse.llm.queries import archive_contents
from trialhouse.llm.queries_sql import ARCHIVE_CONTENTS
from trialhouse.llm.warc_reader import (
    CorruptArchiveError,
    extract_archived_pages,
    read_warc,
)
from trialhouse.llm.warc_writer import write_warc


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\nContent-Length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


# Payloads with embedded WARC records: consecutive records, one that ends exactly where the
# enclosing record does, and one whose Content-Length exceeds the available bytes.
WARC_LIKE_PAYLOADS = [
    record(b"inner") * 40,
    record(b"inner")[:-4],
    b"WARC/1.1\r\nContent-Length: 999999\r\n\r\nWARC/WARC/1.1\r\n",
]
PAGES = [
    *[
        (n, f"http://example.com/{n}", payload.decode())
        for n, payload in enumerate(WARC_LIKE_PAYLOADS * 2)
    ],
    *[(10 + n, "http://example.com/short", "é" * 49 + "x") for n in range(2)],
    *[(29 - n, "http://example.com/long", "é" * 50) for n in range(3)],
    *[(30, None, generate_text(1, 50))] * 2,
    (31, "http://example.com/a b\r\nWARC-Type: revisit", generate_text(1, 50)),
    (None, "", generate_text(1, 50)),
    (40, "http://example.com/null", None),
    (41, "http://example.com/empty", ""),
    (42, "http://example.com/" + "🧬" * 5000, "\x00\r\n\r\n" + generate_text(2, 5_000)),
]


def run_reference_sql(pages):
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        return connection.sql(ARCHIVE_CONTENTS).to_arrow_table()


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path, compress):
    path = str(tmp_path / "a folder")
    write_warc(
        with_conflicting_columns(make_df(SCHEMAS["pages"], PAGES)).repartition(2),
        path,
        compress,
    )
    records = read_warc(spark, path, split_bytes=4000).cache()
    expected = run_reference_sql(make_arrow_table(SCHEMAS["pages"], PAGES))
    assert_same_table(extract_archived_pages(records).toArrow(), expected)
    for fields, http_head, payload in records.select(
        "fields", "http_head", "payload"
    ).collect():
        assert http_head.startswith(b"HTTP/1.1 200")
        if fields["warc-type"] == "revisit":
            assert payload == b""
        else:
            assert (
                fields["warc-payload-digest"]
                == f"sha256:{hashlib.sha256(payload).hexdigest()}"
            )


def test_ignores_embedded_records_regardless_of_split_boundaries(spark, tmp_path):
    blocks = [b"", *WARC_LIKE_PAYLOADS, gzip.compress(record(b"inner")) * 9, b"last"]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    gzip_members = (gzip.compress(record(block), compresslevel=0) for block in blocks)
    (tmp_path / "members.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, blocks)))
    )
    (tmp_path / "empty.warc").touch()
    records = read_warc(spark, str(tmp_path), split_bytes=333).selectExpr(
        "payload", "fields.note"
    )
    assert values(records) == sort_nulls_first((block, "a b") for block in blocks * 3)


@pytest.mark.parametrize(
    "rest", [record(b"cut off")[:-9], b"noise" + record(b"unreachable")]
)
def test_corrupt_archive_raises_if_strict_else_returns_valid_prefix(
    spark, tmp_path, rest
):
    (tmp_path / "broken.warc").write_bytes(record(b"first") + rest)
    with pytest.raises(CorruptArchiveError, match="broken.warc"):
        read_warc(spark, str(tmp_path))
    assert values(read_warc(spark, str(tmp_path), strict=False), "payload") == [
        b"first"
    ]


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_warc(make_df(SCHEMAS["pages"], []), str(tmp_path))
    assert values(extract_archived_pages(read_warc(spark, str(tmp_path)))) == []


def test_archived_sample_pages_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(read_table(spark, sample_dir, "pages").toArrow())
    assert_same_table(archive_contents(spark, sample_dir).toArrow(), expected)
