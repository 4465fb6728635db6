"""Write web pages as WARC 1.1 archives, deduplicating identical payloads."""

import gzip
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    md5,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from trialhouse.llm.tasks import (
    Batches,
    resolve_filesystem,
    map_batches,
    create_output_dir,
)
from trialhouse.operators.balance import broadcast_if_small, join_lookup
from trialhouse.scratch import materialize

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 6
_BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    compress: bool = False,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    is written as the ``response`` and the rest as ``revisit`` records. With ``compress``, each
    record is a separate gzip member. Each task writes one archive, and the ``_archives`` Parquet
    manifest is committed once all tasks finish.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and whitespace
    or control characters in a URL become ``%20``. Rows tied for the smallest ID and rows with a
    null ID are all written as responses. Values are never truncated, other columns are ignored,
    and an empty input produces no archives.
    """
    folder = create_output_dir(pages.sparkSession, path)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    duplicates = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
    )
    duplicates = broadcast_if_small(materialize(duplicates, "repeated-payloads"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_lookup(captures, duplicates, "digest", "left").select(
        _serialize_record(date)
    )
    manifest = map_batches(
        records, partial(_write_archive, folder, compress), "file string"
    )
    manifest.write.parquet(f"{folder}/_archives")


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without reading it."""
    md5_hex = md5(concat_ws(":", id_col, F.hex("digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record(date: str) -> Column:
    is_revisit = coalesce(col("page_id") > col("first_id"), lit(False))
    http_head = format_string(_HTTP_HEAD, length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": url,
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("digest"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_head)
    return concat(headers.cast("binary"), body, lit(b"\r\n\r\n")).alias("record")


def _write_archive(folder: str, compress: bool, batches: Batches) -> Batches:
    """Write a partition to a hidden temp file and rename it, so task retries are idempotent."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    fs, fs_path = resolve_filesystem(folder)
    filename = f"{TaskContext.get().partitionId():08d}.warc{'.gz' if compress else ''}"
    tmp_path = f"{fs_path}/.{filename}.{uuid4().hex}"
    with fs.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in chain([first], records):
            stream.write(
                gzip.compress(record, _GZIP_LEVEL, mtime=0) if compress else record
            )
    fs.move(tmp_path, f"{fs_path}/{filename}")
    yield pa.record_batch({"file": [filename]})
