"""Read WARC archives in parallel splits, verifying every record boundary.

A task that starts mid-file cannot distinguish a real record from record-like bytes in a payload,
so it only reports *candidates*, each with the offset of its successor. A candidate is valid if it
is reachable through the successor chain from the start of the file. Pointer jumping resolves this
in a logarithmic number of steps: first within each split, then across splits using joins.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    size,
)

from trialhouse.llm.tasks import Batches, resolve_filesystem, map_batches
from trialhouse.llm.warc_format import WarcFile
from trialhouse.llm.warc_writer import PAGE_ID_FIELD
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

SPLIT_BYTES = 16 << 20

_BUFFER_BYTES = 1 << 20
_LOCATION_COLUMNS = ["file", "offset"]
_CANDIDATE_SCHEMA = (
    "file string, length bigint, offset bigint, successor bigint, exit bigint"
)
_RECORD_SCHEMA = "file string, offset bigint, fields map<string,string>, http_head binary, payload binary"


class CorruptArchiveError(ValueError):
    """Raised when the record chain stops before the end of a file."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records of all ``*.warc`` and ``*.warc.gz`` files in a directory.

    Returns ``file``, ``offset``, the header ``fields`` keyed by lowercase name, ``http_head`` and
    ``payload``; the result is empty if there are no archives. Payloads are never shuffled, and a
    record may span any number of splits. A truncated or corrupt file raises
    :class:`CorruptArchiveError`; with ``strict=False`` it is read up to the point of corruption.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = listing.where("length > 0").selectExpr("path AS file", "length")
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    n_splits, max_splits = files.agg(
        F.sum(size(split_starts)), F.max(size(split_starts))
    ).first()
    splits = files.withColumn("start", explode(split_starts)).repartition(n_splits or 1)
    candidates = map_batches(
        splits, partial(_scan_splits, split_bytes), _CANDIDATE_SCHEMA
    )
    candidates = materialize(candidates, "warc-candidates")

    entries = find_split_entry_offsets(files, candidates, max_splits or 0)
    if strict:
        eof_offsets = files.withColumnRenamed("length", "offset")
        if corrupt := eof_offsets.join(entries, _LOCATION_COLUMNS, "left_anti").first():
            raise CorruptArchiveError(
                f"the records of {corrupt.file} do not reach its end"
            )
    flagged = candidates.join(
        entries.withColumn("is_entry", lit(True)), _LOCATION_COLUMNS, "left"
    )
    flagged = flagged.withColumn("split", expr(f"offset div {split_bytes}"))
    by_split = flagged.repartition(n_splits or 1, "file", "split").groupBy(
        "file", "split"
    )
    return by_split.applyInArrow(_read_split, _RECORD_SCHEMA)


def find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offsets at which each file's valid record chain enters a split or ends.

    ``exit`` points from a candidate to the next split on its chain. Each iteration follows these
    pointers from all offsets reached so far, then doubles the jump distance. ``max_splits`` is
    the largest number of splits in any one file.
    """
    reached = files.select("file", lit(0).cast("bigint").alias("offset"))
    targets = reached.union(candidates.select("file", "exit")).distinct()
    jumps = candidates.join(targets, _LOCATION_COLUMNS, "left_semi").select(
        *_LOCATION_COLUMNS, "exit"
    )
    for _ in range(max_splits.bit_length()):
        jumps = materialize(jumps, "warc-jumps")
        next_offsets = jumps.join(reached, _LOCATION_COLUMNS, "left_semi").select(
            "file", "exit"
        )
        reached = materialize(reached.union(next_offsets), "warc-entries")
        first_hops = jumps.selectExpr("file", "exit AS offset", "offset AS origin")
        jumps = first_hops.join(jumps, _LOCATION_COLUMNS).selectExpr(
            "file", "origin AS offset", "exit"
        )
    return reached


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``url``, ``record_type`` and ``refers_to`` from responses and revisits.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the stored payload. A
    revisit gets the values of the response it refers to, or null if that response is missing.
    """
    get_field = col("fields").getItem
    pages = records.where(get_field("warc-type").isin("response", "revisit")).select(
        get_field(PAGE_ID_FIELD.lower()).try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        get_field("warc-type").alias("record_type"),
        lit(None).cast("bigint").alias("refers_to"),
        get_field("warc-target-uri").alias("url"),
        coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
            "holder"
        ),
    )
    pages = materialize(pages, "warc-pages")
    responses = pages.where(col("record_type") == "response")
    payload_cols = ["payload_bytes", "payload_digest"]
    lookup = responses.select(
        "holder", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    revisits = pages.where(col("record_type") == "revisit").drop(
        *payload_cols, "refers_to"
    )
    return responses.unionByName(join_lookup(revisits, lookup, "holder", "left")).drop(
        "holder"
    )


def resolve_record_chains(
    offsets: np.ndarray, successors: np.ndarray, reached: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pointer jumping over the candidates of one split, which must be sorted by offset.

    Returns the exit offset of each candidate's chain, and a mask of all candidates reachable from
    those flagged in ``reached``.
    """
    indices = np.arange(len(offsets))
    reached = reached.copy()
    pointers = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(offsets[pointers] == successors, pointers, indices)
    for _ in range(len(offsets).bit_length()):
        reached[pointers[reached]] = True
        pointers = pointers[pointers]
    return successors[pointers], reached


@contextmanager
def _open_archive(path: str, length: int) -> Iterator[WarcFile]:
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as stream:
        yield WarcFile(stream, length, path.endswith(".gz"))


def _scan_splits(split_bytes: int, splits: Batches) -> Batches:
    for split in (split for batch in splits for split in batch.to_pylist()):
        with _open_archive(split["file"], split["length"]) as archive:
            candidates = list(
                archive.candidates(split["start"], split["start"] + split_bytes)
            )
        if candidates:
            offsets, successors = np.array(candidates).T
            exits, _ = resolve_record_chains(
                offsets, successors, np.zeros(len(candidates), bool)
            )
            file_cols = {
                name: pa.repeat(split[name], len(candidates))
                for name in ("file", "length")
            }
            chain_cols = {"offset": offsets, "successor": successors, "exit": exits}
            yield pa.record_batch(file_cols | chain_cols)


def _read_split(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("offset")
    path = candidates["file"][0].as_py()
    length = candidates["length"][0].as_py()
    offsets = candidates["offset"].to_numpy()
    successors = candidates["successor"].to_numpy()
    _, is_reachable = resolve_record_chains(
        offsets, successors, candidates["is_entry"].is_valid().to_numpy()
    )
    with _open_archive(path, length) as archive:
        rows = [
            {"file": path, "offset": offset, **record._asdict()}
            for offset in offsets[is_reachable].tolist()
            for record in archive.records_at(offset)
        ]
    types = {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
    schema = pa.schema(types | {"http_head": pa.binary(), "payload": pa.binary()})
    return pa.Table.from_pylist(rows, schema)
