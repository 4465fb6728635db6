"""Read and write a corpus as compressed token id files, in ascending ``doc_id`` order.

The output directory contains ``*.tok`` files and a Parquet ``_index`` that lists each file with its
starting token offset. Only indexed files are read, so files left by failed or retried tasks are
ignored. A directory without an index is an incomplete write.

Each file is ``MAGIC`` followed by length-prefixed arrays of little-endian 32-bit words::

    doc_ids (two words each), null_ids (positions where doc_id is null), lengths,
    alphabet, class_counts, block_ids, block_words, checksums     see range_coder.EncodedIds
    the CRC-32 of all preceding arrays
    words                                                         the range-coded blocks
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialhouse.llm import range_coder
from trialhouse.llm.frames import with_running_total
from trialhouse.llm.tasks import (
    Batches,
    resolve_filesystem,
    map_batches,
    create_output_dir,
)
from trialhouse.llm.tokens import (
    ID_TYPE,
    Vocabulary,
    ids_to_binary_array,
    select_valid_text,
)
from trialhouse.scratch import materialize
from trialhouse.sources.files import Folder

MAGIC = b"TOKCM\x00\x00\x01"
FILE_IDS = 4_000_000

_INDEX = "_index"
_FILES_PER_TASK = 2


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, file_ids: int = FILE_IDS
) -> None:
    """Tokenize each text in full and write files of about ``file_ids`` tokens to a new directory.

    Every row is written as a document, including duplicates. A null or empty text produces only
    the end token. Null ids sort first and ties are ordered by text. A long document can push a file
    over the target size, and empty input produces an empty index. Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    folder = create_output_dir(docs.sparkSession, path)
    texts = docs.select("doc_id", "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(_write_files, folder, vocabulary, file_ids)
    written_files = map_batches(
        select_valid_text(sorted_texts), write_partition, "file string, n_tokens bigint"
    )
    index = with_running_total(
        materialize(written_files, "token-files"), col("n_tokens"), "start", ["file"]
    )
    index.write.parquet(f"{folder}/{_INDEX}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The job fails if a file does not match its checksums.
    """
    folder = Folder(spark, path)
    index = spark.read.schema("file string, start bigint").parquet(folder.child(_INDEX))
    n_partitions = max(
        index.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        index.repartition(n_partitions), partial(_read_files, folder.path), schema
    )


def encode_file(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize tokenized documents to the token file format."""
    *block_metadata, words = range_coder.encode(ids)
    null_ids = np.flatnonzero(doc_ids.is_null().to_numpy(zero_copy_only=False))
    doc_id_words = doc_ids.fill_null(0).to_numpy().astype("<i8").view(ID_TYPE)
    header = _serialize_arrays([doc_id_words, null_ids, lengths, *block_metadata])
    return MAGIC + header + _serialize_arrays([[zlib.crc32(header)], words])


def decode_file(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`encode_file`. Raise ``ValueError`` if it is corrupt."""
    if not content.startswith(MAGIC):
        raise ValueError("not a token file")
    *header, checksum, words = _deserialize_arrays(content, len(MAGIC))
    if checksum.tolist() != [zlib.crc32(_serialize_arrays(header))]:
        raise ValueError("the header fails its checksum")
    doc_id_words, null_ids, lengths, *block_metadata = header
    doc_ids = pa.array(
        doc_id_words.copy().view("<i8"), mask=np.isin(np.arange(len(lengths)), null_ids)
    )
    ids = range_coder.decode(range_coder.EncodedIds(*block_metadata, words))
    return doc_ids, lengths.astype(np.int64), ids


def _serialize_arrays(arrays: Iterable) -> bytes:
    return b"".join(
        len(words).to_bytes(4, "little") + np.asarray(words, ID_TYPE).tobytes()
        for words in arrays
    )


def _deserialize_arrays(content: bytes, offset: int) -> Iterator[np.ndarray]:
    while offset < len(content):
        length = int.from_bytes(content[offset : offset + 4], "little")
        yield np.frombuffer(content, ID_TYPE, length, offset + 4)
        offset += 4 * (length + 1)


def _group_chunks_into_files(
    chunks: Iterable[tuple], file_ids: int
) -> Iterator[list[tuple]]:
    buffer, n_ids = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_ids += len(chunk[-1])
        if n_ids >= file_ids:
            yield buffer
            buffer, n_ids = [], 0
    if buffer:
        yield buffer


def _write_files(
    folder: str, vocabulary: Vocabulary, file_ids: int, batches: Batches
) -> Batches:
    filesystem, dir_path = resolve_filesystem(folder)
    for file_number, chunks in enumerate(
        _group_chunks_into_files(vocabulary.encode(batches), file_ids)
    ):
        doc_ids, lengths, ids = zip(*chunks)
        filename = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid4().hex[:12]}.tok"
        with filesystem.open_output_stream(f"{dir_path}/{filename}") as stream:
            stream.write(
                encode_file(
                    pa.concat_arrays(doc_ids), np.hstack(lengths), np.hstack(ids)
                )
            )
        yield pa.record_batch({"file": [filename], "n_tokens": [sum(map(len, ids))]})


def _read_files(folder: str, index: Batches) -> Batches:
    filesystem, dir_path = resolve_filesystem(folder)
    for entry in (entry for batch in index for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{dir_path}/{entry['file']}") as stream:
            try:
                doc_ids, lengths, ids = decode_file(stream.read())
            except ValueError as error:
                error.add_note(f"in {folder}/{entry['file']}")
                raise
        starts = entry["start"] + np.cumsum(lengths) - lengths
        columns = [doc_ids, starts, lengths, ids_to_binary_array(ids, lengths)]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
